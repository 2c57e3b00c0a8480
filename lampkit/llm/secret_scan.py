r"""Credentials in texts, told apart by who else has them.

Three patterns with a known form are always reported: an assignment to a password-like name, an
access key id, and a long hexadecimal string. Long mixed strings without such a form are reported
only if they look live. Every value is hashed and counted over the corpus by distinct owners and
repositories. A value that many owners have, or that stands in many repositories of a few owners, is
an example copied from documentation; any other is taken for live.

All steps are DataFrame functions. Spans count in code points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import join_counted, stored

#: Kinds in the order in which spans with the same start are listed, and their patterns.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,200}[0-9])[A-Za-z0-9_-]{20,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6
#: A value with this many owners, or in this many repositories, is a copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5

_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value_at:bigint,value:bigint>>"


def _matches(text: Column, kind: str) -> Column:
    """All matches of one kind, with places from the lengths of the matches and of what is between."""
    pattern = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), whole, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["m"])
        value = F.regexp_extract(step["m"], pattern, 2) if kind == "assign" else step["m"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        (end - F.length(value)).alias("value_at"), F.xxhash64(value).alias("value"))
        fits = F.length(value) >= MIN_ASSIGNED if kind == "assign" else (
            step["m"].rlike("[0-9]") & step["m"].rlike("[a-z]") & step["m"].rlike("[A-Z]") if kind == "opaque" else F.lit(True))
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _spans(text: Column) -> Column:
    """Spans of the known forms, and opaque strings that overlap none of them, by start and kind."""
    known = F.concat(*[_matches(text, k) for k in KINDS[:3]])
    opaque = F.filter(_matches(text, "opaque"), lambda o: ~F.exists(known, lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])))
    return F.array_sort(F.concat(known, opaque))


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source") -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end, value_at, live, owners, repositories) ordered by start, then kind.

    ``kind`` is a position in ``KINDS`` and ``value_at`` where the secret value itself begins; ``owners`` and
    ``repositories`` count who has the value. Repositories of different owners are different ones. A null
    text has no secrets. Rows with a null owner or repository share one. Repeated rows count once
    for each owner and repository. Other columns stay; one named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    spans = docs.withColumn("_spans", _spans(F.coalesce(F.col(text), F.lit("")))).withColumn("_content", F.xxhash64(F.col(text)))
    found = stored(spans.filter(F.size("_spans") > 0).select("_content", F.coalesce(F.col(owner), F.lit("")).alias("owner"),
                                                            F.coalesce(F.col(repository), F.lit("")).alias("repository"),
                                                            F.array_distinct("_spans.value").alias("values")), "secret_values")
    values = found.select("_content", "owner", "repository", F.explode("values").alias("value"))
    owners = (values.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    by_text = stored(values.select("_content", "value").distinct().join(owners, "value").groupBy("_content")
                     .agg(F.map_from_entries(F.collect_list(F.struct("value", F.struct("owners", "repositories")))).alias("_spread")), "value_spread")

    def mark(s: Column) -> Column:
        spread = F.col("_spread")[s["value"]]
        live = (spread["owners"] < EXAMPLE_OWNERS) & (spread["repositories"] < EXAMPLE_REPOSITORIES)
        return F.struct(s["start"], s["kind"], s["end"], s["value_at"], live.alias("live"), spread["owners"].alias("owners"), spread["repositories"].alias("repositories"))

    kept = F.filter(F.transform("_spans", mark), lambda s: (s["kind"] < KINDS.index("opaque")) | s["live"])
    return join_counted(spans, by_text, ["_content"]).select(*docs.columns, kept.alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source") -> DataFrame:
    """Replace secret values in the text: live ones by ``[SECRET]``, copied examples by ``[EXAMPLE]``."""
    whole = F.col(text)

    def mask(done: Column, s: Column) -> Column:
        between = F.substring(whole, (done["at"] + 1).cast("int"), (s["value_at"] - done["at"]).cast("int"))
        new = F.struct(F.concat(done["out"], between, F.when(s["live"], "[SECRET]").otherwise("[EXAMPLE]")).alias("out"), s["end"].alias("at"))
        return F.when(s["value_at"] >= done["at"], new).otherwise(done)

    done = F.aggregate("secrets", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")), mask,
                       lambda d: F.concat(d["out"], F.substring(whole, (d["at"] + 1).cast("int"), F.length(whole))))
    found = find_secrets(docs, text, owner, repository)
    masked = F.when(F.size("secrets") > 0, done).otherwise(whole)
    return found.select(*[masked.alias(c) if c == text else F.col(c) for c in docs.columns if c != "secrets"])
