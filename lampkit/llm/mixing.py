"""Mixing a corpus to target weights over a tree of groups, such as domain, language and source.

A token budget is split from the root down. Siblings share their parent's budget by weight. A group
can give at most its tokens times ``max_epochs``; what it can't give goes to its siblings, and only
what all siblings together can't give has already gone to their parent's siblings. Each leaf then
takes its budget from a sequence of epochs: whole passes over the leaf, and of the last pass, in an
order seeded for that pass, the documents whose tokens fit.

All steps are DataFrame functions. Tokens are counted as words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampkit.llm.tables import join_counted, stored

#: A leaf's order is cut into 4096 ranges, so that only one range of it is ever sorted.
_RANGE_BITS = 52
_FIRST_RANGE = -(1 << 11)


def _weight(level: str, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(known[F.col(level)], F.lit(1.0)).cast("double")


def allocate(leaves: DataFrame, levels: list[str], total: float, weights: dict[str, dict[str, float]], max_epochs: float) -> DataFrame:
    """Add ``budget`` to leaves with ``tokens``; a value without a weight has weight 1."""
    budgets = leaves.select(F.lit(float(total)).alias("budget")).limit(1)
    for i, level in enumerate(levels):
        above, here = levels[:i], levels[: i + 1]
        groups = leaves.groupBy(*here).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("most")).withColumn("w", _weight(level, weights.get(level, {})))
        groups = groups.join(budgets, above) if above else groups.withColumn("budget", F.lit(float(total)))
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        by_need = siblings.orderBy(F.col("most") / F.col("w"), level)
        before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
        # With the groups before this one used up, the rest of the budget for each unit of weight:
        groups = groups.withColumn("share", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("w").over(after))
        short = F.col("most") <= F.col("share") * F.col("w")
        share = F.max(F.when(~short, F.col("share"))).over(siblings)
        budgets = groups.select(*here, F.when(short, F.col("most")).otherwise(share * F.col("w")).alias("budget"))
    return leaves.join(budgets, levels)


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], total: float | None = None,
        max_epochs: float = 4, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``copies``, how often the mixture has a document (0: not at all).

    ``levels`` names the groups from the root down and says how a document's group follows from its
    columns. ``total`` is the budget in tokens, by default as many as there are. Null groups form one
    group, null and empty texts have no tokens and go with their leaf's whole passes. Rows equal in id
    and text are taken or left together. Existing columns with the added names are replaced.
    """
    boxed = F.struct(*[c for c in docs.columns if c not in ("tokens", "copies")]).alias("_document")
    names = [f"_level_{n}" for n in levels]
    keyed = docs.select(boxed, *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)],
                        F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("tokens"),
                        F.xxhash64(F.col(doc_id), F.col(text)).alias("_key"))
    short = stored(keyed.select(*names, "tokens", "_key"), "document_tokens")
    leaves = stored(short.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    have = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = allocate(leaves, names, have if total is None else total, {f"_level_{k}": v for k, v in weights.items()}, max_epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)
    plan = stored(budgets.select(*names, passes.alias("passes"), F.greatest(F.lit(0.0), F.col("budget") - passes * F.col("tokens")).alias("rest")), "leaf_budgets")

    place = F.xxhash64(F.lit(seed), F.col("passes"), F.col("_key"))
    placed = join_counted(short, plan, names).withColumn("place", place).withColumn("range", F.shiftright("place", _RANGE_BITS))
    leaf = Window.partitionBy(*names)
    ranges = (placed.groupBy(*names, "range").agg(F.sum("tokens").alias("t"), F.first("rest").alias("rest"))
              .withColumn("up_to", F.sum("t").over(leaf.orderBy("range"))).filter("up_to > rest")
              .groupBy(*names).agg(F.min(F.struct("range", (F.col("rest") - F.col("up_to") + F.col("t")).alias("left"))).alias("cut"))
              .select(*names, "cut.*"))
    cuts = stored(ranges, "cut_ranges")
    inside = (join_counted(placed, cuts, [*names, "range"], "inner")
              .withColumn("up_to", F.sum("tokens").over(leaf.orderBy("place"))).filter(F.col("up_to") <= F.col("left"))
              .groupBy(*names).agg(F.max("place").alias("last")))
    below = F.when(F.col("range") == _FIRST_RANGE, F.lit(None)).otherwise(F.shiftleft(F.col("range"), _RANGE_BITS) - 1)
    last = cuts.join(inside, names, "left").select(*names, F.coalesce("last", below).alias("last"))
    decided = stored(plan.join(last, names, "left"), "leaf_cuts")
    extra = F.coalesce(place <= F.col("last"), F.lit(False)).cast("int")
    return join_counted(keyed, decided, names).select("_document.*", "tokens", (F.col("passes") + extra).cast("int").alias("copies"))


def mixture(docs: DataFrame, *args, **kwargs) -> DataFrame:
    """The mixture itself: the documents with their own columns, each as often as :func:`mix` says."""
    boxed = docs.select(F.struct(*docs.columns).alias("_document"), "*")
    return (mix(boxed, *args, **kwargs).filter("copies > 0")
            .select("_document", F.explode(F.sequence(F.lit(1), "copies"))).select("_document.*"))
