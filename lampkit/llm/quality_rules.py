"""Rule-based document filtering with verdicts for whole hosts.

Each document is measured once. Two rules reject a document by themselves: too few words, or too
many words in repeated eight-word passages. The others (symbols, repeated lines, word length) are
limits whose strictness depends on the host. The share of failing documents of each host is shrunk
towards the share of all hosts with a beta prior fitted to the hosts, so that a host with three
documents isn't condemned for one of them. Documents of a host whose shrunk share is high must meet
the strict limits; those of all other hosts the normal ones. A clean document is kept on any host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import join_counted, stored
from lampkit.llm.words import mixed, split_words, sums, text_column, windows

MIN_WORDS = 20
REPEAT_PERCENT = 30
WINDOW = 8
#: Percent of symbols, percent of repeated lines, and bounds of the mean word length.
NORMAL = {"symbols": 6, "lines": 50, "shortest": 2.0, "longest": 20.0}
STRICT = {"symbols": 3, "lines": 30, "shortest": 2.5, "longest": 15.0}
#: Shrunk share of failing documents from which a host's documents must meet the strict limits.
HOST_SHARE = 0.5

_SYMBOLS = "[#*$%&|<>]"
_WORD = r"[^\x20\x09-\x0D]"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """The measures of each text; a null text is empty and has zeros."""
    ids, bounds, distinct = split_words(texts)
    n_words = np.diff(bounds)
    chars = sums(pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)[ids], bounds)
    symbols = sums(pc.count_substring_regex(distinct, _SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)[ids], bounds)

    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    said = pc.match_substring_regex(lines.dictionary, _WORD).to_numpy(zero_copy_only=False)[lines.indices.to_numpy()]
    keys = text_of[said] * len(lines.dictionary) + lines.indices.to_numpy()[said]
    n_lines = np.bincount(text_of[said], minlength=len(texts))
    n_distinct = np.bincount(np.unique(keys) // max(1, len(lines.dictionary)), minlength=len(texts))

    hashes, starts = windows(mixed(np.arange(1, len(distinct) + 1))[ids], bounds, WINDOW)
    owner = np.repeat(np.arange(len(texts)), n_words)[starts]
    hashes ^= mixed(owner + 1)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.bincount(starts[twice], minlength=len(ids) + 1) - np.bincount(starts[twice] + WINDOW, minlength=len(ids) + 1)
    repeated = sums((np.cumsum(edges)[:-1] > 0).astype(np.int64), bounds)

    columns = [n_words, chars, symbols, n_lines, n_lines - n_distinct, repeated]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], _MEASURES)


_MEASURES_TYPE = "struct<" + ",".join(f"{m}:bigint" for m in _MEASURES) + ">"


def _base_failed(m: Column) -> Column:
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > REPEAT_PERCENT * m.n_words)


def _exceeds(m: Column, limits: dict) -> Column:
    return ((100 * m.n_symbols > limits["symbols"] * m.word_chars)
            | (100 * m.n_dup_lines > limits["lines"] * m.n_lines)
            | (m.word_chars < limits["shortest"] * m.n_words)
            | (m.word_chars > limits["longest"] * m.n_words))


def host_rates(failures: DataFrame) -> DataFrame:
    """Add ``rate`` to hosts with ``n`` documents of which ``failed`` fail.

    The prior's mean is the share over all documents. Its weight comes from how much the hosts'
    own shares differ beyond chance; where they don't, every host gets the overall share.
    """
    share = F.col("failed") / F.col("n")
    t = failures.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                     F.sum(F.col("n") * share * share).alias("squares")).first()
    if not t.n:
        return failures.withColumn("rate", F.lit(0.0))
    mean = t.failed / t.n
    between = (t.squares / t.n - mean * mean) - mean * (1 - mean) * t.hosts / t.n
    weight = mean * (1 - mean) / between - 1 if between > 0 else 1e12
    weight = max(weight, 1.0)
    return failures.withColumn("rate", (F.col("failed") + weight * mean) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add the measures, ``base_failed``, ``host_rate`` and ``kept`` to each document.

    Columns of these names are replaced, all others stay. A null text counts as empty and is
    rejected; documents with a null host share one host. Repeated rows count as they stand. An
    empty table gives an empty result.
    """
    added = [*_MEASURES, "base_failed", "host_rate", "kept"]
    docs = docs.drop(*added)
    key, m = "_host_of_document", F.col("_measures_of_document")
    measured = docs.withColumn("_measures_of_document", text_column(measure_texts, _MEASURES_TYPE)(F.col(text))).withColumn(key, F.coalesce(F.col(host), F.lit("")))
    hosts = stored(measured.groupBy(key).agg(
        F.count("*").alias("n"), F.sum((_base_failed(m) | _exceeds(m, NORMAL)).cast("long")).alias("failed")), "host_failures")
    rates = host_rates(hosts).select(key, F.col("rate").alias("host_rate"))
    base = _base_failed(m)
    watched = F.col("host_rate") >= HOST_SHARE
    return (join_counted(measured, rates, [key])
            .select(*[docs[c] for c in docs.columns], *[m[x].alias(x) for x in _MEASURES], base.alias("base_failed"), "host_rate",
                    (~base & ~_exceeds(m, NORMAL) & ~(watched & _exceeds(m, STRICT))).alias("kept")))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("_document"), F.col(text).alias("text"),
                                         F.col(host).alias("source")))
    return judged.filter("kept").select("_document.*")
