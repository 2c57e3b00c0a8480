"""Vectorised word handling shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space characters. The
functions take one Arrow array of texts and work on the distinct words of that array, so that
per-word work is done once for each different word of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Text bytes handled at once; bounds the memory of a Python worker whatever the batch holds.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``limit`` bytes (one text at least); null is empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def text_column(measure: Callable[[pa.Array], pa.Array], returns: str):
    """A column function that runs ``measure`` over the texts of a column, slice by slice.

    It counts as nondeterministic so that Spark evaluates it once for each row and step.
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([measure(x) for x in slices(texts)] or [measure(texts)])

    return F.arrow_udf(run, returns).asNondeterministic()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts as numbers, the bounds of each text in them, and the distinct words.

    Text ``i`` has the words ``distinct[ids[bounds[i]:bounds[i + 1]]]``.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    ids, distinct = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:  # stands before leading and after trailing white space
        keep = ids != empty
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds - bounds[0]]
        ids = ids[keep]
    else:
        bounds = bounds - bounds[0]
    return ids, bounds, distinct


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text's bounds."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of ``width`` words that lies within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    inside = np.ones(n, bool)
    for k in range(1, width):  # a start within width - 1 words before a text's end runs over it
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n) & (cut >= bounds[:-2])]] = False
    starts = np.flatnonzero(inside)
    return mixed(out[starts]), starts
