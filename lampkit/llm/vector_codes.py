"""Compression of vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned with Lloyd's algorithm over all vectors. Components are whole numbers, so
distances, sums and ties are exact. Each part keeps its assigned entry and the exact distance to it. After
an update, only entries that moved can have come nearer to a part whose own entry stayed in place, so
such a part is compared with those alone; the other parts are compared with all entries again.

The vectors stay with Spark's tasks. Only sums for each entry reach the Spark driver, and only the codebooks go back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import stored

#: Larger components could make a squared distance overflow.
LARGEST = 1 << 27


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each entry."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(2)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Bring the codes and errors of one part position up to date after the ``moved`` entries changed."""
    stale = np.flatnonzero(moved[codes])
    if len(stale):
        found = distances(parts[stale], entries)
        codes[stale] = found.argmin(1)
        errors[stale] = found.min(1)
    fixed, active = np.setdiff1d(np.arange(len(codes)), stale, assume_unique=True), np.flatnonzero(moved)
    if len(fixed) and len(active):
        found = distances(parts[fixed], entries[active])
        nearest, error = active[found.argmin(1)], found.min(1)
        better = (error < errors[fixed]) | ((error == errors[fixed]) & (nearest < codes[fixed]))
        codes[fixed[better]], errors[fixed[better]] = nearest[better], error[better]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _cut(column: pa.Array, size: int, parts: int) -> np.ndarray:
    """The vectors as (vector, part, component); the last part is filled up with zeros."""
    values, width = _matrix(column, size).astype(np.int64), -(-size // parts)
    return np.pad(values, ((0, 0), (0, parts * width - size))).reshape(len(values), parts, width)


def _assign(books: np.ndarray, moved: np.ndarray, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _cut(batch["v"], size, len(books))
            codes, errors = (_matrix(batch[c], len(books)).copy() for c in ("codes", "errors"))
            for part, entries in enumerate(books):
                own, error = codes[:, part].copy(), errors[:, part].copy()
                reassign(cut[:, part], entries, moved[part], own, error)
                codes[:, part], errors[:, part] = own, error
            yield pa.record_batch([batch["row"], batch["v"], _lists(codes), _lists(errors)], ["row", "v", "codes", "errors"])

    return run


def _sum(parts: int, entries: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Component sums and number of the parts assigned to each entry, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = -(-size // parts)
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            slots = (_matrix(batch["codes"], parts) + np.arange(parts) * entries).ravel()
            np.add.at(total, slots, _cut(batch["v"], size, parts).reshape(-1, width))
            count += np.bincount(slots, minlength=parts * entries)
        slot, place = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        yield pa.record_batch([pa.array(slot), pa.array(place), pa.array(total[slot, place]), pa.array(count[slot])], ["slot", "place", "total", "n"])

    return run


def compress_vectors(vectors: DataFrame, vector: str, vec_id: str, keep: list[str] | None = None, parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (part, entry, component).

    Components are multiplied by ``scale`` and rounded down. The codebooks start as the vectors with the smallest
    ids and are updated ``rounds`` times. Returned are the columns ``keep`` (the id alone if not given), ``codes``, one
    index for each part, and ``error``, the squared distance between vector and entries.

    Vectors that are null or have a null, infinite or NaN component are left out, and so are those of another length than
    most. Repeated rows stay. With fewer vectors than entries the codebooks are shorter; an empty table gives no
    rows. Components that reach 2**27 after scaling raise an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(finite, F.lit(False))).select(
        F.struct(*(keep or [vec_id])).alias("row"), F.col(vec_id).alias("id"),
        F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")).alias("v"))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.greatest(F.array_max("v"), -F.array_min("v"))).alias("largest"))
    common = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    size = common[0]["size"] if common else 0
    if common and (common[0].largest or 0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST // scale} in size")
    rows = rows.filter(F.size("v") == size)
    first = [r.v for r in rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()]
    cut = _cut(_lists(np.array(first, np.int64).reshape(len(first), size)), size, parts)
    books = np.ascontiguousarray(cut.transpose(1, 0, 2))

    state = rows.select("row", "v", F.array_repeat(F.lit(0).cast("long"), parts).alias("codes"), F.array_repeat(F.lit(0).cast("long"), parts).alias("errors"))
    schema, moved, held = state.schema, np.ones(books.shape[:2], bool), None
    for last in [False] * rounds + [True]:
        state = state.mapInArrow(_assign(books, moved, size), schema)
        if last or not moved.any():
            break
        state = state.persist(StorageLevel.DISK_ONLY)
        sums = (state.select("v", "codes").mapInArrow(_sum(parts, books.shape[1], size), "slot long, place long, total long, n long")
                .groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        if held is not None:
            held.unpersist()
        held, old = state, books.copy()
        for r in sums:
            books[r.slot // books.shape[1], r.slot % books.shape[1], r.place] = r.total // r.n
        moved = (books != old).any(2)
    coded = stored(state.select("row.*", F.col("codes").cast("array<int>").alias("codes"),
                                F.aggregate("errors", F.lit(0).cast("long"), lambda t, x: t + x).alias("error")), "vector_codes")
    if held is not None:
        held.unpersist()
    return coded, books


def approximate(codes: Column, books: np.ndarray, size: int, scale: int = 4096) -> Column:
    """The vector that a column of codes stands for: its entries, one after the other."""
    table = F.lit([[[(float(x) + 0.5) / scale for x in entry] for entry in part] for part in books.tolist()])
    chosen = F.flatten(F.transform(codes, lambda code, part: F.get(F.get(table, part), code)))
    return F.slice(chosen, 1, size)
