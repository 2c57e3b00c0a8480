"""Approximate nearest neighbours by inner product, over low-dimensional projections in kd-trees.

All vectors get one more component that brings them to the length of the longest, and queries are
scaled to it; the largest inner product is then the smallest distance. Eight Gaussian (2-stable)
projections of a vector go into a kd-tree. A query visits the tree's leaves by projected distance and
verifies their vectors with the true distance. Squared projected over squared true distance follows a
chi-square law with eight degrees of freedom, so the search stops when a vector nearer than the k-th
found would lie beyond the next leaf with at most the accepted probability.

Spark deals vectors and queries out in blocks of limited size and each task searches one block of
vectors for one block of queries. Equal vectors are one entry, whatever their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampkit.llm.tables import stored

PROJECTIONS = 8
LEAF = 256
#: Accepted probability of stopping before a given nearer vector is seen.
MISS = 0.02
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def chi_square_quantile(p: float, degrees: int = PROJECTIONS) -> float:
    """The value below which a chi-square variable with an even number of degrees lies with probability p."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < p else (low, (low + high) / 2)
    return low


def split_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: halve the rows at the median of their widest coordinate until they fit."""
    leaves, rest = [], [np.arange(len(points))]
    while rest:
        rows = rest.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        order = rows[np.argpartition(points[rows, axis], half)]
        rest += [order[:half], order[half:]]
    return leaves


def search(queries: np.ndarray, vectors: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and inner products of up to ``k`` vectors for each query, largest first; row -1 is none. Ties go to the first row."""
    random = np.random.default_rng(7).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    missing = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    points = np.hstack([vectors, missing[:, None]]) @ random
    lengths = np.linalg.norm(queries, axis=1)
    targets = (queries * (longest / lengths)[:, None]) @ random[:-1]
    leaves = split_leaves(points)
    gaps = np.stack([(np.maximum(np.maximum(points[r].min(0) - targets, targets - points[r].max(0)), 0) ** 2).sum(1) for r in leaves], 1)
    order = np.argsort(gaps, axis=1)
    limit, sorted_vectors = chi_square_quantile(1 - MISS), [vectors[r] for r in leaves]

    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        distance = np.maximum(2 * longest ** 2 - 2 * longest * best[active, -1] / lengths[active], 0)
        active = active[gaps[active, order[active, step]] <= limit * distance + 1e-9 * longest ** 2]
        if not len(active):
            break
        now = order[active, step]
        for leaf in np.unique(now):
            own = active[now == leaf]
            scores = queries[own] @ sorted_vectors[leaf].T
            better = scores.max(1) >= best[own, -1]
            own, scores = own[better], np.hstack([best[own[better]], scores[better]])
            rows = np.hstack([found[own], np.broadcast_to(leaves[leaf], (len(own), len(leaves[leaf])))])
            top = np.lexsort((rows, -scores), axis=1)[:, :k]
            best[own], found[own] = np.take_along_axis(scores, top, 1), np.take_along_axis(rows, top, 1)
    return found, best


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query row as (query_id, rank, vec_id, score).

    ``is_query`` says of the column ``vec_id`` which rows are queries; all rows are candidates but the query's
    own. Nearest is the largest inner product, in double precision; ties go to the smaller id. Rows without
    id or with an unusable vector take no part, nor do vectors of another length than most. Rows that
    repeat an id and a vector count once. With no more than ``k`` candidates, all are returned.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v")).filter(F.col("vec_id").isNotNull() & usable(F.col("v")))
    rows = rows.withColumn("node", F.xxhash64("v")).withColumn("size", F.size("v"))
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x)).alias("squares"))
    common = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    size, longest, n = (common[0]["size"], math.sqrt(common[0].squares), common[0].n) if common else (0, 1.0, 0)
    rows = rows.filter(F.col("size") == size)

    # A query needs at most k + 1 of the rows with one vector, those with the smallest ids.
    first = Window.partitionBy("node").orderBy("vec_id")
    entries = stored(rows.withColumn("place", F.dense_rank().over(first)).filter(F.col("place") <= k + 1)
                     .groupBy("node").agg(F.first("v").alias("v"), F.collect_set("vec_id").alias("ids")), "vectors")
    queries = stored(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "node").distinct(), "queries")
    blocks, parts = -(-n // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    every_part, every_block = F.sequence(F.lit(0), F.lit(parts - 1)), F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = entries.select("node", "v", F.array_min("ids").alias("first"), F.pmod("node", F.lit(blocks)).cast("int").alias("block"), F.explode(every_part).alias("part"))
    asked = (queries.select("node").distinct().join(entries.select("node", "v"), "node")
             .select(F.col("node").alias("query"), F.col("v").alias("asked"), F.explode(every_block).alias("block"), F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part")))

    def search_block(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        if not asked.num_rows or not dealt.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        dealt = dealt.sort_by("first")  # so that ties go to the smaller id
        targets, vectors = (c.combine_chunks().flatten().to_numpy().reshape(len(c), size) for c in (asked["asked"], dealt["v"]))
        found, scores = search(targets, vectors, longest, k + 1)
        real = found >= 0
        return pa.table({"query": np.repeat(asked["query"].to_numpy(), real.sum(1)), "node": dealt["node"].to_numpy()[found[real]], "score": scores[real]})

    near = (asked.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInArrow(search_block, "query bigint, node bigint, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    near = near.withColumn("place", F.rank().over(best.orderBy(F.desc("score")))).filter(F.col("place") <= k + 1)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = (near.join(entries.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= k + 1)
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.withColumnRenamed("node", "query").join(listed, "query").select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score"))
