"""Near-duplicate documents by MinHash signatures, an inverted join and exact confirmation.

A document is the set of its distinct five-word shingles (A-Z lower-cased); one with fewer words is
its whole word sequence. Documents are linked when their sets' Jaccard similarity is 0.75 or more.

1.  Equal sets become one node, so exact copies never meet each other.
2.  A node's signature has 64 coordinates. It is posted under each (coordinate, value) pair, and
    pairs that only one node has are dropped. At similarity 0.75 two signatures agree in 48
    coordinates on average and in fewer than 32 once in 100,000 pairs, so a node with fewer than 32
    shared postings has no partner.
3.  Two nodes that agree in 32 coordinates meet in the rarest postings of each (prefix filter). The
    common ones, which a passage found in many documents causes, are skipped.
4.  Under each posting the node whose postings are most common, usually the text that the others were
    copied from, is compared with all others: first by agreeing coordinates, then by the full shingle
    sets. That connects most of a group of n near copies with n comparisons, and settles a posting of two.
5.  Larger postings whose nodes aren't all connected by then join their nodes into clusters. All nodes of a
    cluster are compared by their full sets, in blocks of limited size spread over tasks, so no link
    between two components is lost. Each block returns one link for each two components it connects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.llm.components import connected_components
from lampkit.llm.tables import join_counted, stored
from lampkit.llm.words import mixed, split_words, sums, text_column, windows, word_hashes

WIDTH = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
MIN_AGREEING = 32
#: Two nodes that agree in fewer coordinates are similar once in ten billion pairs; all others are compared by full sets.
SURELY_DIFFERENT = 24
#: Nodes and shingles that a task compares at once.
BLOCK_NODES = 500
BLOCK_SHINGLES = 8192
#: Rows of up to two numbers that may be broadcast.
NARROW_ROWS = 1_000_000

_FACTORS = mixed(np.arange(1, COORDINATES + 1)) | np.uint64(1)
_SIGNATURE_TYPE = "struct<n:bigint,node:bigint,signature:array<int>>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and the bounds of each text in them."""
    ids, bounds, distinct = split_words(pc.ascii_lower(texts))
    hashes, n_words = word_hashes(distinct)[ids], np.diff(bounds)
    shingles, starts = windows(hashes, bounds, WIDTH)
    owner = np.repeat(np.arange(len(texts)), n_words)[starts]
    for n in range(1, WIDTH):
        few = np.flatnonzero(n_words == n)
        whole = np.full(len(few), n, np.uint64)
        for k in range(n):
            whole = mixed(whole) + hashes[bounds[few] + k]
        shingles, owner = np.concatenate([shingles, mixed(whole)]), np.concatenate([owner, few])
    keys = shingles ^ mixed(owner + 1)
    order = np.argsort(keys)
    first = np.ones(len(keys), bool)
    first[order[1:][keys[order[1:]] == keys[order[:-1]]]] = False
    shingles, owner = shingles[first], owner[first]
    if (np.diff(owner) < 0).any():
        order = np.argsort(owner, kind="stable")
        shingles, owner = shingles[order], owner[order]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def _nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each set that doesn't depend on the order of its shingles."""
    return mixed(sums(mixed(shingles + np.uint64(1)), bounds)).view(np.int64)


def sign_texts(texts: pa.Array) -> pa.StructArray:
    """Set size, node number and signature of each text; an empty text has no node or signature."""
    shingles, bounds = shingle_sets(texts)
    n = np.diff(bounds)
    full = np.flatnonzero(n)
    signature = np.empty((len(full), COORDINATES), np.int32)
    if len(full):
        for k, factor in enumerate(_FACTORS):
            values = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
            signature[:, k] = np.minimum.reduceat(values, bounds[full]).view(np.int32)
    offsets = np.concatenate([[0], np.cumsum((n > 0) * COORDINATES)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(_nodes(shingles, bounds), pa.int64(), mask=n == 0),
         pa.ListArray.from_arrays(offsets, pa.array(signature.ravel()))], ["n", "node", "signature"])


def set_texts(texts: pa.Array) -> pa.StructArray:
    """Node number and shingle hashes of each text."""
    shingles, bounds = shingle_sets(texts)
    return pa.StructArray.from_arrays(
        [pa.array(_nodes(shingles, bounds)),
         pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64)))], ["node", "shingles"])


def _candidate_postings(nodes: DataFrame) -> DataFrame:
    """(posting, node, weight) for the rarest postings of each node that can have a partner."""
    postings = nodes.select("node", F.posexplode("signature").alias("k", "value")).select(
        "node", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value").cast("long") + 2 ** 31).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = (postings.join(shared, "posting").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("own")))
    size = F.size("own")
    return (ranked.filter(size >= MIN_AGREEING)
            .select("node", F.aggregate("own.n", F.lit(0).cast("bigint"), lambda t, n: t + n).alias("weight"),
                    F.explode(F.slice("own.posting", F.lit(1), size - MIN_AGREEING + 1)).alias("posting")))


def _linked(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough and whose full sets are similar."""
    signed = nodes.select("node", "signature")
    agreeing = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda t, x: t + x)
    close = (pairs.join(signed.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
             .join(signed.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
             .filter(agreeing >= SURELY_DIFFERENT).select("a", "b"))
    common = F.size(F.array_intersect("x", "y"))
    return (close.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .filter(100 * common >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _components(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, component) of all nodes with a link."""
    postings = stored(_candidate_postings(nodes), "postings")
    wanted = stored(postings.select("node").distinct().join(nodes.select("node", "doc_id"), "node"), "candidates")
    texts = join_counted(docs, wanted.select("doc_id").distinct(), ["doc_id"], "left_semi", NARROW_ROWS)
    sets = texts.select(text_column(set_texts, "struct<node:bigint,shingles:array<bigint>>")("text").alias("s")).select("s.*")
    sets = stored(join_counted(sets, wanted.select("node"), ["node"], "left_semi", NARROW_ROWS).dropDuplicates(["node"]), "shingle_sets")

    central = postings.groupBy("posting").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    stars = stored(postings.join(central, "posting").filter("node != centre")
                   .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(), "pairs")
    links = stored(_linked(stars, nodes, sets), "links")
    components = connected_components(links)
    placed = postings.join(components, "node", "left").select("posting", "node", F.coalesce("component", "node").alias("component"))
    unsettled = placed.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("a"), F.count("*").alias("n"))
    shared = stored(placed.join(unsettled.filter("low != high and n > 2").select("posting", "a"), "posting")
                    .select("a", F.col("node").alias("b"), "component").distinct(), "unsettled")
    clusters = connected_components(shared.filter("a != b").select("a", "b"))
    more = _links_in_clusters(clusters.withColumnRenamed("component", "cluster").join(shared.select(F.col("b").alias("node"), "component").distinct(), "node"), sets)
    return connected_components(links.union(stored(more, "links")))


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Whether each set on the left is similar to each on the right; the sets are hashes without repeats."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    flat = np.concatenate([*left, *right])
    places = np.unique(flat, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    order = np.argsort(places, kind="stable")
    places, owner = places[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(places[-1]) + 1, BLOCK_SHINGLES):
        a, b = np.searchsorted(places, [low, low + BLOCK_SHINGLES])
        has = np.zeros((len(left) + len(right), BLOCK_SHINGLES), np.float32)
        has[owner[a:b], places[a:b] - low] = 1
        common += has[:len(left)] @ has[len(left):].T
    return 100 * common >= SIMILAR_PERCENT * (sizes[0][:, None] + sizes[1][None] - common)


def _links_in_clusters(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the components of each cluster; members are (node, cluster, component)."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (members.join(sizes, "cluster").join(sets, "node")
             .select("cluster", "node", "component", "shingles", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("cluster", "node", "component", "shingles", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        block, node, component = (group[c].to_numpy() for c in ("block", "node", "component"))
        sets = np.array([x.values.to_numpy() for c in group["shingles"].chunks for x in c] + [None], object)[:-1]
        rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(rows) or not len(columns):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        similar = similar_pairs(list(sets[rows]), list(sets[columns])) & (component[rows][:, None] != component[columns][None])
        i, j = np.nonzero(similar)
        i, j = rows[i], columns[j]
        one = np.unique(np.stack([component[i], component[j]], 1), axis=0, return_index=True)[1]
        return pa.table({"a": node[i[one]], "b": node[j[one]]})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, text_key, n_shingles, component_id and kept.

    ``component_id`` is the smallest id among the documents that links connect, and ``kept`` marks
    the document that has it. A null text or one without words has no shingles and stands alone. A
    document without an id is matched with equal sets only and is kept if none of these has an id.
    Rows that repeat an id and a text are all marked alike; ``text_key`` tells texts of one id apart.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                text_column(sign_texts, _SIGNATURE_TYPE)("text").alias("s"))
                    .select("doc_id", "text_key", "s.*"), "signatures")
    nodes = stored(signed.filter("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "nodes")
    components = _components(nodes.filter("doc_id is not null"), docs)
    groups = nodes.select("node", F.col("doc_id").alias("component_id")).join(components, "node", "left")
    smallest = groups.filter("component is not null").groupBy("component").agg(F.min("component_id").alias("smallest"))
    groups = groups.join(smallest, "component", "left").select("node", F.coalesce("smallest", "component_id").alias("component_id"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.drop("signature").join(groups, "node", "left")
            .select("doc_id", "text_key", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their own columns, one of each group of near duplicates.

    Of rows that repeat an id and a text one stays. Documents without an id all stay.
    """
    marks = (group_near_duplicates(docs, doc_id, text).filter("doc_id is not null").groupBy("doc_id", "text_key")
             .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("not kept or rows > 1"))
    marks = stored(marks.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kept"), "removed")
    keyed = docs.select(F.struct(*docs.columns).alias("_document"), F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_key"))
    single = join_counted(keyed, marks.select("_id", "_key"), ["_id", "_key"], "left_anti", NARROW_ROWS)
    repeated = marks.filter("kept")
    if repeated.limit(1).count():
        again = join_counted(keyed, repeated.select("_id", "_key"), ["_id", "_key"], "left_semi", NARROW_ROWS)
        single = single.unionByName(again.dropDuplicates(["_id", "_key"]))
    return single.select("_document.*")
