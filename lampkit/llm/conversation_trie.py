"""A trie of the conversations that begin alike, to find what a prefix cache or packed training can share.

The build follows burst tries. All conversations start in one container under the root. A container with too
many different conversations bursts: its head becomes a trie node and its rows move to one container for
each next turn. The remaining containers are dealt out to tasks, sorted, and swept into nodes. The few
nodes above them are summed up from the containers.

A node is known by a chained hash of its turns, so equal beginnings have equal keys. Equal conversations are one
row with a count from the start, and texts are hashed before anything is gathered: a conversation takes 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import join_counted, stored

#: A container bursts above this many different conversations.
CONTAINER = 20_000
#: The nodes of burst containers are broadcast up to this number.
MOST_BURST = 500_000
ROOT = b"\0" * 16
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_words long")
_BATCH = 20_000


def count_words(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space characters."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all beginnings of each conversation, the root's first."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            path = [ROOT]
            for turn in turns or ():
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            paths.append(path)
        yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["words"]], ["conv_id", "path", "words"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as (conv_id, path, words): the keys of its beginnings and the words of their last turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary")))
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key"), count_words(text).alias("words")).alias("t"))
            .filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter(F.col("conv_id").isNotNull()).distinct()
        rows = every.join(rows, "conv_id", "left").withColumn("t", F.coalesce("t", F.array().cast(rows.schema["t"].dataType)))
    words = F.concat(F.array(F.lit(0)), F.transform("t", lambda t: t["words"]))
    return rows.select("conv_id", F.transform("t", lambda t: t["key"]).alias("turns"), words.alias("words")).mapInArrow(
        _chain, "conv_id long, path array<binary>, words array<int>")


def burst(paths: DataFrame, most: int) -> DataFrame | None:
    """Keys of the nodes that more than ``most`` of the rows pass: the heads of burst containers. None if there are none.

    Each step looks at twice as many turns as the one before, and only at rows whose container has burst so far.
    """
    found, rows, depth, step = [], paths.select("path"), 0, 1
    while True:
        looked_at = F.slice("path", depth + 1, step)
        large = stored(rows.select(F.explode(looked_at).alias("node")).groupBy("node").count().filter(F.col("count") > most).select("node"), "burst")
        if not large.limit(1).count():
            break
        found.append(large)
        deep = rows.filter(F.size("path") >= depth + step).withColumn("node", F.element_at("path", depth + step))
        rows, depth, step = join_counted(deep, large, ["node"], "left_semi", MOST_BURST).select("path"), depth + step, 2 * step
    if not found:
        return None
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


class _Container:
    """Nodes of the containers being swept, parents before their children."""

    def __init__(self):
        self.rows: list[list] = []
        self.stack: list[int] = []

    def add(self, path: list[bytes], words: list[int], above: int, conv_id: int, count: int) -> None:
        """Add a conversation whose first ``above`` nodes belong to burst containers. Rows must come sorted by path."""
        shared = 0
        for at, key in zip(self.stack, path[above:]):
            if self.rows[at][0] != key:
                break
            shared += 1
        del self.stack[shared:]
        for depth in range(above + shared, len(path)):
            parent = self.stack[-1] if self.stack else -1
            self.stack.append(len(self.rows))
            self.rows.append([path[depth], path[depth - 1] if depth else None, depth, conv_id, parent, 0, 0, 0, 0, words[depth]])
        node = self.rows[self.stack[-1]]
        node[3], node[5] = min(node[3], conv_id), node[5] + count

    def finish(self) -> pa.RecordBatch:
        """Sum up all nodes from their children and empty the list."""
        for row in reversed(self.rows):
            _, _, _, conv_id, parent, count, children, leaves, saved, words = row
            row[7], row[8] = leaves or 1, saved + (count - 1) * words
            if parent >= 0:
                above = self.rows[parent]
                above[3] = min(above[3], conv_id)
                above[5] += count
                above[6] += 1
                above[7] += row[7]
                above[8] += row[8]
        parents = [self.rows[r[4]][3] if r[4] >= 0 else None for r in self.rows]
        columns = [[r[i] for r in self.rows] for i in (0, 1, 2, 3)] + [parents] + [[r[i] for r in self.rows] for i in (5, 6, 7, 8)]
        self.rows, self.stack = [], []
        names = [c.split()[0] for c in _NODES.split(", ")]
        return pa.record_batch([pa.array(c, pa.binary() if i < 2 else pa.int64()) for i, c in enumerate(columns)], names)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers in a task, whose rows come sorted by head and path."""
    container, head = _Container(), None
    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                head, container.stack = row["head"], []
                if len(container.rows) >= _BATCH:
                    yield container.finish()
            container.add(row["path"], row["words"], row["above"], row["conv_id"], row["n"])
    yield container.finish()


def _burst_nodes(rows: DataFrame, heads: DataFrame, burst_keys: DataFrame) -> DataFrame:
    """Nodes of burst containers, summed up from the heads of the containers below them and the conversations that end there."""
    above = rows.select("path", "words", F.posexplode(F.slice("path", 1, F.col("above"))).alias("depth", "node"))
    nodes = above.groupBy("node", F.col("depth").cast("long").alias("depth")).agg(
        F.first(F.slice("path", 1, F.col("depth") + 1)).alias("path"), F.first(F.get("words", F.col("depth"))).alias("words"))
    below = heads.select(F.col("parent").alias("node"), "conv_id", "n_convs", "n_leaves", "saved_words", F.lit(1).alias("n_children"))
    ended = rows.filter(F.size("path") == F.col("above")).select(
        F.element_at("path", -1).alias("node"), "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_words"), F.lit(0).alias("n_children"))

    def sums(*names: str) -> list[Column]:
        return [F.sum(c).alias(c) for c in names]

    direct = below.union(ended).groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums("n_convs", "n_leaves", "saved_words", "n_children"))
    nodes = stored(nodes.join(direct, "node", "left").fillna(0, ["n_convs", "n_leaves", "saved_words", "n_children"]), "burst_nodes")
    is_parent = (F.col("at") == F.size("path") - 2).cast("long")
    total = (nodes.drop("node").select("*", F.posexplode("path").alias("at", "node")).groupBy("node")
             .agg(F.min("conv_id").alias("conv_id"), *sums("n_convs", "n_leaves", "saved_words"), F.sum(is_parent).alias("n_burst")))
    total = nodes.select("node", "depth", "path", "words", "n_children").join(total, "node").withColumn("own", (F.col("n_convs") - 1) * F.col("words"))
    total = stored(total, "burst_nodes")
    saved = total.select(F.explode("path").alias("node"), "own").groupBy("node").agg(F.sum("own").alias("own"))
    parent = F.when(F.col("depth") > 0, F.element_at("path", F.col("depth").cast("int")))
    return stored(total.drop("own").join(saved, "node").select(
        "node", parent.alias("parent"), "depth", "conv_id", "n_convs", (F.col("n_children") + F.col("n_burst")).alias("n_children"), "n_leaves",
        (F.col("saved_words") + F.col("own")).alias("saved_words")), "burst_nodes")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie of conversations, and the node at which each conversation ends as (node, conv_id).

    ``turns`` has conv_id, turn, role and text; turns are in the order of ``turn``, null first, and equal ones in a fixed
    order. ``conversations`` adds conversations by conv_id that may have no turn; they end at the root. Null roles and texts are empty,
    turns without conv_id are left out, repeated turns count as further turns, other columns are ignored.

    A node stands for the conversations that begin with the same ``depth`` turns. Its columns: node (key), parent (key), depth,
    conv_id (the smallest), parent_conv_id (the parent's; null at the root), n_convs, n_children, n_leaves (nodes without child from it down) and
    saved_words (what its subtree saves if shared turns are kept once: for each node, words of the last turn times the other
    conversations). Without any conversation there is no node.
    """
    every = stored(conversation_paths(turns, conversations), "conversation_paths")
    ends = every.select(F.element_at("path", -1).alias("node"), "conv_id")
    rows = stored(every.groupBy(F.element_at("path", -1).alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("words").alias("words")), "conversation_rows")
    keys = burst(rows, container)
    if keys is None:
        rows = rows.withColumn("above", F.lit(0))
    else:
        passed = join_counted(rows.select(F.col("node").alias("end"), F.explode("path").alias("node")), stored(keys, "burst"), ["node"], "left_semi", MOST_BURST)
        rows = stored(rows.join(passed.groupBy(F.col("end").alias("node")).agg(F.count("*").cast("int").alias("above")), "node"), "conversation_rows")
    swept = stored(rows.filter(F.size("path") > F.col("above")).select(F.get("path", F.col("above")).alias("head"), "path", "words", "above", "conv_id", "n")
                   .repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, _NODES), "trie_nodes")
    if keys is None:
        return swept, ends
    is_head = F.col("parent_conv_id").isNull()
    top = _burst_nodes(rows, swept.filter(is_head), keys)
    names = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lower = join_counted(swept.filter(is_head).drop("parent_conv_id"), names, ["parent"], "inner", MOST_BURST)
    return swept.filter(~is_head).unionByName(lower).unionByName(top.join(names, "parent", "left")), ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []
    for batch in batches:
        for key, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "sha256"])
        done = []
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["node", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each node, as (node, sha256).

    Ids are first joined within ranges of 4,096, then hashed in order, so that no list of all of them is held.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_digest, "node binary, sha256 string")
