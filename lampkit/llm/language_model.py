"""Text probabilities from a word-pair model with Katz backoff.

All words and all pairs of neighbouring words in the training texts are counted. Good-Turing discounts lower
the small counts. A pair that was seen takes its own discounted share of its first word; what these leave of
that word is spread over all other words in proportion to their own probabilities, with a weight that makes
each word's followers sum to exactly one. A word never seen takes what the discounts leave of all words.

Texts are split into words once and kept as numbered tokens, about a million to a block. A block sends each of its
different pairs once, to the bucket that counts it, and gets back how often all training texts have that pair.
So a pair reaches its bucket at most once from each block, however often it occurs. Buckets go by the first word;
a frequent first word has several.

Words that make up a fixed share of all tokens are at most a fixed number at any corpus size and are broadcast.
All rarer words, whatever their number, are looked up by joins; as each is rare, no key of these joins is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampkit.llm.tables import stored
from lampkit.llm.words import mixed, slices, split_words, sums, word_hashes

#: Least share of all tokens of a word that is looked up without a join.
WORD_SHARE = 2e-6
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Tokens of a block of texts (one text at least), and of a bucket of pairs.
BLOCK_TOKENS = 1_000_000
END = 0  # stands for the end of a text among the words' hashes

ANSWERS = {"row": "bigint", "bucket": "bigint", "counts": "binary", "first": "bigint", "second": "bigint", "own": "bigint", "seen": "array<bigint>", "taken": "double"}


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens (the end comes last), all tokens as places in them, bounds of the texts."""
    ids, bounds, distinct = split_words(pc.ascii_lower(texts))
    hashes = np.append(word_hashes(distinct).view(np.int64), END)
    after = np.arange(len(texts))
    tokens = np.full(len(ids) + len(texts), len(distinct), np.int64)
    tokens[np.arange(len(ids)) + np.repeat(after, np.diff(bounds))] = ids
    return hashes, tokens, bounds + np.append(after, len(texts))


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Katz's factor for each count up to ``DISCOUNTED``, from how many items have each count.

    Where the items are too few for the estimate, counts stay as they are.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 1)
    if not all(n[1:]):
        return factors
    rest = (DISCOUNTED + 1) * n[-1] / n[1]
    for r in range(1, DISCOUNTED + 1):
        factors[r] = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest != 1 else 1
    return factors if ((factors[1:] > 0) & (factors[1:] <= 1)).all() else np.ones(DISCOUNTED + 1)


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equally long columns in few bytes: first all lowest bytes, then all second ones, and so on."""
    numbers = np.concatenate(columns).astype("<i8")
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int = 1) -> np.ndarray:
    """The columns that ``packed`` was given, as rows of an array."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(columns, n // columns)


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among the sorted keys; -1 if it isn't there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Documents, texts and whether to learn from them, as blocks of about ``most`` numbered tokens."""
    row, parts, size = TaskContext.get().partitionId() << 33, [], 0

    def block() -> pa.RecordBatch:
        documents, learned, hashes, tokens, lengths = zip(*parts, strict=True)
        names, places = np.unique(np.concatenate(hashes), return_inverse=True)
        starts = np.cumsum([0, *map(len, hashes)])
        tokens = np.concatenate([places[start + t] for start, t in zip(starts, tokens)])
        documents = pa.concat_arrays(documents)
        return pa.RecordBatch.from_arrays(
            [pa.array([row]), pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents), pa.array([len(tokens)]),
             *[pa.array([packed(x)], pa.binary()) for x in (names, tokens)], pa.array([packed(np.concatenate(lengths), np.concatenate(learned))], pa.binary())],
            ["row", "documents", "size", "names", "tokens", "texts"])

    for batch in batches:
        start = 0
        for texts in slices(batch.column(1)):
            hashes, tokens, bounds = text_tokens(texts)
            parts.append((batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64),
                          hashes, tokens, np.diff(bounds)))
            start, size = start + len(texts), size + len(tokens)
            if size >= most:
                yield block()
                row, parts, size = row + sum(len(p[0]) for p in parts), [], 0
    if parts:
        yield block()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for names, tokens, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            names, (lengths, learned) = unpacked(names)[0], unpacked(texts, 2)
            n = np.bincount(unpacked(tokens)[0][np.repeat(learned, lengths) > 0], minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names[n > 0]), pa.array(n[n > 0])], ["key", "n"])


class BlockPairs:
    """The tokens of a block, and its different pairs in the order in which buckets get them.

    ``names`` are those of the distinct tokens and of a text's start, ``before`` and ``own`` the places in them of
    each token's predecessor and of the token itself, ``pair`` the place of both among the pairs.
    """

    def __init__(self, model: PairModel, names: bytes, tokens: bytes, texts: bytes):
        hashes, (self.lengths, learned) = unpacked(names)[0], unpacked(texts, 2)
        self.bounds = np.append(0, np.cumsum(self.lengths))
        self.learned = np.repeat(learned, self.lengths) > 0
        place = _places(model.words, hashes)
        named = np.append(np.where(place >= 0, place + 1, hashes), len(model.own))
        order = np.argsort(named)
        self.names, moved = named[order], np.empty_like(order)
        moved[order] = np.arange(len(order))
        self.own = moved[unpacked(tokens)[0]]
        self.before = np.empty_like(self.own)
        self.before[1:] = self.own[:-1]
        self.before[self.bounds[:-1]] = moved[-1]
        pairs, pair = np.unique(self.before * len(named) + self.own, return_inverse=True)
        first, second = pairs // len(named), pairs % len(named)
        bucket = model.bucket(self.names, first, second)
        order = np.argsort(bucket, kind="stable")
        self.first, self.second, self.bucket = first[order], second[order], bucket[order]
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        self.pair = moved[pair]


class PairModel:
    """Frequent words with their log probabilities, and how pairs are dealt to buckets.

    Pairs name a frequent word by its place from 1 on, the start of a text by the next number, and any other
    word by its hash.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, texts: int, word_factors: np.ndarray, buckets: int):
        self.words, self.counts, self.total, self.distinct, self.word_factors, self.buckets = words, counts, total, distinct, word_factors, buckets
        self.own = np.append(counts, texts)  # the last stands for the start of a text
        self.single = np.log10(discounted(counts, word_factors) / (total + 1))
        self.spread = 1 + 4 * self.own // BLOCK_TOKENS  # buckets of each word's followers

    def add_pairs(self, firsts: pa.Table, factors: np.ndarray) -> None:
        """Take the discounts of pairs and the backoff weights of frequent words."""
        self.factors, self.backoff = factors, np.zeros(len(self.own))
        self.backoff[firsts["first"].to_numpy() - 1] = firsts["backoff"].to_numpy()

    def few(self, names: np.ndarray) -> np.ndarray:
        return (names >= 1) & (names <= len(self.own))

    def bucket(self, names: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Bucket of each pair of places in ``names``; the followers of a frequent word are dealt to several."""
        few = self.few(names)
        spread = np.where(few, self.spread[np.where(few, names - 1, 0)], 1).astype(np.uint64)
        hashes = mixed(names.view(np.uint64))
        return (mixed(hashes[first] + hashes[second] % spread[first]) % np.uint64(self.buckets)).astype(np.int64)

    def frequent(self, name: str) -> Column:
        return F.col(name).between(1, len(self.own))


def _answers(**columns: pa.Array) -> pa.Table:
    """Rows of ``ANSWERS`` in which all other columns are null."""
    n = len(next(iter(columns.values())))
    kinds = {"counts": pa.binary(), "seen": pa.list_(pa.int64()), "taken": pa.float64()}
    return pa.table({c: columns.get(c, pa.nulls(n, kinds.get(c, pa.int64()))) for c in ANSWERS})


def count_bucket(model: PairModel, asked: pa.Table) -> pa.Table:
    """Count the pairs of one bucket over all blocks.

    There are three kinds of rows: for each block, the counts of its pairs in the order in which it sent them; for
    each first word, its pairs, how many of them have each small count, and the share of all words that its frequent
    followers have; and all other pairs that were seen.
    """
    sent = [unpacked(x.as_py(), 3) for x in asked["pairs"]]
    first, second, n = np.concatenate(sent, axis=1)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    starts = np.flatnonzero(new)
    totals = np.add.reduceat(n[order], starts)
    counts = np.empty_like(n)
    counts[order] = totals[np.cumsum(new) - 1]
    back = np.split(counts, np.cumsum([x.shape[1] for x in sent])[:-1])
    out = [_answers(row=asked["row"], bucket=asked["bucket"], counts=pa.array([packed(x) for x in back], pa.binary()))]
    first, second, totals = (x[totals > 0] for x in (first[starts], second[starts], totals))
    if len(first):
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        few = model.few(second)
        chance = np.zeros(len(second))
        chance[few] = 10.0 ** model.single[second[few] - 1]
        seen = np.stack([np.add.reduceat((totals == r).astype(np.int64), starts) for r in range(1, DISCOUNTED + 2)], axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * seen.shape[1], pa.int32()), pa.array(seen.ravel()))
        out += [_answers(first=pa.array(first[starts]), own=pa.array(np.add.reduceat(totals, starts)), seen=lists, taken=pa.array(np.add.reduceat(chance, starts))),
                _answers(first=pa.array(first[~few]), second=pa.array(second[~few]))]
    return pa.concat_tables(out)


def _looked_up(rows: DataFrame, on: str, model: PairModel, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """Left join on a word's name: frequent words with a broadcast table, all others with a shuffled one."""
    few = model.frequent(on)
    return rows.filter(few).join(F.broadcast(frequent), on, "left").unionByName(rows.filter(~few).join(rare, on, "left"))


def read_texts(documents: DataFrame) -> DataFrame:
    """Blocks of tokens of a table with a struct, a text and whether to learn from it."""
    kinds = T.StructType([T.StructField("row", T.LongType()), T.StructField("documents", T.ArrayType(documents.schema[0].dataType)), T.StructField("size", T.LongType()),
                          *[T.StructField(c, T.BinaryType()) for c in ("names", "tokens", "texts")]])
    most = BLOCK_TOKENS
    return stored(documents.mapInArrow(lambda batches: _blocks(batches, most), kinds), "text_blocks", large=True)


def train(blocks: DataFrame) -> tuple[PairModel, DataFrame, DataFrame, DataFrame]:
    """The model of the blocks' training texts, and its tables.

    These are all words (key, n), the first words of pairs (first, own, backoff), and the blocks' pair counts.
    """
    spark = blocks.sparkSession
    words = stored(blocks.select("names", "tokens", "texts").mapInArrow(_word_counts, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "words", large=True)
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct"),
                      F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0)).alias("texts")).first()
    found = words.filter(F.col("n") >= WORD_SHARE * sizes.total).toArrow().sort_by("key")
    seen = {r.n: r["count"] for r in words.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BLOCK_TOKENS
    model = PairModel(found["key"].to_numpy(), found["n"].to_numpy(), sizes.total, sizes.distinct, sizes.texts, discounts(seen), buckets)
    shared = spark.sparkContext.broadcast(model)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                b = BlockPairs(shared.value, *block)
                n = np.bincount(b.pair[b.learned], minlength=len(b.first))
                starts = np.flatnonzero(np.append(True, b.bucket[1:] != b.bucket[:-1]))
                sent = [packed(b.names[b.first[i:j]], b.names[b.second[i:j]], n[i:j]) for i, j in zip(starts, [*starts[1:], len(n)])]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), row)), pa.array(b.bucket[starts]), pa.array(sent, pa.binary())], ["row", "bucket", "pairs"])

    def counted(sent: pa.Table) -> pa.Table:
        return count_bucket(shared.value, sent)

    answers = stored(blocks.select("row", "names", "tokens", "texts").mapInArrow(asked, "row bigint, bucket bigint, pairs binary")
                     .groupBy("bucket").applyInArrow(counted, ", ".join(f"{c} {kind}" for c, kind in ANSWERS.items())), "pair_counts", large=True)
    own = answers.filter("own is not null")
    few = own.agg(*[F.sum(F.col("seen")[r]).alias(f"n{r}") for r in range(DISCOUNTED + 1)]).first()
    factors = discounts({r + 1: n or 0 for r, n in enumerate(few)})
    held = F.col("own") - sum(F.col("seen")[r - 1] * float(r * (1 - factors[r])) for r in range(1, DISCOUNTED + 1))
    rare = answers.filter("second is not null").select("first", "second").join(_chances(spark, model, words, "second")[1], "second")
    left = 1 - F.col("held") / (F.col("own") + 1)  # one occurrence of each first word is set aside, so that something is left for other followers
    firsts = stored(own.select("first", "own", held.alias("held"), "taken")
                    .unionByName(rare.select("first", F.lit(0).alias("own"), F.lit(0.0).alias("held"), F.col("chance").alias("taken")))
                    .groupBy("first").agg(*[F.sum(c).alias(c) for c in ("own", "held", "taken")])
                    .select("first", "own", F.log10(left / (1 - F.col("taken"))).alias("backoff")), "first_words", large=True)
    model.add_pairs(firsts.filter(model.frequent("first")).toArrow(), factors)
    return model, words, firsts, answers.filter("counts is not null").select("row", "bucket", "counts")


def _chances(spark: SparkSession, model: PairModel, words: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Probabilities of single words by their names: of the frequent ones, and of all that were seen."""
    frequent = pa.table({name: np.arange(1, len(model.words) + 1), "chance": 10.0 ** model.single})
    n = F.col("n")
    return spark.createDataFrame(frequent), words.select(
        F.col("key").alias(name), (n * _factor(n, [float(x) for x in model.word_factors]) / F.lit(model.total + 1.0)).alias("chance"))


def score_block(m: PairModel, rows: pa.Table) -> pa.Table:
    """Score the texts of one block, given with the counts of its pairs, as far as frequent words go.

    Rare words, and pairs with one that were never seen, are listed for each text.
    """
    at = pc.index(pc.is_valid(rows["size"]), True).as_py()
    b = BlockPairs(m, *(rows[c][at].as_py() for c in ("names", "tokens", "texts")))
    answers = rows.filter(pc.is_valid(rows["counts"])).sort_by("bucket")
    n = np.concatenate([unpacked(x.as_py())[0] for x in answers["counts"]])
    few = m.few(b.names)
    place = np.where(few, b.names - 1, 0)
    word = few & (b.names < len(m.own))
    base, single = np.zeros(len(few)), np.zeros(len(few))
    base[word] = np.log10((m.counts[place[word]] + 0.1) / (m.total + 0.1 * (m.distinct + 1)))
    single[word] = m.single[place[word]]
    divisor = np.where(few, np.log10(m.own[place] + 1), 0)  # that of a rare word comes with its count
    both = few[b.first] & few[b.second]
    pair = np.where(both, divisor[b.first] + m.backoff[place[b.first]] + single[b.second], 0)
    pair[n > 0] = np.log10(discounted(n[n > 0], m.factors))
    score = pair[b.pair] - divisor[b.before]

    def listed(at: np.ndarray, items: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, b.bounds), pa.int32()), items)

    rare, missed = np.flatnonzero(~few[b.own]), np.flatnonzero(((n == 0) & ~both)[b.pair])
    names = [pa.array(b.names[x[missed]]) for x in (b.before, b.own)]
    return pa.table({
        "_document": rows["documents"].combine_chunks().slice(at, 1).flatten(), "_row": rows["row"][0].as_py() + np.arange(len(b.lengths)), "n_tokens": b.lengths,
        "n_known": sums(few[b.own].astype(np.int64), b.bounds), "base": sums(base[b.own], b.bounds), "score": sums(score, b.bounds),
        "rare": listed(rare, pa.array(b.names[b.own[rare]])), "missed": listed(missed, pa.StructArray.from_arrays(names, ["first", "second"]))})


def score_documents(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to each document.

    The model learns from the documents for which ``learn`` is true. ``score`` is the text's log10
    probability; ``base_score`` the one by single words with 0.1 added to each count. A null text is an
    empty one, which has its end as only token. Other columns stay; those with the added names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score", text)]
    blocks = read_texts(docs.select(F.struct(F.lit(0).alias("_"), *own).alias("_document"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned")))
    model, words, firsts, counts = train(blocks)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    total, factors = model.total, [float(x) for x in model.word_factors]
    unseen = words.select(F.sum(F.col("n") * (1 - _factor(F.col("n"), factors)))).first()[0] or 0.0

    def scored_block(rows: pa.Table) -> pa.Table:
        return score_block(shared.value, rows)

    kinds = T.DataType.fromDDL("_row bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>, missed array<struct<first:bigint,second:bigint>>")
    scored = stored(blocks.unionByName(counts, allowMissingColumns=True).groupBy("row")
                    .applyInArrow(scored_block, T.StructType([T.StructField("_document", blocks.schema["documents"].dataType.elementType), *kinds])), "frequent_scores", large=True)
    n, none = F.col("n"), F.lit(0.0)
    missed = scored.select("_row", F.inline("missed"))
    weights = firsts.select("first", (F.log10(F.col("own") + 1) + F.col("backoff")).alias("weight"))
    rare = scored.select("_row", F.explode("rare").alias("key")).join(words, "key", "left")
    count = F.coalesce("n", F.lit(0))
    parts = [
        rare.select("_row", n.isNotNull().cast("int").alias("known"), F.log10((count + 0.1) / F.lit(total + 0.1 * (model.distinct + 1))).alias("base"),
                    F.when(F.col("key") == END, none).otherwise(-F.log10(count + 1)).alias("score")),  # nothing follows the end
        _looked_up(missed.select("_row", "first"), "first", model, weights.filter(model.frequent("first")), weights)
        .select("_row", F.lit(0).alias("known"), none.alias("base"), F.coalesce("weight", none).alias("score")),
        _looked_up(missed.select("_row", "second"), "second", model, *_chances(spark, model, words, "second"))
        .select("_row", F.lit(0).alias("known"), none.alias("base"), F.log10(F.coalesce("chance", F.lit((1.0 + unseen) / (total + 1.0)))).alias("score")),
    ]
    more = reduce(DataFrame.unionByName, parts).groupBy("_row").agg(
        F.sum("known").alias("more"), F.sum("base").alias("rare_base"), F.sum("score").alias("rare_score"))
    return scored.drop("rare", "missed").join(more, "_row", "left").select(
        *[F.col("_document")[c].alias(c) for c in own], "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none)).alias("score"))


def _factor(n: Column, factors: list[float]) -> Column:
    return F.when(n <= DISCOUNTED, F.element_at(F.array(*map(F.lit, factors)), F.least(n, F.lit(DISCOUNTED)).cast("int") + 1)).otherwise(1.0)
