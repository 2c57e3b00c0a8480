"""Conversation tries, SentencePiece tokens and vector codes against plain versions, on small made-up inputs."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lampkit.llm import conversation_trie, pieces, vector_codes

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by comparing all beginnings of all conversations."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: [c for c, turns in conversations.items() if tuple(turns[:len(n)]) == n] for n in nodes}
    found = set()
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children), len(leaves),
                   saved, ",".join(map(str, ends))))
    return found


@pytest.mark.parametrize("container", [1, 3, 20_000])
def test_trie_matches_comparison_of_all_beginnings(spark, container):
    rng = random.Random(4)
    made_up = {c: [("user" if d % 2 == 0 else "assistant", rng.choice(["hi", "hello there", "", "a b c  d"])) for d in range(rng.randint(0, 5))] for c in range(60)}
    made_up |= {c: [("user", "same"), ("assistant", "long chain")] * 4 for c in range(9_000, 9_030)}  # copies
    made_up |= {c: [("user", "same"), ("assistant", "long chain")] * 4 + [("user", str(c))] for c in range(100, 108)}
    rows = [(c, d if d else None, *t) for c, turns in made_up.items() for d, t in enumerate(turns)]
    rows = [(c, d, r, t or None) for c, d, r, t in rows] + [(None, 1, "user", "without id")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    nodes, ends = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS).withColumn("path", F.lit(1)), ids, container)
    digests = conversation_trie.end_digests(ends)
    found = [tuple(r) for r in nodes.join(digests, "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "sha256").collect()]
    expected = {(*n[:-1], hashlib.sha256(n[-1].encode()).hexdigest() if n[-1] else None) for n in plain_trie(made_up)}
    assert set(found) == expected and len(found) == len(expected)


def test_trie_without_conversations(spark):
    nodes, ends = conversation_trie.build_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and conversation_trie.end_digests(ends).count() == 0


def test_piece_tokens_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table, rng = pieces.load_pieces(pieces.default_model()), random.Random(3)
    known = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    odd = [" ", "    ", "▁", "\n", "\t\x00", "Ａ", "\U0001f600", "́", "日本語", "<s>", "<0x41>", "=" * 9]
    texts = ["", " ", *odd, "日本" * 3000, "a" * 5000, " " * 5000]
    texts += ["".join(rng.choice(odd) if rng.random() < 0.3 else rng.choice(known) for _ in range(rng.randint(1, 12))) for _ in range(4000)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1)], "doc_id long, text string, n_tokens int")
    done = pieces.encode_documents(rows).withColumn("back", pieces.decoded(F.col("token_ids"))).collect()
    for r in done:
        assert r.token_ids == model.encode(r.text or "") and r.back == (r.text or "").replace("▁", " ") and r.n_tokens == len(r.token_ids)
    for _ in range(4000):  # ids that no text gives, with bytes that are no character
        ids = [rng.choice([rng.randrange(259), rng.randrange(model.get_piece_size())]) for _ in range(rng.randint(0, 6))]
        assert table.decode(ids) == model.decode(ids)
    assert pieces.encode_documents(rows.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's algorithm with full comparisons, in Python's whole numbers."""
    size = len(rows[0][1]) // parts
    cut = [(i, [[int(np.floor(4096 * x)) for x in v[p * size:(p + 1) * size]] for p in range(parts)]) for i, v in rows]
    books = [[list(v[p]) for _, v in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(v[p], book)[1] for _, v in cut]
            books[p] = [[sum(c) // own.count(i) for c in zip(*(v[p] for (_, v), o in zip(cut, own) if o == i))] if i in own else e for i, e in enumerate(book)]
    return {i: ([nearest(v[p], books[p])[1] for p in range(parts)], sum(nearest(v[p], books[p])[0] for p in range(parts))) for i, v in cut}, books


@pytest.mark.parametrize("seed", range(3))
def test_vector_codes_equal_full_comparisons(spark, seed):
    rng = np.random.default_rng(seed)
    coarse = [[float(x) / 4096 for x in rng.integers(-6, 7, 8)] for _ in range(300)]  # many ties
    rows = list(enumerate(coarse)) + [(1000 + i, coarse[0]) for i in range(100)]
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, [1.0])]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, vector array<double>, codes int").repartition(5)
    coded, books = vector_codes.compress_vectors(df, "vector", "vec_id", parts=4, entries=6, rounds=4)
    expected, expected_books = plain_codes(rows, 4, 6, 4)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    near = coded.select("vec_id", vector_codes.approximate(F.col("codes"), books, 8).alias("near")).first()
    assert len(near.near) == 8 and max(abs(a - b) for a, b in zip(near.near, dict(rows)[near.vec_id])) < 13 / 4096


def test_vector_codes_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25, 1.0]), (2, [0.5, 0.25, 1.0])], "vec_id long, vector array<float>")
    coded, books = vector_codes.compress_vectors(df, "vector", "vec_id", parts=2)
    assert books.shape == (2, 2, 2) and [(r.codes, r.error) for r in coded.collect()] == [([0, 0], 0)] * 2
    assert vector_codes.compress_vectors(df.limit(0), "vector", "vec_id")[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, vector array<double>"), "vector", "vec_id")
