"""Byte-level BPE encoding and decoding with an automaton compiled from the merge list.

A state of the automaton is the token read last, an arc is the next token. At first every token may
follow every other. The merges are added in order of rank: the gadget of a merge ``a b -> c`` gives
the automaton the state ``c`` and closes each arc on which ``a`` and ``b`` would still stand side by side at
that rank. The arcs left open are those of correct encodings, and each word has one path over them.

A gadget closes arcs between all tokens that end in ``a`` and all that begin with ``b``, so the arcs
aren't written out one by one: each state keeps its ends and each token its beginnings with the rank
that joins them to more, and an arc is looked up there when it is first needed, then kept in a table.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.words import text_column

#: The public pattern that byte-level vocabularies of this kind split texts with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Memory for the encoded words that a Python worker remembers, and how much a word's entry takes beside word and ids.
WORD_BYTES, ENTRY_BYTES = 32 << 20, 60
#: Looked-up arcs that a Python worker remembers.
MOST_ARCS = 200_000
#: Documents decoded at once.
DECODED_ROWS = 500
_NEVER = 1 << 60
_START = -1


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write a byte as its Latin-1 letter if that is visible, else as a letter from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Words(dict):
    """Encoded words as packed ids; an unknown word is encoded and remembered, in at most ``WORD_BYTES`` of memory."""

    def __init__(self, encode):
        self.encode = encode
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word.encode()), np.int32).tobytes()
        size = sys.getsizeof(word) + sys.getsizeof(ids) + ENTRY_BYTES
        if self.held + size > WORD_BYTES:
            self.clear()
            self.held = 0
        if size <= WORD_BYTES:
            self[word] = ids
            self.held += size
        return ids


def _labels(vocabulary: dict[str, int], special: dict[str, int]) -> dict[int, bytes]:
    """The bytes that each token stands for."""
    byte = _byte_of_letter()
    labels = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if t not in special}
    return labels | {i: t.encode() for t, i in special.items()}


def joined(labels: Mapping[int, bytes], ids: list[int]) -> str:
    """The text of token ids: their labels one after the other."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


class MergeAutomaton:
    """The automaton of one vocabulary: ``vocabulary`` by written token, ``merges`` in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.special = special
        self.labels = _labels(vocabulary, special)
        self.ids = {self.labels[i]: i for t, i in vocabulary.items() if t not in special}
        self.longest = max(map(len, self.ids), default=1)
        self.rank: dict[tuple[int, int], int] = {}
        self.ends = {i: [(i, _NEVER)] for i in self.ids.values()}
        self.begins = {i: [(i, _NEVER)] for i in self.ids.values()}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self.encode_word)

    def _add_gadget(self, rank: int, left: int, right: int, joined: int) -> None:
        if (left, right) in self.rank:
            return
        self.rank[left, right] = rank
        self.ends[joined] = [(joined, _NEVER), (right, rank), *self.ends[right][1:]]
        self.begins[joined] = [(joined, _NEVER), (left, rank), *self.begins[left][1:]]

    def _open(self, state: int, token: int) -> bool:
        """Whether no gadget closes the arc. Of equal neighbours the left pair is joined first."""
        for end, end_joined in self.ends[state]:
            for begin, begin_joined in self.begins[token]:
                rank = self.rank.get((end, begin), _NEVER)
                if rank < end_joined and rank <= begin_joined and rank != _NEVER:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Follow open arcs, longest token first, and step back where none leads on."""
        path, at, size = [], [0], len(word)
        dead: set[int] = set()
        length = min(size, self.longest)
        while at[-1] < size:
            start, state = at[-1], path[-1] if path else _START
            while length:
                token = self.ids.get(word[start:start + length])
                if token is not None and start + length not in dead:
                    if state == _START:
                        break
                    arc = self.arcs.get((state, token))
                    if arc is None:
                        if len(self.arcs) >= MOST_ARCS:
                            self.arcs.clear()
                        arc = self.arcs[state, token] = self._open(state, token)
                    if arc:
                        break
                length -= 1
            if length:
                path.append(token)
                at.append(start + length)
                length = min(size - at[-1], self.longest)
            else:
                dead.add(at.pop())
                length = len(self.labels[path.pop()]) - 1
        return path

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids of a text; special tokens in the text become their own ids."""
        parts = [text]
        if any(s in text for s in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out.extend(map(self.words.__getitem__, WORDS.findall(part)))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, one after the other."""
        return joined(self.labels, ids)


def _vocabulary_file(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=2)
def load_labels(path: str) -> dict[int, bytes]:
    """The tokens' labels in a vocabulary file, all that decoding needs."""
    content = _vocabulary_file(path)
    return _labels(content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]})


@lru_cache(maxsize=2)
def load_automaton(path: str) -> MergeAutomaton:
    """Compile a vocabulary file of the ``tokenizers`` library."""
    content = _vocabulary_file(path)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    return MergeAutomaton(content["model"]["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of a text column; a null text has none. Each worker needs the vocabulary file at its path."""
    path = vocabulary or default_vocabulary()

    def encode(texts: pa.Array) -> pa.Array:
        automaton = load_automaton(path)
        packed = [automaton.encode(t) for t in pc.fill_null(texts, "").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return text_column(encode, "array<int>")(text)


def decoded(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of a column of token ids; null if the ids are null."""
    path = vocabulary or default_vocabulary()

    def decode(lists: pa.Array) -> pa.Array:
        labels = load_labels(path)

        def texts(part: pa.Array) -> pa.Array:
            return pa.array([None if x.values is None else joined(labels, x.values.to_numpy(zero_copy_only=False).tolist()) for x in part], pa.string())

        return pa.concat_arrays([texts(lists.slice(i, DECODED_ROWS)) for i in range(0, len(lists), DECODED_ROWS)] or [texts(lists)])

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to each document; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return (docs.select(*kept, encoded(F.col(text), vocabulary).alias("token_ids"))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))
