"""SentencePiece encoding and decoding with merge-type vocabularies, through a table of last tokens.

Merging is local: tokens are the encoding of a text exactly if each two neighbours are the encoding of
their own joined text. So the encoding of every prefix of a word has one last token, and only that one
need be stored: of the tokens that end at a place, found by an automaton over the vocabulary, it is the
one that is compatible with the last token of the prefix before it. The ids are read off backwards.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.words import text_column

SPACE = "▁"
#: Characters of encoded words, and compatibility tests, that a Python worker remembers.
REMEMBERED_LETTERS = 5_000_000
REMEMBERED_PAIRS = 200_000
#: Longer words are encoded each time.
LONG_WORD = 200

codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Words(dict):
    """Encoded words as packed ids; an unknown word is encoded, and remembered if it is short."""

    def __init__(self, encode):
        self.encode, self.letters = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) <= LONG_WORD:
            self.letters += len(word) + 8
            if self.letters > REMEMBERED_LETTERS:
                self.clear()
                self.letters = len(word) + 8
            self[word] = ids
        return ids


class _Follows(dict):
    """By token: its own table if it is compatible with ``piece`` before it, else None. Tested when first asked for."""

    def __init__(self, table: PieceTable, piece: str):
        self.table, self.piece = table, piece

    def __missing__(self, token: str) -> _Follows | None:
        self.table.tested += 1
        both = [self.piece, token] if self.piece else [token]
        self[token] = found = self.table.after(token) if self.table.merge(self.piece + token) == both else None
        return found


class PieceTable:
    """Encoder and decoder of one vocabulary.

    ``scores`` has the merge score of each piece (higher merges first), ``ids`` its id, ``byte_ids`` the ids of the
    256 single bytes, which stand for the characters that no piece has. ``silent`` ids decode to nothing.
    """

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], unknown: int, silent: set[int]):
        self.scores, self.ids, self.byte_ids, self.silent = scores, ids, byte_ids, silent
        self.automaton = ahocorasick.Automaton()
        for piece in ids:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.labels = {i: p.replace(SPACE, " ").encode() for p, i in ids.items()}
        self.labels |= {i: bytes([b]) for b, i in enumerate(byte_ids)} | {unknown: " ⁇ ".encode()}
        self.spaced = {i for p, i in ids.items() if p.startswith(SPACE)}
        self.follows: dict[str, _Follows] = {}
        self.tested = 0
        self.words = _Words(self.encode_word)
        # No piece reaches over the start of a space or touches a control character, so a text can be cut there.
        used = set("".join(ids))
        lone = "".join(c for c in map(chr, range(32)) if c not in used)
        inner_space = any(SPACE in p.lstrip(SPACE) for p in ids)
        self.cut = re.compile(r"(?s).+" if inner_space else f"{SPACE}+[^{SPACE}{re.escape(lone)}]*|[^{SPACE}{re.escape(lone)}]+|(?s:.)")

    def merge(self, text: str) -> list[str]:
        """Join neighbours while any are a piece: the best score first, of equal ones the left. For short texts."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def after(self, piece: str) -> _Follows:
        """What is known of the tokens that may follow ``piece``; it is empty at the start of a word."""
        if piece not in self.follows:
            if self.tested > REMEMBERED_PAIRS:
                self.follows.clear()
                self.tested = 0
            self.follows[piece] = _Follows(self, piece)
        return self.follows[piece]

    def encode_word(self, word: str) -> list[int]:
        last: list[_Follows | None] = [self.after("")] + [None] * len(word)
        for end, (size, piece) in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - size
                if last[start] is None:
                    self._fill(word, last, start)
                last[end + 1] = last[start][piece]
        self._fill(word, last, len(word))
        ids, end = [], len(word)
        while end:
            piece = last[end].piece
            token = self.ids.get(piece)
            ids += [token] if token is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _fill(self, word: str, last: list[_Follows | None], end: int) -> None:
        """Places up to ``end`` where no token ends are characters that no piece has."""
        while last[end] is None:
            last[end] = self.after(word[end - 1])
            end -= 1

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids of a text; a space is put before it unless it is empty."""
        return b"".join(map(self.words.__getitem__, self.cut.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space put before it. Bytes that are no character become U+FFFD."""
        runs = [ids] if self.silent.isdisjoint(ids) else [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join(b"".join(map(self.labels.__getitem__, run)).decode("utf-8", "each byte") for run in runs)
        return text[1:] if text and runs[0][0] in self.spaced else text


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceTable:
    """Read a merge-type model file with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    return PieceTable({p: model.get_score(i) for p, i in ids.items()}, ids, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                      model.unk_id(), {i for i in every if model.is_control(i)})


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(text: Column, model: str | None = None) -> Column:
    """Token ids of a text column; a null or empty text has none. Each worker needs the model file at its path."""
    path = model or default_model()

    def encode(texts: pa.Array) -> pa.Array:
        table = load_pieces(path)
        packed = [table.encode(t) for t in pc.fill_null(texts, "").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return text_column(encode, "array<int>")(text)


def decoded(ids: Column, model: str | None = None) -> Column:
    """The text of a column of token ids; null if the ids are null."""
    path = model or default_model()

    def decode(lists: pa.Array) -> pa.Array:
        table = load_pieces(path)
        return pa.array((None if x is None else table.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in lists), pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to each document; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return (docs.select(*kept, encoded(F.col(text), model).alias("token_ids"))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))
