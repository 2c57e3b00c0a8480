"""Language identification by unigram pieces, summed over all ways to cut a word.

Each language has a probability for each piece of a fixed public vocabulary. A word's probability is
the sum over all its segmentations into pieces of the product of their probabilities, which a forward
pass finds without listing them. The probabilities come from one expectation step over the training
texts: each word's pieces are counted by how likely they are when all pieces are equally likely.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.words import slices, split_words, text_column

UNKNOWN = "und"
#: Longer runs of letters are scored in parts of this length, which keeps products above zero.
LONGEST_WORD = 32
#: Added to each piece's count in each language.
SMOOTHING = 0.1
#: Word scores that a worker remembers, and different words it gathers before counting their pieces.
MOST_WORDS = 300_000
_MARK = "▁"  # stands for the start of a word in the vocabulary


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Pieces of a vocabulary and their numbers, found at all places of many words at once."""

    def __init__(self, numbers: dict[str, int]):
        self.size = len(numbers)
        self.longest = max(map(len, numbers), default=1)
        beginnings = [self._beginnings(np.array([ord(c) for c in p], np.uint64)) for p in numbers]
        hashes = np.array([b[-1] for b in beginnings], np.uint64)
        order = np.argsort(hashes)
        self._hashes, self._numbers = hashes[order], np.array(list(numbers.values()), np.int64)[order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._slots(hashes)] = True
        self._leads_on = np.zeros(1 << 20, bool)
        self._leads_on[self._slots(np.array([h for b in beginnings for h in b[:-1]], np.uint64))] = True

    @staticmethod
    def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (hashes + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(44)).astype(np.int64)

    def _beginnings(self, letters: np.ndarray) -> list[np.uint64]:
        """Hashes of the first letter, the first two and so on; the last is that of the whole piece."""
        found = [np.zeros(1, np.uint64)]
        for i in range(len(letters)):
            found.append(self._longer(found[-1], letters[i:i + 1]))
        return [h[0] for h in found[1:]]

    def find(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, number) of each piece; ``left`` counts the letters from each place to its word's end.

        A single letter that is no piece has number 0.
        """
        found, at = [], np.arange(len(letters))
        letters, hashes = letters.astype(np.uint64), np.zeros(len(letters), np.uint64)
        for length in range(1, self.longest + 1):
            inside = left[at] >= length
            at, hashes = at[inside], hashes[inside]
            hashes = self._longer(hashes, letters[at + length - 1])
            slots = self._slots(hashes)
            number, maybe = np.zeros(len(at), np.int64), np.flatnonzero(self._maybe[slots])
            place = np.minimum(np.searchsorted(self._hashes, hashes[maybe]), self.size - 1)
            number[maybe] = np.where(self._hashes[place] == hashes[maybe], self._numbers[place], 0)
            kept = slice(None) if length == 1 else np.flatnonzero(number)
            found.append((at[kept], np.full(len(at[kept]), length), number[kept]))
            longer = self._leads_on[slots]
            at, hashes = at[longer], hashes[longer]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    """The vocabulary's lower-case letter pieces, numbered from 1; 0 is any other single letter."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    letters = sorted({p for p in pieces if p == p.lower() and (p.replace(_MARK, "", 1) or "a").isalpha()})
    return Pieces({p: i + 1 for i, p in enumerate(letters)})


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of lower-cased letters, as :func:`split_words` gives them."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"\P{L}+", " ")
    return split_words(letters)


def _arcs(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arcs of all words' parts, the size of each part and the first part of each word.

    An arc is (end, part, start, piece); they are in order of end and part.
    """
    letters = np.frombuffer((_MARK + _MARK.join(words)).encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(letters == ord(_MARK))
    place = (np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))) % LONGEST_WORD
    firsts = np.flatnonzero(place == 0)
    sizes = np.diff(firsts, append=len(letters))
    part = np.repeat(np.arange(len(firsts)), sizes)
    start, length, piece = pieces.find(letters, sizes[part] - place)
    arcs = np.stack([place[start] + length, part[start], place[start], piece])
    return arcs[:, np.argsort(arcs[0] * len(firsts) + arcs[1], kind="stable")], sizes, np.searchsorted(firsts, starts)


def _forward(arcs: np.ndarray, n: int, chances: np.ndarray) -> np.ndarray:
    """(word, place, language): the probability of each word's beginnings, over all segmentations."""
    total = np.zeros((n, LONGEST_WORD + 1, chances.shape[1]))
    total[:, 0] = 1
    bounds = np.searchsorted(arcs[0], np.arange(1, LONGEST_WORD + 2))
    for end, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), 1):
        if a < b:
            _, w, start, piece = arcs[:, a:b]
            firsts = np.flatnonzero(np.diff(w, prepend=-1))
            total[w[firsts], end] = np.add.reduceat(total[w, start] * chances[piece], firsts)
    return total


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    arcs, sizes, firsts = _arcs(words, pieces)
    return np.add.reduceat(np.log(_forward(arcs, len(sizes), chances)[np.arange(len(sizes)), sizes]), firsts)


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """(piece, language): expected counts of pieces in words that occur ``counts`` (word, language) times."""
    arcs, sizes, firsts = _arcs(words, pieces)
    counts = np.repeat(counts, np.diff(firsts, append=len(sizes)), axis=0)
    same = np.full((pieces.size + 1, 1), 1.0 / pieces.size)
    before = _forward(arcs, len(sizes), same)[..., 0]
    turned = np.stack([sizes[arcs[1]] - arcs[2], arcs[1], sizes[arcs[1]] - arcs[0], arcs[3]])
    after = _forward(turned[:, np.argsort(turned[0] * len(sizes) + turned[1], kind="stable")], len(sizes), same)[..., 0]
    end, w, start, piece = arcs
    share = before[w, start] * same[0, 0] * after[w, sizes[w] - end] / before[w, sizes[w]]
    return np.stack([np.bincount(piece, share * counts[w, k], pieces.size + 1) for k in range(counts.shape[1])], 1)


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray
    vocabulary: str


def train(docs: DataFrame, text: str = "text", lang: str = "lang", vocabulary: str | None = None) -> LanguageModel:
    """Piece probabilities of each language from all given documents with a text and a language.

    Only a count for each piece and language reaches the driver.
    """
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, gathered, rows = load_pieces(path), [], 0

        def counted() -> pa.RecordBatch:
            table = pa.concat_tables(gathered).group_by(["word", "lang"]).aggregate([("n", "sum")])
            words, langs = (table[c].combine_chunks().dictionary_encode() for c in ("word", "lang"))
            counts = np.zeros((len(words.dictionary), len(langs.dictionary)))
            counts[words.indices.to_numpy(), langs.indices.to_numpy()] = table["n_sum"].to_numpy()
            words, total = words.dictionary.to_pylist(), np.zeros((pieces.size + 1, counts.shape[1]))
            for i in range(0, len(words), 20_000):
                total += expected_pieces(words[i:i + 20_000], counts[i:i + 20_000], pieces)
            piece, k = np.nonzero(total)
            return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(k)), pa.array(piece), pa.array(total[piece, k])], ["lang", "piece", "n"])

        for batch in batches:
            at = 0
            for texts in slices(batch.column(0)):
                langs = batch.column(1).slice(at, len(texts)).dictionary_encode()
                at += len(texts)
                ids, bounds, words = letter_words(texts)
                if not len(ids):
                    continue
                keys, n = np.unique(np.repeat(langs.indices.to_numpy(), np.diff(bounds)) * np.int64(len(words)) + ids, return_counts=True)
                gathered.append(pa.table({"word": words.take(pa.array(keys % len(words))), "lang": langs.dictionary.take(pa.array(keys // len(words))), "n": n}))
                rows += len(n)
                if rows > MOST_WORDS:
                    yield counted()
                    gathered, rows = [], 0
        if gathered:
            yield counted()

    found = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().mapInArrow(count, "lang string, piece bigint, n double")
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found.lang.unique())
    counts = np.full((load_pieces(path).size + 1, len(languages)), SMOOTHING)
    counts[found.piece.to_numpy(int), np.searchsorted(languages, found.lang.to_numpy(str)) if len(found) else []] += found.n.to_numpy(float)
    return LanguageModel(languages, (counts / counts.sum(0)).astype(np.float32), path)


def identified(text: Column, model: LanguageModel) -> Column:
    """The likeliest language and its probability (``lang_pred``, ``score``) for each text.

    A null text or one without letters is ``und`` with score 0, as is every text if nothing was learned.
    """
    remembered: dict[str, int] = {}
    scores = np.empty((0, len(model.languages)))

    def identify(texts: pa.Array) -> pa.Array:
        nonlocal scores
        ids, bounds, distinct = letter_words(texts)
        words = distinct.to_pylist()
        new = [w for w in words if w and w not in remembered]
        if len(remembered) + len(new) > MOST_WORDS:
            remembered.clear()
            scores, new = scores[:0], [w for w in words if w]
        if new and model.languages:
            remembered.update(zip(new, range(len(scores), len(scores) + len(new)), strict=True))
            chances, pieces = model.chances.astype(float), load_pieces(model.vocabulary)
            scores = np.concatenate([scores, *[word_scores(new[i:i + 20_000], pieces, chances) for i in range(0, len(new), 20_000)]])
        known = np.diff(bounds) > 0
        if not known.any() or not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang_pred", "score"])
        rows = np.array([remembered[w] if w else 0 for w in words])[ids]
        totals = np.zeros((len(texts), len(model.languages)))
        totals[known] = np.add.reduceat(scores[rows], bounds[:-1][known])
        best = totals.argmax(1)
        share = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))], ["lang_pred", "score"])

    return text_column(identify, "struct<lang_pred:string,score:double>")(text)
