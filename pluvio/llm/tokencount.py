"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton finds every vocabulary entry inside every distinct word; a
Viterbi pass over the matches carries only the best score and its number of pieces. Ties
go the tokenizer's way: a later candidate replaces an earlier one only with a higher
score, and candidates come by their start, so the longest last piece wins. Scores add
up in 32 bits, as in the tokenizer.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a character outside the vocabulary costs beyond the lowest score.
UNKNOWN_PENALTY = 10.0
#: Distinct words a worker remembers; it starts anew beyond them.
REMEMBERED = 600_000
SPACE = "▁"
# No entry has a space mark after another character, so no piece spans two of these.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
_END = "\x00"


def read_vocabulary(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    model = spm.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids if not any(f(i) for f in special)}
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span words")
    return pieces


class PieceCounter:
    """Counts pieces by Viterbi; unknown characters count as their UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        self._automaton = ahocorasick.Automaton()
        for n, piece in enumerate(vocabulary):
            self._automaton.add_word(piece, n)
        self._automaton.make_automaton()
        self._scores = np.array(list(vocabulary.values()), dtype=np.float32)
        self._sizes = np.array([len(x) for x in vocabulary], dtype=np.int64)
        self._unknown = np.float32(self._scores.min() - np.float32(UNKNOWN_PENALTY))
        self._known: dict[str, int] = {}

    def count_words(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word."""
        text = _END.join(words) + _END
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        found = np.fromiter((x for pair in self._automaton.iter(text) for x in pair), dtype=np.int64).reshape(-1, 2)
        last, entry = found[:, 0], found[:, 1]
        first = last + 1 - self._sizes[entry]
        # A character that is no entry itself is a candidate of its own: an unknown one.
        alone = np.ones(len(text), dtype=bool)
        alone[last[self._sizes[entry] == 1]] = False
        alone[begins + lengths] = False
        lone = np.flatnonzero(alone)
        width = 1 + (chars[lone] > 0x7F).astype(np.int64) + (chars[lone] > 0x7FF) + (chars[lone] > 0xFFFF)
        first, last = np.concatenate([first, lone]), np.concatenate([last, lone])
        score = np.concatenate([self._scores[entry], np.full(len(lone), self._unknown, np.float32)])
        pieces = np.concatenate([np.ones(len(entry), np.int64), width])
        # All words advance together, one end place at a time; within an end, by start.
        word_begin = np.repeat(begins, lengths + 1)
        place = last - word_begin[last]
        order = np.lexsort((first, last, place))
        first, last, score, pieces, place = (x[order] for x in (first, last, score, pieces, place))
        best, count = np.zeros(len(text) + 1, np.float32), np.zeros(len(text) + 1, np.int64)
        steps = np.searchsorted(place, np.arange(place[-1] + 2)) if len(place) else [0]
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            if low == high:
                continue
            start, end = first[low:high], last[low:high]
            total = best[start] + score[low:high]
            heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
            most = np.maximum.reduceat(total, heads)
            group = np.cumsum(np.r_[False, end[1:] != end[:-1]])
            hits = np.flatnonzero(total == most[group])
            won = hits[np.r_[True, group[hits[1:]] != group[hits[:-1]]]]  # the first of the best
            best[end[won] + 1], count[end[won] + 1] = total[won], count[start[won]] + pieces[low:high][won]
        return count[begins + lengths]

    def count(self, text: str) -> int:
        """The number of pieces of a text, with the tokenizer's leading space mark."""
        if not text:
            return 0
        words = _WORDS(SPACE + text.replace(" ", SPACE))
        new = set(words).difference(self._known)
        if new:
            if len(self._known) + len(new) > REMEMBERED:
                self._known, new = {}, set(words)
            ordered = list(new)
            self._known.update(zip(ordered, self._counted(ordered), strict=True))
        return sum(map(self._known.__getitem__, words))

    def _counted(self, words: list[str]) -> list[int]:
        plain = [w.replace(_END, "\x01") for w in words]  # neither control character is an entry
        return self.count_words(plain).tolist()


@functools.lru_cache(maxsize=2)
def _counter(entries: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The worker's counter, kept from task to task."""
    return PieceCounter(dict(entries))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`: how many pieces each whole text has under the model's vocabulary.

    The vocabulary is read where the job starts and reaches tasks as a broadcast of fixed
    size. Null and empty texts have no tokens. A column named `n_tokens` is replaced.
    """
    entries = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(model_file).items()))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(entries.value)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", counted(docs["text"]))
