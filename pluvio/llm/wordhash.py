"""Vectorised word hashes of whole Arrow text batches.

Words are runs of bytes other than space and 0x09-0x0D. In UTF-8 those bytes never
occur inside another character, so a batch's text buffer is split as it is, without
decoding and without a Python step per document or word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes hashed at a time: bounds the 8-byte temporaries a text needs.
PIECE = 1 << 20
#: Texts handled at a time at most, so that a text's number fits in 16 bits.
MOST_TEXTS = 1 << 16

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLD = _BYTE.copy()
_FOLD[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 5


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about `most` bytes at most, or a single longer one, and where they start."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + most, side="right"))
        j = min(max(i + 1, j), i + MOST_TEXTS)
        yield i, texts.slice(i, j - i)
        i = j


def word_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text."""
    word = ~_SPACE[raw]
    before = np.empty_like(word)
    before[:1] = False
    before[1:] = word[:-1]
    inner = at[(at > 0) & (at < len(raw))]
    before[inner] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1:] = False
    after[:-1] = word[1:]
    after[inner - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; `fold` treats A-Z as a-z."""
    table, out = (_FOLD if fold else _BYTE), np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE, side="right")))
        if ends[i] - low > PIECE:  # one word longer than a piece
            value = np.uint64(0)
            for k in range(low, ends[i], PIECE):
                part = table[raw[k : min(k + PIECE, ends[i])]]
                value = mix(np.array([value + np.sum(part * _UP[: len(part)], dtype=np.uint64)]))[0]
            out[i] = value
        else:
            part = table[raw[low : ends[j - 1]]]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * _UP[: len(part)], out=sums[1:])
            a, b = starts[i:j] - low, ends[i:j] - low
            out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mix(out)


def run_hashes(words: np.ndarray, k: int, salt: int = 0, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of every k consecutive words, by the first word's number.

    Hashes with another (odd) base are independent.
    """
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, salt, dtype=np.uint64)
    for j in range(k):
        out *= np.uint64(base)
        out += words[j : j + n]
    return mix(out)


def per_text(docs: DataFrame, rows_of: Callable[[pa.Array, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function of ids and texts to the documents, a few megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, texts in slices(batch["text"]):
                yield rows_of(batch["doc_id"].slice(i, len(texts)), texts)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
