"""Remove passages that already stand earlier in the corpus.

Windows of 20 words are the edges of a de Bruijn graph whose nodes are their 19-word
ends. The graph is compacted before it is joined:

- A window's seed is its smallest 8-word hash. Successive windows with the same seed form
  one path piece, which travels as a single row. Pieces whose seed occurs once in the
  corpus hold no repeated window and never leave their task.
- Equal pieces are repeated paths without a branch: all but the earliest are repeats as a
  whole. Only where different pieces share a seed does the graph branch, and only there the
  earliest pieces are taken apart into windows.
- Source coordinates (document, word number) say which occurrence is the earliest. Pieces
  and windows are told apart by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pluvio.llm.rowids import with_row_ids
from pluvio.llm.sketch import bitmap, has_bit
from pluvio.llm.wordhash import mix, per_text, run_hashes, slices, text_bytes, word_bounds, word_hashes

#: Words in a window, and in the seeds that gather equal windows.
WINDOW, SEED = 20, 8
_OTHER_BASE = 0xD6E8FEB86659FD93


class _Pieces:
    """The path pieces of some texts, as arrays; `first` is a piece's first word in the batch."""

    def __init__(self, texts: pa.Array):
        starts, ends, bounds = word_bounds(*(parts := text_bytes(texts)))
        self.words = word_hashes(parts[0], starts, ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        seeds = run_hashes(self.words, SEED)
        n = max(0, len(self.words) - WINDOW + 1)
        least = seeds[:n].copy()
        for j in range(1, WINDOW - SEED + 1):
            np.minimum(least, seeds[j : j + n], out=least)
        windows = np.flatnonzero(np.arange(n) + WINDOW <= bounds[text_of[:n] + 1])
        new = np.ones(len(windows), dtype=bool)
        # A seed ends with the window that opens with it, even if the same words follow again.
        before, after = windows[:-1], windows[1:]
        new[1:] = (after != before + 1) | (least[after] != least[before]) | (least[before] == seeds[before])
        heads = np.flatnonzero(new)
        self.first = windows[heads]
        self.count = np.diff(np.r_[heads, len(windows)])
        self.seed = least[self.first]
        self.text = text_of[self.first]
        self.start = self.first - bounds[self.text]

    def marks(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each piece's place in the corpus."""
        return mix(mix(ids[self.text].view(np.uint64)) + self.start.astype(np.uint64))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _repeated_seeds(docs: DataFrame) -> DataFrame:
    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        seed, n = np.unique(_Pieces(texts).seed, return_counts=True)
        return _batch(seed=seed, n=n)

    return per_text(docs, rows, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed")


def _path_pieces(docs: DataFrame, seeds: Broadcast) -> DataFrame:
    """Pieces with a repeated seed. The first and the last window hold all of a piece's words."""

    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        p = _Pieces(texts)
        ids = ids.to_numpy()
        there = has_bit(seeds.value, p.seed)
        window = run_hashes(p.words, WINDOW)
        head, tail = window[p.first[there]], window[(p.first + p.count - 1)[there]]
        return _batch(
            seed=p.seed[there], head=head, tail=tail, n=p.count[there], doc_id=ids[p.text[there]], start=p.start[there], mark=p.marks(ids)[there]
        )

    return per_text(docs, rows, "seed long, head long, tail long, n long, doc_id long, start long, mark long")


def _windows(docs: DataFrame, marks: Broadcast) -> DataFrame:
    """The single windows of the marked pieces."""

    def rows(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        p = _Pieces(texts)
        ids = ids.to_numpy()
        there = has_bit(marks.value, p.marks(ids))
        count = p.count[there]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(p.first[there], count) + step
        one, two = run_hashes(p.words, WINDOW), run_hashes(p.words, WINDOW, base=_OTHER_BASE)
        return _batch(head=one[at], tail=two[at], doc_id=np.repeat(ids[p.text[there]], count), start=np.repeat(p.start[there], count) + step)

    return per_text(docs, rows, "head long, tail long, doc_id long, start long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of words that stand earlier in the corpus: `doc_id`, `start`, `n_words`; they may overlap."""
    place = F.struct("doc_id", "start")
    seeds = _repeated_seeds(docs).checkpoint()
    pieces, key = _path_pieces(docs, bitmap(seeds, "seed")), ["seed", "head", "tail", "n"]
    paths = pieces.groupBy(*key).agg(F.min(F.struct("doc_id", "start", "mark")).alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    copies = pieces.join(paths.where("copies > 1"), key).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
    branching = paths.groupBy("seed").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1")
    marks = paths.join(branching, "seed").select("first.mark")
    windows = _windows(docs, bitmap(marks, "mark"))
    earliest = windows.groupBy("head", "tail").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = windows.join(earliest, ["head", "tail"]).where(place != F.col("first"))
    return copies.select("doc_id", "start", (F.col("n") + WINDOW - 1).alias("n_words")).unionByName(
        later.select("doc_id", "start", F.lit(WINDOW).cast("long").alias("n_words"))
    )


def _without(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Each text's words that no span covers, joined by one space, and how many there were and went."""
    for i, some in slices(texts):
        raw, at = text_bytes(some)
        starts, ends, bounds = word_bounds(raw, at)
        for n, own in enumerate(spans.slice(i, len(some))):
            a, b = starts[bounds[n] : bounds[n + 1]], ends[bounds[n] : bounds[n + 1]]
            cover = np.zeros(len(a) + 1, dtype=np.int64)
            if own.is_valid:
                packed = own.values.to_numpy()
                np.add.at(cover, packed >> 6, 1)
                np.add.at(cover, (packed >> 6) + (packed & 63), -1)
            kept = np.cumsum(cover[:-1]) == 0
            text = b" ".join([raw[x:y].tobytes() for x, y in zip(a[kept].tolist(), b[kept].tolist(), strict=True)])
            yield text.decode(), len(a), int(len(a) - kept.sum())


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Each document's `doc_id`, `kept` words joined by one space, `n_words` and `n_removed`.

    A word goes if any window over it has the same words as one that starts earlier: in a
    document with a smaller id, or further up in the same one. Windows are judged on the
    whole input, not on what is left. Null texts have no words. Texts of fewer than 20 words
    stay whole. Documents without an id come after the others. Ids are expected to be unique;
    other columns are ignored.
    """
    packed = F.shiftleft("start", 6) + F.col("n_words")  # a span has at most 32 words
    docs, _ = with_row_ids(docs.select("doc_id", "text"))
    found = repeated_spans(docs.select(F.col("row_id").alias("doc_id"), "text"))
    spans = found.groupBy(F.col("doc_id").alias("row_id")).agg(F.collect_list(packed).alias("spans"))
    rows = docs.join(spans, "row_id", "left")
    schema = StructType([StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])

    @F.arrow_udf(schema)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, words, removed = zip(*_without(texts, spans), strict=True) if len(texts) else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    return rows.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
