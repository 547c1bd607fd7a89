"""Align the tokens of two tokenizers and score every pair of ids that meet in a text.

Two tokens are linked where their byte ranges overlap. For every pair of ids, an inverted
index holds a bitmap of the documents that link it, and further planes for how often:
plane 0 says where the pair occurs, plane k > 0 holds bit k - 1 of the number of links
beyond the first. Documents are numbered within blocks, so a bitmap is a list of small
containers (places or bits, whichever is shorter) that no task needs as a whole. Ones
count the documents and links of each pair, and the postings then carry the pair's score
back to its documents.

Both tokenizers cut texts before a space or line feed that follows another character, so
each distinct piece between such cuts is tokenized and aligned once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece as spm
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from pluvio.config import new_output_dir
from pluvio.llm.bpe import PATTERN
from pluvio.llm.wordhash import slices

SPACE = "▁"
#: Distinct pieces that a worker remembers; it starts anew beyond them.
REMEMBERED = 400_000
_PIECES = re.compile(r"\s*\S+(?:(?![ \n])\s+\S+)*(?:(?![ \n])\s+)?|\s+").findall
_B_BITS = 24
# Ids as decimal digits, one after the other in places of equal width.
_DIGITS_WIDTH, _IDS = 8, 1 << 17
_DIGITS = np.frombuffer(b"".join(str(i).encode().ljust(_DIGITS_WIDTH) for i in range(_IDS)), np.uint8)
_DIGIT_COUNTS = np.searchsorted(10 ** np.arange(1, _DIGITS_WIDTH), np.arange(_IDS), side="right") + 1
_INDEX_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pair long, plane int, dense boolean, docs binary"
)
_ARROW = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()), ("pair", pa.int64()),
    ("plane", pa.int32()), ("dense", pa.bool_()), ("docs", pa.binary()),
])


def _byte_level_decoder() -> dict[int, int]:
    """Code point to byte, as byte-level vocabularies write bytes: printable ones stand for
    themselves, the others follow from U+0100 in order."""
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {**{b: b for b in own}, **{0x100 + n: b for n, b in enumerate(rest)}}


def byte_level_ranks(model: dict) -> dict[bytes, int]:
    """The byte strings of a byte-level BPE model in the order of their ids, which must be
    that of its merges: single bytes first, then one entry for each merge."""
    to_byte, vocabulary = _byte_level_decoder(), model["vocab"]
    merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
    entries = sorted(vocabulary, key=vocabulary.__getitem__)[: 256 + len(merged)]
    if entries[256:] != merged:
        raise ValueError("ids must follow the order of the merges")
    return {bytes(to_byte[ord(c)] for c in entry): vocabulary[entry] for entry in entries}


def _table(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings one after the other, with the start and size of each."""
    sizes = np.array([len(x) for x in parts], np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Aligner:
    """Tokenizes pieces of text both ways; remembers ids, groups and links of each."""

    def __init__(self, byte_level: str, pieces: bytes):
        ranks = byte_level_ranks(json.loads(byte_level)["model"])
        self._a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        model = model_pb2.ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # the space stands in the text already
        if any(set(p.piece[1:].lstrip(SPACE)) & {SPACE, "\n"} for p in model.pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self._b = spm.SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = model_pb2.ModelProto.SentencePiece
        b_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() for p in model.pieces
        ]
        self._a_text, self._a_starts, self._a_sizes = _table(list(ranks))
        self._b_text, self._b_starts, self._b_sizes = _table(b_bytes)
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        #: By piece: the text of its groups, each with a semicolon after it; None if not spelled out.
        self.groups: list[bytes | None] = []
        #: By piece: tokens of either kind, groups, links and where its links start.
        self.counts = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The numbers of each text's pieces; new ones are aligned first."""
        new = set().union(*texts).difference(self._known)
        if new:
            if len(self._known) + len(new) > REMEMBERED:
                self.forget()
                new = set().union(*texts)
            # Pieces that end in white space are read differently when another follows.
            last = [x for x in new if x[-1].isspace()]
            self._learn([x for x in new if not x[-1].isspace()])
            for piece in last:
                self._learn([piece])
        return [np.fromiter(map(self._known.__getitem__, text), np.int64, len(text)) for text in texts]

    def _learn(self, new: list[str]) -> None:
        """Tokenize and align pieces as one text: both tokenizers end a token at each cut."""
        if not new:
            return
        text = "".join(new)
        a = np.array(self._a.encode_ordinary(text), np.int64)
        b = np.fromiter(chain.from_iterable(self._b.encode(new, num_threads=1)), np.int64)
        a_end, b_end = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        spelled = text.encode()
        if not self._a_text[_spread(self._a_starts[a], self._a_sizes[a])].tobytes() == spelled == self._b_text[_spread(self._b_starts[b], self._b_sizes[b])].tobytes():
            if len(new) > 1:  # look for the piece at fault
                self._learn(new[: len(new) // 2])
                self._learn(new[len(new) // 2 :])
            else:
                self._add(new, [None], np.zeros((1, 4), np.int64), self.links[:0])
            return
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        # All tokens of the other kind that end after this one starts and start before it ends.
        first = np.searchsorted(b_end, a_end - self._a_sizes[a], side="right")
        met = np.searchsorted(b_end - self._b_sizes[b], a_end, side="left") - first
        links = (np.repeat(a, met) << _B_BITS) | b[_spread(first, met)]
        a_last, b_last = np.searchsorted(a_end, shared) + 1, np.searchsorted(b_end, shared) + 1
        # In the groups' text a token of one kind comes after the other kind's earlier groups.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.append(0, b_last)[a_group]] = a
        ids[np.arange(len(b)) + a_last[b_group]] = b
        marks[a_last + np.append(0, b_last[:-1]) - 1] = ord("|")
        marks[a_last + b_last - 1] = ord(";")
        sizes = _DIGIT_COUNTS[ids] + 1
        written = _DIGITS[_spread(ids * _DIGITS_WIDTH, sizes)]
        ends = np.cumsum(sizes)
        written[ends - 1] = marks
        ends_at = np.cumsum(np.fromiter((len(x.encode()) for x in new), np.int64, len(new)))
        n_a, n_b = np.searchsorted(a_end, ends_at) + 1, np.searchsorted(b_end, ends_at) + 1
        upto = np.stack([n_a, n_b, np.searchsorted(shared, ends_at) + 1, np.append(0, np.cumsum(met))[n_a]], axis=1)
        written, cuts = written.tobytes(), ends[n_a + n_b - 1].tolist()
        groups = [written[i:j] for i, j in zip([0, *cuts], cuts)]
        self._add(new, groups, np.diff(upto, axis=0, prepend=0), links)

    def _add(self, new: list[str], groups: list[bytes | None], counts: np.ndarray, links: np.ndarray) -> None:
        self._known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        starts = len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]
        self.counts = np.concatenate([self.counts, np.column_stack([counts, starts])])
        self.links = np.concatenate([self.links, links])


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(byte_level, pieces)


def _containers(pairs: np.ndarray, places: np.ndarray, width: int) -> Iterator[tuple[bool, np.ndarray, pa.Array]]:
    """Compressed bitmaps of the (pair, place) rows, which come sorted: places in 16 bits
    each, or one bit for each of the `width` documents where that is shorter."""
    heads = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(pairs)))
    wide = 2 * sizes > (width + 7) // 8
    some = heads[~wide]
    if len(some):
        spread = places[_spread(some, sizes[~wide])].astype("<u2")
        ends = np.concatenate([[0], 2 * np.cumsum(sizes[~wide])]).astype(np.int32)
        yield False, pairs[some], pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(spread)])
    for n in range(0, int(wide.sum()), 4096):
        some, size = heads[wide][n : n + 4096], sizes[wide][n : n + 4096]
        bits = np.zeros((len(some), width), np.uint8)
        bits[np.repeat(np.arange(len(some)), size), places[_spread(some, size)]] = 1
        packed = np.packbits(bits, axis=1, bitorder="little")
        ends = np.arange(len(some) + 1, dtype=np.int32) * packed.shape[1]
        yield True, pairs[some], pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(packed.ravel())])


def _rows(block: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
    columns["block"] = pa.array(np.full(n, block))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in _ARROW], schema=_ARROW)


def _index_block(aligner: Aligner, block: int, ids: pa.Array, texts: pa.Array, digests: bool) -> Iterator[pa.RecordBatch]:
    split = [_PIECES(f" {text}") if text else [] for text in texts.to_pylist()]
    numbers = aligner.numbers(split)
    groups = []
    for n, own in enumerate(numbers):
        text = list(map(aligner.groups.__getitem__, own.tolist()))
        if None in text:  # a tokenizer does not give this text back
            numbers[n], text = own[:0], []
        joined = b"".join(text)[:-1]
        groups.append(hashlib.sha256(joined).hexdigest() if digests and text else joined.decode())
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    every = np.concatenate(numbers)
    counts = aligner.counts[every]
    upto = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts[:, :4], axis=0)])
    ends = np.cumsum(sizes)
    own = upto[ends] - upto[ends - sizes]
    names = ("n_a", "n_b", "n_groups", "n_links")
    yield _rows(block, len(ids), place=pa.array(np.arange(len(ids))), doc_id=ids, groups=pa.array(groups, pa.string()),
                **{name: pa.array(own[:, k]) for k, name in enumerate(names)})
    # One number for each pair and document: the pair in the high bits, the place in the low 16.
    keys = aligner.links[_spread(counts[:, 4], counts[:, 3])] << 16
    keys |= np.repeat(np.repeat(np.arange(len(ids)), sizes), counts[:, 3])
    keys.sort()
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    more = np.diff(np.append(heads, len(keys))) - 1
    keys = keys[heads]
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        here = keys if plane == 0 else keys[(more >> (plane - 1)) & 1 == 1]
        for dense, pairs, docs in _containers(here >> 16, here & 0xFFFF, len(ids)):
            yield _rows(block, len(pairs), pair=pa.array(pairs), plane=pa.array(np.full(len(pairs), plane)),
                        dense=pa.array(np.full(len(pairs), dense)), docs=docs)


def build_index(docs: DataFrame, byte_level_file: str, piece_file: str, digests: bool = False) -> DataFrame:
    """Tokenize and align the documents; the rows of documents and of postings, written once.

    A document's row has `block`, `place`, `doc_id`, the numbers of tokens of either kind,
    of groups and of links, and the groups as text, `a1,a2|b1;a3|b2,b3`, or with `digests`
    the text's SHA-256. A posting has `block`, `pair`, `plane` and the container `docs`.
    Null and empty texts have no tokens, nor has a text that the tokens don't spell out
    again: `groups` is then empty. Only `doc_id` and `text` are read. The tokenizers' files
    are read where the job starts and reach tasks as broadcasts of fixed size.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, texts in slices(batch["text"]):
                yield from _index_block(aligner, block, batch["doc_id"].slice(i, len(texts)), texts, digests)
                block += 1

    path = new_output_dir(docs.sparkSession, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, _INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _postings(index: DataFrame) -> DataFrame:
    return index.where("pair IS NOT NULL").select("pair", "block", "plane", "dense", "docs")


def pair_scores(index: DataFrame) -> DataFrame:
    """Every pair of ids that some text links: `pair`, `a`, `b`, `n_docs`, `n_links`, and
    `best`, whether no other partner of the same b has more links."""
    ones = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise((F.length("docs") / 2).cast("long"))
    links = ones * F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    b = F.col("pair") % (1 << _B_BITS)
    pairs = _postings(index).groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, ones)).alias("n_docs"), F.sum(links).alias("n_links")
    ).select("pair", F.shiftright("pair", _B_BITS).alias("a"), b.alias("b"), "n_docs", "n_links")
    most = pairs.groupBy(F.col("b").alias("of")).agg(F.max("n_links").alias("most"))
    return pairs.join(most, F.col("b") == F.col("of")).select(*pairs.columns, (F.col("n_links") == F.col("most")).alias("best"))


def _returned(rows: pa.Table) -> pa.Table:
    """Add each posting's score to the documents that its container names."""
    rows = rows.combine_chunks()
    n_best, count_sum = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    times = 1 << np.maximum(rows["plane"].to_numpy().astype(np.int64) - 1, 0)
    best = times * rows["best"].to_numpy()
    count = times * rows["n_links"].to_numpy()
    dense = rows["dense"].to_numpy()
    for wide in (False, True):
        some = np.flatnonzero(dense == wide)
        for low in range(0, len(some), 4096):
            part = some[low : low + 4096]
            docs = rows["docs"].take(pa.array(part)).to_pylist()
            data = np.frombuffer(b"".join(docs), np.uint8 if wide else "<u2")
            if wide:
                at, places = np.nonzero(np.unpackbits(data.reshape(len(docs), -1), axis=1, bitorder="little"))
            else:
                at, places = np.repeat(np.arange(len(docs)), [len(x) // 2 for x in docs]), data
            np.add.at(n_best, places, best[part][at])
            np.add.at(count_sum, places, count[part][at])
    places = np.flatnonzero(count_sum)
    block = np.full(len(places), rows["block"][0].as_py())
    return pa.table({"block": block, "place": places.astype(np.int32), "n_best": n_best[places], "count_sum": count_sum[places]})


def score_documents(index: DataFrame) -> DataFrame:
    """The documents of an index with `n_best`, their links between a b and its most frequent
    partner, and `count_sum`, the corpus-wide links of the pair summed over their links.

    A block's postings meet in one task; a block holds a few megabytes of text, or one
    longer document.
    """
    scored = _postings(index).join(pair_scores(index).select("pair", "n_links", "best"), "pair").drop("pair")
    sums = scored.groupBy("block").applyInArrow(_returned, "block long, place int, n_best long, count_sum long")
    docs = index.where("place IS NOT NULL").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return docs.join(sums, ["block", "place"], "left").select(*docs.columns[2:], *zeros)
