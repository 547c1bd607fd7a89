"""Byte-level BPE encoding and decoding with a SentencePiece model made from the ranks.

A rank file lists byte strings in merge order. Each byte is mapped to one printable
character, each entry becomes a piece scored by its negative rank, and the pieces are
serialised as a SentencePiece BPE model with identity normalisation. SentencePiece then
merges the best-scored neighbours first, which is the ranks' own order. Texts are split
into pre-tokens first and every pre-token is encoded on its own.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from pluvio.llm.wordhash import slices

#: How the rank files' texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens a worker remembers; it starts anew beyond them.
REMEMBERED = 300_000
#: Bytes of text encoded at a time: bounds the pre-tokens held at once.
PIECE = 1 << 20

# One printable, non-space character for each byte.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
_TO_CHARS = dict(enumerate(BYTE_CHARS))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file (base64 and rank on each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f) if token}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(BYTE_CHARS[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to rank ids and decodes ids to bytes."""

    def __init__(self, model: bytes):
        self._model = spm.SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size() - 1)))
        self._whole = {piece: i for i, piece in enumerate(pieces)}
        byte_of = {c: b for b, c in enumerate(BYTE_CHARS)}
        tokens = [bytes(byte_of[c] for c in piece) for piece in pieces]
        self._sizes = np.array([len(x) for x in tokens], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers, one after the other.

        Pre-tokens seen for the first time are encoded in one call for all texts.
        """
        split = [self._split(text) for text in texts]
        new = set().union(*split).difference(self._known)
        if new:
            if len(self._known) + len(new) > REMEMBERED:
                self._known, new = {}, set().union(*split)
            new = list(new)
            mapped = [x.encode().decode("latin-1").translate(_TO_CHARS) for x in new]
            for token, chars, ids in zip(new, mapped, self._model.encode(mapped, num_threads=1), strict=True):
                # An entry of the vocabulary stands as it is, even if no merges lead to it.
                whole = self._whole.get(chars)
                self._known[token] = array("i", ids if whole is None else [whole]).tobytes()
        for tokens in split:
            yield b"".join(map(self._known.__getitem__, tokens))

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self._starts[ids] - (ends - sizes), sizes)
        return self._bytes[shift + np.arange(len(shift))]

    def token_bytes(self, ids: np.ndarray) -> np.ndarray:
        """How many bytes each id stands for."""
        return self._sizes[ids]


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> ByteBpe:
    """The worker's codec, kept from task to task."""
    return ByteBpe(model)


def _coded(codec: ByteBpe, texts: pa.Array) -> pa.StructArray:
    ids, decoded = [], []
    for _, part in slices(texts, PIECE):
        for own in codec.encode_all([text or "" for text in part.to_pylist()]):
            ids.append(own)
            decoded.append(codec.decode(np.frombuffer(own, dtype=np.int32)).tobytes())
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))
    return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], ["ids", "decoded"])


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add `ids` (array of int) and `decoded` (binary, made from the ids) to the documents.

    `rank_file` is read where the job starts; tasks get the model, whose size the
    vocabulary fixes, as a broadcast. Null texts count as empty: no ids, no bytes. Columns
    already named `ids` or `decoded` are replaced. Texts are encoded whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(rank_file)))

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        return _coded(_codec(model.value), texts)

    rest = [docs[c] for c in docs.columns if c not in ("ids", "decoded")]
    both = docs.select(*rest, coded(docs["text"]).alias("coded_text"))
    return both.select(*[c for c in docs.columns if c not in ("ids", "decoded")], "coded_text.ids", "coded_text.decoded")
