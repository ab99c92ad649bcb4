"""Byte-level BPE encoding and decoding on a sentencepiece model made from ranks.

A rank file lists byte sequences in the order in which merges apply. Its pieces
are written into a sentencepiece BPE model as they stand: each byte becomes one
printable character, each piece scores minus its rank, and nothing is
normalised. Texts are cut into pre-tokens by the split pattern, each pre-token
is encoded by the model, and decoding joins the pieces' bytes.

Null and empty texts have no ids and decode to no bytes. Texts of any length
are encoded whole. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.word_runs import RunEncoder, slices

#: How texts are split before merging; no merge crosses a match's border.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One private character for each byte, so that none is white space to sentencepiece.
_CHARACTERS = {byte: 0x4E00 + byte for byte in range(256)}

_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 piece and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _mapped(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_CHARACTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or bytes."""

    def varint(n: int) -> bytes:
        low, n = n & 0x7F, n >> 7
        return bytes([low | 0x80]) + varint(n) if n else bytes([low])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are positions in ``pieces``."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    vocabulary = b"".join(piece(_mapped(p), -float(rank), _NORMAL) for rank, p in enumerate(pieces))
    trainer = _field(3, _BPE) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return vocabulary + piece("<unk>", 0.0, _UNKNOWN) + _field(2, trainer) + _field(3, normaliser)


#: Pre-tokens that go through the model at a time, which bounds the lists that it returns.
_MODEL_TOKENS = 8_192


def _pieces(ranks: bytes) -> list[tuple[int, bytes]]:
    """Each rank and its bytes, in order."""
    return sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, ranks.splitlines()))


class ByteBpe:
    """Encodes texts to ranks."""

    def __init__(self, ranks: bytes):
        lines = _pieces(ranks)
        self._ranks = [rank for rank, _ in lines]
        self._whole = {_mapped(piece): k for k, (_, piece) in enumerate(lines)}
        self._split = regex.compile(SPLIT_PATTERN)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model([p for _, p in lines]))
        self.runs = RunEncoder(self.encode_all)

    def _found(self, tokens: Iterator[str]) -> Iterator[list[int]]:
        """The model's ids of each pre-token. One that is itself a piece is one id."""
        for part in itertools.batched(tokens, _MODEL_TOKENS):
            for token, ids in zip(part, self._model.encode(list(part), num_threads=1)):
                yield [self._whole[token]] if token in self._whole else ids

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        split = [self._split.findall(text) for text in texts]
        found = self._found(_mapped(token.encode()) for token in itertools.chain.from_iterable(split))
        return ([self._ranks[k] for ids in itertools.islice(found, len(part)) for k in ids] for part in split)


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


class PieceTable:
    """The bytes of all pieces in one row, for decoding."""

    def __init__(self, ranks: bytes):
        lines = _pieces(ranks)
        self._bytes = np.frombuffer(b"".join(piece for _, piece in lines), np.uint8)
        self._length, self._start = np.zeros((2, lines[-1][0] + 1 if lines else 1), np.int64)
        own = np.array([rank for rank, _ in lines], np.int64)
        self._length[own] = [len(piece) for _, piece in lines]
        self._start[own] = np.cumsum(self._length[own]) - self._length[own]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        length = self._length[ids]
        before = np.cumsum(length) - length
        return self._bytes[np.repeat(self._start[ids] - before, length) + np.arange(length.sum())].tobytes()


@functools.lru_cache(maxsize=2)
def _piece_table(ranks: bytes) -> PieceTable:
    return PieceTable(ranks)


def id_lists(ids: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Ids as one list for each text."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32), pa.int32()))


def rows_of(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The ids of each row of a list column; none for a null."""
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def encode_text(text: Column, ranks: bytes) -> Column:
    """The ids of a text column as an array of integers."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(*_codec(ranks).runs.encode(texts))

    # Otherwise Spark may encode anew for each use of the ids.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of ids stands for."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(map(_piece_table(ranks).decode, rows_of(lists)), pa.binary())

    return decode(ids)


@F.arrow_udf(T.BinaryType())
def ids_as_bytes(lists: pa.Array) -> pa.Array:
    """An array of ids as little-endian unsigned 32-bit integers."""
    return pa.array((ids.tobytes() for ids in rows_of(lists)), pa.binary())


def with_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with the ids of ``text`` as a column ``ids`` in its place. Texts go
    through a slice at a time, so a worker's memory doesn't depend on Spark's batches."""
    docs = docs.select(*(c for c in docs.columns if c not in ("text", "ids")), "text")
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = id_lists(*_codec(ranks).runs.encode(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], schema.names)

    return docs.mapInArrow(encode, schema)


def round_trips(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of ``docs`` (``doc_id``,
    ``text``). Ids are decoded where they are made, a slice of texts at a time, so
    they take up little memory and never travel."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, table = _codec(ranks).runs, _piece_table(ranks)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, first = codec.encode(batch["text"])
            own = [ids[a:b] for a, b in itertools.pairwise(first)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(np.diff(first), pa.int64()),
                "ids_sha256": [hashlib.sha256(part.astype("<u4")).hexdigest() for part in own],
                "decoded_sha256": [hashlib.sha256(table.decode(part)).hexdigest() for part in own],
            })

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
