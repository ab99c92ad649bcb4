"""Encoding equals the public tokenizer library on the same ranks, and decodes back."""

from __future__ import annotations

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from vellum.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_random_texts_match_the_library(ranks, expected):
    draw, signs = random.Random(3), "ab Zz'.,\n\t\r\x0b\x1c\x85\xa0\u2003\u3000é²9日ßД٣!…s-_𝒳\u0301"
    texts = ["", " ", "x" * 3_000, *("".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(5_000))]
    codec, table = byte_bpe.ByteBpe(ranks), byte_bpe.PieceTable(ranks)
    ids, first = codec.runs.encode(pa.array(texts))
    for k, text in enumerate(texts):
        own = ids[first[k] : first[k + 1]]
        assert own.tolist() == expected.encode_ordinary(text)
        assert table.decode(own) == text.encode()


def test_columns_round_trip(spark, odd_docs, ranks, expected):
    from pyspark.sql import functions as F

    ids = odd_docs.select("text", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    rows = ids.select("*", byte_bpe.decode_ids(F.col("ids"), ranks).alias("back"), byte_bpe.ids_as_bytes("ids").alias("raw")).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row["ids"] == expected.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert bytes(row["raw"]) == b"".join(i.to_bytes(4, "little") for i in row["ids"])


def test_ids_take_the_place_of_texts(odd_docs, ranks, expected):
    coded = byte_bpe.with_ids(odd_docs, ranks)
    assert coded.columns == [c for c in odd_docs.columns if c not in ("text", "ids")] + ["ids"]
    texts = sorted((r["doc_id"], expected.encode_ordinary(r["text"] or "")) for r in odd_docs.collect())
    assert sorted((r["doc_id"], r["ids"]) for r in coded.collect()) == texts


def test_empty_table(spark, odd_docs, ranks):
    from pyspark.sql import functions as F

    assert odd_docs.where("false").select(byte_bpe.encode_text(F.col("text"), ranks)).count() == 0


def test_round_trips_of_whole_rows(spark, odd_docs, ranks, expected):
    got = sorted(tuple(r) for r in byte_bpe.round_trips(odd_docs, ranks).collect())
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    encoded = [(doc_id, expected.encode_ordinary(text), text) for doc_id, text in texts]
    assert got == sorted((doc_id, len(ids), digest(b"".join(i.to_bytes(4, "little") for i in ids)), digest(text.encode())) for doc_id, ids, text in encoded)
