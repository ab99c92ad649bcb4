"""Ids read back from files equal the tokenizer library's, in document order."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vellum.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


def test_files_hold_every_document_in_order(spark, odd_docs, tokenizer_json, tmp_out):
    token_files.write_token_files(odd_docs, f"{tmp_out}/ids", tokenizer_json, 2)
    found = token_files.read_token_files(spark, f"{tmp_out}/ids")
    rows = found.select("*", token_files.ids_crc32("ids").alias("crc")).orderBy("start").collect()
    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    start = 0
    for row, doc in zip(rows, sorted(odd_docs.collect(), key=lambda d: d["doc_id"]), strict=True):
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc["doc_id"], start, len(ids), ids)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, odd_docs, tokenizer_json, tmp_out):
    token_files.write_token_files(odd_docs.where("false"), f"{tmp_out}/ids", tokenizer_json, 2)
    assert token_files.read_token_files(spark, f"{tmp_out}/ids").count() == 0


def test_other_tokenizers_are_refused(spark, odd_docs, tokenizer_dir, tmp_out):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file, pytest.raises(Exception, match="byte-level"):
        token_files.write_token_files(odd_docs, f"{tmp_out}/ids", file.read(), 2)
