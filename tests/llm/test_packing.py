"""Packed sequences against the tokenizers library, and as an exact round trip."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import pack_documents
from tidewater.llm.tokens import encoder

SCHEMA = "doc_id long, text string, sequence_id string"
ODD = [None, "", " ", "a  b", "a \n b", "\n\nx", "tail ", "tab\tb c  d", "it's  12 %%% ça va\r\n ok", "日本語 テスト", "a <|endoftext|> b",
       "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library(spark, small, vocabulary, reference):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()] + ODD
    encode = encoder(vocabulary)
    for text in filter(None, texts):
        assert encode.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids, text[:80]


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "a" + "\n" * 1_500_000, " \t" * 700_000 + "\nx y"])
def test_very_long_white_space(vocabulary, reference, text):
    assert encoder(vocabulary).ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_pieces_restore_every_document_without_padding(spark, medium, vocabulary, reference):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    rows = pack_documents(docs, vocabulary, 1024).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc_id, text in docs.collect():
        ids = [i for r in sorted(by_doc[doc_id], key=lambda r: r.start) for i in r.ids]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in by_doc[doc_id]} == {len(ids)}
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024 and end.bit_count() == 1


def test_repeated_ids_null_ids_and_no_rows(spark, vocabulary):
    rows = [(1, "same", "x"), (1, "same", "x"), (None, "no id", None)]
    assert len(pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary).collect()) >= 3
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
