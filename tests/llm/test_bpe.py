"""Byte-level BPE against the tokenizers library, on prose and on made-up strings of odd characters."""

import hashlib
import os
import random

import pytest
from pyspark.sql.types import StringType, StructField
from tokenizers import Tokenizer

import quarry.llm.bpe as module
from quarry.llm.bpe import decode, default_tokenizer, encode, token_digests

PARTS = [
    "a", "aa", "aaaa", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", " ", " é", "1", "²", "½", "'s", "'ll", "!", "...", "中",
    "\U0001f600", "<|endoftext|>", " the", "_", "́", "\x00", "​", "Ⅷ", "৩", "the\nThe",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize("slice_bytes", [module._TEXT_BYTES, 2000])
def test_ids_and_texts_equal_the_library(spark, documents, sf001, reference, monkeypatch, slice_bytes):
    monkeypatch.setattr(module, "_TEXT_BYTES", slice_bytes)
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randrange(14)))) for i in range(3000)]
    rows += [(r.doc_id + 10_000, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(100).collect()]
    got = {r.doc_id: r for r in decode(encode(documents(rows), default_tokenizer()), default_tokenizer()).collect()}
    for i, text in rows:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].decoded == reference.decode(ids, skip_special_tokens=False) == text


def test_ids_that_split_a_character(spark, reference):
    ids = reference.encode("中 é", add_special_tokens=False).ids
    rows = [(ids[:1], "x"), (ids[1:], "y"), (None, "z"), ([], "")]
    got = decode(spark.createDataFrame(rows, "ids array<int>, Decoded string"), default_tokenizer())
    assert got.columns == ["ids", "decoded"]
    assert [r.decoded for r in got.collect()] == [reference.decode(i or [], skip_special_tokens=False) for i, _ in rows]


def test_digests(documents, reference):
    rows = [(1, "Hello there"), (2, ""), (3, None), (3, None), (None, "a" * 30_000)]
    got = token_digests(documents([(*r, "x") for r in rows], StructField("ids", StringType())), default_tokenizer()).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_digests(documents([]), default_tokenizer()).collect() == []
