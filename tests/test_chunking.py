import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators.chunking import chunk_corpus, chunk_documents, check_window
from quarry.plans import files as file_jobs
from quarry.sources.files import document_words

WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def expected_chunks(text, size=800, overlap=100):
    """Chunk i holds the words from i * (size - overlap); the last one starts before the final overlap."""
    words = (text or "").split()
    starts = [i for i in range(0, len(words), size - overlap) if i == 0 or i < len(words) - overlap]
    return [" ".join(words[i : i + size]) for i in starts]


def spark_chunks(spark, texts, size=800, overlap=100):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = chunk_corpus(df, size, overlap).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.chunk_index)):
        got.setdefault(r.doc_id, []).append(r.content)
    return [got.get(i, []) for i in range(len(texts))]


@pytest.mark.parametrize("n,expected", [
    (1, [1]), (100, [100]), (700, [700]), (701, [701]), (800, [800]), (801, [800, 101]),
    (1500, [800, 800]), (1501, [800, 800, 101]), (20000, None),
])
def test_window_boundaries(spark, n, expected):
    text = " ".join(f"w{i}" for i in range(n))
    got = spark_chunks(spark, [text])[0]
    assert got == expected_chunks(text)
    if expected is not None:
        assert [len(c.split()) for c in got] == expected
    else:
        assert len(got) == 29 and len(got[-1].split()) == 400


def test_7801_words_give_twelve_chunks(spark):
    text = " ".join(f"w{i}" for i in range(7801))
    got = spark_chunks(spark, [text])[0]
    assert len(got) == 12 and len(got[-1].split()) == 101


def test_small_window_and_blank_inputs(spark):
    assert spark_chunks(spark, ["a b c d e f"], 3, 1)[0] == ["a b c", "c d e", "e f"]
    assert spark_chunks(spark, [None, "", " \t　\n"]) == [[], [], []]


def test_whitespace_rules(spark):
    text = "a\tb\r\nc\x1cd\xa0e　f g​h i﻿j"
    assert spark_chunks(spark, [text])[0] == ["a b c d e f g​h i﻿j"]


def test_bad_window_is_rejected():
    with pytest.raises(ValueError):
        check_window(100, 100)
    with pytest.raises(ValueError):
        check_window(100, -1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab" + WS_CHARS, max_size=60), min_size=1, max_size=4),
       st.integers(2, 7), st.integers(0, 6))
def test_matches_brute_force(spark, texts, size, overlap):
    if overlap >= size:
        return
    assert spark_chunks(spark, texts, size, overlap) == [expected_chunks(t, size, overlap) for t in texts]


def test_document_rows_keyed_by_source(spark):
    docs = spark.createDataFrame([("/x/a.txt", " ".join(["w"] * 801))], "source string, content string")
    rows = chunk_documents(docs).orderBy("chunk_index").collect()
    assert [r.chunk_id for r in rows] == ["/x/a.txt::0", "/x/a.txt::1"]
    assert [r.chunk_index for r in rows] == ["0", "1"]


def test_file_chunks_match_brute_force(spark, sf001):
    import pandas as pd

    drops = pd.read_parquet(os.path.join(sf001, "file_drops.parquet"))
    name = drops["path"].str.rsplit("/", n=1).str[-1]
    ok = drops[~name.str.startswith(("_", ".")) & (drops["length"] > 0)]
    latest = ok.sort_values(["modification_time", "content"]).groupby("path").tail(1)
    want = set()
    for path, content in zip(latest["path"], latest["content"]):
        for i, c in enumerate(expected_chunks(bytes(content).decode("utf-8", "replace"))):
            want.add((f"{path}::{i}", path, c, str(i)))
    got = {tuple(r) for r in file_jobs.chunk_documents(spark, sf001).collect()}
    assert got == want


def test_words_and_decoding_match_python(spark, sf001):
    import pandas as pd

    drops = pd.read_parquet(os.path.join(sf001, "file_drops.parquet"))
    name = drops["path"].str.rsplit("/", n=1).str[-1]
    ok = drops[~name.str.startswith(("_", ".")) & (drops["length"] > 0)]
    want = sorted((p, tuple(bytes(c).decode("utf-8", "replace").split())) for p, c in zip(ok["path"], ok["content"]))
    listing = spark.read.parquet(os.path.join(sf001, "file_drops.parquet"))
    got = sorted((r.path, tuple(r.words)) for r in document_words(listing).collect())
    assert got == want


def test_invalid_bytes_become_replacement_characters(spark):
    from quarry.sources.files import decoded_text

    df = spark.createDataFrame([(bytearray(b"A\xffB"),)], "content binary")
    assert df.select(decoded_text("content")).first()[0] == "A�B"
