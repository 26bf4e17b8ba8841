"""Fingerprints against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

import quarry.llm.fingerprints as module
from quarry.llm.fingerprints import compare_with_edits, containment, distinct_shingles, merged, resemblance, sketch


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("bucket_rows", [2048, 3])
def test_edits_and_likeness(documents, monkeypatch, bucket_rows):
    monkeypatch.setattr(module, "_BUCKET_ROWS", bucket_rows)
    rng = random.Random(1)
    rows = [(rng.randrange(10**6) * 7, " ".join(rng.choices(["a", "é", "b\n", "\U0001f600", "cc", "dd"], k=rng.choice([0, 3, 60, 700])))) for _ in range(40)]
    rows = list(dict(rows).items()) + [(5, None), (3, rows[0][1]), (None, "last one of all")]
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    got = {r.doc_id: r for r in compare_with_edits(documents(rows)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited) == (len(text), edited)
        assert abs(got[i].near_edited - jaccard(shingles(text), shingles(edited))) < 0.2
        assert abs(got[i].near_next - jaccard(shingles(text), shingles(after))) < 0.2
    assert got[3].sketch == got[rows[0][0]].sketch


def test_estimates(spark):
    words = [str(i) for i in range(6000)]
    a, b = " ".join(words[:4000]), " ".join(words[2000:])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(sketch("a", 1024).alias("x"), sketch("b", 1024).alias("y"), sketch("concat(a, ' ', b)", 1024).alias("z"))
    x, y = F.col("x"), F.col("y")
    got = row.select(resemblance(x, y, 1024), containment(x, y, 1024), distinct_shingles(x, 1024), F.size(F.array_except(merged(x, y, 1024), "z"))).first()
    assert got[0] == pytest.approx(1 / 3, abs=0.06) and got[1] == pytest.approx(0.5, abs=0.08) and got[2] == pytest.approx(3996, rel=0.12)
    assert got[3] <= 2  # shingles across the seam


def test_empty_table(documents):
    assert compare_with_edits(documents([])).collect() == []
