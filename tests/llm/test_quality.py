"""The quality classifier on made-up prose and junk, judged on rows it never saw."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import DoubleType, StructField

from quarry.llm.quality import _isotonic, good_documents, quality_scores, statistics


def prose(rng):
    words = ["the", "river", "Then", "of", "slowly", "house", "and", "green", "walked", "été"]
    return ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(rng.randrange(1, 20))) + "."


def junk(rng):
    word = rng.choice(["BUY", "win", "a | b"])
    return rng.choice([" ".join([word] * rng.randrange(5, 90)), prose(rng).upper().replace(" ", "!! "), prose(rng).replace(" ", " | ")])


@pytest.fixture
def corpus():
    rng = random.Random(2)
    quality = [int(rng.random() < 0.7) for _ in range(600)]
    return [(i, prose(rng) if q else junk(rng)) for i, q in enumerate(quality)], quality


def test_unseen_documents_are_told_apart(spark, documents, corpus):
    docs, quality = corpus
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3], "doc_id long, quality int")
    got = quality_scores(documents([*docs, (7000, None), (7001, ""), (None, "x")]), labels).toPandas()
    assert len(got) == 603 and got.score.between(0, 1).all()
    assert (got.predicted == (got.score >= 0.7)).all()
    known = got[got.doc_id < 600].set_index("doc_id")
    assert all(known.held_out[i] == (zlib.crc32(str(int(i)).encode()) % 4 == 2) for i in known.index)
    unseen = known[known.held_out]
    assert np.mean([unseen.predicted[i] == quality[int(i)] for i in unseen.index]) > 0.95


def test_labels_of_held_out_documents_change_nothing(spark, documents, corpus):
    docs, quality = corpus
    scores = []
    for flipped in (False, True):
        rows = [(i, 1 - q if flipped and zlib.crc32(str(i).encode()) % 4 == 2 else q) for i, q in enumerate(quality)]
        scores.append(quality_scores(documents(docs), spark.createDataFrame(rows, "doc_id long, quality int")).toPandas().set_index("doc_id").score)
    assert np.allclose(scores[0], scores[1].loc[scores[0].index], atol=1e-6)


def test_without_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_scores(documents([]), none).collect() == []
    assert [r.score for r in quality_scores(documents([(1, "a")]), none).collect()] == [0.5]


def test_rejected_documents_go(spark, documents, corpus):
    docs, quality = corpus
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    kept = good_documents(documents([(*d, 1.0) for d in docs], StructField("score", DoubleType())), labels)
    assert kept.columns == ["doc_id", "text", "score"]
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([(i in ids) == bool(q) for i, q in enumerate(quality)]) > 0.97


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(4)
    texts = ["", None, "A", *(prose(rng) for _ in range(5)), "", junk(rng), None]
    together = statistics(pa.array(texts))
    assert np.allclose(together, np.concatenate([statistics(pa.array([t], pa.string())) for t in texts]))


def test_calibration_rises_with_the_score():
    x, share = _isotonic(np.arange(6.0), np.array([0, 2, 1, 5, 4, 9.0]), np.full(6, 10.0))
    assert (np.diff(x) > 0).all() and (np.diff(share) >= 0).all()


def test_calibration_of_bins_of_unequal_size_rises():
    x, share = _isotonic(np.arange(4.0), np.array([0, 1, 51, 90.0]), np.array([30, 2, 100, 100.0]))
    assert (np.diff(share) > 0).all() and abs(share[0]) < 0.01 and share[1] < share[2] < 1
