"""The stored search structure against exact search, and through updates. Small vectors are made up for the test."""

import re

import numpy as np
import pyarrow as pa

from quarry.operators import knn
from quarry.operators.answering import QKEYS
from quarry.operators.knn import knn_join
from quarry.plans import retrieval

SCHEMA = "chunk_id string, source string, model_id string, sync_id long, deleted boolean, embedding array<float>"


def test_approximate_join_finds_nine_in_ten(spark, sf001):
    got = {tuple(r) for r in retrieval.ann_join(spark, sf001).select(*QKEYS, "chunk_id").collect()}
    want = {tuple(r) for r in retrieval.hits(spark, sf001).select(*QKEYS, "chunk_id").collect()}
    assert len(got & want) >= 0.9 * len(want)


def clustered(spark, n, width, seed):
    """Vectors made up for the test: around a few directions, with zero vectors and exact ties among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    vectors = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) * 0.15
    vectors[::97] = 0
    vectors[5::50] = vectors[5]
    return vectors.astype(np.float32).tolist()


def hits(df):
    return sorted((r.q, r["rank"], r.chunk_id, r.score) for r in df.collect())


def test_many_questions_and_few_give_the_same_hits(spark, monkeypatch):
    rows = clustered(spark, 500, 8, 3)
    questions = spark.createDataFrame(list(enumerate(rows[:90])), "q long, embedding array<float>")
    candidates = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(rows)], "chunk_id string, embedding array<float>").repartition(5)
    few = hits(knn_join(questions, candidates, 4, ["q"], "chunk_id"))
    monkeypatch.setattr(knn, "SMALL_QUERY_BYTES", 0)
    assert hits(knn_join(questions, candidates, 4, ["q"], "chunk_id")) == few


def test_codes_propose_few_pairs_however_many_cells(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 8)).astype(np.float32)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = pa.array(vectors.tolist(), pa.list_(pa.float32()))
    asked = pa.table({"_v": lists[:20], "_q": pa.array([{"q": i} for i in range(20)]), "_cells": pa.array([list(range(40))] * 20, pa.list_(pa.int32()))})
    codes = [int(i).to_bytes(4, "little") for i in range(2000)]
    held = pa.table({"_v": lists, "_c": pa.array([{"c": i} for i in range(2000)]), "_cell": pa.array(np.arange(2000, dtype=np.int32) // 50), "_code": codes})
    compared = []
    score = knn._Best._score
    monkeypatch.setattr(knn._Best, "_score", lambda self, q, *rest: (compared.append(len(q)), score(self, q, *rest)))
    best = knn._Best(asked, 3, None, (lambda u, c, cell: u @ units[np.frombuffer(b"".join(c), np.int32)].T, 6))
    best.add(held)
    found = pa.Table.from_batches(best.rows(["q", "c", "score"])).to_pydict()
    assert found["c"] == np.argsort(-(units[:20] @ units.T), axis=1)[:, :3].ravel().tolist()
    assert sum(compared) < 20 * 2000 / 20
