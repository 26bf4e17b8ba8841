"""Rolling the index back, and taking documents out for good.  Entries and files are made up for the test."""

import datetime as dt

import pytest

from quarry.operators import index as ix
from quarry.operators.withdrawal import withdraw_documents
from quarry.streaming.ingest import read_chunk_table, start_ingest

ENTRIES = "chunk_id string, source string, content_hash string, model_id string, sync_id bigint, deleted boolean, embedding array<float>, synced_at timestamp"
NOW = dt.datetime(2026, 3, 1)


def entries(spark, *rows):
    return spark.createDataFrame([(k, s, None if gone else f"h{n}", "m", n, gone, v, NOW) for k, s, n, gone, v in rows], ENTRIES)


def test_roll_back(spark, tmp_path):
    history = entries(
        spark,
        ("kept", "s", 1, False, [1.0]),
        ("changed", "s", 1, False, [1.0]), ("changed", "s", 2, False, [0.0]), ("changed", "s", 3, False, [3.0]), ("changed", "s", 2, False, [0.0]),
        ("deleted since", "s", 2, False, None), ("deleted since", "s", 4, True, None),
        ("new since", "s", 3, False, [4.0]), ("came and went", "s", 3, False, [4.0]), ("came and went", "s", 4, True, None),
        ("deleted then", "s", 1, False, [1.0]), ("deleted then", "s", 2, True, None), ("deleted then", "s", 4, False, [2.0]),
    )
    held = {r.chunk_id: (r.sync_id, r.content_hash, r.embedding) for r in ix.roll_back_index(history, 2, str(tmp_path / "i")).collect()}
    assert held == {"kept": (1, "h1", [1.0]), "changed": (5, "h2", [0.0]), "deleted since": (5, "h2", None)}
    written = ix.read_index(spark, str(tmp_path / "i"))
    assert {(r.chunk_id, r.deleted) for r in written.collect()} == {("changed", False), ("deleted since", False), ("new since", True), ("deleted then", True)}
    # Nothing was touched after the last sync, so no sync is recorded.
    assert ix.roll_back_index(history, 4, str(tmp_path / "none")).count() == 4
    assert not (tmp_path / "none").exists()
