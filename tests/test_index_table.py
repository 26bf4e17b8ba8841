"""The index as a bucketed table: same result as the folder of syncs, and no shuffle of its rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators.chunk_table import CHUNK_COLUMNS, current_chunks
from quarry.operators.index_table import create_index_table, sync_index_table
from quarry.plans import index as jobs
from quarry.session import load

CHUNKS = "chunk_id string, source string, content string, ingested_at timestamp"
T0 = dt.datetime(2026, 3, 1)


@pytest.fixture
def name(spark):
    database = f"search_{uuid.uuid4().hex[:8]}"
    yield f"{database}.entries"
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def chunks(spark, texts):
    return spark.createDataFrame([(k, k[0], t, T0) for k, t in texts.items()], CHUNKS)


def test_sync_equals_the_sync_of_folders(spark, sf001, name):
    got = jobs.sync_index_table(spark, sf001, name)
    expected = jobs.sync_vector_index(spark, sf001)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()

    current = current_chunks(load(spark, sf001, "doc_chunks").select(*CHUNK_COLUMNS))
    n = spark.table(name).count()
    status = sync_index_table(current, name)
    assert status == ix.index_status(current, ix.live_index(spark.table(name))).first().asDict()
    assert (status["state"], spark.table(name).count()) == ("ONLINE_NO_PENDING_UPDATE", n)


def test_status_counts_what_each_sync_wrote(spark, name):
    first = chunks(spark, {"a0": "one", "a1": "two", "b0": "three"})
    assert create_index_table(ix.embed_entries(first, 1, ix.HashingEmbedder()), name)
    assert not create_index_table(ix.embed_entries(first, 1, ix.HashingEmbedder()), name)
    for texts in ({"a0": "one", "a1": "new", "c0": "four"}, {"a0": None, "d0": ""}, {}, {"a0": "one"}):
        current = chunks(spark, texts)
        assert sync_index_table(current, name) == ix.index_status(current, ix.live_index(spark.table(name))).first().asDict()
        assert {r.chunk_id for r in ix.live_index(spark.table(name)).collect()} == set(texts)
    assert spark.table(name).agg(F.max("sync_id")).first()[0] == 5


def test_no_row_of_the_index_is_shuffled(spark, name):
    current = chunks(spark, {"a0": "one", "b0": "two"})
    create_index_table(ix.embed_entries(current, 1, ix.HashingEmbedder()), name)
    live = ix.live_index(spark.table(name).drop("embedding"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(live)
    assert plan(ix.chunk_changes(current, live)).count("Exchange") == 1  # of the chunks
