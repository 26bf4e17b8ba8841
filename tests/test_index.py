import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators.chunk_table import current_chunks
from quarry.plans import index as jobs

T0 = dt.datetime(2026, 3, 1)
T1 = dt.datetime(2026, 3, 2)
SCHEMA = "chunk_id string, source string, content string, chunk_index string, ingested_at timestamp"


def chunks(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_sync_equals_rebuild_and_second_sync_embeds_nothing(spark):
    first = chunks(spark, [("s::0", "s", "a b", "0", T0), ("s::1", "s", "c d", "1", T0), ("s::2", "s", "e", "2", T0),
                           ("t::0", "t", "x", "0", T0)])
    d = tempfile.mkdtemp()
    live = ix.build_index(spark, current_chunks(first), d)
    assert live.count() == 4
    # The document s shrinks to one edited chunk; t is unchanged.
    later = first.unionByName(chunks(spark, [("s::0", "s", "a b z", "0", T1)]))
    cur = current_chunks(later)
    history = ix.read_index(spark, d)
    entries = ix.sync_entries(cur, ix.live_index(history), 2).collect()
    kinds = sorted((r.chunk_id, r.deleted) for r in entries)
    assert kinds == [("s::0", False), ("s::1", True), ("s::2", True)]
    after, s = ix.sync_index(spark, cur, history, d)
    assert s == 2
    got = sorted((r.chunk_id, r.content_hash) for r in after.collect())
    rebuilt = ix.build_index(spark, cur, tempfile.mkdtemp())
    assert got == sorted((r.chunk_id, r.content_hash) for r in rebuilt.collect())
    status = ix.index_status(cur, after).first()
    assert status.state == "ONLINE_NO_PENDING_UPDATE" and status.n_indexed == 2
    assert ix.sync_entries(cur, after, 3).count() == 0


def test_build_index_opens_an_existing_index(spark):
    c = chunks(spark, [("a::0", "a", "one", "0", T0)])
    d = tempfile.mkdtemp()
    ix.build_index(spark, c, d)
    again = ix.build_index(spark, chunks(spark, [("b::0", "b", "two", "0", T0)]), d)
    assert [r.chunk_id for r in again.collect()] == ["a::0"]


def test_unsynced_chunk_is_not_searchable(spark):
    c = chunks(spark, [("a::0", "a", "one", "0", T0)])
    d = tempfile.mkdtemp()
    live = ix.build_index(spark, c, d)
    more = c.unionByName(chunks(spark, [("b::0", "b", "two", "0", T1)]))
    assert live.where(F.col("chunk_id") == "b::0").count() == 0
    pend = ix.pending_chunks(current_chunks(more), live).collect()
    assert [(r.chunk_id, r.reason) for r in pend] == [("b::0", "missing")]


def test_sync_of_stored_history_leaves_index_up_to_date(spark, sf001):
    live = jobs.sync_vector_index(spark, sf001)
    status = ix.index_status(
        current_chunks(spark.read.parquet(f"{sf001}/doc_chunks.parquet")), live
    ).first()
    assert status.n_missing == 0 and status.n_stale == 0 and status.n_orphaned == 0
