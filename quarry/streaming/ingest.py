"""Stream landed files into the append-only chunk table, each path once.

Per micro-batch: keep the readable arrivals, take each path's earliest
arrival in the batch, drop paths already ingested by earlier batches (a
ledger of seen paths kept beside the checkpoint), decode, chunk and append.
Chunks go to `<table>/batch_id=N`; a retried batch overwrites its own
folder, so no file is lost or repeated across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import CHUNK_OVERLAP, CHUNK_SIZE
from quarry.operators.chunk_table import preview_chunks
from quarry.operators.chunking import check_window, chunk_rows, chunk_text_column
from quarry.operators.withdrawal import without_withdrawn
from quarry.sources.files import decoded_text, first_file_versions, readable_arrivals
from quarry.streaming.common import batch_dir, committed_batches, run_to_completion

SEEN_SCHEMA = "path string"
VERSION_SCHEMA = "path string, modification_time timestamp, content_hash string, content binary"


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    ledger_dir: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    clock=None,
) -> None:
    """Apply one micro-batch of file arrivals to the chunk table (idempotent per batch id)."""
    spark = batch.sparkSession
    seen = committed_batches(spark, ledger_dir, batch_id, SEEN_SCHEMA)
    fresh = first_file_versions(batch).join(seen, "path", "left_anti")
    fresh = fresh.persist()
    try:
        docs = fresh.select("path", decoded_text("content").alias("text"))
        chunks = chunk_rows(chunk_text_column(docs, "text", size, overlap, keep=["path"]), "path")
        stamp = F.current_timestamp() if clock is None else clock
        chunks.select("chunk_id", "source", "content", "chunk_index", stamp.alias("ingested_at")).write.mode(
            "overwrite"
        ).parquet(batch_dir(table_dir, batch_id))
        fresh.select("path").write.mode("overwrite").parquet(batch_dir(ledger_dir, batch_id))
    finally:
        fresh.unpersist()


def ingest_edits_batch(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    ledger_dir: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    clock=None,
) -> None:
    """Like `ingest_batch`, but every version of a file (path and modification time) is ingested.

    If one version arrives with differing contents, the greatest counts: a greater one is ingested
    again, and `read_versions` passes over the chunks it replaces.
    """
    version = ["path", "modification_time"]
    seen = committed_batches(batch.sparkSession, ledger_dir, batch_id, VERSION_SCHEMA)
    arrived = readable_arrivals(batch).groupBy(*version).agg(F.max("content").alias("content"))
    arrived = arrived.withColumn("content_hash", F.sha2("content", 256))
    fresh = arrived.join(seen.select(*version, "content_hash"), [*version, "content_hash"], "left_anti").persist()
    try:
        rivals = seen.join(fresh.select(*version), version, "left_semi")
        new = fresh
        if not rivals.select("path").isEmpty():  # old contents are read only if a version came back changed
            best = rivals.groupBy(*version).agg(F.max("content").alias("best"))
            new = fresh.join(best, version, "left").where("best is null or content > best").drop("best")
        docs = new.select(*version, decoded_text("content").alias("text"))
        chunks = chunk_rows(chunk_text_column(docs, "text", size, overlap, keep=version), "path")
        stamp = F.current_timestamp() if clock is None else clock
        chunks.select(
            "chunk_id", "source", "content", "chunk_index", F.col("modification_time").alias("modified_at"), stamp.alias("ingested_at")
        ).write.mode("overwrite").parquet(batch_dir(table_dir, batch_id))
        new.select(*version, "content_hash", "content").write.mode("overwrite").parquet(batch_dir(ledger_dir, batch_id))
    finally:
        fresh.unpersist()


def start_ingest(
    arrivals: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    name: str | None = None,
    clock=None,
    edits: bool = False,
    withdrawals: str | None = None,
):
    """Start the ingest stream over a streaming DataFrame of file arrivals.

    With `edits`, later versions of a path are ingested too (see `read_versions`).
    Files named in the register `withdrawals` are left out; every batch reads it anew.

    `trigger` defaults to `{"availableNow": True}` (run until caught up, then
    stop); `{"processingTime": "5 minutes"}` runs it on a timer.
    """
    check_window(size, overlap)
    trigger = trigger or {"availableNow": True}
    ledger = os.path.join(checkpoint_dir, "seen_versions" if edits else "seen_paths")
    apply = ingest_edits_batch if edits else ingest_batch
    writer = (
        arrivals.writeStream.foreachBatch(lambda df, bid: apply(without_withdrawn(df, withdrawals), bid, table_dir, ledger, size, overlap, clock))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "stream"))
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_chunk_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The chunk table written by the ingest, later-added columns read as NULL for older rows."""
    return spark.read.option("mergeSchema", "true").parquet(table_dir).drop("batch_id")


def read_versions(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Chunks of every file version, written by an ingest with `edits`.

    A path's current text is its version with the greatest modified_at, whatever the order of arrival.
    """
    ledger = spark.read.parquet(os.path.join(checkpoint_dir, "seen_versions"))
    last = ledger.groupBy(F.col("path").alias("source"), F.col("modification_time").alias("modified_at")).agg(F.max("batch_id").alias("batch_id"))
    table = spark.read.option("mergeSchema", "true").parquet(table_dir)
    return table.join(last, ["source", "modified_at", "batch_id"], "left_semi").drop("batch_id")


def ingest_until_caught_up(
    arrivals: DataFrame, table_dir: str, checkpoint_dir: str, timeout_s: float | None = None
) -> DataFrame:
    """Run the ingest once with availableNow and return the 20-row preview of the table."""
    q = start_ingest(arrivals, table_dir, checkpoint_dir)
    run_to_completion(q, timeout_s)
    return preview_chunks(read_chunk_table(arrivals.sparkSession, table_dir))


def append_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append one batch to the chunk table; it may carry columns earlier batches lack."""
    batch.write.mode("overwrite").parquet(batch_dir(table_dir, batch_id))
