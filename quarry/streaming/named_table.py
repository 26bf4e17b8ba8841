"""Keep the chunk table in the catalog, where others query it by name while the ingest appends to it.

Rows carry the batch that wrote them in a partition column, `batch_id`, so a batch that is tried
again replaces its own rows and no others.  What was in the table before the first batch has -1.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import CHUNK_OVERLAP, CHUNK_SIZE
from quarry.operators.chunk_table import preview_chunks
from quarry.operators.chunking import chunk_rows, chunk_text_column
from quarry.operators.withdrawal import without_withdrawn
from quarry.session import quoted_name
from quarry.sources.files import decoded_text, first_file_versions
from quarry.streaming.common import batch_dir, committed_batches, run_to_completion
from quarry.streaming.ingest import SEEN_SCHEMA

_BATCH = "batch_id"


def create_chunk_table(first_rows: DataFrame, name: str) -> bool:
    """Create `database.table` and its database if they are absent, filled with `first_rows`; False if it is there."""
    spark = first_rows.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(name.rsplit('.', 1)[0])}")
    if spark.catalog.tableExists(name):
        return False
    first_rows.withColumn(_BATCH, F.lit(-1).cast("bigint")).write.partitionBy(_BATCH).format("parquet").saveAsTable(name)
    return True


def add_missing_columns(spark: SparkSession, name: str, rows: DataFrame) -> list[str]:
    """Add the columns of `rows` that the table lacks; stored rows read them as null.

    A column that both have must have one type: a changed type is refused rather than written.
    """
    held = {f.name.lower(): f.dataType for f in spark.table(name).schema}
    clash = [f.name for f in rows.schema if held.get(f.name.lower(), f.dataType) != f.dataType]
    if clash:
        raise ValueError(f"{name} holds {', '.join(clash)} with another type")
    new = [f for f in rows.schema if f.name.lower() not in held]
    if new:
        columns = ", ".join(f"{quoted_name(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quoted_name(name)} ADD COLUMNS ({columns})")
    return [f.name for f in new]


def append_batch(rows: DataFrame, name: str, batch_id: int) -> None:
    """Write one batch under its number, new columns included; a repeated batch replaces its first try."""
    spark = rows.sparkSession
    rows = rows.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
    add_missing_columns(spark, name, rows)
    table = spark.table(name)
    known = {c.lower() for c in rows.columns}
    aligned = rows.select([F.col(f"`{f.name}`") if f.name.lower() in known else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name != _BATCH])
    # A static partition: only this batch's rows are replaced, whatever the session's overwrite mode.
    view = f"chunk_batch_{batch_id}"
    aligned.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {quoted_name(name)} PARTITION ({_BATCH} = {int(batch_id)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_chunks(spark: SparkSession, name: str) -> DataFrame:
    """All rows of the table, without the batch numbers."""
    return spark.table(name).drop(_BATCH)


def ingest_into(arrivals: DataFrame, name: str, checkpoint_dir: str, timeout_s: float | None = None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, withdrawals: str | None = None) -> DataFrame:
    """Stream landed files into the named table until caught up, each path once; return its 20 newest chunks.

    Chunks bring `file_modified_at`, when the ingested file was last changed.  What was ingested is noted
    beside the checkpoint, so a rerun takes only files that it has not seen.  Files named in the register
    `withdrawals` are left out.
    """
    ledger = os.path.join(checkpoint_dir, "seen_paths")

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = committed_batches(batch.sparkSession, ledger, batch_id, SEEN_SCHEMA)
        fresh = first_file_versions(without_withdrawn(batch, withdrawals)).join(seen, "path", "left_anti").persist()
        try:
            docs = fresh.select("path", "modification_time", decoded_text("content").alias("text"))
            chunks = chunk_rows(chunk_text_column(docs, "text", size, overlap, keep=["path", "modification_time"]), "path")
            append_batch(
                chunks.select("chunk_id", "source", "content", "chunk_index", F.current_timestamp().alias("ingested_at"), F.col("modification_time").alias("file_modified_at")),
                name, batch_id,
            )
            fresh.select("path").write.mode("overwrite").parquet(batch_dir(ledger, batch_id))
        finally:
            fresh.unpersist()

    writer = arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(checkpoint_dir, "stream")).trigger(availableNow=True)
    run_to_completion(writer.start(), timeout_s)
    return preview_chunks(read_chunks(arrivals.sparkSession, name))
