"""Windowed counts over table streams, with exact distinct counts.

Distinct counts are a streaming de-duplication keyed by (hour, kind,
value) followed by a count per (hour, kind): the state is spread over the
shuffle partitions by key, and no hour's set is held by one task.  No
watermark is set, so no row is dropped as late; the state lives in the
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import has_word
from quarry.sources.requests import _records, _reject_reason
from quarry.functions import json as J


def _run_complete(df: DataFrame, checkpoint_dir: str, out_dir: str, name: str, timeout_s: float | None = None):
    """Run a complete-mode aggregation until caught up; each batch rewrites the result folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, name))

    q = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        .trigger(availableNow=True)
        .start()
    )
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError(f"stream {name} did not finish")
    if q.exception() is not None:
        raise q.exception()


def hourly_ingest_counts(chunks: DataFrame, checkpoint_dir: str, out_dir: str) -> DataFrame:
    """Rows, distinct sources and distinct chunk_ids per UTC hour of ingested_at."""
    spark = chunks.sparkSession
    hour = F.window("ingested_at", "1 hour").start.alias("window_start")
    rows = chunks.groupBy(hour).agg(F.count(F.lit(1)).alias("n_rows"))
    facts = chunks.select(
        hour,
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("kind"), F.col("source").alias("value")),
                F.struct(F.lit("chunk_id").alias("kind"), F.col("chunk_id").alias("value")),
            )
        ).alias("f"),
    ).select("window_start", "f.kind", "f.value")
    distinct = facts.dropDuplicates(["window_start", "kind", "value"]).groupBy("window_start", "kind").count()
    _run_complete(rows, checkpoint_dir, out_dir, "rows")
    _run_complete(distinct, checkpoint_dir, out_dir, "distinct")
    r = spark.read.parquet(os.path.join(out_dir, "rows"))
    d = spark.read.parquet(os.path.join(out_dir, "distinct")).groupBy("window_start").agg(
        F.sum(F.when(F.col("kind") == "source", F.col("count"))).alias("n_sources"),
        F.sum(F.when(F.col("kind") == "chunk_id", F.col("count"))).alias("n_chunk_ids"),
    )
    return r.join(d, "window_start").select(
        "window_start",
        F.col("n_rows").cast("bigint"),
        F.col("n_sources").cast("bigint"),
        F.col("n_chunk_ids").cast("bigint"),
    )


def hourly_question_counts(requests: DataFrame, checkpoint_dir: str, out_dir: str) -> DataFrame:
    """Distinct requests, rejected requests and questions per UTC hour of sent_at."""
    spark = requests.sparkSession
    once = requests.dropDuplicates(["request_id"])
    reason = _reject_reason(F.col("body"))
    n_q = F.size(F.filter(_records(F.col("body")), lambda r: has_word(J.as_string(J.field(r, "query")))))
    per = once.select(
        F.window("sent_at", "1 hour").start.alias("window_start"),
        reason.isNotNull().alias("rejected"),
        F.when(reason.isNull(), n_q).otherwise(0).alias("n_q"),
    )
    agg = per.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("rejected").alias("n_rejected"),
        F.sum("n_q").alias("n_questions"),
    )
    _run_complete(agg, checkpoint_dir, out_dir, "hourly")
    return spark.read.parquet(os.path.join(out_dir, "hourly")).select(
        "window_start",
        F.col("n_requests").cast("bigint"),
        F.col("n_rejected").cast("bigint"),
        F.col("n_questions").cast("bigint"),
    )
