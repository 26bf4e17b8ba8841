"""A feed of all changes of the chunk table, for readers that take up only what is new to them.

The chunk table holds whole ingests; the feed holds what each ingest of a source changed against the
one before.  Applied in order of time, the changes up to any moment give the chunks as they were then.

A feed folder has `changes/run=R/day=D`, the changes by UTC day, and `taken/run=R`, the last ingest of
each source that run R has taken up.  A run counts once its `taken` folder is complete, so one that
broke off leaves nothing that readers see.  One writer at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import sha256_hex
from quarry.session import finished_folders

FEED_COLUMNS = ["source", "chunk_id", "changed_at", "change_type", "content"]
_CHANGES = "source string, chunk_id string, changed_at timestamp, change_type string, content string, day int"
_TAKEN = "source string, taken_to timestamp"


def _day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def ingest_changes(chunks: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """What each ingest of a source inserted, updated and deleted against the ingest before it.

    `taken` names the last ingest of each source whose changes are known: only later ones are compared.
    Of rows that share a key within an ingest, the least content counts.
    """
    if taken is None:
        rows = chunks.withColumn("taken_to", F.lit(None).cast("timestamp"))
    else:
        # The last known ingest is read again, as the older side of the next one.
        rows = chunks.join(taken, "source", "left").where("taken_to is null or ingested_at >= taken_to")
    in_time = Window.partitionBy("source").orderBy("ingested_at")
    ingests = rows.select("source", "ingested_at").distinct().withColumn("next_at", F.lead("ingested_at").over(in_time))
    held = rows.groupBy("source", "ingested_at", "taken_to", "chunk_id").agg(F.min("content").alias("content"))
    is_new = F.col("taken_to").isNull() | (F.col("ingested_at") > F.col("taken_to"))
    # Each chunk is the newer side of its own ingest and the older side of the next one.
    sides = F.array(
        F.struct(F.when(is_new, F.col("ingested_at")).alias("at"), F.lit(True).alias("newer"), F.col("content").alias("text"), F.lit(None).cast("string").alias("hash")),
        F.struct(F.col("next_at").alias("at"), F.lit(False).alias("newer"), F.lit(None).cast("string").alias("text"), sha256_hex("content").alias("hash")),
    )
    both = (
        held.join(ingests, ["source", "ingested_at"])
        .select("source", "chunk_id", F.explode(sides).alias("side"))
        .where("side.at is not null")
        .groupBy("source", "chunk_id", F.col("side.at").alias("changed_at"))
        .agg(
            F.bool_or("side.newer").alias("now"),
            F.bool_and("side.newer").alias("only_now"),
            F.max("side.text").alias("content"),
            F.max("side.hash").alias("old_hash"),
        )
    )
    kind = (
        F.when(F.col("only_now"), "insert")
        .when(~F.col("now"), "delete")
        .when(~sha256_hex("content").eqNullSafe(F.col("old_hash")), "update")
    )
    return both.withColumn("change_type", kind).where("change_type is not null").select(*FEED_COLUMNS)


def _runs(spark: SparkSession, path: str) -> list[str]:
    return [os.path.basename(p) for p in finished_folders(spark, os.path.join(path, "taken", "run=*"))]


def update_feed(chunks: DataFrame, path: str) -> None:
    """Add the changes of all ingests that the feed has not taken up yet; its earlier rows stay as they are.

    Ingests are taken in order of time: one stamped earlier than its source's last known ingest is not
    added, as the rows after it rest on what came before them.
    """
    spark = chunks.sparkSession
    runs = [os.path.join(path, "taken", run) for run in _runs(spark, path)]
    taken = spark.read.schema(_TAKEN).parquet(*runs).groupBy("source").agg(F.max("taken_to").alias("taken_to")) if runs else None
    run = f"run=r{uuid.uuid4().hex}"
    changes = ingest_changes(chunks, taken).withColumn("day", _day(F.col("changed_at")))
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(os.path.join(path, "changes", run))
    last = chunks.groupBy("source").agg(F.max("ingested_at").alias("last"))
    if taken is not None:
        last = last.join(taken, "source", "left").where("taken_to is null or last > taken_to")
    last.select("source", F.col("last").alias("taken_to")).write.parquet(os.path.join(path, "taken", run))


def changes_since(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The changes after a time (a datetime or text; all if None); only the days from then on are read."""
    folders = [os.path.join(path, "changes", run) for run in _runs(spark, path)]
    if not folders:
        return spark.createDataFrame([], _CHANGES).select(*FEED_COLUMNS)
    changes = spark.read.schema(_CHANGES).option("basePath", os.path.join(path, "changes")).parquet(*folders)
    if since is not None:
        start = F.lit(since).cast("timestamp")
        changes = changes.where((F.col("day") >= _day(start)) & (F.col("changed_at") > start))
    return changes.select(*FEED_COLUMNS)
