"""The vector index as a table of the catalog, bucketed by chunk key.

All entries of a key lie in one bucket.  Picking each key's latest entry, and comparing the index with
the chunk table, therefore shuffle no row of the index: only the chunk table's keys and hashes move.
Syncs append to the table; one that broke off has appended nothing, and the next one makes up for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.embedding import HashingEmbedder
from quarry.operators.index import ENTRY_COLUMNS, counted_changes, entries_of_changes, live_index, next_sync_id, observed_entries, report_sync, status_after_sync
from quarry.scratch import Scratch
from quarry.session import quoted_name


def _buckets(spark: SparkSession, name: str) -> int:
    """How many buckets a table has."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name(name)}").where("col_name = 'Num Buckets'").collect()
    if not rows:
        raise ValueError(f"{name} is not bucketed")
    return int(rows[0]["data_type"])


def _append(entries: DataFrame, name: str, buckets: int) -> None:
    # Dealt like the table itself, so that each bucket gets one file.
    dealt = entries.select(*ENTRY_COLUMNS).repartition(buckets, "chunk_id")
    dealt.write.bucketBy(buckets, "chunk_id").format("parquet").mode("append").saveAsTable(name)


def create_index_table(history: DataFrame, name: str, buckets: int | None = None) -> bool:
    """Create `database.table` from an index history; False, and nothing is done, if it is there.

    By default there are as many buckets as the session has shuffle partitions.  With fewer, Spark may
    choose to shuffle the index after all, to keep more tasks busy.
    """
    spark = history.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(name.rsplit('.', 1)[0])}")
    if spark.catalog.tableExists(name):
        return False
    _append(history.withColumn("sync_id", F.col("sync_id").cast("bigint")), name, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return True


def sync_index_table(current: DataFrame, name: str, embedder=None) -> dict[str, int | str]:
    """Bring the named index in line with the current chunks under one new sync; return its status afterwards.

    The counts come from the comparison before the sync and the rows it writes, so nothing is compared twice.
    If nothing has changed, no sync is recorded.
    """
    spark = current.sparkSession
    embedder = embedder or HashingEmbedder()
    scratch = Scratch(spark, "index-sync")
    history = spark.table(name)
    changes, planned = counted_changes(current, live_index(history.drop("embedding")), embedder.model_id, scratch)
    written = {"embedded": 0, "findable": 0, "deleted": 0}
    if planned["insert"] + planned["update"] + planned["delete"]:
        s = next_sync_id(history)
        entries, seen = observed_entries(entries_of_changes(current, changes, s, embedder))
        _append(entries, name, _buckets(spark, name))
        written = seen.get
        report_sync(s, written, status_after_sync(planned, written))
    scratch.drop(changes)
    return status_after_sync(planned, written)
