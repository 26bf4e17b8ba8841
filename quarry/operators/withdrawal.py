"""Withdrawn documents: out of the chunk table, out of the index, and kept out of later ingests.

A withdrawal names a piece of path; every source that contains it, case included, is withdrawn.
The register of withdrawals is a folder with one small table for each of them.  Ingests that are
given the register pass over the files that it names, from their next batch on.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.session import finished_folders


def register_withdrawal(spark: SparkSession, register: str, piece: str) -> None:
    """Note a withdrawal, so that ingests with this register leave out what it names."""
    if not piece:
        raise ValueError("an empty piece of path would withdraw every document")
    row = spark.range(1).select(F.lit(piece).alias("piece"), F.current_timestamp().alias("withdrawn_at"))
    row.write.parquet(os.path.join(register, uuid.uuid4().hex))


def without_withdrawn(rows: DataFrame, register: str | None, path: str = "path") -> DataFrame:
    """Rows whose path no withdrawal names.  The register has one row for each withdrawal, not for each document."""
    spark = rows.sparkSession
    folders = finished_folders(spark, os.path.join(register, "*")) if register else []
    if not folders:
        return rows
    pieces = sorted({r.piece for r in spark.read.schema("piece string").parquet(*folders).collect()})
    named = reduce(lambda a, b: a | b, [F.contains(F.col(path), F.lit(p)) for p in pieces])
    return rows.where(~F.coalesce(named, F.lit(False)))


def withdraw_documents(chunks: DataFrame, history: DataFrame, piece: str, table_dir: str, index_dir: str, register: str) -> DataFrame:
    """Withdraw every source that contains `piece`; return what each of them lost: source, n_rows, n_entries.

    The withdrawal is registered first, so an ingest that runs meanwhile cannot bring a document back.  The
    chunk table without the withdrawn sources goes to `table_dir`, a new folder.  Their live entries
    get delete markers under one new sync in `index_dir`; the index history is only read.
    """
    spark = chunks.sparkSession
    register_withdrawal(spark, register, piece)
    named = F.coalesce(F.contains(F.col("source"), F.lit(piece)), F.lit(False))
    chunks.where(~named).write.parquet(table_dir)
    live = ix.live_index(history.drop("embedding")).where(named)
    sync_id = ix.next_sync_id(history)
    markers = os.path.join(index_dir, f"sync_id={sync_id}")
    gone = live.select("chunk_id", "source")
    if not gone.isEmpty():
        ix.delete_markers(live, sync_id).drop("sync_id").write.parquet(markers)
        gone = spark.read.parquet(markers)
    lost_rows = chunks.where(named).groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    lost_entries = gone.groupBy("source").agg(F.count(F.lit(1)).alias("n_entries"))
    return lost_rows.join(lost_entries, "source", "full_outer").select(
        "source", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_entries", F.lit(0)).alias("n_entries")
    )
