"""Keep the vector index in step with the chunk table as it is appended to.

The stream tells which sources have changed; their current version is read
from the chunk table itself, so a batch that holds only part of an ingest, or
an older one, neither deletes nor re-embeds a current chunk.  Each micro-batch
N syncs its sources under sync_id S = base + N + 1; sources that are still to
come keep their entries and stay searchable.  Entries go to
`<index>/sync_id=S` with overwrite, so a retried batch rewrites the same sync.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.chunk_table import CHUNK_COLUMNS, current_chunks
from quarry.operators.embedding import HashingEmbedder
from quarry.operators.index import ENTRY_COLUMNS, live_index, next_sync_id, sync_entries
from quarry.session import materialize
from quarry.streaming.common import exists


def index_history(history: DataFrame, index_dir: str, before: int | None = None) -> DataFrame:
    """Stored history plus the syncs written under `index_dir` (those below `before`)."""
    spark = history.sparkSession
    h = history.select(*ENTRY_COLUMNS)
    if not exists(spark, index_dir):
        return h
    synced = spark.read.schema(h.schema).parquet(index_dir)
    if before is not None:
        synced = synced.where(F.col("sync_id") < before)
    return h.unionByName(synced.select(*ENTRY_COLUMNS))


def sync_batch(batch: DataFrame, batch_id: int, table: Callable[[], DataFrame], history: DataFrame, base_sync: int, index_dir: str, embedder) -> None:
    """Sync the sources that a micro-batch touches."""
    s = base_sync + batch_id + 1
    live = live_index(index_history(history, index_dir, before=s).drop("embedding"))
    touched = batch.select("source").distinct()
    current = current_chunks(table().select(*CHUNK_COLUMNS).join(touched, "source", "left_semi"))
    scope_live = live.join(touched, "source", "left_semi").unionByName(
        live.join(current.select("chunk_id"), "chunk_id", "left_semi")
    ).dropDuplicates(["chunk_id"])
    entries = sync_entries(current, scope_live, s, embedder)
    entries.drop("sync_id").write.mode("overwrite").parquet(os.path.join(index_dir, f"sync_id={s}"))


def delete_vanished_sources(table: DataFrame, history: DataFrame, index_dir: str, embedder=None) -> None:
    """Once the stream has caught up, delete live keys of sources that the chunk table no longer has.

    No batch touches such sources.  The markers join the last sync; run again, it finds nothing to delete.
    """
    spark = history.sparkSession
    last = index_history(history, index_dir).agg(F.max("sync_id")).first()[0]
    written = exists(spark, index_dir) and last is not None and exists(spark, os.path.join(index_dir, f"sync_id={last}"))
    s = int(last) if written else next_sync_id(history)
    gone = live_index(index_history(history, index_dir).drop("embedding"))
    gone = gone.join(table.select("source").distinct(), "source", "left_anti").join(table.select("chunk_id").distinct(), "chunk_id", "left_anti")
    none = table.select(*CHUNK_COLUMNS).where(F.lit(False))
    markers = materialize(sync_entries(none, gone, s, embedder), "vanished-sources")
    if not markers.isEmpty():
        markers.drop("sync_id").write.mode("append").parquet(os.path.join(index_dir, f"sync_id={s}"))


def start_sync(
    chunk_stream: DataFrame,
    table: Callable[[], DataFrame],
    history: DataFrame,
    index_dir: str,
    checkpoint_dir: str,
    embedder=None,
    trigger: dict | None = None,
):
    """Start the continuous sync of a chunk-table stream into an index folder.

    `table` reads the chunk table as it stands; every batch calls it.
    """
    embedder = embedder or HashingEmbedder()
    top = history.agg(F.max("sync_id")).first()[0]
    base = 0 if top is None else int(top)
    trigger = trigger or {"availableNow": True}
    return (
        chunk_stream.writeStream.foreachBatch(
            lambda df, bid: sync_batch(df, bid, table, history, base, index_dir, embedder)
        )
        .option("checkpointLocation", os.path.join(checkpoint_dir, "stream"))
        .trigger(**trigger)
        .start()
    )
