"""The vector index: an append-only history of entries, read as a live view.

Entries: `chunk_id, source, content_hash, model_id, sync_id, deleted,
embedding, synced_at`, one row per key per sync that changed it.  The live
entry of a key is its row with the greatest sync_id unless that row is a
delete marker.  A sync writes the changed keys under one new sync_id, as a
new Parquet folder, and never rewrites what readers are reading.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.defaults import INDEX_MODEL_ID, INDEX_WIDTH, STATE_PENDING, STATE_UP_TO_DATE
from quarry.functions.text import sha256_hex
from quarry.operators.embedding import HashingEmbedder
from quarry.scratch import Scratch

_log = logging.getLogger(__name__)

ENTRY_COLUMNS = ["chunk_id", "source", "content_hash", "model_id", "sync_id", "deleted", "embedding", "synced_at"]
LIVE_COLUMNS = ["chunk_id", "source", "content_hash", "model_id", "sync_id", "embedding", "synced_at"]


def latest_entries(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The row with the greatest sync_id of every key, delete markers included.

    `max_by` combines map-side, so keys re-synced many times shrink before
    the shuffle; rows equal in (chunk_id, sync_id) are copies.  Only the
    columns present are carried: drop the vectors first when they are not
    needed, since they would otherwise be shuffled.  `extra` names derived
    columns to carry as well.
    """
    cols = [c for c in ENTRY_COLUMNS if c in entries.columns] + list(extra or [])
    return (
        entries.groupBy("chunk_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "chunk_id"]), F.col("sync_id").cast("bigint")).alias("_e"))
        # The key itself, not a copy of it: Spark then knows that the rows are dealt by it, and joins on it need no shuffle.
        .select(*[F.col(c) if c == "chunk_id" else F.col(f"_e.{c}").alias(c) for c in cols])
    )


def live_index(entries: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Live entries: the latest row of each key unless it is a delete marker."""
    return latest_entries(entries, extra).where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        *[c for c in LIVE_COLUMNS if c in entries.columns], *(extra or [])
    )


def entry_lifetimes(entries: DataFrame) -> DataFrame:
    """Every entry with the time in which a search could find it: `since` to before `until` (epoch microseconds).

    An entry is found from its own sync until any later sync of its key, in order of sync_id,
    has run.  Delete markers end the entries before them and are left out.
    """
    later = Window.partitionBy("chunk_id").orderBy(F.desc("sync_no")).rowsBetween(Window.unboundedPreceding, -1)
    rows = entries.withColumn("sync_no", F.col("sync_id").cast("bigint")).dropDuplicates(["chunk_id", "sync_no"])
    rows = rows.withColumn("since", F.unix_micros("synced_at"))
    rows = rows.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(2**63 - 1)))
    return rows.where(~F.coalesce("deleted", F.lit(False)) & (F.col("since") < F.col("until"))).drop("sync_no")


def searchable(live: DataFrame, model_id: str = INDEX_MODEL_ID, width: int = INDEX_WIDTH) -> DataFrame:
    """Live entries of one model and width: the candidates of a search."""
    return live.where((F.col("model_id") == model_id) & (F.size("embedding") == width))


def _diff(current: DataFrame, live: DataFrame) -> DataFrame:
    cur = current.select(
        "chunk_id",
        F.col("source").alias("cur_source"),
        sha256_hex("content").alias("cur_hash"),
        F.col("ingested_at").alias("cur_ingested_at"),
        F.lit(True).alias("is_current"),
    )
    liv = live.select(
        "chunk_id",
        F.col("source").alias("live_source"),
        F.col("content_hash").alias("live_hash"),
        F.col("model_id").alias("live_model"),
        F.col("sync_id").alias("live_sync_id"),
        F.lit(True).alias("is_live"),
    )
    return cur.join(liv, "chunk_id", "full_outer")


def _kind(model_id: str):
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    is_live = F.coalesce(F.col("is_live"), F.lit(False))
    same = (F.col("live_hash") == F.col("cur_hash")) & (F.col("live_model") == F.lit(model_id))
    return (
        F.when(is_cur & ~is_live, "insert")
        .when(is_cur & is_live & ~F.coalesce(same, F.lit(False)), "update")
        .when(~is_cur & is_live, "delete")
        .when(is_cur & is_live, "unchanged")
    )


def chunk_changes(current: DataFrame, live: DataFrame, model_id: str = INDEX_MODEL_ID) -> DataFrame:
    """Keys to insert, re-embed or delete to bring the index in line with the chunks.

    One full outer join on chunk_id of (key, hash) rows: text and vectors stay
    out of the shuffle.
    """
    return _listed(_diff(current, live).withColumn("change_type", _kind(model_id)))


def _listed(diff: DataFrame) -> DataFrame:
    """The changes among compared keys, in the layout of `chunk_changes`."""
    return diff.where(F.col("change_type") != "unchanged").select(
        "chunk_id",
        "change_type",
        F.when(F.col("change_type") == "delete", F.col("live_source")).otherwise(F.col("cur_source")).alias("source"),
        F.when(F.col("change_type") == "delete", F.lit(None)).otherwise(F.col("cur_hash")).alias("content_hash"),
        F.col("live_sync_id").alias("old_sync_id"),
    )


def counted_changes(current: DataFrame, live: DataFrame, model_id: str, scratch: Scratch) -> tuple[DataFrame, dict[str, int]]:
    """`chunk_changes`, written once, and how many keys are of each kind (unchanged ones too), counted on the way."""
    seen = Observation()
    kinds = ["insert", "update", "delete", "unchanged"]
    diff = _diff(current, live).withColumn("change_type", _kind(model_id))
    diff = diff.observe(seen, *[F.count_if(F.col("change_type") == k).alias(k) for k in kinds])
    return scratch.keep(_listed(diff), "changes"), seen.get


def index_status(current: DataFrame, live: DataFrame, model_id: str = INDEX_MODEL_ID) -> DataFrame:
    """One row of counts and a state, computed in one aggregation over the diff."""
    d = _diff(current, live)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    is_live = F.coalesce(F.col("is_live"), F.lit(False))
    indexed = is_cur & is_live & F.coalesce(
        (F.col("live_hash") == F.col("cur_hash")) & (F.col("live_model") == F.lit(model_id)), F.lit(False)
    )
    counts = d.agg(
        F.count_if(is_cur).alias("n_current"),
        F.count_if(indexed).alias("n_indexed"),
        F.count_if(is_cur & ~is_live).alias("n_missing"),
        F.count_if(is_cur & is_live & ~indexed).alias("n_stale"),
        F.count_if(~is_cur & is_live).alias("n_orphaned"),
    )
    ok = (F.col("n_missing") == 0) & (F.col("n_stale") == 0) & (F.col("n_orphaned") == 0)
    return counts.select(
        *[F.col(c).cast("bigint") for c in ["n_current", "n_indexed", "n_missing", "n_stale", "n_orphaned"]],
        F.when(ok, STATE_UP_TO_DATE).otherwise(STATE_PENDING).alias("state"),
    )


def pending_chunks(current: DataFrame, live: DataFrame, model_id: str = INDEX_MODEL_ID) -> DataFrame:
    """Current chunks that searches cannot yet find correctly, with the reason."""
    d = _diff(current, live).where(F.col("is_current"))
    reason = (
        F.when(F.col("is_live").isNull(), "missing")
        .when(F.col("live_hash").isNull() | (F.col("live_hash") != F.col("cur_hash")), "stale_content")
        .when(F.col("live_model").isNull() | (F.col("live_model") != F.lit(model_id)), "stale_model")
    )
    return d.select(
        "chunk_id",
        F.col("cur_source").alias("source"),
        F.col("cur_ingested_at").alias("ingested_at"),
        reason.alias("reason"),
        F.col("live_sync_id").alias("live_sync_id"),
    ).where(F.col("reason").isNotNull())


def index_freshness(current: DataFrame, live: DataFrame, model_id: str = INDEX_MODEL_ID) -> DataFrame:
    """Per current source: chunks, how many are searchable as they are, and the indexing lag.

    A chunk is searchable when its live entry has the current text's hash and
    the index model.  Lag is synced_at minus ingested_at over those chunks, in
    seconds (the greatest, so one slow key shows).
    """
    d = _diff(current, live).where(F.col("is_current"))
    liv = live.select("chunk_id", F.col("synced_at").alias("_synced"))
    ok = F.coalesce((F.col("live_hash") == F.col("cur_hash")) & (F.col("live_model") == F.lit(model_id)), F.lit(False))
    lag = F.unix_micros(F.col("_synced")) - F.unix_micros(F.col("cur_ingested_at"))
    return (
        d.join(liv, "chunk_id", "left")
        .groupBy(F.col("cur_source").alias("source"))
        .agg(
            F.count(F.lit(1)).alias("n_chunks"),
            F.count_if(ok).alias("n_searchable"),
            F.min("cur_ingested_at").alias("ingested_at"),
            (F.max(F.when(ok, lag)) / 1e6).alias("max_lag_s"),
        )
        .withColumn("fully_searchable", F.col("n_searchable") == F.col("n_chunks"))
    )


def orphan_index_entries(current: DataFrame, live: DataFrame) -> DataFrame:
    """Live entries whose chunk is not in the current chunk table."""
    return live.join(current.select("chunk_id"), "chunk_id", "left_anti").select(
        "chunk_id", "source", "model_id", "sync_id", "synced_at"
    )


def index_model_audit(live: DataFrame) -> DataFrame:
    """Models and vector widths the live index mixes, with null and all-zero counts."""
    width = F.size("embedding")
    zero = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x == 0)
    return live.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("embedding").isNull()).alias("n_null"),
        F.min(F.when(F.col("embedding").isNotNull(), width)).cast("int").alias("min_width"),
        F.max(F.when(F.col("embedding").isNotNull(), width)).cast("int").alias("max_width"),
        F.count_if(zero).alias("n_zero"),
    )


def index_model_audit_of_flags(live: DataFrame) -> DataFrame:
    """`index_model_audit` from live rows carrying `width` and `all_zero` instead of vectors."""
    has = F.col("width").isNotNull()
    return live.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(~has).alias("n_null"),
        F.min(F.when(has, F.col("width"))).cast("int").alias("min_width"),
        F.max(F.when(has, F.col("width"))).cast("int").alias("max_width"),
        F.count_if(has & F.coalesce(F.col("all_zero"), F.lit(False))).alias("n_zero"),
    )


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def embed_entries(rows: DataFrame, sync_id: int, embedder, synced_at=None) -> DataFrame:
    """Index entries for chunk rows (`chunk_id, source, content`) under one sync."""
    synced_at = F.current_timestamp() if synced_at is None else synced_at
    return rows.select(
        "chunk_id",
        "source",
        sha256_hex("content").alias("content_hash"),
        F.lit(embedder.model_id).alias("model_id"),
        F.lit(sync_id).cast("bigint").alias("sync_id"),
        F.lit(False).alias("deleted"),
        embedder.column(F.col("content")).alias("embedding"),
        synced_at.alias("synced_at"),
    )


def build_index(spark: SparkSession, current: DataFrame, index_dir: str, embedder=None) -> DataFrame:
    """Create the index from the current chunks under sync 1, unless it exists.

    An existing, committed index is opened and left unchanged.  Returns the
    live view of the index.
    """
    embedder = embedder or HashingEmbedder()
    first = os.path.join(index_dir, "sync_id=1")
    if not _committed(spark, first):
        embed_entries(current, 1, embedder).drop("sync_id").write.mode("overwrite").parquet(first)
    return live_index(read_index(spark, index_dir))


def read_index(spark: SparkSession, index_dir: str, history: DataFrame | None = None) -> DataFrame:
    """All entries of an index folder (partitioned by sync_id), plus an older history."""
    entries = spark.read.option("basePath", index_dir).parquet(os.path.join(index_dir, "sync_id=*")).select(
        *ENTRY_COLUMNS
    )
    return entries if history is None else history.select(*ENTRY_COLUMNS).unionByName(entries)


def delete_markers(keys: DataFrame, sync_id: int, model_id=None) -> DataFrame:
    """Delete markers under one sync for (chunk_id, source) rows, which keep their own model_id unless one is given."""
    return keys.select(
        "chunk_id",
        "source",
        F.lit(None).cast("string").alias("content_hash"),
        (F.col("model_id") if model_id is None else F.lit(model_id)).alias("model_id"),
        F.lit(sync_id).cast("bigint").alias("sync_id"),
        F.lit(True).alias("deleted"),
        F.lit(None).cast("array<float>").alias("embedding"),
        F.current_timestamp().alias("synced_at"),
    )


def sync_entries(current: DataFrame, live: DataFrame, sync_id: int, embedder=None) -> DataFrame:
    """New entries and delete markers of one sync: only inserted and changed keys are embedded."""
    embedder = embedder or HashingEmbedder()
    return entries_of_changes(current, chunk_changes(current, live, embedder.model_id), sync_id, embedder)


def entries_of_changes(current: DataFrame, changes: DataFrame, sync_id: int, embedder) -> DataFrame:
    """The entries and delete markers that carry out a list of changes."""
    upserts = current.join(changes.where(F.col("change_type") != "delete").select("chunk_id"), "chunk_id", "left_semi")
    fresh = embed_entries(upserts.select("chunk_id", "source", "content"), sync_id, embedder)
    deletes = delete_markers(changes.where(F.col("change_type") == "delete"), sync_id, embedder.model_id)
    return fresh.unionByName(deletes)


def observed_entries(entries: DataFrame) -> tuple[DataFrame, Observation]:
    """Entries that are counted while a sync writes them: embedded, findable (with a hash) and deleted."""
    seen = Observation()
    found = ~F.col("deleted") & F.col("content_hash").isNotNull()
    return entries.observe(
        seen, F.count_if(~F.col("deleted")).alias("embedded"), F.count_if(found).alias("findable"), F.count_if("deleted").alias("deleted")
    ), seen


def status_after_sync(planned: dict[str, int], written: dict[str, int]) -> dict[str, int | str]:
    """What `index_status` would report, from the keys compared before a sync and the entries it wrote."""
    n_current = planned["insert"] + planned["update"] + planned["unchanged"]
    status = {
        "n_current": n_current,
        "n_indexed": planned["unchanged"] + written["findable"],
        "n_missing": planned["insert"] + planned["update"] - written["embedded"],
        "n_stale": written["embedded"] - written["findable"],
        "n_orphaned": planned["delete"] - written["deleted"],
    }
    done = not (status["n_missing"] or status["n_stale"] or status["n_orphaned"])
    return status | {"state": STATE_UP_TO_DATE if done else STATE_PENDING}


def report_sync(sync_id: int, written: dict[str, int], status: dict[str, int | str]) -> None:
    """Log a sync; one that leaves the index behind is an error."""
    level = logging.INFO if status["state"] == STATE_UP_TO_DATE else logging.ERROR
    _log.log(level, "sync %d: %d entries embedded, %d keys deleted; %s", sync_id, written["embedded"], written["deleted"], status)


def next_sync_id(history: DataFrame) -> int:
    """1 + the greatest sync_id of a history (one scalar aggregate)."""
    top = history.agg(F.max("sync_id")).first()[0]
    return 1 if top is None else int(top) + 1


def sync_index(
    spark: SparkSession,
    current: DataFrame,
    history: DataFrame,
    index_dir: str,
    embedder=None,
    sync_id: int | None = None,
) -> tuple[DataFrame, int]:
    """Apply one sync: write changed entries and delete markers under a new sync_id.

    `history` is the index as stored so far (older syncs).  The new sync is a
    folder `index_dir/sync_id=S`; a retry with the same S overwrites that
    folder only, so a retried sync rewrites the same sync_id.  Returns the live
    view after the sync and S.
    """
    embedder = embedder or HashingEmbedder()
    s = sync_id if sync_id is not None else next_sync_id(history)
    scratch = Scratch(spark, "index-sync")
    changes, planned = counted_changes(current, live_index(history.drop("embedding")), embedder.model_id, scratch)
    if planned["insert"] + planned["update"] + planned["delete"] == 0:
        scratch.drop(changes)
        _log.info("nothing to sync")
        return live_index(history.select(*ENTRY_COLUMNS)), s
    out = os.path.join(index_dir, f"sync_id={s}")
    entries, seen = observed_entries(entries_of_changes(current, changes, s, embedder))
    entries.drop("sync_id").write.mode("overwrite").parquet(out)
    scratch.drop(changes)
    report_sync(s, seen.get, status_after_sync(planned, seen.get))
    after = history.select(*ENTRY_COLUMNS).unionByName(
        spark.read.parquet(out).withColumn("sync_id", F.lit(s).cast("bigint")).select(*ENTRY_COLUMNS)
    )
    return live_index(after), s


def roll_back_index(history: DataFrame, to_sync: int, index_dir: str) -> DataFrame:
    """Make the live index hold again what it held after sync `to_sync`; returns the live view afterwards.

    Keys that later syncs touched get their entry of that time again, vector included, or a delete marker if
    they had none, all under one new sync in `index_dir`.  Nothing is embedded, and the history is only read.
    If no later sync touched anything, no sync is recorded.
    """
    spark = history.sparkSession
    history = history.select(*ENTRY_COLUMNS).withColumn("sync_id", F.col("sync_id").cast("bigint"))
    then = F.when(F.col("sync_id") <= to_sync, F.col("sync_id"))
    # Keys are judged without their vectors; only the vectors to restore are read after that.
    touched = (
        history.drop("embedding")
        .groupBy("chunk_id")
        .agg(
            F.max("sync_id").alias("last"),
            F.max(then).alias("kept"),
            F.max_by("deleted", then).alias("deleted_then"),
            F.max_by(F.struct("source", "model_id", "deleted"), "sync_id").alias("now"),
        )
        .where(F.col("last") > to_sync)
    )
    if touched.isEmpty():
        return live_index(history)
    s = next_sync_id(history)
    had_entry = F.col("kept").isNotNull() & ~F.coalesce("deleted_then", F.lit(False))
    restored = (
        history.join(touched.where(had_entry).select("chunk_id", F.col("kept").alias("sync_id")), ["chunk_id", "sync_id"], "left_semi")
        .dropDuplicates(["chunk_id"])
        .select(*ENTRY_COLUMNS)
        .withColumns({"sync_id": F.lit(s).cast("bigint"), "synced_at": F.current_timestamp()})
    )
    removed = touched.where(~had_entry & ~F.coalesce("now.deleted", F.lit(False))).select("chunk_id", "now.source", "now.model_id")
    out = os.path.join(index_dir, f"sync_id={s}")
    restored.unionByName(delete_markers(removed, s)).drop("sync_id").write.parquet(out)
    written = spark.read.parquet(out).withColumn("sync_id", F.lit(s).cast("bigint"))
    return live_index(history.unionByName(written.select(*ENTRY_COLUMNS)))


def compact_index(spark: SparkSession, entries: DataFrame, out_dir: str) -> DataFrame:
    """Write the live entries as a new table; the old history is only read."""
    live_index(entries).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
