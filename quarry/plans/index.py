"""Jobs over the vector index history (`index_entries`) and the chunk table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import INDEX_MODEL_ID, INDEX_WIDTH
from quarry.functions.text import sha256_hex
from quarry.operators import index as ix
from quarry.operators.chunk_table import CHUNK_COLUMNS, current_chunks, recut_chunks
from quarry.operators.embedding import HashingEmbedder
from quarry.operators.index_table import create_index_table
from quarry.operators.index_table import sync_index_table as sync_named_index
from quarry.operators import withdrawal
from quarry.plans.chunks import REASSEMBLE_DOCUMENTS_SQL
from quarry.session import load, new_work_dir
from quarry.sources.requests import clean_questions


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "index_entries").select(*ix.ENTRY_COLUMNS)


def _entry_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Entries without their vectors: what diffs and status need, so no vector is shuffled."""
    return _entries(spark, folder).drop("embedding")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS))


def latest_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored row of every index key, delete markers included."""
    return ix.latest_entries(_entries(spark, folder))


def live_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index as searchers see it: one live entry per key, deleted keys left out."""
    return ix.live_index(_entries(spark, folder))


def chunk_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys to insert, re-embed or delete to bring the index in line with the chunk table."""
    return ix.chunk_changes(_current(spark, folder), ix.live_index(_entry_keys(spark, folder)))


def index_status(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts (current, indexed, missing, stale, orphaned) and the index state."""
    return ix.index_status(_current(spark, folder), ix.live_index(_entry_keys(spark, folder)))


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Current chunks searches cannot find correctly yet, with the reason."""
    return ix.pending_chunks(_current(spark, folder), ix.live_index(_entry_keys(spark, folder)))


def orphan_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Live entries whose chunk is no longer current."""
    return ix.orphan_index_entries(_current(spark, folder), ix.live_index(_entry_keys(spark, folder)))


def index_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per current source: chunks, searchable chunks, ingest time and the greatest indexing lag."""
    return ix.index_freshness(_current(spark, folder), ix.live_index(_entry_keys(spark, folder)))


def index_model_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per model among live entries: entries, null and all-zero vectors, and vector widths."""
    e = _entries(spark, folder)
    slim = e.select(
        *[c for c in e.columns if c != "embedding"],
        F.when(F.col("embedding").isNotNull(), F.size("embedding")).alias("width"),
        F.forall("embedding", lambda x: x == 0).alias("all_zero"),
    )
    return ix.index_model_audit_of_flags(ix.live_index(slim, extra=["width", "all_zero"]))


def compact_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the live entries to a new table under the checkpoint root and read it back."""
    out = new_work_dir(spark, "compact-index")
    return ix.compact_index(spark, _entries(spark, folder), out)


def embed_chunks(spark: SparkSession, folder: str, embedder=None) -> DataFrame:
    """Vectors of every current chunk with the given model (offline hashing by default)."""
    embedder = embedder or HashingEmbedder()
    cur = _current(spark, folder)
    return cur.select(
        "chunk_id",
        "source",
        sha256_hex("content").alias("content_hash"),
        F.lit(embedder.model_id).alias("model_id"),
        embedder.column(F.col("content")).alias("embedding"),
    )


def index_model(live: DataFrame, model_id: str = INDEX_MODEL_ID) -> tuple[str, int]:
    """The model and vector width the live index uses for `model_id`; fails if mixed."""
    widths = (
        live.where((F.col("model_id") == model_id) & F.col("embedding").isNotNull())
        .select(F.size("embedding").alias("w"))
        .groupBy("w")
        .count()
        .collect()
    )
    if len(widths) != 1:
        raise ValueError(f"index model {model_id!r} has widths {sorted(r['w'] for r in widths)}")
    return model_id, int(widths[0]["w"])


def embed_questions(spark: SparkSession, folder: str, embedder=None, model_id: str = INDEX_MODEL_ID) -> DataFrame:
    """Clean questions embedded with the index's model; refuses a differing model or width."""
    embedder = embedder or HashingEmbedder()
    model, width = index_model(ix.live_index(_entries(spark, folder)), model_id)
    if embedder.model_id != model or embedder.width != width:
        raise ValueError(
            f"question model {embedder.model_id!r}/{embedder.width} differs from the index {model!r}/{width}"
        )
    qs = clean_questions(load(spark, folder, "ask_requests"))
    return qs.select(
        "request_id",
        "record_pos",
        F.lit(embedder.model_id).alias("model_id"),
        embedder.column(F.col("query")).alias("embedding"),
    )


def check_question_vectors(
    spark: SparkSession, folder: str, model_id: str = INDEX_MODEL_ID, width: int = INDEX_WIDTH
) -> DataFrame:
    """Question vectors whose model or width differs from the index's."""
    qv = load(spark, folder, "question_vectors")
    w = F.size("embedding")
    reason = F.when(F.col("model_id") != model_id, "model").when(w != width, "width")
    return (
        qv.select("request_id", "record_pos", "model_id", w.cast("int").alias("width"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["request_id", "record_pos"])
    )


def build_index(spark: SparkSession, folder: str, index_dir: str | None = None, embedder=None) -> DataFrame:
    """Create the index from the current chunks under sync 1, or open it if it exists."""
    index_dir = index_dir or new_work_dir(spark, "vector-index")
    live = ix.build_index(spark, _current(spark, folder), index_dir, embedder)
    return live.select("chunk_id", "source", "content_hash", "model_id", "sync_id", "embedding")


def sync_vector_index(spark: SparkSession, folder: str, index_dir: str | None = None, embedder=None) -> DataFrame:
    """One sync of the stored index with the chunk table; returns the live index after it.

    New entries and delete markers go to `index_dir/sync_id=S`; the stored
    history is read, never rewritten.  The status after the sync is
    `index_status` over the same inputs.
    """
    index_dir = index_dir or new_work_dir(spark, "vector-index")
    live, _ = ix.sync_index(spark, _current(spark, folder), _entries(spark, folder), index_dir, embedder)
    return live.select("chunk_id", "source", "content_hash", "model_id", "sync_id", "embedding")


def sync_index_table(spark: SparkSession, folder: str, name: str | None = None, embedder=None) -> DataFrame:
    """Keep the index under a name in the catalog, bucketed by key, and sync it with the chunk table; returns the live index.

    The first run creates `name` (by default in a database of its own) from the stored history.
    """
    name = name or f"search_{uuid.uuid4().hex[:12]}.index_entries"
    create_index_table(_entries(spark, folder), name)
    sync_named_index(_current(spark, folder), name, embedder)
    return ix.live_index(spark.table(name)).select("chunk_id", "source", "content_hash", "model_id", "sync_id", "embedding")


def rechunk_documents(spark: SparkSession, folder: str, work_dir: str | None = None, embedder=None) -> DataFrame:
    """Re-cut documents of older ingests to the current window, then bring the index in line.

    Writes the new chunks to `<work_dir>/doc_chunks`, old sources that cannot be reassembled to
    `<work_dir>/not_recut` and the sync to `<work_dir>/index`.  Returns all current chunks.
    """
    work = work_dir or new_work_dir(spark, "rechunk")
    recut, kept, broken = recut_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS))
    table = os.path.join(work, "doc_chunks")
    recut.withColumn("ingested_at", F.current_timestamp()).write.parquet(table)
    broken.write.parquet(os.path.join(work, "not_recut"))
    after = spark.read.parquet(table).withColumn("recut", F.lit(True)).unionByName(kept.withColumn("recut", F.lit(False)))
    ix.sync_index(spark, current_chunks(after.drop("recut")), _entries(spark, folder), os.path.join(work, "index"), embedder)
    return after.select("chunk_id", "source", "content", "chunk_index", "recut")


def roll_back_index(spark: SparkSession, folder: str, to_sync: int = 120, index_dir: str | None = None) -> DataFrame:
    """Return the index to what it held after an earlier sync, without embedding anything again."""
    live = ix.roll_back_index(_entries(spark, folder), to_sync, index_dir or new_work_dir(spark, "roll-back"))
    return live.select("chunk_id", "source", "content_hash", "model_id", "sync_id", "embedding")


def withdraw_documents(spark: SparkSession, folder: str, piece: str = "/2019/", work_dir: str | None = None) -> DataFrame:
    """Take every source whose path contains `piece` out of the chunk table and the index; return what each lost.

    Writes `<work_dir>/doc_chunks` without them, delete markers to `<work_dir>/index` and the withdrawal to
    `<work_dir>/withdrawals`, the register that later ingests are given.
    """
    work = work_dir or new_work_dir(spark, "withdraw")
    chunks = load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS)
    parts = [os.path.join(work, name) for name in ("doc_chunks", "index", "withdrawals")]
    return withdrawal.withdraw_documents(chunks, _entries(spark, folder), piece, *parts)


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

LATEST_INDEX_ENTRIES_SQL = """
SELECT chunk_id, source, content_hash, model_id, sync_id, deleted, embedding, synced_at
FROM index_entries
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY sync_id DESC) = 1
"""

LIVE_INDEX_SQL = f"""
SELECT chunk_id, source, content_hash, model_id, sync_id, embedding, synced_at
FROM ({LATEST_INDEX_ENTRIES_SQL}) WHERE NOT deleted
"""

_CURRENT = """
SELECT chunk_id, source, content, chunk_index, ingested_at FROM (
  SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
) QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source, chunk_index) = 1
"""

_DIFF = f"""
WITH cur AS (SELECT chunk_id, source, sha256(content) AS h, ingested_at FROM ({_CURRENT})),
live AS ({LIVE_INDEX_SQL}),
d AS (
  SELECT coalesce(cur.chunk_id, live.chunk_id) AS chunk_id, cur.chunk_id IS NOT NULL AS is_cur,
         live.chunk_id IS NOT NULL AS is_live, cur.source AS cur_source, cur.h AS cur_hash,
         cur.ingested_at AS cur_ingested_at, live.source AS live_source, live.content_hash AS live_hash,
         live.model_id AS live_model, live.sync_id AS live_sync_id,
         coalesce(live.content_hash = cur.h AND live.model_id = 'embed-base-v2', false) AS same
  FROM cur FULL OUTER JOIN live ON cur.chunk_id = live.chunk_id
)
"""

CHUNK_CHANGES_SQL = _DIFF + """
SELECT chunk_id,
       CASE WHEN is_cur AND NOT is_live THEN 'insert' WHEN is_cur THEN 'update' ELSE 'delete' END AS change_type,
       CASE WHEN is_cur THEN cur_source ELSE live_source END AS source,
       CASE WHEN is_cur THEN cur_hash END AS content_hash,
       live_sync_id AS old_sync_id
FROM d WHERE NOT (is_cur AND is_live AND same)
"""

INDEX_STATUS_SQL = _DIFF + """
SELECT count(*) FILTER (is_cur) AS n_current,
       count(*) FILTER (is_cur AND is_live AND same) AS n_indexed,
       count(*) FILTER (is_cur AND NOT is_live) AS n_missing,
       count(*) FILTER (is_cur AND is_live AND NOT same) AS n_stale,
       count(*) FILTER (is_live AND NOT is_cur) AS n_orphaned,
       CASE WHEN count(*) FILTER (NOT (is_cur AND is_live AND same)) = 0
            THEN 'ONLINE_NO_PENDING_UPDATE' ELSE 'ONLINE_PENDING_UPDATE' END AS state
FROM d
"""

PENDING_CHUNKS_SQL = _DIFF + """
SELECT chunk_id, cur_source AS source, cur_ingested_at AS ingested_at,
       CASE WHEN NOT is_live THEN 'missing'
            WHEN live_hash IS DISTINCT FROM cur_hash THEN 'stale_content'
            ELSE 'stale_model' END AS reason,
       live_sync_id
FROM d WHERE is_cur AND NOT same
"""

ORPHAN_INDEX_ENTRIES_SQL = f"""
SELECT chunk_id, source, model_id, sync_id, synced_at FROM ({LIVE_INDEX_SQL}) live
WHERE chunk_id NOT IN (SELECT chunk_id FROM ({_CURRENT}))
"""

INDEX_MODEL_AUDIT_SQL = f"""
SELECT model_id, count(*) AS n_entries, count(*) FILTER (embedding IS NULL) AS n_null,
       CAST(min(len(embedding)) AS INTEGER) AS min_width, CAST(max(len(embedding)) AS INTEGER) AS max_width,
       count(*) FILTER (embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x = 0))) AS n_zero
FROM ({LIVE_INDEX_SQL}) GROUP BY model_id
"""

CHECK_QUESTION_VECTORS_SQL = """
SELECT DISTINCT request_id, record_pos, model_id, CAST(len(embedding) AS INTEGER) AS width,
       CASE WHEN model_id <> 'embed-base-v2' THEN 'model' ELSE 'width' END AS reason
FROM question_vectors WHERE model_id <> 'embed-base-v2' OR len(embedding) <> 64
"""

INDEX_FRESHNESS_SQL = _DIFF.replace(
    "live.sync_id AS live_sync_id,", "live.sync_id AS live_sync_id, live.synced_at AS live_synced_at,"
) + """
SELECT cur_source AS source, count(*) AS n_chunks, count(*) FILTER (same) AS n_searchable,
       min(cur_ingested_at) AS ingested_at,
       max(CASE WHEN same THEN epoch_us(live_synced_at) - epoch_us(cur_ingested_at) END) / 1e6 AS max_lag_s,
       count(*) FILTER (same) = count(*) AS fully_searchable
FROM d WHERE is_cur GROUP BY cur_source
"""

RECHUNK_DOCUMENTS_SQL = f"""
WITH newest AS (
  SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
), docs AS (
  SELECT source, CASE WHEN text = '' THEN [] ELSE string_split(text, ' ') END AS w FROM ({REASSEMBLE_DOCUMENTS_SQL})
  WHERE source IN (SELECT source FROM newest WHERE ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00')
), cuts AS (
  SELECT source, w, unnest(range(0, greatest(1, len(w) - 100), 700)) AS start FROM docs WHERE len(w) > 0
)
SELECT source || '::' || (start // 700) AS chunk_id, source, array_to_string(w[start + 1 : start + 800], ' ') AS content,
       CAST(start // 700 AS VARCHAR) AS chunk_index, true AS recut
FROM cuts
UNION ALL
SELECT chunk_id, source, content, chunk_index, false FROM (
  SELECT * FROM newest WHERE source NOT IN (SELECT source FROM docs)
  QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source, chunk_index) = 1
)
"""

ROLL_BACK_INDEX_SQL = """
WITH touched AS (SELECT chunk_id, max(sync_id) AS last FROM index_entries GROUP BY chunk_id),
then_held AS (
  SELECT * FROM index_entries WHERE sync_id <= 120 QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY sync_id DESC) = 1
)
SELECT chunk_id, source, content_hash, model_id,
       CASE WHEN last > 120 THEN (SELECT max(sync_id) + 1 FROM index_entries) ELSE sync_id END AS sync_id, embedding
FROM then_held JOIN touched USING (chunk_id) WHERE NOT deleted
"""

WITHDRAW_DOCUMENTS_SQL = f"""
WITH r AS (SELECT source, count(*) AS n FROM doc_chunks WHERE contains(source, '/2019/') GROUP BY source),
e AS (SELECT source, count(*) AS n FROM ({LIVE_INDEX_SQL}) WHERE contains(source, '/2019/') GROUP BY source)
SELECT source, coalesce(r.n, 0) AS n_rows, coalesce(e.n, 0) AS n_entries FROM r FULL JOIN e USING (source)
"""
