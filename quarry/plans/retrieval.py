"""Retrieval jobs: exact and approximate nearest passages for stored question vectors."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import ANSWER_K, INDEX_MODEL_ID, INDEX_WIDTH, PROBE_K, SNIPPET_CHARS
from quarry.functions.format import score_text
from quarry.functions.text import left_chars
from quarry.operators import index as ix
from quarry.operators import keywords, search_store
from quarry.operators.answering import QKEYS, index_questions, retrieve, retrieve_by_text
from quarry.operators.chunk_table import CHUNK_COLUMNS, current_chunks
from quarry.operators.knn import kmeans_cells, knn_join, unit_vectors
from quarry.plans.logs import CLEAN_QUESTIONS_SQL
from quarry.session import checkpoint_root, load, materialize, new_work_dir
from quarry.sources.requests import clean_questions


def _inputs(spark: SparkSession, folder: str):
    live = ix.live_index(load(spark, folder, "index_entries").select(*ix.ENTRY_COLUMNS))
    current = current_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS))
    questions = index_questions(load(spark, folder, "question_vectors"))
    return questions, live, current


def hits(spark: SparkSession, folder: str, k: int = ANSWER_K) -> DataFrame:
    """Top-k live passages per stored question vector of the index model, with source and current text."""
    questions, live, current = _inputs(spark, folder)
    return retrieve(questions, live, current, k)


def knn_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four nearest live passages per question vector, by exact cosine."""
    return hits(spark, folder)


def format_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit rendered for people: score to four places, source and a 200-character snippet."""
    h = hits(spark, folder)
    return h.select(
        *QKEYS, "rank", "source", score_text("score").alias("score_text"), left_chars("content", SNIPPET_CHARS).alias("snippet")
    )


def _one_question(questions: DataFrame, request_id: int | None, record_pos: int | None) -> DataFrame:
    if request_id is None:
        # The default probe question: the least key among the index model's question vectors.
        return questions.orderBy(*QKEYS).limit(1)
    return questions.where((F.col("request_id") == request_id) & (F.col("record_pos") == record_pos))


def similarity_search(
    spark: SparkSession, folder: str, request_id: int | None = None, record_pos: int | None = None, n: int = PROBE_K
) -> DataFrame:
    """The n passages most similar to one stored question vector."""
    questions, live, current = _inputs(spark, folder)
    h = retrieve(_one_question(questions, request_id, record_pos), live, current, n)
    return h.select("rank", "chunk_id", "source", "content", "score")


def search_probe(
    spark: SparkSession, folder: str, request_id: int | None = None, record_pos: int | None = None
) -> DataFrame:
    """Smoke test: three hits for one query rendered as score, source and snippet."""
    h = similarity_search(spark, folder, request_id, record_pos, PROBE_K)
    return h.select("rank", "source", score_text("score").alias("score_text"), left_chars("content", SNIPPET_CHARS).alias("snippet"))


def search_by_text(spark: SparkSession, folder: str, texts: list[str] | None = None, n: int = PROBE_K, embedder=None) -> DataFrame:
    """The n closest current passages of every distinct query text (default: all logged questions)."""
    if texts is None:
        asked = clean_questions(load(spark, folder, "ask_requests")).select("query").distinct()
    else:
        asked = spark.createDataFrame([(t,) for t in texts], "query string").distinct()
    current = current_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS))
    h = retrieve_by_text(asked, current, n, ["query"], embedder)
    return h.select("query", "rank", "chunk_id", "source", "content", "score")


def keyword_search(spark: SparkSession, folder: str, k: int = ANSWER_K) -> DataFrame:
    """The passages that best match each distinct question by its exact words."""
    questions = clean_questions(load(spark, folder, "ask_requests"))
    current = materialize(current_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS)), "passages")
    return keywords.keyword_search(questions, current, k)


def never_retrieved_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Searchable live entries that no question retrieves in its top four."""
    questions, live, current = _inputs(spark, folder)
    h = retrieve(questions, live, current)
    cands = ix.searchable(live)
    return cands.join(h.select("chunk_id"), "chunk_id", "left_anti").select("chunk_id", "source", "sync_id")


def source_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: hits, distinct questions and rank-1 hits."""
    h = hits(spark, folder)
    return h.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct(*QKEYS).alias("n_questions"),
        F.count_if(F.col("rank") == 1).alias("n_top"),
    )


def retrieval_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: hit count, top and fourth score, and the margin between the first two."""
    questions, live, current = _inputs(spark, folder)
    h = retrieve(questions, live, current)
    per = h.groupBy(*QKEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.max(F.when(F.col("rank") == 1, F.col("score"))).alias("top_score"),
        F.max(F.when(F.col("rank") == 2, F.col("score"))).alias("second"),
        F.max(F.when(F.col("rank") == 4, F.col("score"))).alias("fourth_score"),
    )
    return questions.select(*QKEYS).join(per, QKEYS, "left").select(
        *QKEYS,
        F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits"),
        "top_score",
        "fourth_score",
        (F.col("top_score") - F.col("second")).alias("margin"),
    )


def embedding_self_knn(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Four nearest other vectors of every vector of the most common width."""
    emb = load(spark, folder, "embeddings").where(F.col("embedding").isNotNull())
    widths = emb.groupBy(F.size("embedding").alias("w")).count()
    top = widths.orderBy(F.desc("count"), F.desc("w")).first()
    if top is None:
        return spark.createDataFrame([], "vec_id bigint, rank int, neighbor_id bigint, score double")
    vecs = emb.where(F.size("embedding") == top["w"]).select("vec_id", "embedding")
    h = knn_join(vecs, vecs.withColumnRenamed("vec_id", "neighbor_id"), k, ["vec_id"], "neighbor_id", exclude_self=True)
    return h.select("vec_id", "rank", "neighbor_id", "score")


# ----- approximate search ------------------------------------------------------

def _cells(live: DataFrame, k: int, model_id: str = INDEX_MODEL_ID, width: int = INDEX_WIDTH, fixed_point: bool = True):
    cands = ix.searchable(live, model_id, width).select("chunk_id", "embedding")
    return kmeans_cells(unit_vectors(cands), "chunk_id", k, fixed_point=fixed_point)


def cluster_index_vectors(spark: SparkSession, folder: str, k: int = 16) -> DataFrame:
    """Live index vectors (unit length) in k-means cells, with their cell's centroid."""
    live = ix.live_index(load(spark, folder, "index_entries").select(*ix.ENTRY_COLUMNS))
    cells, centroids = _cells(live, k)
    cent = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centroids)], "cell int, centroid array<double>"
    )
    return cells.join(F.broadcast(cent), "cell").select("chunk_id", "cell", "centroid")


def search_store_of(spark: SparkSession, folder: str) -> str:
    """The folder of the search structure that belongs to an index table as its files are now, built if it is absent.

    Searches of the same index share it; a changed table gets another one.
    """
    entries = load(spark, folder, "index_entries")
    files = entries.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(20,0)"))).first()[0]
    path = os.path.join(checkpoint_root(spark), f"search-store-{state or 0}")
    search_store.build(entries, path)
    return path


def ann_join(spark: SparkSession, folder: str, path: str | None = None, nprobe: int | None = None) -> DataFrame:
    """knn_join's answer from the stored search structure, reading only the cells near each question.

    `path` defaults to the structure of this index table, which the first search builds.
    """
    questions, _, current = _inputs(spark, folder)
    found = search_store.search(questions, path or search_store_of(spark, folder), QKEYS, nprobe=nprobe)
    return found.join(current.select("chunk_id", "content"), "chunk_id", "left").select(*QKEYS, "rank", "chunk_id", "source", "content", "score")


def search_stored_index(spark: SparkSession, folder: str, path: str | None = None, built_to: int = 120, nprobe: int | None = None) -> DataFrame:
    """Four near passages per question from a stored search structure.

    The structure is built from the syncs up to `built_to` unless `path` already holds one,
    then takes in the entries of later syncs only.
    """
    entries = load(spark, folder, "index_entries")
    path = path or new_work_dir(spark, "search-store")
    search_store.build(entries.where(F.col("sync_id").cast("bigint") <= built_to), path)
    search_store.update(entries, path)
    questions = index_questions(load(spark, folder, "question_vectors"))
    return search_store.search(questions, path, QKEYS, nprobe=nprobe).select(*QKEYS, "rank", "chunk_id", "score")


def ivf_recall(spark: SparkSession, folder: str, path: str | None = None, probes: tuple[int, ...] = (1, 2, 4, 8, 16)) -> DataFrame:
    """Recall at 4 of the stored search structure against exact search, with wall-clock timings.

    One row for each way of searching (`cells`, `codes`, `bounds`) and number of probed cells.  Timings are
    measured by counting each result, so they include the scan of the tables.
    """
    questions, live, _ = _inputs(spark, folder)
    started = time.perf_counter()
    path = path or search_store_of(spark, folder)
    build_s = time.perf_counter() - started

    def timed(found: DataFrame) -> tuple[DataFrame, float]:
        started = time.perf_counter()
        return materialize(found.select(*QKEYS, "chunk_id"), "recall"), time.perf_counter() - started

    exact, exact_s = timed(knn_join(questions, ix.searchable(live), ANSWER_K, QKEYS, "chunk_id"))
    n_exact = exact.count()
    rows = []
    for name, search in (("cells", search_store.search), ("codes", search_store.search_codes), ("bounds", search_store.search_exactly)):
        for nprobe in probes if name != "bounds" else probes[:1]:
            found, seconds = timed(search(questions, path, QKEYS, nprobe=nprobe))
            n_found = found.join(exact, [*QKEYS, "chunk_id"], "left_semi").count()
            rows.append((name, nprobe, n_exact, n_found, n_found / n_exact if n_exact else None, exact_s, seconds, build_s))
    return spark.createDataFrame(
        rows,
        "search string, nprobe int, n_exact bigint, n_found bigint, recall_at_4 double, exact_seconds double, search_seconds double, build_seconds double",
    )


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

_LIVE = """
SELECT * FROM index_entries
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY sync_id DESC) = 1
"""

_CURRENT = """
SELECT chunk_id, source, content FROM (
  SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
) QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source, chunk_index) = 1
"""

_SCORED = f"""
cands AS (
  SELECT chunk_id, source, sync_id, CAST(embedding AS DOUBLE[]) AS e FROM ({_LIVE})
  WHERE NOT deleted AND model_id = 'embed-base-v2' AND len(embedding) = 64
),
qs AS (
  SELECT DISTINCT request_id, record_pos, CAST(embedding AS DOUBLE[]) AS q FROM question_vectors
  WHERE model_id = 'embed-base-v2' AND len(embedding) = 64
),
pairs AS (
  SELECT request_id, record_pos, chunk_id, source,
         round(CASE WHEN list_dot_product(q, q) = 0 OR list_dot_product(e, e) = 0 THEN 0
                    ELSE list_dot_product(q, e) / (sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(e, e))) END, 6) AS score
  FROM qs CROSS JOIN cands
),
hits AS (
  SELECT request_id, record_pos,
         CAST(row_number() OVER (PARTITION BY request_id, record_pos ORDER BY score DESC, chunk_id) AS INTEGER) AS rank,
         chunk_id, source, score
  FROM pairs QUALIFY rank <= 4
)
"""

KNN_JOIN_SQL = "WITH " + _SCORED + f"""
SELECT h.request_id, h.record_pos, h.rank, h.chunk_id, h.source, cur.content, h.score
FROM hits h LEFT JOIN ({_CURRENT}) cur USING (chunk_id)
"""

FORMAT_HITS_SQL = "WITH " + _SCORED + f"""
SELECT h.request_id, h.record_pos, h.rank, h.source, format('{{:.4f}}', h.score) AS score_text,
       substring(cur.content, 1, 200) AS snippet
FROM hits h LEFT JOIN ({_CURRENT}) cur USING (chunk_id)
"""

NEVER_RETRIEVED_CHUNKS_SQL = "WITH " + _SCORED + """
SELECT chunk_id, source, sync_id FROM cands WHERE chunk_id NOT IN (SELECT chunk_id FROM hits)
"""

SOURCE_CITATION_COUNTS_SQL = "WITH " + _SCORED + """
SELECT source, count(*) AS n_hits, count(DISTINCT (request_id, record_pos)) AS n_questions,
       count(*) FILTER (rank = 1) AS n_top
FROM hits GROUP BY source
"""

RETRIEVAL_CONFIDENCE_SQL = "WITH " + _SCORED + """
SELECT qs.request_id, qs.record_pos, CAST(count(h.rank) AS INTEGER) AS n_hits,
       max(h.score) FILTER (h.rank = 1) AS top_score, max(h.score) FILTER (h.rank = 4) AS fourth_score,
       max(h.score) FILTER (h.rank = 1) - max(h.score) FILTER (h.rank = 2) AS margin
FROM qs LEFT JOIN hits h USING (request_id, record_pos) GROUP BY qs.request_id, qs.record_pos
"""

SIMILARITY_SEARCH_SQL = "WITH " + _SCORED.replace(
    "FROM qs CROSS JOIN cands",
    "FROM (SELECT * FROM qs ORDER BY request_id, record_pos LIMIT 1) CROSS JOIN cands",
).replace("QUALIFY rank <= 4", "QUALIFY rank <= 3") + f"""
SELECT h.rank, h.chunk_id, h.source, cur.content, h.score
FROM hits h LEFT JOIN ({_CURRENT}) cur USING (chunk_id)
"""

SEARCH_PROBE_SQL = "WITH " + _SCORED.replace(
    "FROM qs CROSS JOIN cands",
    "FROM (SELECT * FROM qs ORDER BY request_id, record_pos LIMIT 1) CROSS JOIN cands",
).replace("QUALIFY rank <= 4", "QUALIFY rank <= 3") + f"""
SELECT h.rank, h.source, format('{{:.4f}}', h.score) AS score_text, substring(cur.content, 1, 200) AS snippet
FROM hits h LEFT JOIN ({_CURRENT}) cur USING (chunk_id)
"""

EMBEDDING_SELF_KNN_SQL = """
WITH w AS (
  SELECT len(embedding) AS w FROM embeddings WHERE embedding IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, w DESC LIMIT 1
), v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = (SELECT w FROM w)
), pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id,
         round(CASE WHEN list_dot_product(a.e, a.e) = 0 OR list_dot_product(b.e, b.e) = 0 THEN 0
                    ELSE list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) END, 6) AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
)
SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, score
FROM pairs QUALIFY rank <= 4
"""

KEYWORD_SEARCH_SQL = f"""
WITH p AS (
  SELECT chunk_id, source, content, list_transform(regexp_extract_all(content, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t)) AS t FROM (
    SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
  ) QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source) = 1
), size AS (SELECT count(*) AS n, avg(len(t)) AS mean FROM p),
f AS (SELECT chunk_id, length, term, count(*) AS f FROM (SELECT chunk_id, len(t) AS length, unnest(t) AS term FROM p) GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM f GROUP BY term),
asked AS (
  SELECT DISTINCT query, unnest(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t))) AS term
  FROM ({CLEAN_QUESTIONS_SQL})
), scored AS (
  SELECT query, chunk_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN d USING (term) JOIN f USING (term), size GROUP BY query, chunk_id
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, chunk_id) AS rank, chunk_id, source, content, score
FROM scored JOIN p USING (chunk_id) QUALIFY rank <= 4
"""
