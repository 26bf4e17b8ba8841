"""Jobs over the shared corpus (`documents`) and its benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import ANSWER_K
from quarry.functions.text import words
from quarry.operators.chunking import chunk_corpus
from quarry.operators.embedding import HashingEmbedder
from quarry.operators.knn import knn_join
from quarry.session import load, materialize, spread


def chunk_shared_documents(spark: SparkSession, folder: str, size: int = 800, overlap: int = 100) -> DataFrame:
    """Every document cut into word chunks: doc_id, chunk_index, content, n_words."""
    return chunk_corpus(spread(load(spark, folder, "documents")), size, overlap)


def gold_chunks(chunks: DataFrame, items: DataFrame) -> DataFrame:
    """Chunks whose word sequence contains an item's word sequence as a contiguous run.

    Each item is anchored on its rarest word (fewest chunks containing it),
    so only chunks holding that word are compared, by substring test on the
    space-joined words.  No item is paired with the whole corpus.
    """
    item_words = items.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    item_text = item_words.select("item_id", F.array_join("w", " ").alias("item_text"))
    vocab = item_words.select("item_id", F.explode(F.array_distinct("w")).alias("word"))
    # (chunk, word) rows for words some item uses; read twice below, so written once.
    chunk_word_lists = F.col("words") if "words" in chunks.columns else words("content")
    chunk_words = materialize(
        chunks.select("doc_id", "chunk_index", F.explode(F.array_distinct(chunk_word_lists)).alias("word")).join(
            vocab.select("word").distinct(), "word", "left_semi"
        ),
        "chunk-words",
    )
    freq = chunk_words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    anchors = (
        vocab.join(freq, "word", "left")
        .groupBy("item_id")
        .agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "word")).alias("_a"))
        .select("item_id", F.col("_a.word").alias("word"), F.col("_a.df").alias("df"))
        .where(F.col("df") > 0)
    )
    pairs = anchors.join(chunk_words, "word").select("item_id", "doc_id", "chunk_index")
    return (
        pairs.join(item_text, "item_id")
        .join(chunks.select("doc_id", "chunk_index", "content"), ["doc_id", "chunk_index"])
        .where(F.contains(F.concat(F.lit(" "), "content", F.lit(" ")), F.concat(F.lit(" "), "item_text", F.lit(" "))))
        .select("item_id", "doc_id", "chunk_index")
    )


def benchmark_gold_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus chunks that contain a benchmark passage's words as a contiguous run: retrieval ground truth."""
    # The chunks are read three times (word statistics, anchors, verification): write them once.
    chunks = materialize(chunk_corpus(spread(load(spark, folder, "documents")), with_words=True), "corpus-chunks")
    return gold_chunks(chunks, load(spark, folder, "benchmark"))


def _item_hits(spark: SparkSession, folder: str, k: int, embedder):
    """Per benchmark item with a gold chunk: whether its top-k retrieval finds one, and the gold documents."""
    chunks = materialize(chunk_corpus(spread(load(spark, folder, "documents"))), "corpus-chunks")
    items = load(spark, folder, "benchmark").where(F.size(words("text")) > 0)
    gold = gold_chunks(chunks, items)
    keyed = chunks.select(
        F.concat_ws("::", F.col("doc_id").cast("string"), F.col("chunk_index").cast("string")).alias("chunk_key"),
        embedder.column(F.col("content")).alias("embedding"),
    )
    qs = items.select("item_id", embedder.column(F.col("text")).alias("embedding"))
    hits = knn_join(qs, keyed, k, ["item_id"], "chunk_key")
    gold_keys = gold.select(
        "item_id",
        F.concat_ws("::", F.col("doc_id").cast("string"), F.col("chunk_index").cast("string")).alias("chunk_key"),
    )
    found = hits.join(gold_keys, ["item_id", "chunk_key"], "left_semi").select("item_id").distinct()
    per_item = (
        gold_keys.select("item_id").distinct().withColumn("has_gold", F.lit(True))
        .join(found.withColumn("hit", F.lit(True)), "item_id", "left")
    )
    return per_item, gold


def retrieval_hit_rate(spark: SparkSession, folder: str, k: int = ANSWER_K, embedder=None) -> DataFrame:
    """Share of benchmark passages with a gold chunk whose top-k retrieval finds one.

    Chunks and passages are embedded with the same model (the offline
    hashing embedder by default) and joined by exact cosine top-k.
    """
    per_item, _ = _item_hits(spark, folder, k, embedder or HashingEmbedder())
    return per_item.agg(
        F.count(F.lit(1)).alias("n_items_with_gold"),
        F.count_if(F.col("hit").isNotNull()).alias("n_hit"),
    ).select(
        F.lit(k).alias("k"),
        "n_items_with_gold",
        "n_hit",
        (F.col("n_hit") / F.col("n_items_with_gold")).alias("hit_rate"),
    )


def retrieval_hit_rate_by_language(spark: SparkSession, folder: str, k: int = ANSWER_K, embedder=None) -> DataFrame:
    """The hit rate at k split by the language of the documents holding each passage's gold chunks.

    An item counts once under each language among its gold documents.
    """
    per_item, gold = _item_hits(spark, folder, k, embedder or HashingEmbedder())
    langs = gold.join(load(spark, folder, "documents").select("doc_id", "lang"), "doc_id").select("item_id", "lang").distinct()
    return (
        per_item.join(langs, "item_id")
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("n_items_with_gold"), F.count_if(F.col("hit").isNotNull()).alias("n_hit"))
        .select(
            "lang",
            F.lit(k).alias("k"),
            "n_items_with_gold",
            "n_hit",
            (F.col("n_hit") / F.col("n_items_with_gold")).alias("hit_rate"),
        )
    )


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

WS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

CHUNK_SHARED_DOCUMENTS_SQL = f"""
WITH d AS (SELECT doc_id, regexp_extract_all(text, '[^{WS}]+') AS w FROM documents),
c AS (SELECT doc_id, w, len(w) AS n FROM d WHERE len(w) > 0),
s AS (
  SELECT doc_id, w, unnest(range(0, CASE WHEN n - 101 >= 0 THEN (n - 101) // 700 + 1 ELSE 1 END)) AS i FROM c
)
SELECT doc_id, CAST(i AS BIGINT) AS chunk_index,
       array_to_string(w[700 * i + 1 : 700 * i + 800], ' ') AS content,
       CAST(len(w[700 * i + 1 : 700 * i + 800]) AS BIGINT) AS n_words
FROM s
"""

BENCHMARK_GOLD_CHUNKS_SQL = f"""
WITH ch AS ({CHUNK_SHARED_DOCUMENTS_SQL}),
it AS (
  SELECT item_id, array_to_string(regexp_extract_all(text, '[^{WS}]+'), ' ') AS t FROM benchmark
  WHERE len(regexp_extract_all(text, '[^{WS}]+')) > 0
)
SELECT it.item_id, ch.doc_id, ch.chunk_index FROM it JOIN ch
  ON contains(' ' || ch.content || ' ', ' ' || it.t || ' ')
"""
