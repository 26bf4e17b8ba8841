"""Operators over the append-only chunk table.

The table has one row per written chunk: `chunk_id, source, content,
chunk_index (text), ingested_at`.  Every re-ingest of a file appends all its
chunks again, so the current snapshot is the latest ingest of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.defaults import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    LEGACY_CHUNK_OVERLAP,
    LEGACY_CHUNKING_UNTIL,
    PREVIEW_CHARS,
    PREVIEW_ROWS,
)
from quarry.functions.text import has_word, left_chars, sha256_hex, word_count, words
from quarry.operators.chunking import chunk_rows, chunk_text_column
from quarry.session import materialize

CHUNK_COLUMNS = ["chunk_id", "source", "content", "chunk_index", "ingested_at"]


def latest_ingest_rows(chunks: DataFrame) -> DataFrame:
    """Rows written by the latest ingest of their source.

    The per-source maxima are one row per source; AQE broadcasts them when
    their measured size is small and otherwise splits a hot source's
    partition in a skew-aware sort-merge semi join.
    """
    latest = chunks.groupBy("source").agg(F.max("ingested_at").alias("ingested_at"))
    return chunks.join(latest, on=["source", "ingested_at"], how="left_semi")


def current_chunks(chunks: DataFrame) -> DataFrame:
    """One row per chunk_id of the latest ingest of each source.

    Where rows of that ingest share a chunk_id, the least content (code-point
    order) wins.  The min-of-struct aggregate combines map-side, so a key
    repeated many times (line-by-line ingests) is reduced before the shuffle.
    """
    pick = F.min(F.struct("content", "source", "chunk_index", "ingested_at"))
    return (
        latest_ingest_rows(chunks)
        .groupBy("chunk_id")
        .agg(pick.alias("_c"))
        .select("chunk_id", "_c.source", "_c.content", "_c.chunk_index", "_c.ingested_at")
    )


def preview_chunks(chunks: DataFrame, n: int = PREVIEW_ROWS, chars: int = PREVIEW_CHARS) -> DataFrame:
    """The n most recently ingested rows with a short preview (a top-n, planned as
    TakeOrderedAndProject: each task keeps n rows)."""
    top = chunks.orderBy(F.desc("ingested_at"), F.asc("chunk_id"), F.asc("content")).limit(n)
    order = Window.orderBy(F.desc("ingested_at"), F.asc("chunk_id"), F.asc("content"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "source",
        "chunk_index",
        left_chars("content", chars).alias("preview"),
        "ingested_at",
    )


def validate_chunk_table(chunks: DataFrame, max_words: int = CHUNK_SIZE) -> DataFrame:
    """One row per row and broken rule; a narrow map with no shuffle."""
    w = words("content")
    rules = F.array(
        F.when(F.col("chunk_id") != F.concat("source", F.lit("::"), "chunk_index"), F.lit("bad_key")),
        F.when(~F.col("chunk_index").rlike("^(0|[1-9][0-9]*)$"), F.lit("bad_index")),
        F.when(~has_word("content"), F.lit("blank")),
        F.when(F.col("content") != F.array_join(w, " "), F.lit("not_normalized")),
        F.when(F.size(w) > max_words, F.lit("too_long")),
    )
    return (
        chunks.select("chunk_id", "ingested_at", F.explode(rules).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def duplicate_chunk_texts(current: DataFrame) -> DataFrame:
    """Texts held by two or more current chunk_ids, grouped by their SHA-256."""
    return (
        current.select("chunk_id", "source", sha256_hex("content").alias("content_sha256"))
        .groupBy("content_sha256")
        .agg(
            F.count_distinct("chunk_id").alias("n_chunks"),
            F.count_distinct("source").alias("n_sources"),
            F.array_sort(F.collect_set("chunk_id")).alias("chunk_ids"),
        )
        .where(F.col("n_chunks") >= 2)
    )


def source_stats(chunks: DataFrame, current: DataFrame) -> DataFrame:
    """Per source: current chunks and words, ingests, rows and ingest times."""
    history = chunks.groupBy("source").agg(
        F.count_distinct("ingested_at").alias("n_ingests"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    now = current.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.sum(word_count("content")).alias("n_words"),
    )
    return history.join(now, "source", "left").select(
        "source",
        F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "n_ingests",
        "n_rows",
        "first_ingested_at",
        "last_ingested_at",
    )


def chunk_length_profile(current: DataFrame, bucket: int = 100) -> DataFrame:
    """Histogram of current chunk lengths in words.

    The share's denominator is a window over the already aggregated buckets,
    which are few (one per `bucket` words of the longest chunk).
    """
    hist = (
        current.select((F.floor(word_count("content") / bucket) * bucket).cast("bigint").alias("bucket_start"))
        .groupBy("bucket_start")
        .agg(F.count(F.lit(1)).alias("n_chunks"))
    )
    total = F.sum("n_chunks").over(Window.partitionBy())
    return hist.select("bucket_start", "n_chunks", (F.col("n_chunks") / total).alias("share"))


def _overlap_for(ingested_at):
    return F.when(
        ingested_at < F.lit(LEGACY_CHUNKING_UNTIL).cast("timestamp"), F.lit(LEGACY_CHUNK_OVERLAP)
    ).otherwise(F.lit(CHUNK_OVERLAP))


def reassemble_documents(chunks: DataFrame, block: int = 1024) -> DataFrame:
    """Rebuild each current document's words from its chunks, dropping overlaps.

    A source qualifies when the distinct rows of its latest ingest carry
    chunk_index exactly 0..n-1, one row each.  Pieces are concatenated in two
    levels (blocks of `block` chunks, then blocks), so a very long document is
    assembled by many tasks before its final row is built.  That row is not
    shuffled, sorted or joined again, since it may hold a large share of the table.
    """
    rows = latest_ingest_rows(chunks).distinct()
    idx = F.col("chunk_index").try_cast("bigint")  # longer numbers are no index of any chunk
    canonical = F.col("chunk_index").rlike("^(0|[1-9][0-9]*)$") & idx.isNotNull()
    shape = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("chunk_index").alias("n_idx"),
        F.sum(F.when(canonical, 0).otherwise(1)).alias("n_bad"),
        F.min(F.when(canonical, idx)).alias("lo"),
        F.max(F.when(canonical, idx)).alias("hi"),
    )
    good = shape.where(
        (F.col("n_bad") == 0) & (F.col("n") == F.col("n_idx")) & (F.col("lo") == 0) & (F.col("hi") == F.col("n") - 1)
    ).select("source", "n")
    w = words("content")
    skip = F.when(idx == 0, F.lit(0)).otherwise(_overlap_for(F.col("ingested_at")))
    piece = F.slice(w, skip + 1, F.greatest(F.size(w) - skip, F.lit(0)))
    pieces = (
        rows.join(good, "source")
        .select(
            "source",
            "n",
            idx.alias("i"),
            F.array_join(piece, " ").alias("piece"),
            F.size(piece).cast("bigint").alias("k"),
        )
    )
    blocks = (
        pieces.groupBy("source", F.floor(F.col("i") / block).alias("b"))
        .agg(
            F.array_sort(F.collect_list(F.struct("i", "piece"))).alias("ps"),
            F.sum("k").alias("k"),
            F.max("n").alias("n"),
        )
        .select(
            "source",
            "n",
            "b",
            "k",
            F.array_join(F.filter(F.transform("ps", lambda p: p["piece"]), lambda s: s != ""), " ").alias("piece"),
        )
    )
    docs = blocks.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("b", "piece"))).alias("bs"),
        F.sum("k").alias("n_words"),
        F.max("n").alias("n"),
    )
    return docs.select(
        "source",
        F.col("n").cast("bigint").alias("n_chunks"),
        F.col("n_words").cast("bigint"),
        F.array_join(F.filter(F.transform("bs", lambda p: p["piece"]), lambda s: s != ""), " ").alias("text"),
    )


def reingest_history(chunks: DataFrame) -> DataFrame:
    """Every ingest of every source, with how its keys changed from the one before.

    Keys are compared by joining (source, chunk_id, ingest) to the previous
    ingest's keys, so the work spreads by chunk_id even when one source
    holds a large share of the table.
    """
    keys = chunks.groupBy("source", "ingested_at", "chunk_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(sha256_hex("content"))).alias("texts"),
    )
    ingests = keys.groupBy("source", "ingested_at").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")
    )
    by_time = Window.partitionBy("source").orderBy("ingested_at")
    ingests = ingests.select(
        "*",
        F.row_number().over(by_time).cast("int").alias("ingest_no"),
        F.lag("ingested_at").over(by_time).alias("prev_at"),
    )
    nxt = ingests.select("source", F.col("prev_at").alias("ingested_at"), F.col("ingested_at").alias("next_at")).where(
        F.col("ingested_at").isNotNull()
    )
    cur = keys.join(ingests.select("source", "ingested_at", "prev_at"), ["source", "ingested_at"])
    prev = keys.join(nxt, ["source", "ingested_at"]).select(
        "source", F.col("next_at").alias("ingested_at"), "chunk_id", F.col("texts").alias("prev_texts")
    )
    paired = cur.join(prev, ["source", "ingested_at", "chunk_id"], "left")
    per_ingest = paired.groupBy("source", "ingested_at").agg(
        F.sum(F.when(F.col("prev_texts").isNull(), 1).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("prev_texts").isNotNull() & (F.col("prev_texts") != F.col("texts")), 1).otherwise(0)).alias(
            "changed"
        ),
        F.sum(F.when(F.col("prev_texts").isNotNull(), 1).otherwise(0)).alias("kept"),
    )
    prev_size = ingests.select("source", "ingested_at", "prev_at").join(
        ingests.select("source", F.col("ingested_at").alias("prev_at"), F.col("n_keys").alias("prev_keys")),
        ["source", "prev_at"],
        "left",
    )
    return (
        ingests.join(per_ingest, ["source", "ingested_at"])
        .join(prev_size.select("source", "ingested_at", "prev_keys"), ["source", "ingested_at"], "left")
        .select(
            "source",
            "ingested_at",
            "ingest_no",
            F.col("n_rows").cast("bigint"),
            F.col("n_keys").cast("bigint"),
            F.col("added").cast("bigint"),
            (F.coalesce("prev_keys", F.lit(0)) - F.col("kept")).cast("bigint").alias("removed"),
            F.col("changed").cast("bigint"),
        )
    )


def recut_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cut documents of older ingests anew, with the current window, from their chunks alone.

    Returns (recut, kept, broken): the new chunks of old sources, the current
    chunks of all other sources, and the old sources that stay as they are
    because their chunks do not make up a whole document.  No word is lost,
    added or moved.
    """
    latest = latest_ingest_rows(chunks)
    old = latest.where(F.col("ingested_at") < F.lit(LEGACY_CHUNKING_UNTIL).cast("timestamp"))
    docs = materialize(reassemble_documents(old).select("source", "text"), "old-documents")
    recut = chunk_rows(chunk_text_column(docs, "text", keep=["source"]))
    kept = current_chunks(latest.join(docs.select("source"), "source", "left_anti"))
    broken = old.select("source").distinct().join(docs.select("source"), "source", "left_anti")
    return recut, kept, broken
