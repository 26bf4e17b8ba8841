"""Overlapping word chunks, computed with array functions inside the JVM.

Chunk i of a text with n words holds words [i*step, min(i*step + size, n)),
step = size - overlap, for i = 0 and every i*step <= n - overlap - 1, so no
chunk is made only of overlap: 800 words give one chunk, 801 give 800 and 101.
Words are rejoined with single spaces, so line breaks are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.defaults import CHUNK_OVERLAP, CHUNK_SIZE
from quarry.functions.text import words


def check_window(size: int, overlap: int) -> None:
    if not (isinstance(size, int) and isinstance(overlap, int)):
        raise ValueError("chunk size and overlap must be integers")
    if size < 1 or overlap < 0 or overlap >= size:
        raise ValueError(f"need 0 <= overlap < size, got size={size}, overlap={overlap}")


def chunk_count(word_array: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Number of chunks of a word array (0 for an empty or NULL array)."""
    check_window(size, overlap)
    step = size - overlap
    n = F.coalesce(F.size(word_array), F.lit(0))
    tail = F.floor(F.greatest(n - overlap - 1, F.lit(0)) / step).cast("int")
    return F.when(n > 0, tail + 1).otherwise(F.lit(0))


def explode_chunks(
    df: DataFrame,
    words_col: str = "words",
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per chunk of each row's word array.

    Adds `chunk_no` (int, zero-based), `content` (the chunk's words joined by
    single spaces) and `n_words`.  Columns in `keep` are carried along.  Rows
    with no words give no rows.  The generator stays in the same codegen stage
    as the scan: no shuffle and no Python.
    """
    check_window(size, overlap)
    step = size - overlap
    keep = keep if keep is not None else [c for c in df.columns if c != words_col]
    w = F.col(words_col)
    n_chunks = chunk_count(w, size, overlap)
    # Rows without words get a NULL array of starts, which explodes to nothing.  No
    # separate filter: pushing one below the split would evaluate the regex again.
    starts = F.when(n_chunks > 0, F.sequence(F.lit(0), n_chunks - 1))
    exploded = df.select(*keep, w.alias("_w"), F.explode(starts).alias("chunk_no"))
    piece = F.slice(F.col("_w"), F.col("chunk_no") * step + 1, size)
    return exploded.select(
        *keep,
        F.col("chunk_no"),
        F.array_join(piece, " ").alias("content"),
        F.size(piece).cast("bigint").alias("n_words"),
    )


def chunk_text_column(
    df: DataFrame,
    text_col: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    keep: list[str] | None = None,
) -> DataFrame:
    """Split a text column into words and explode its chunks (see `explode_chunks`)."""
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    with_words = df.select(*keep, words(F.col(text_col)).alias("_words"))
    return explode_chunks(with_words, "_words", size, overlap, keep)


def chunk_rows(chunks: DataFrame, source_col: str = "source") -> DataFrame:
    """Give chunks their key and the chunk table's text-typed index.

    chunk_index is the zero-based position as decimal text ("10" sorts before
    "2", as in the table); chunk_id is `source + "::" + chunk_index`.
    """
    idx = F.col("chunk_no").cast("string")
    return chunks.select(
        F.concat(F.col(source_col), F.lit("::"), idx).alias("chunk_id"),
        F.col(source_col).alias("source"),
        F.col("content"),
        idx.alias("chunk_index"),
        *[c for c in chunks.columns if c not in {source_col, "content", "chunk_no", "n_words", "chunk_id", "chunk_index"}],
    )


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Documents (`source`, `content`, extra columns) to chunk-table rows."""
    chunks = chunk_text_column(docs, "content", size, overlap)
    return chunk_rows(chunks)


def chunk_corpus(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, with_words: bool = False
) -> DataFrame:
    """Chunks of a corpus table keyed by doc_id: doc_id, chunk_index, content, n_words.

    `with_words` also returns each chunk's word array as `words`, for jobs
    that would otherwise split the chunk text again.
    """
    check_window(size, overlap)
    step = size - overlap
    with_w = documents.select("doc_id", words(F.col("text")).alias("_words"))
    chunks = explode_chunks(with_w, "_words", size, overlap, keep=["doc_id"])
    cols = ["doc_id", F.col("chunk_no").cast("bigint").alias("chunk_index"), "content", "n_words"]
    if not with_words:
        return chunks.select(*cols)
    # Re-slice from the document's words carried through the generator (no second split).
    exploded = with_w.select(
        "doc_id",
        F.col("_words").alias("_w"),
        F.explode(F.when(chunk_count(F.col("_words"), size, overlap) > 0,
                         F.sequence(F.lit(0), chunk_count(F.col("_words"), size, overlap) - 1))).alias("chunk_no"),
    )
    piece = F.slice(F.col("_w"), F.col("chunk_no") * step + 1, size)
    return exploded.select(
        "doc_id",
        F.col("chunk_no").cast("bigint").alias("chunk_index"),
        F.array_join(piece, " ").alias("content"),
        F.size(piece).cast("bigint").alias("n_words"),
        piece.alias("words"),
    )
