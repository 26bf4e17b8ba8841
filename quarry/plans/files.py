"""Jobs over landed files (the `file_drops` listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import chunking
from quarry.operators import document_changes as changes
from quarry.sources import files
from quarry.session import load, spread


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "file_drops").select("path", "modification_time", "length", "content")


def read_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readable arrivals with the binary file source's columns."""
    return files.readable_arrivals(_listing(spark, folder))


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Readable arrivals as documents stamped with the batch's processing time."""
    return files.decode_documents(_listing(spark, folder))


def drop_empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readable arrivals that hold at least one word."""
    return files.drop_empty_documents(_listing(spark, folder))


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable arrival's words, split exactly as Python's str.split() does."""
    return files.document_words(_listing(spark, folder))


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest readable arrival of every path, with how many times the path arrived."""
    return files.latest_file_versions(_listing(spark, folder))


def file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals that cannot be ingested cleanly, with the first reason (hidden, empty, blank, invalid_utf8)."""
    return files.file_quarantine(_listing(spark, folder))


def file_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable path: arrivals, distinct versions, first and last modification, and whether it was edited."""
    return files.file_edit_history(_listing(spark, folder))


def chunk_documents(spark: SparkSession, folder: str, size: int = 800, overlap: int = 100) -> DataFrame:
    """The latest version of every readable file, cut into keyed chunks."""
    chunking.check_window(size, overlap)
    latest = files.latest_file_versions(_listing(spark, folder))
    docs = spread(latest).select("path", files.decoded_text("content").alias("text"))
    chunks = chunking.chunk_text_column(docs, "text", size, overlap, keep=["path"])
    return chunking.chunk_rows(chunks, "path").select("chunk_id", "source", "content", "chunk_index")


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each edit of a landed file added and removed, to answer what changed in a document."""
    return changes.document_changes(_listing(spark, folder))


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

_READABLE = """
SELECT * FROM file_drops
WHERE length > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
"""

READ_FILE_ARRIVALS_SQL = f"SELECT path, modification_time, length, content FROM ({_READABLE})"

LATEST_FILE_VERSIONS_SQL = f"""
SELECT path, modification_time, length, content, n_arrivals FROM (
  SELECT *, count(*) OVER (PARTITION BY path) AS n_arrivals FROM ({_READABLE})
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, content DESC) = 1
)
"""

FILE_EDIT_HISTORY_SQL = f"""
SELECT path, count(*) AS n_arrivals, count(DISTINCT content) AS n_versions,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified,
       count(DISTINCT content) > 1 AS edited
FROM ({_READABLE}) GROUP BY path
"""
