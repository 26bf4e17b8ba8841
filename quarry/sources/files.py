"""Landed files: the binary file source, its listing rules, and decoding to documents.

A listing has the binary file source's columns renamed to snake case:
`path, modification_time, length, content`.  Like that source, the jobs never
read hidden files (file name starting with '_' or '.') or empty files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import file_name, has_word, words

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_landing_folder(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read every file under a folder as one row, in batch or as a file stream.

    The stream needs the declared schema; a restart from its checkpoint never
    rereads a path it has seen.  Hidden and empty files are never returned.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .schema(T.StructType([
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]))
        .load(folder)
    )
    listing = raw.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    return readable_arrivals(listing)


def is_hidden(path="path"):
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def readable_arrivals(listing: DataFrame) -> DataFrame:
    """Arrivals the binary file source would read: not hidden and not empty."""
    return listing.where(~is_hidden("path") & (F.col("length") > 0))


def decoded_text(content="content"):
    """Bytes decoded as UTF-8; each maximal ill-formed sequence becomes U+FFFD.

    A leading byte-order mark is kept as U+FEFF.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def decode_documents(listing: DataFrame, clock=None) -> DataFrame:
    """Readable arrivals to documents: `source`, `content` (text), `ingested_at`.

    `clock` is the ingest time column; by default the processing time, which
    is the same for every row of one batch.
    """
    clock = F.current_timestamp() if clock is None else clock
    return readable_arrivals(listing).select(
        F.col("path").alias("source"),
        decoded_text("content").alias("content"),
        clock.alias("ingested_at"),
    )


def drop_empty_documents(listing: DataFrame) -> DataFrame:
    """Decoded readable arrivals that hold at least one word."""
    docs = readable_arrivals(listing).select(
        F.col("path").alias("source"),
        "modification_time",
        decoded_text("content").alias("content"),
    )
    return docs.where(has_word("content"))


def document_words(listing: DataFrame) -> DataFrame:
    """Word lists of decoded readable arrivals, in text order."""
    w = words(decoded_text("content"))
    return readable_arrivals(listing).select(
        "path",
        "modification_time",
        w.alias("words"),
        F.size(w).cast("bigint").alias("n_words"),
    )


def file_quarantine(listing: DataFrame) -> DataFrame:
    """Arrivals that cannot be ingested cleanly, with the first reason that applies.

    Reasons in order: hidden, empty, blank (no word after decoding) and
    invalid_utf8 (still ingested, with replacement characters).
    """
    raw = F.col("content").cast("string")
    reason = (
        F.when(is_hidden("path"), "hidden")
        .when(F.col("length") == 0, "empty")
        .when(~has_word(F.make_valid_utf8(raw)), "blank")
        .when(~F.is_valid_utf8(raw), "invalid_utf8")
    )
    return (
        listing.select("path", "modification_time", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_file_versions(listing: DataFrame) -> DataFrame:
    """Newest readable arrival of each path (ties: greatest content bytes), with arrival count.

    A single aggregation with map-side combine: a path that arrives very often
    is reduced inside each task before the shuffle.
    """
    latest = F.max(F.struct("modification_time", "content", "length"))
    return (
        readable_arrivals(listing)
        .groupBy("path")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_arrivals"))
        .select(
            "path",
            F.col("_l.modification_time").alias("modification_time"),
            F.col("_l.length").alias("length"),
            F.col("_l.content").alias("content"),
            "n_arrivals",
        )
    )


def first_file_versions(listing: DataFrame) -> DataFrame:
    """Earliest readable arrival of each path (ties: least content bytes): what a
    file stream that reads each path once sees."""
    first = F.min(F.struct("modification_time", "content", "length"))
    return (
        readable_arrivals(listing)
        .groupBy("path")
        .agg(first.alias("_f"))
        .select(
            "path",
            F.col("_f.modification_time").alias("modification_time"),
            F.col("_f.length").alias("length"),
            F.col("_f.content").alias("content"),
        )
    )


def file_edit_history(listing: DataFrame) -> DataFrame:
    """Per readable path: arrivals, distinct contents, first and last modification."""
    readable = readable_arrivals(listing).select(
        "path", "modification_time", F.sha2(F.col("content"), 256).alias("_h")
    )
    return (
        readable.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            F.count_distinct("_h").alias("n_versions"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
        )
        .withColumn("edited", F.col("n_versions") > 1)
    )
