"""Document fingerprints: the least hashes of a text's word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.scratch import Scratch
from quarry.session import load

SIZE = 128
SHINGLE_WORDS = 5

_BUCKET_ROWS = 2048


def sketch(text: str, size: int = SIZE) -> Column:
    """The `size` least hashes of the distinct five-word shingles of a text column, ascending.

    Words are runs of non-blank characters; a text of fewer than five is one shingle, a null or
    blank text has none.  Equal texts have equal sketches.
    """
    words = f"transform(filter(split(coalesce({text}, ''), '\\\\s+'), w -> w <> ''), w -> xxhash64(w))"
    parts = ", ".join(f"get(h, i + {k})" for k in range(SHINGLE_WORDS))
    shingles = f"transform(sequence(0, greatest(size(h) - {SHINGLE_WORDS}, 0)), i -> xxhash64({parts}))"
    # The words are bound to a name, so that they are not split again for every shingle.
    return F.expr(f"transform(array({words}), h -> if(size(h) = 0, cast(array() as array<bigint>), slice(sort_array(array_distinct({shingles})), 1, {size})))[0]")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, from the sketches of the parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the joint sketch that is in both. Two empty sketches are alike."""
    joint = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), joint))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(common / F.size(joint))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second also holds; 0 for an empty first text."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def encoded(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows of (doc_id, text) dealt into buckets in descending order of doc_id: (bucket, echo, place, doc_id, text).

    Each bucket ends with an echo of the row that follows its last one (after the least doc_id: the
    greatest), so a window over one bucket sees every row's successor, and no window spans all rows.
    Buckets hold about 2,048 rows; a null doc_id comes last.
    """
    least, most, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    least, most = least or 0, most or 0
    width = max(1, (most - least + 1) * _BUCKET_ROWS // max(n, 1))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(least) - 1).cast("decimal(20,0)").alias("place"))
    rows = rows.withColumn("bucket", F.expr(f"(cast({most} as decimal(20,0)) - place) div {width}"))
    heads = rows.groupBy("bucket").agg(F.max("place").alias("place"))
    # One row for each bucket: few enough for a single window.
    order = Window.partitionBy(F.lit(0)).orderBy("bucket")
    last = heads.agg(F.max("bucket")).first()[0]
    heads = heads.select("place", F.coalesce(F.lag("bucket").over(order), F.lit(last)).alias("echo_in"))
    heads = scratch.keep(heads, "heads")
    rows = rows.join(heads, "place", "left")
    return rows.withColumn("to", F.explode(F.expr("if(echo_in is null, array(struct(bucket as bucket, 0 as echo)), array(struct(bucket as bucket, 0 as echo), struct(echo_in as bucket, 1 as echo)))"))).select(
        "to.bucket", "to.echo", "place", "doc_id", "text"
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    Reads doc_id (an integer) and text.  The edit replaces the second half of a text (the smaller
    half, in code points) by as much of the start of the next document, in descending order of
    doc_id; after the last comes the first.  Returns doc_id, n_chars, edited (the text), sketch,
    edited_sketch, near_edited and near_next (resemblance to the edited text and the next document).
    Null texts count as empty.  Documents that repeat a doc_id follow each other in order of text.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    order = Window.partitionBy("bucket").orderBy("echo", F.desc("place"), "text")
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), scratch)
    rows = rows.withColumn("sketch", sketch("text")).withColumn("next_text", F.lead("text").over(order)).withColumn("next_sketch", F.lead("sketch").over(order))
    rows = rows.where("echo = 0").withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(next_text, 1, int(n_chars div 2)))"))
    rows = rows.select("doc_id", "n_chars", "edited", "sketch", sketch("edited").alias("edited_sketch"), "next_sketch")
    return rows.select(
        "doc_id", "n_chars", "edited", "sketch", "edited_sketch",
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited form and with the next document."""
    return compare_with_edits(load(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        encoded(F.col("sketch")).alias("fingerprint"), encoded(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next",
        distinct_shingles(F.col("sketch")).alias("n_shingles"), containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_share"),
    )
