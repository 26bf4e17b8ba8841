"""Remove lines that many sites repeat, and passages that any two documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.scratch import Scratch
from quarry.session import load

MIN_SITES = 3
PASSAGE_WORDS = 50  # documents do not share longer lines by chance
SKETCH_BITS = 10  # 2 ** 10 registers: a standard error of about 3 %
NEAR = 0.15  # share of the threshold within which a sketch's estimate is checked exactly


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column) -> Column:
    """A hash for each line without its outer blanks; 0 for blank lines."""
    return F.transform(_lines(text), lambda x: F.when(F.trim(x, F.lit(" \t\r")) == "", F.lit(0).cast("long")).otherwise(F.xxhash64(F.trim(x, F.lit(" \t\r")))))


def _is_passage(line: Column) -> Column:
    """Whether a line has more than `PASSAGE_WORDS` words; shorter ones are told by their length alone."""
    return (F.length(line) > 2 * PASSAGE_WORDS) & (F.size(F.split(F.trim(line, F.lit(" \t\r")), r"\s+")) > PASSAGE_WORDS)


def repeated_passages(lines: DataFrame) -> DataFrame:
    """Hashes of lines that two or more documents hold, on whatever sites: (line, first_doc)."""
    held = lines.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count_if(F.col("doc_id").isNull()).alias("unnamed"))
    return held.where("first_doc <> last_doc or first_doc is not null and unnamed > 0").select("line", "first_doc")


def widespread_lines(lines: DataFrame, scratch: Scratch, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines found on at least `min_sites` sites: (line, first_doc).

    `lines` holds line (long), site (string) and doc_id.  Sites are counted by a
    HyperLogLog sketch for each line, built within partitions and merged by the
    aggregation; only lines whose estimate is near the threshold are counted exactly.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first_doc")
    )
    low = min_sites - max(1.0, min_sites * NEAR)
    spread = scratch.keep(spread.where(F.col("sites") >= low), "spread")
    unsure = spread.where(F.col("sites") <= min_sites + max(1.0, min_sites * NEAR))
    exact = lines.join(unsure.select("line"), "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("exact"))
    return spread.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first_doc")


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Cut lines that stand on `min_sites` or more sites, and repeated passages, from all documents but the first.

    Reads doc_id, text and source (the site).  Returns every row and column of `docs` with the
    shortened text and n_lines and n_removed (columns of these names are replaced).

    A passage is a line of more than 50 words; it is cut if two documents hold it, be it on one
    site.  Lines are compared without outer blanks; blank lines are never removed.  The document
    with the least doc_id that holds such a line keeps it, so a copied text survives once.  A null source counts as one site of its own, a null doc_id is later
    than all others, a null text stays null.  Repeated rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    text_key = F.xxhash64("text")
    lines = docs.select("doc_id", text_key.alias("text_key"), F.coalesce("source", F.lit("")).alias("site"), F.explode(F.array_distinct(F.arrays_zip(_hashes(F.col("text")).alias("line"), F.transform(_lines(F.col("text")), _is_passage).alias("passage")))).alias("x"))
    lines = scratch.keep(lines.select("doc_id", "text_key", "site", "x.line", "x.passage").where("line <> 0"), "lines")
    wide = widespread_lines(lines.where("not passage"), scratch, min_sites).unionByName(repeated_passages(lines.where("passage")))
    cut = lines.join(wide, "line").where("doc_id is null and first_doc is not null or doc_id <> first_doc")
    cut = scratch.keep(cut.groupBy(F.col("doc_id").alias("cut_doc"), F.col("text_key").alias("cut_key")).agg(F.collect_set("line").alias("cut")), "cut")

    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("doc_id").alias("own_doc"), text_key.alias("own_key"))
    row = row.join(cut, F.col("own_doc").eqNullSafe(F.col("cut_doc")) & (F.col("own_key") == F.col("cut_key")), "left")
    touched = F.col("cut").isNotNull()
    row = row.withColumn("lines", F.when(touched, _lines(F.col("row.text")))).withColumn("hashes", F.when(touched, _hashes(F.col("row.text"))))
    row = row.withColumn("left", F.expr("filter(arrays_zip(lines, hashes), x -> not array_contains(cut, x.hashes)).lines"))
    n = F.coalesce(F.size(_lines(F.col("row.text"))), F.lit(0))
    return row.select(
        *[F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names],
        n.alias("n_lines"), F.when(F.col("left").isNull(), 0).otherwise(n - F.size("left")).alias("n_removed"),
    )


def documents_without_widespread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of three or more sites and repeated passages, save in their first document."""
    return remove_widespread_lines(load(spark, folder, "documents"))
