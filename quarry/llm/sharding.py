"""Split a corpus into shards of equal size that keep equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.scratch import Scratch
from quarry.session import load

SHARDS = 8

_BUNDLES = 16_384  # light groups are scheduled in so many bundles
_HEAVY = 1_000  # a group is scheduled alone from this part of a shard's fair share
_BUCKET_ROWS = 20_000


def schedule(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Longest processing time first: each item, by falling size, goes to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, key in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        total, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (total + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents out to shards of nearly equal bytes; equal texts share a shard.

    Reads doc_id and text.  Returns one row for each document: doc_id, size (bytes of the text
    and one more), text_crc32, shard (from 0) and slot (its gapless place in the shard).

    The driver schedules at most 1,000 heavy groups for each shard and 16,384 bundles of all
    others, however large the corpus; what shards differ by is about one bundle, or a group that
    is larger than a fair share.  Null texts have no bytes, a CRC-32 of 0, and form one group.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "shards")
    rows = scratch.keep(
        docs.select(
            "doc_id", F.xxhash64("text").alias("group"), (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        ),
        "rows",
    )
    groups = scratch.keep(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "groups")
    total, n = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    limit = total / (shards * _HEAVY)
    bundle = F.pmod(F.xxhash64("group"), F.lit(_BUNDLES)).cast("int")
    heavy = [(r["size"], ("group", r["group"])) for r in groups.where(F.col("size") >= limit).select("group", "size").collect()]
    light = [(r["size"], ("bundle", r["bundle"])) for r in groups.where(F.col("size") < limit).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()]
    placed = schedule(heavy + light, shards)
    alone = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "group"], "group long, own_shard int")
    bundled = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "bundle"], "bundle int, bundle_shard int")

    rows = rows.join(F.broadcast(alone), "group", "left").withColumn("bundle", bundle).join(F.broadcast(bundled), "bundle", "left")
    buckets = max(1, -(-n // (shards * _BUCKET_ROWS)))
    rows = rows.select(
        "doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"),
    )
    rows = scratch.keep(rows, "placed")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("within", within).join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in one of eight shards of equal bytes."""
    return assign_shards(load(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
