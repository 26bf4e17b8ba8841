"""Row numbers within a key that stay balanced when one key holds most rows.

`Window.partitionBy(key)` sends every row of a key to one task.  Here rows
are range-partitioned on (key, order), so a hot key is spread over several
partitions; each partition numbers its rows locally, and a small table of
per-(partition, key) counts gives each partition's offset within the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def row_number_within(df: DataFrame, key: str, order: list[str], out: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add `out`: 1-based position of each row within its key, by `order` (which must be unique per key)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Written once, so both uses below see the same generated ids even if a task is retried.
    tagged = materialize(tagged, "row-numbers")
    firsts = tagged.groupBy("_pid", key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per (partition, key): a key spans at most all partitions, so this window is small.
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(offsets.select("_pid", key, "_first", "_off"), ["_pid", key])
        .withColumn(out, F.col("_mid") - F.col("_first") + F.col("_off") + 1)
        .drop("_pid", "_mid", "_first", "_off")
    )
