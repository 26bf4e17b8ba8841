"""What each edit of a landed file added and removed, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.sources.files import decoded_text, readable_arrivals


def document_changes(listing: DataFrame) -> DataFrame:
    """One row per version of a path and line that it holds more or less often than the version before.

    A version is a path and modification time; if it arrived with differing contents, the greatest
    bytes count.  Lines are compared without the white space at their ends, and blank lines are
    ignored, so order, indentation and line ends make no change.  First versions give no rows.

    Every line counts for its own version and against the next one, so a single grouping compares
    all neighbours: no text is held in a window, and two long versions never meet in one task.
    """
    version = ["path", "modification_time"]
    texts = readable_arrivals(listing).groupBy(*version).agg(F.max("content").alias("content"))
    in_time = Window.partitionBy("path").orderBy("modification_time")
    neighbours = readable_arrivals(listing).select(*version).distinct().select(
        *version,
        F.lag("modification_time").over(in_time).isNotNull().alias("is_edit"),
        F.lead("modification_time").over(in_time).alias("next_time"),
    )
    lines = (
        texts.select(*version, F.explode(F.split(decoded_text("content"), "[\r\n]+")).alias("line"))
        .select(*version, strip_ws("line").alias("line"))
        .where("line <> ''")
        .groupBy(*version, "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sides = F.array(
        F.struct(F.when(F.col("is_edit"), F.col("modification_time")).alias("at"), F.col("n").alias("n")),
        F.struct(F.col("next_time").alias("at"), (-F.col("n")).alias("n")),
    )
    return (
        lines.join(neighbours, version)
        .select("path", "line", F.explode(sides).alias("side"))
        .where("side.at is not null")
        .groupBy("path", F.col("side.at").alias("modification_time"), "line")
        .agg(F.sum("side.n").alias("n"))
        .where("n <> 0")
        .select(*version, "line", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("n"))
    )
