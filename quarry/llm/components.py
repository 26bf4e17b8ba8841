"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.scratch import Scratch


def _pointed_at(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    joined = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where("a <> b")


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node that has an edge: (node, component), named by its least node.

    `edges` holds columns a and b (long).  Alternating star contraction (Kiveris et al.,
    2014): every node points its larger neighbours, then its smaller ones, at the least
    neighbour, until each component is one star.  A node with many neighbours costs one
    aggregated row; its edges are a join side that Spark can split.  Loops and repeated
    edges are harmless; no edges give no rows.
    """
    edges = scratch.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _pointed_at(both.where("b > a"), low).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = _pointed_at(large, low).unionByName(low.select("a", F.col("low").alias("b")))
        small = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        after = scratch.keep(small, "edges")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        scratch.drop(edges)
        edges = after
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def least_linked(near: np.ndarray) -> np.ndarray:
    """Least row of each row's component, from a boolean matrix of neighbours."""
    label = np.arange(len(near))
    while True:
        low = np.minimum(label, np.where(near, label[None, :], len(near)).min(1))
        low = low[low]
        if (low == label).all():
            return label
        label = low
