"""A bit table of keys, small enough for every task: the first half of a semi-join.

Rows whose key is not in the table are dropped where they are read, before any shuffle.  The
few that pass by chance are left to an exact join or count that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays

_BITS_A_KEY = 24  # about one stranger in 24 passes
_MOST_BITS = 2**28  # 32 MB, however many keys there are; beyond 11 million keys more strangers pass


def combined(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each row of several 64-bit columns; their order counts."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = arrays.mix(key * np.uint64(3) + column.astype(np.uint64, copy=False))
    return key


def as_unsigned(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of 64-bit integers as unsigned numbers, with 0 for null."""
    return column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)


class KeyFilter:
    """Which keys may be among those the table was made of; none of those is ever missed."""

    def __init__(self, table: np.ndarray) -> None:
        self._table = table
        self._shift = np.uint64(64 - int(np.log2(len(table) * 64)))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self._shift
        return (self._table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def key_filter(keys: DataFrame) -> KeyFilter:
    """The filter of all rows of `keys`, whose columns are 64-bit integers.

    Tasks set their own bits and Spark merges them, so the driver gets the finished table,
    32 MB at most, and never the keys.
    """
    bits = 2**12
    wanted = keys.count() * _BITS_A_KEY
    while bits < min(wanted, _MOST_BITS):
        bits *= 2
    shift = np.uint64(64 - int(np.log2(bits)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(combined([as_unsigned(c) for c in batch.columns]) >> shift)
            cell, first = np.unique(place >> np.uint64(6), return_index=True)
            if len(cell):
                own = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(own.view(np.int64))], names=["cell", "bits"])

    merged = keys.mapInArrow(mark, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[merged.column("cell").to_numpy()] = as_unsigned(merged.column("bits"))
    return KeyFilter(table)
