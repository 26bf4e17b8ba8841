"""NumPy views of Arrow text columns: bounded slices, word hashes, word shingles, sorted groups.

A word is a run of letters, digits and any non-ASCII characters; A-Z count as a-z.
Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from quarry.session import ship_package

SLICE_BYTES = 1_000_000

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_WORD = (_CODES >= 128) | _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | ((_CODES >= 48) & (_CODES <= 57))
_FOLDED = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64), 0xD6E8FEB86659FD93)}


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package, and send them 2,000 texts at a time unless the session says otherwise.

    Spark's own 10,000 rows are meant for numbers; as many texts take up far more memory on both sides.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "2000")


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_POWERS[base]) < n:
        steps = np.full(max(n, 2 * len(_POWERS[base])), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def give_back() -> None:
    """Return freed memory to the system: Python workers live on after a task, and keep what they once used.

    The tables of powers go too.  They are as long as the longest text so far and quickly made again.
    """
    _POWERS.update(dict.fromkeys(_POWERS, np.ones(1, np.uint64)))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about `most` bytes, to bound memory."""
    for batch in batches:
        _, at = raw_text(batch.column(text))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
        give_back()


class Words(NamedTuple):
    doc: np.ndarray  # row of each word's text
    hash: np.ndarray  # 64-bit hash of each word, in order


class Spans(NamedTuple):
    doc: np.ndarray  # row of each word's text
    start: np.ndarray  # first byte of each word among the bytes of all texts
    end: np.ndarray


def word_spans(raw: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray = _WORD) -> Spans:
    """Where the words of texts lie; `alphabet` tells for each of the 256 bytes whether words hold it."""
    inside = alphabet[raw]
    before = np.concatenate(([False], inside[:-1]))
    before[bounds[:-1][bounds[:-1] < len(raw)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Spans(np.searchsorted(bounds, starts, "right") - 1, starts, ends)


def words(texts: pa.Array, alphabet: np.ndarray = _WORD) -> Words:
    """Every word of every text, hashed."""
    raw, bounds = raw_text(texts)
    if not len(raw):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    found = word_spans(raw, bounds, alphabet)
    return Words(found.doc, hash_spans(raw, found))


def hash_spans(raw: np.ndarray, found: Spans) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z as a-z."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_FOLDED[raw] * powers(_BASE, len(raw)), dtype=np.uint64)))
    return mix((sums[found.end] - sums[found.start]) * powers(pow(_BASE, -1, 2**64), len(raw) + 1)[found.start])


def shingles(found: Words, size: int) -> Words:
    """Hashes of every `size` consecutive words; a text of fewer words is one shingle."""
    doc, hashes = found
    if not len(doc):
        return found
    total = np.zeros(len(doc), np.uint64)
    whole = np.ones(len(doc), bool)
    for k in range(size):
        same, n = np.zeros(len(doc), bool), max(0, len(doc) - k)
        same[:n] = doc[k:] == doc[:n]
        total[same] += hashes[np.flatnonzero(same) + k] * powers(0xD6E8FEB86659FD93, size + 1)[k + 1]
        whole = same
    keep = whole | np.concatenate(([True], doc[1:] != doc[:-1]))
    return Words(doc[keep], mix(total[keep]))


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by an integer key; a group is never cut."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        if held and last != keys[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, plus the end."""
    return np.concatenate((np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))), [len(keys)]))
