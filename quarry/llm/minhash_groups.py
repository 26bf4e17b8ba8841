"""Near-duplicate groups by b-bit MinHash: packed signatures find candidates, whole sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.llm.components import components, least_linked
from quarry.llm.key_filter import KeyFilter, as_unsigned, combined, key_filter
from quarry.scratch import Scratch
from quarry.session import load

SHINGLE_WORDS = 3
PERCENT = 85  # sets are linked from this share of common shingles

_MINIMA = 128
_BITS = 4  # low bits kept of each minimum
_ROWS = 5  # minima in a band; 25 bands miss a pair at the threshold once in two million times
_BANDS = _MINIMA // _ROWS
_SLACK = 0.17  # five standard errors of an estimate at the threshold
_BUCKET = 512  # sets of a bucket whose signatures are compared; larger buckets go to the exact comparison whole
_BLOCK_SETS, _BLOCK_SHINGLES = 1000, 1_000_000
_DEALS = 3  # times that a large group is dealt into new blocks before the rest is compared with all

_SEEDS = arrays.mix(np.arange(1, 2 * _MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES = np.arange(256)
_NOT_BLANK = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-word shingles of all texts in a row, sorted within each, and where each text's begin."""
    grams = arrays.shingles(arrays.words(texts, _NOT_BLANK), SHINGLE_WORDS)
    order = np.lexsort((grams.hash, grams.doc))
    doc, hashes = grams.doc[order], grams.hash[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that equal sets share, for each set; 0 for empty ones."""
    full = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((2, len(bounds) - 1), np.uint64)
    if len(full):
        for k in range(2):
            keys[k, full] = arrays.mix(np.add.reduceat(arrays.mix(hashes + _SEEDS[k]), bounds[full]))
    return keys[0], keys[1]


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each set (none may be empty) under 128 hash functions."""
    out = np.empty((len(starts), _MINIMA), np.uint64)
    for k in range(_MINIMA if len(starts) else 0):
        drawn = (hashes ^ _SEEDS[k]) * (_SEEDS[_MINIMA + k] | np.uint64(1))
        out[:, k] = np.minimum.reduceat(drawn, starts) >> np.uint64(32)
    return out


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of scrambled minima, one plane of 128 bits for each: (sets, planes, 2 words)."""
    low = arrays.mix(least + np.uint64(1))[:, None, :] >> np.arange(_BITS, dtype=np.uint64)[None, :, None] & np.uint64(1)
    return np.packbits(low.astype(np.uint8), axis=2).view(np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures, less what equal bits owe to chance."""
    differ = np.bitwise_or.reduce(a ^ b, axis=-2)
    equal = 1 - np.bitwise_count(differ).sum(-1, dtype=np.int64) / _MINIMA
    chance = 0.5**_BITS
    return (equal - chance) / (1 - chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        hashes, bounds = shingle_sets(part.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        least = minima(hashes, bounds[full])
        bands = [combined([np.full(len(full), b, np.uint64), *least[:, b * _ROWS : (b + 1) * _ROWS].T]) for b in range(_BANDS)]
        rows = np.full(len(part), -1)
        rows[full] = np.arange(len(full))
        at = pa.array(rows, mask=rows < 0)
        first, second = set_keys(hashes, bounds)
        bands = np.stack(bands, 1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"), pa.array(sizes), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                pa.array([s.tobytes() for s in packed(least)], pa.binary()).take(at), pa.array(list(bands), pa.list_(pa.int64())).take(at),
            ],
            names=["doc_id", "n_shingles", "key", "key2", "signature", "bands"],
        )


def _alike(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that hold together the sets of each bucket whose signatures are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.sorted_groups(batches, "bucket"):
            ids = table.column("set_id").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(ids), _BITS, -1)
            low = np.arange(len(ids))
            bounds = arrays.group_bounds(table.column("bucket").to_numpy())
            pairs = bounds[:-1][np.diff(bounds) == 2]
            near = estimated_similarity(signatures[pairs], signatures[pairs + 1]) >= least
            low[pairs[near] + 1] = pairs[near]
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if hi - lo > 2:
                    own = signatures[lo:hi]
                    low[lo:hi] = lo + least_linked(np.stack([estimated_similarity(own, s) >= least for s in own]))
            moved = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], names=["a", "b"])

    return compare


def _candidate_groups(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Groups outside which no set has a link: (node, component)."""
    dealt = scratch.keep(sets.select("set_id", F.explode("bands").alias("bucket")), "bands")
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_id").alias("least")).where("n > 1")
    met = scratch.keep(dealt.join(sizes, "bucket"), "buckets")
    small = met.where(F.col("n") <= _BUCKET).join(sets.select("set_id", "signature"), "set_id").select("bucket", "set_id", "signature")
    alike = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_alike(percent / 100 - _SLACK), "a long, b long")
    whole = met.where((F.col("n") > _BUCKET) & (F.col("set_id") != F.col("least"))).select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    links = scratch.keep(alike.unionByName(whole).distinct(), "alike")
    scratch.drop(dealt, met)
    return components(links, scratch)


def _whole_sets(wanted: KeyFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of texts that stand for a set that may have links."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            first, second = set_keys(hashes, bounds)
            rows = np.flatnonzero(wanted(combined([first, second, as_unsigned(part.column("doc_id"))])) & (np.diff(bounds) > 0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(first[rows].view(np.int64)), pa.array(second[rows].view(np.int64)), pa.array(np.diff(bounds)[rows]),
                    pa.array([hashes[bounds[r] : bounds[r + 1]].tobytes() for r in rows], pa.binary()),
                ],
                names=["key", "key2", "size", "shingles"],
            )

    return read


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, counted panel by panel of the shingles that more than one set has."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    column = (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[shared][order], column[order]
    total, panel = np.zeros((len(sets), len(sets))), 4096
    for lo in range(0, int((n > 1).sum()), panel):
        a, b = np.searchsorted(column, [lo, lo + panel])
        holds = np.zeros((len(sets), panel), np.float32)
        holds[owner[a:b], column[a:b] - lo] = 1
        total += holds @ holds.T
    return total


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the sets of each task, by their whole shingles; enough of them to hold each group together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.sorted_groups(batches, "task"):
            ids, sizes = table.column("set_id").to_numpy(), table.column("size").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            low, bounds = np.arange(len(ids)), arrays.group_bounds(table.column("task").to_numpy())
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if hi - lo > 1:
                    n = sizes[lo:hi]
                    low[lo:hi] = lo + least_linked((100 + percent) * common_shingles(sets[lo:hi]) >= percent * (n[:, None] + n))
            moved = np.flatnonzero(low != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[low[moved]])], names=["a", "b"])

    return compare


def confirmed_links(sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Exact links between the sets of each candidate group: (a, b), enough to hold the true groups together.

    `sets` holds set_id, component, size and shingles.  A group that fits one task is compared
    there.  A larger one is dealt into blocks, and then into other blocks; what is alike soon hangs
    together by links within blocks.  Only sets outside the group's largest part are then compared
    with all others, so a huge group of true copies costs little more than its size.
    """
    schema = "a long, b long"
    rows = ["task", "set_id", "size", "shingles"]

    def compared(dealt: DataFrame) -> DataFrame:
        found = dealt.select(rows).repartition("task").sortWithinPartitions("task").mapInArrow(_confirmed(percent), schema)
        return scratch.keep(found, "links")

    blocks = sets.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / _BLOCK_SETS), F.ceil(F.sum("size") / _BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    sets = scratch.keep(sets.join(blocks, "component"), "groups")
    links = compared(sets.withColumn("task", F.xxhash64("component", F.pmod(F.xxhash64("set_id"), "blocks"))))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    for deal in range(1, _DEALS):
        links = links.unionByName(compared(large.withColumn("task", F.xxhash64("component", F.pmod(F.xxhash64("set_id", F.lit(deal)), "blocks")))))
    parts = components(links, scratch).withColumnRenamed("component", "part")
    large = large.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    large = scratch.keep(large, "parts")
    counted = large.groupBy("component", "part").agg(F.struct(F.count("*").alias("n"), F.sum("size").alias("size"), "part").alias("x"))
    main = counted.groupBy("component").agg(F.max("x").alias("main"), F.sum("x.n").alias("n"), F.sum("x.size").alias("size"))
    open_blocks = F.greatest(F.ceil((F.col("n") - F.col("main.n")) / _BLOCK_SETS), F.ceil((F.col("size") - F.col("main.size")) / _BLOCK_SHINGLES)).cast("int")
    main = main.select("component", F.col("main.part").alias("main"), open_blocks.alias("open_blocks"))
    large = large.join(main.where("open_blocks > 0"), "component")
    large = large.withColumn("place", F.xxhash64("set_id", F.lit(_DEALS)))
    # Task (i, j) holds block i of the sets left open and block j of all sets; equal numbers of different types hash differently.
    task = F.xxhash64("component", F.col("i").cast("int"), F.col("j").cast("int"))
    left = large.where("part <> main").withColumn("i", F.pmod("place", "open_blocks")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = large.withColumn("j", F.pmod("place", "blocks")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("open_blocks") - 1)))
    return links.unionByName(compared(left.withColumn("task", task).unionByName(right.withColumn("task", task))))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are alike: (doc_id, n_shingles, component_id, kept).

    Reads doc_id (an integer) and text; other columns are ignored.  Two documents are linked if at least
    `percent` of the shingles that either has are common to both; a group is what links join,
    directly or through others.  component_id is the least doc_id of the group, `kept` marks the rows with that id.

    Words are what blanks separate, with A-Z as a-z; a text of fewer than three words is one
    shingle.  Null texts and texts without words have no shingles and link to nothing.  Repeated rows belong together, and so do
    equal sets of shingles.  Rows with a null doc_id take part, but name a group only if it has no other.

    b-bit MinHash (Li and König, 2010): of 128 minima, whole ones form bands whose equality proposes
    pairs; four low bits of each are packed into 64 bytes, from which a pair's similarity is
    estimated, corrected for chance.  What may be alike is then compared by whole sets.
    """
    spark = docs.sparkSession
    arrays.prepare(spark)
    scratch = Scratch(spark, "minhash-groups")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = scratch.keep(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, key long, key2 long, signature binary, bands array<long>"), "sketches")
    sets = own.where("n_shingles > 0").groupBy("key", "key2").agg(
        F.min("doc_id").alias("least"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    )
    sets = scratch.keep(sets.withColumn("set_id", F.monotonically_increasing_id()), "sets")
    groups = _candidate_groups(sets, scratch, percent)
    groups = scratch.keep(groups.join(sets.select(F.col("set_id").alias("node"), "key", "key2", "least"), "node"), "candidates")
    wanted = key_filter(groups.select("key", "key2", "least"))
    whole = docs.mapInArrow(_whole_sets(wanted), "key long, key2 long, size long, shingles binary")
    whole = whole.join(groups.select("key", "key2", F.col("node").alias("set_id"), "component"), ["key", "key2"]).dropDuplicates(["set_id"])
    whole = scratch.keep(whole.select("set_id", "component", "size", "shingles"), "shingles")
    parts = components(confirmed_links(whole, scratch, percent), scratch)

    named = sets.select("key", "key2", "set_id", "least").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("key", "key2", "component_id")
    found = own.select("doc_id", "n_shingles", "key", "key2").join(named, ["key", "key2"], "left")
    found = found.withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_in_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicate_groups(load(spark, folder, "documents"))
