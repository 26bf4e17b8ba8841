"""Near-duplicate documents: a Jaccard similarity join on word shingles by chosen paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import arrays
from quarry.llm.components import components, least_linked
from quarry.llm.key_filter import KeyFilter, as_unsigned, combined, key_filter
from quarry.llm.minhash_groups import confirmed_links
from quarry.scratch import Scratch
from quarry.session import load

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.98

_TOKENS = 64  # sampled tokens (minimum hashes) kept for each set
_DEPTH = 5  # splits after which a path's sets are taken as one candidate group
_BUCKET = 64  # sets that are compared directly instead of being split again
_LOOSE = 0.6  # sampled similarity from which two sets are candidates
_BLOCK_SETS, _BLOCK_SHINGLES = 1000, 1_000_000  # one exact comparison holds two blocks at most

_SEEDS = arrays.mix(np.arange(1, 2 * _TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _is_second(paths: np.ndarray, similarity: float) -> np.ndarray:
    """Whether a path samples a second token: 1 / similarity tokens on average."""
    return (arrays.mix(paths ^ _SEEDS[0]) >> np.uint64(11)).astype(float) / 2.0**53 < 1 / similarity - 1


def runs_needed(similarity: float, recall: float) -> int:
    """Repetitions until a pair just at the threshold is met with probability `recall`.

    A pair survives a split if a sampled token is common to both sets; `second` is the share
    of splits that sample two tokens.  The survival of the deepest path bounds all others.
    """
    second, met = 1 / similarity - 1, 1.0
    for _ in range(_DEPTH):
        one = similarity * met
        met = (1 - second) * one + second * (1 - (1 - one) ** 2)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def _children(paths: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Split paths by one or two sampled tokens: (row, new path)."""
    rows, out = [], []
    for k in range(2):
        here = np.arange(len(paths)) if k == 0 else np.flatnonzero(_is_second(paths, similarity))
        drawn = arrays.mix(paths[here] + _SEEDS[1]) % np.uint64(_TOKENS)
        column = (drawn + np.uint64(k * (_TOKENS // 2 + 1))) % np.uint64(_TOKENS)
        token = tokens[here, column.astype(np.int64)].astype(np.uint64)
        rows.append(here)
        out.append(arrays.mix(paths[here] ^ arrays.mix(token + (column << np.uint64(32)))))
    return np.concatenate(rows), np.concatenate(out)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's identity as a word sequence and its sampled shingles (null without words)."""
    for part in arrays.slices(batches, "text"):
        found = arrays.words(part.column("text"))
        n = np.bincount(found.doc, minlength=len(part))
        full = np.flatnonzero(n)
        key = np.zeros((2, len(full)), np.uint64)
        tokens = np.zeros((len(full), _TOKENS), np.uint32)
        if len(full):
            first = arrays.group_bounds(found.doc)
            place = arrays.powers(0xD6E8FEB86659FD93, int(n.max()))[np.arange(len(found.doc)) - np.repeat(first[:-1], n[full])]
            key[0] = np.add.reduceat(found.hash * place, first[:-1])
            key[1] = np.add.reduceat(arrays.mix(found.hash + np.uint64(1)) * place, first[:-1])
            grams = arrays.shingles(found, SHINGLE_WORDS)
            starts = arrays.group_bounds(grams.doc)[:-1]
            for k in range(_TOKENS):
                drawn = (grams.hash ^ _SEEDS[k]) * (_SEEDS[_TOKENS + k] | np.uint64(1))
                tokens[:, k] = np.minimum.reduceat(drawn, starts) >> np.uint64(32)
        key = arrays.mix(key)
        at = np.full(len(part), -1)
        at[full] = np.arange(len(full))
        rows = pa.array(at, mask=at < 0)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), _signed(key[0]).take(rows), _signed(key[1]).take(rows),
             pa.array([t.tobytes() for t in tokens], pa.binary()).take(rows)],
            names=["doc_id", "key", "key2", "tokens"],
        )


def _matrix(tokens: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(tokens.to_pylist()), np.uint32).reshape(len(tokens), _TOKENS)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of every small bucket by their sampled tokens; link what is alike."""
    for table in arrays.sorted_groups(batches, "path"):
        ids, tokens = table.column("set_id").to_numpy(), _matrix(table.column("tokens").combine_chunks())
        bounds, a, b = arrays.group_bounds(table.column("path").to_numpy()), [], []
        pairs = bounds[:-1][np.diff(bounds) == 2]
        alike = pairs[(tokens[pairs] == tokens[pairs + 1]).mean(1) >= _LOOSE]
        a.append(ids[alike])
        b.append(ids[alike + 1])
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo > 2:
                own = tokens[lo:hi]
                low = least_linked((own[:, None, :] == own[None, :, :]).mean(2) >= _LOOSE)
                moved = np.flatnonzero(low != np.arange(hi - lo))
                a.append(ids[lo + moved])
                b.append(ids[lo + low[moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _candidate_links(sets: DataFrame, scratch: Scratch, similarity: float, recall: float) -> DataFrame:
    """Chosen-path recursion, one Spark job a level: links (a, b) that hold candidates together."""
    runs = runs_needed(similarity, recall)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 20_000):
                part = batch.slice(lo, 20_000)
                ids, tokens = part.column("set_id").to_numpy(), _matrix(part.column("tokens"))
                if "path" in part.schema.names:
                    rows, paths = _children(part.column("path").to_numpy().view(np.uint64), tokens, similarity)
                else:
                    roots = arrays.mix(np.arange(1, runs + 1, dtype=np.uint64))
                    found = [_children(np.full(len(part), r), tokens, similarity) for r in roots]
                    rows, paths = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([_signed(paths), pa.array(ids[rows])], names=["path", "set_id"])

    links, level = [], sets
    for depth in range(1, _DEPTH + 1):
        parts = scratch.keep(level.mapInArrow(split, "path long, set_id long"), "paths")
        if depth > 1:
            scratch.drop(level)
        sizes = parts.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("least")).where("n > 1")
        if depth == _DEPTH:
            links.append(scratch.keep(parts.join(sizes, "path").select(F.col("set_id").alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "links"))
            scratch.drop(parts)
            break
        met = scratch.keep(parts.join(sizes, "path").select("path", "set_id", "n"), "met")
        scratch.drop(parts)
        tokens = sets.select("set_id", "tokens")
        small = met.where(F.col("n") <= _BUCKET).join(tokens, "set_id").select("path", "set_id", "tokens")
        small = small.repartition("path").sortWithinPartitions("path")
        links.append(scratch.keep(small.mapInArrow(_candidates, "a long, b long").distinct(), "links"))
        level = scratch.keep(met.where(F.col("n") > _BUCKET).join(tokens, "set_id").select("path", "set_id", "tokens"), "large")
        scratch.drop(met)
        if level.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        grams = arrays.shingles(arrays.words(part.column("text")), SHINGLE_WORDS)
        bounds = np.searchsorted(grams.doc, np.arange(len(part) + 1))
        sets = [np.unique(grams.hash[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("set_id"), part.column("component"), part.column("copies"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["set_id", "component", "copies", "size", "shingles"],
        )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        holds = np.zeros((len(sets), min(width, int(column[-1]) + 1 - lo)), np.float32)
        holds[row[a:b], column[a:b] - lo] = 1
        total += holds @ holds.T
    return total


def _exact(similarity: float):
    """Exact links within a task: each set's number of linked documents, and what it is linked to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.sorted_groups(batches, "task"):
            ids, copies = table.column("set_id").to_numpy(), table.column("copies").to_numpy()
            crossed, second, sizes = table.column("crossed").to_numpy(), table.column("second").to_numpy(), table.column("size").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
            bounds = arrays.group_bounds(table.column("task").to_numpy())
            linked, low = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                shared = _common(sets[lo:hi])
                near = shared >= similarity * (sizes[lo:hi, None] + sizes[None, lo:hi] - shared) - 1e-3
                np.fill_diagonal(near, False)
                if crossed[lo]:  # two blocks, one of which may be empty: links within one block belong to another task
                    near &= second[lo:hi, None] != second[None, lo:hi]
                linked[lo:hi] = near @ copies[lo:hi]
                low[lo:hi] = lo + least_linked(near)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[low]), pa.array(linked)], names=["a", "b", "n"])

    return compare


def _only(wanted: KeyFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows whose row_id may be wanted."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(combined([as_unsigned(batch.column("row_id"))]))))

    return work


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of `similarity`.

    Reads columns doc_id (long) and text; others are ignored.  Returns one row for each input
    row: doc_id, class_id (least doc_id among documents joined by links, directly or through
    others), n_links (other documents within the similarity).

    Chosen-path join (Christiani, Pagh and Sivertsen, 2018): every set keeps 64 sampled
    tokens.  Sets are split by tokens that the path so far chooses; a small bucket is compared
    at once, a large one split again, and independent runs repeat until a pair just at the
    threshold is met with probability `target_recall`.  Buckets only find candidates.  Groups
    of candidates are then compared exactly, in blocks, so links are neither invented nor
    emitted as pairs; a group of m different texts costs m * m comparisons spread over tasks.

    Texts of equal words are one set and are never compared with each other: each links to all
    its copies.  Texts of under five words are one shingle.  Null texts and texts without words
    link to nothing and are classes of their own.  Rows are told apart whatever their doc_id; a null
    doc_id gets links but names a class only if there is no other (class_id is then null).
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_id", F.monotonically_increasing_id())
    rows = scratch.keep(rows, "rows")
    linked = rows.select("row_id", "doc_id").join(linked_rows(rows, scratch, similarity, target_recall), "row_id")
    names = linked.groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    return linked.join(names, "class_row").select("doc_id", "class_id", "n_links")


def _candidate_sets(rows: DataFrame, scratch: Scratch, similarity: float, target_recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored rows (row_id, unique, and text) with the key of their set; all sets; and the shingles of those that may have links."""
    arrays.prepare(rows.sparkSession)
    docs = rows.select(F.col("row_id").alias("doc_id"), "text")
    own = scratch.keep(docs.mapInArrow(_sketches, "doc_id long, key long, key2 long, tokens binary"), "sketches")
    sets = scratch.keep(
        own.where("key is not null and doc_id is not null").groupBy("key", "key2")
        .agg(F.min_by("tokens", "doc_id").alias("tokens"), F.min("doc_id").alias("set_id"), F.count("*").alias("copies")),
        "sets",
    )
    loose = components(_candidate_links(sets, scratch, similarity, target_recall), scratch)
    loose = scratch.keep(loose.join(sets.select(F.col("set_id").alias("node"), "copies"), "node"), "candidates")

    # Texts without candidates are left out before the join, so they are not shuffled.
    texts = rows.select("row_id", "text").mapInArrow(_only(key_filter(loose.select("node"))), "row_id long, text string")
    texts = texts.join(loose, F.col("row_id") == F.col("node")).select("text", F.col("node").alias("set_id"), "component", "copies")
    grams = scratch.keep(
        texts.mapInArrow(_shingle_sets, "set_id long, component long, copies long, size long, shingles binary"),
        "shingles",
    )
    return own, sets, grams


def classed_rows(rows: DataFrame, scratch: Scratch, percent: int = round(100 * SIMILARITY), target_recall: float = TARGET_RECALL) -> DataFrame:
    """The classes of stored rows, as in `linked_rows`, without counting links: (row_id, class_row).

    Texts that are known to belong together need no further comparison, so a class of m alike texts does not cost m * m comparisons.
    """
    own, sets, grams = _candidate_sets(rows, scratch, percent / 100, target_recall)
    classes = components(confirmed_links(grams.drop("copies"), scratch, percent), scratch)
    named = sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").select("key", "key2", F.coalesce("component", "set_id").alias("class_row"))
    return own.select("doc_id", "key", "key2").join(named, ["key", "key2"], "left").select(
        F.col("doc_id").alias("row_id"), F.coalesce("class_row", "doc_id").alias("class_row")
    )


def linked_rows(rows: DataFrame, scratch: Scratch, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL) -> DataFrame:
    """The links of stored rows (row_id, unique, and text): (row_id, class_row, n_links)."""
    own, sets, grams = _candidate_sets(rows, scratch, similarity, target_recall)
    blocks = grams.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / _BLOCK_SETS), F.ceil(F.sum("size") / _BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    dealt = grams.join(blocks, "component").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") != F.col("other")).alias("crossed"), (F.col("block") > F.col("other")).alias("second"), "set_id", "copies", "size", "shingles",
    )
    exact = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_exact(similarity), "a long, b long, n long")
    exact = scratch.keep(exact, "exact")
    scratch.drop(grams)
    linked = exact.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n"))
    classes = components(exact.select("a", "b"), scratch)
    result = (
        sets.select("key", "key2", "set_id", "copies").join(linked, "set_id", "left")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("key", "key2", F.coalesce("component", "set_id").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return own.select("doc_id", "key", "key2").join(result, ["key", "key2"], "left").select(
        F.col("doc_id").alias("row_id"), F.coalesce("class_id", "doc_id").alias("class_row"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(load(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates, and one row of each class: that with the least doc_id.

    All columns are kept.  Rows count one by one, so of repeated rows one stays, and rows without
    a doc_id are judged like others (they come last).
    """
    scratch = Scratch(docs.sparkSession, "one-of-each")
    rows = scratch.keep(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("row_id", F.monotonically_increasing_id()), "rows")
    classes = classed_rows(rows.select("row_id", F.col("row.text").alias("text")), scratch)
    classes = classes.join(rows.select("row_id", F.col("row.doc_id").alias("doc_id")), "row_id").withColumn("order", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    classes = scratch.keep(classes.select("row_id", "class_row", "order"), "classes")
    first = classes.groupBy("class_row").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = scratch.keep(classes.join(first, "class_row").where(F.col("order.row_id") != F.col("first.row_id")).select("row_id"), "gone")
    # Only rows that may go meet the list of those that do.
    suspected = key_filter(gone)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(suspected(combined([as_unsigned(batch.column("row_id"))])))], names=[*batch.schema.names, "suspected"])

    rows = rows.mapInArrow(marked, T.StructType([*rows.schema.fields, T.StructField("suspected", T.BooleanType())]))
    stay = rows.where("not suspected").unionByName(rows.where("suspected").join(gone, "row_id", "left_anti").select(rows.columns))
    return stay.select("row.*")
