"""What conversations share from their first turn on, as the nodes of a trie."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.scratch import Scratch

_COLUMNS = 32  # columns of the padded matrix that are held at a time
_SHARD_TURNS = 1_000_000
_PAD = np.iinfo(np.int64).max  # sorts behind every turn, so longer conversations come first
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "key long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_open boolean, first_end long, ends string"


class Shard:
    """Conversations of a task as ragged rows, sorted by their turns."""

    def __init__(self, conv: np.ndarray, ids: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> None:
        self.at = np.concatenate(([0], np.cumsum(sizes)))
        self.ids, self.conv, self.sizes = ids, conv, sizes
        self.sums = np.concatenate(([0], np.cumsum(tokens)))
        self.order = self._sorted()
        self.common = self._common()

    def _block(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turns `start` to `start` + 32 of some rows, padded."""
        place = start + np.arange(_COLUMNS)
        there = place < self.sizes[rows, None]
        return np.where(there, self.ids[np.where(there, self.at[rows, None] + place, 0)] if len(self.ids) else _PAD, _PAD)

    def _sorted(self) -> np.ndarray:
        """Rows in order of turns, then conv_id: block by block from the last, as each sort keeps earlier order."""
        order = np.argsort(self.conv, kind="stable")
        deepest = int(self.sizes.max(initial=0))
        for start in range((deepest - 1) // _COLUMNS * _COLUMNS, -1, -_COLUMNS):
            longer = self.sizes[order] > start
            rows = order[longer]
            order = np.concatenate((rows[np.lexsort(self._block(rows, start).T[::-1])], order[~longer]))
        return order

    def _common(self) -> np.ndarray:
        """How many first turns each row shares with the row before it: where the column changes begin."""
        rows, common = np.arange(1, len(self.order)), np.zeros(len(self.order), np.int64)
        start = 0
        while len(rows):
            a, b = self._block(self.order[rows - 1], start), self._block(self.order[rows], start)
            changed = np.logical_or.accumulate((a != b) | (b == _PAD), axis=1)
            common[rows] += (~changed).sum(1)
            rows = rows[~changed[:, -1]]
            start += _COLUMNS
        return common


def _digits(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(shard: Shard, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, one depth after another.

    `before` and `after` tell how many turns the first and the last row share with their neighbours in
    other shards (-1: no neighbour); nodes up to that depth are marked open, as they lack the others' rows.
    A row begins new nodes beyond what it shares with the row before it, so sums over rows are right
    for any part of a node: each row saves the turns it shares, and has a leaf if its last turn is new.
    """
    conv, sizes, common = shard.conv[shard.order], shard.sizes[shard.order], shard.common.copy()
    common[0] = before
    begin = shard.at[:-1][shard.order]
    shared = shard.sums[begin + np.maximum(common, 0)]
    leaf = common < sizes
    rows = np.arange(len(conv))
    hashes = np.zeros(len(conv), np.uint64)
    above = (np.zeros(len(conv), np.uint64), np.full(len(conv), -1), np.zeros(len(conv), bool))
    depth = 0
    while len(rows):
        if depth:
            hashes[rows] = arrays.mix(hashes[rows] * np.uint64(3) + shard.ids[begin[rows] + depth - 1].view(np.uint64) + np.uint64(1))
        new = common[rows] < depth
        new[0] = True
        first = np.flatnonzero(new)
        last = np.concatenate((first[1:], [len(rows)])) - 1
        node = np.cumsum(new) - 1
        least = np.minimum.reduceat(conv[rows], first)
        is_open = (rows[first] == 0) & (before >= depth) | (rows[last] == len(conv) - 1) & (after >= depth)
        here = shard.sums[begin[rows] + max(depth - 1, 0)]
        saved = np.add.reduceat(np.maximum(shared[rows] - here, 0), first)
        children = np.add.reduceat(((common[rows] <= depth) & (sizes[rows] > depth)).astype(np.int64), first)
        leaves = np.add.reduceat(leaf[rows].astype(np.int64), first)
        ending = np.flatnonzero(sizes[rows] == depth)
        cuts = arrays.group_bounds(node[ending]) if len(ending) else np.zeros(1, np.int64)
        ends, first_end = np.full(len(first), "", object), np.zeros(len(first), np.int64)
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            ids = conv[rows[ending[lo:hi]]]
            ends[node[ending[lo]]], first_end[node[ending[lo]]] = _digits(ids), ids[0]
        top = rows[first]
        known = ~above[2][top] & (depth > 0)
        columns = [
            hashes[top].view(np.int64), above[0][top].view(np.int64), least, np.full(len(first), depth), pa.array(above[1][top], mask=~known),
            np.diff(np.append(first, len(rows))), children, leaves, saved, is_open, first_end, pa.array(ends, pa.string()),
        ]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in _NODE.split(", ")])
        above = (hashes.copy(), np.zeros(len(conv), np.int64), np.zeros(len(conv), bool))
        above[1][rows], above[2][rows] = least[node], is_open[node]
        rows = rows[sizes[rows] > depth]
        depth += 1


def _nodes(edges: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.sorted_groups(batches, "shard"):
            shards = table.column("shard").to_numpy()
            bounds = arrays.group_bounds(shards)
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                part = table.slice(lo, hi - lo).combine_chunks()
                ids, tokens = part.column("ids").combine_chunks(), part.column("tokens").combine_chunks()
                sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                shard = Shard(part.column("conv_id").to_numpy(), ids.flatten().to_numpy(), tokens.flatten().to_numpy(), sizes)
                yield from shard_nodes(shard, *edges[int(shards[lo])])

    return work


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each open node, sorted by key and first_end; ids are hashed as they pass."""
    names = ["key", "parent", "conv_id", "depth", *_SUMS, "ends_sha256"]
    held: dict | None = None
    digest, any_end, done = hashlib.sha256(), False, []
    for batch in batches:
        for row in batch.to_pylist():
            if held is None or (row["depth"], row["key"]) != (held["depth"], held["key"]):
                if held is not None:
                    done.append(held | {"ends_sha256": digest.hexdigest()})
                held, digest, any_end = row, hashlib.sha256(), False
            else:
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                for name in _SUMS:
                    held[name] += row[name]
            if row["ends"]:
                digest.update((("," if any_end else "") + row["ends"]).encode())
                any_end = True
    if held is not None:
        done.append(held | {"ends_sha256": digest.hexdigest()})
    if done:
        yield pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], pa.string() if n == "ends_sha256" else pa.int64()) for n in names], names=names)


def _shared(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one (the root) on.

    Reads conv_id (an integer), turn, role and text; `conversations` may name conversations (conv_id)
    that have no turns.  A node of depth d stands for d first turns, equal in role and text; its
    members are the conversations that start with them.  Returns conv_id (the least member), depth,
    parent_conv_id (the parent's; null for the root), n_convs (members), n_children, n_leaves (childless
    nodes from this one down), saved_tokens (from this one down, characters of each node's last turn that are stored
    again for every member but one) and ends_sha256 (a digest of the members of exactly d turns: their
    conv_ids in ascending order, joined by commas).

    Turns are ordered by turn, null first, then by content.  Null roles and texts count as empty; rows
    with a null conv_id belong to no conversation.  Repeated rows are turns of their own.  Without
    conversations there is no node.

    Turns become numbers, conversations rows of a padded matrix, which is sorted in shards of about a
    million turns; a shard ends anywhere, also among equal conversations, and nodes on its edges are put
    together afterwards.  The numbers of one conversation (12 bytes a turn) must fit into a task.
    """
    arrays.prepare(turns.sparkSession)
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("id"), F.length(text).alias("tokens"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("x"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["x"].dataType).alias("x"))
        rows = rows.unionByName(named.distinct())
    # sort_array puts null fields first.
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x")).select("conv_id", F.col("x.id").alias("ids"), F.col("x.tokens").alias("tokens"))
    convs = scratch.keep(convs, "conversations")
    size = convs.agg(F.count("*"), F.sum(F.size("ids"))).first()
    shards = max(1, -(-max(size[0], size[1] or 0) // _SHARD_TURNS))
    order = F.concat("ids", F.array(F.lit(int(_PAD))))
    dealt = convs.withColumn("shard", F.lit(0)) if shards == 1 else convs.repartitionByRange(shards, order, "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = scratch.keep(dealt, "shards")

    # The driver sees the first and the last conversation of each shard.
    edge = F.struct(order.alias("order"), "conv_id", "ids")
    ends = dealt.groupBy("shard").agg(F.min(edge).alias("first"), F.max(edge).alias("last")).orderBy("shard").collect()
    common = [-1, *[_shared(a["last"]["ids"], b["first"]["ids"]) for a, b in zip(ends[:-1], ends[1:], strict=True)], -1]
    edges = {r["shard"]: (common[i], common[i + 1]) for i, r in enumerate(ends)}

    nodes = scratch.keep(dealt.repartition(max(shards, 1), "shard").sortWithinPartitions("shard").mapInArrow(_nodes(edges), _NODE), "nodes")
    parts = nodes.where("is_open").select("key", "parent", "conv_id", "depth", *_SUMS, "first_end", "ends")
    merged = parts.repartition("depth", "key").sortWithinPartitions("depth", "key", "first_end").mapInArrow(
        _merge, "key long, parent long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    )
    merged = scratch.keep(merged, "open-nodes")
    closed = nodes.where("not is_open").withColumn("ends_sha256", F.sha2(F.col("ends").cast("binary"), 256))
    out = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    orphans = closed.where("parent_conv_id is null and depth > 0").drop("parent_conv_id").select(merged.columns).unionByName(merged)
    above = merged.select(F.col("key").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return closed.where("parent_conv_id is not null or depth = 0").select(out).unionByName(orphans.join(above, ["parent", "depth"], "left").select(out))
