"""Nearest-neighbour joins over embedding columns.

Exact search (`knn_join`) measures the queries first.  If their vectors hold
no more than 16 MB, every task gets them and scans its own candidates, which
are not shuffled; only each task's top k are.

Many queries make a blocked similarity join.  Every block of queries meets every block of candidates in
one task, which holds the queries and lets the candidates pass by in batches.  It scores them with NumPy
matrix products and keeps only each query's local top k, so no pair is emitted as a row.  A window then
picks the global top k from at most k rows per query per candidate block.  The work grows with queries
times candidates, as exact search must; memory does not grow, and nothing passes through the driver.

Scores are cosines in double precision from the stored floats, 0 when
either norm is 0, rounded to 6 decimals; ties are broken by candidate key.

Approximate search (`ivf_join`) is an inverted file (Jegou et al., 2011):
candidates are grouped into k-means cells, and each query scores only the
candidates of its `nprobe` nearest cells, in the same blocked manner.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

SCORE_DECIMALS = 6
SMALL_QUERY_BYTES = 16_000_000  # queries of this size are sent to every task
QUERY_BLOCK_BYTES = 64_000_000  # vectors of the queries that a task holds at a time

# Approximate scores from unit vectors of queries, codes of candidates of one cell, and the cell; and how many candidates of a query to compare.
Proposal = tuple[Callable[[np.ndarray, list[bytes], int], np.ndarray], int]


def _matrix(vectors: pd.Series) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors.values])


def cosine_block(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Cosine of every row of q with every row of c; 0 where a norm is 0."""
    qn = np.sqrt(np.einsum("ij,ij->i", q, q))
    cn = np.sqrt(np.einsum("ij,ij->i", c, c))
    dots = q @ c.T
    denom = np.outer(qn, cn)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return s


def local_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of each row's top k by (rounded score desc, column asc).

    Columns must already be in candidate-key order.  Every column tied with a
    row's k-th value is considered, so ties resolve by key, never by chance.
    Pairs scored -inf are left out.
    """
    n_rows, n_cols = scores.shape
    if n_rows == 0 or n_cols == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    r = np.round(scores, SCORE_DECIMALS)
    kk = min(k, n_cols)
    kth = np.partition(r, n_cols - kk, axis=1)[:, n_cols - kk]
    rows, cols = np.nonzero((r >= kth[:, None]) & np.isfinite(r))
    order = np.lexsort((cols, -r[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.searchsorted(rows, rows, side="left")
    keep = (np.arange(len(rows)) - first) < kk
    return rows[keep], cols[keep]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    lists = column.combine_chunks()
    widths = pc.unique(pc.list_value_length(lists))
    if len(widths) != 1 or widths.null_count:
        raise ValueError(f"compared vectors must have one width, not {widths.to_pylist()}")
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths; infinite for a vector without direction, so that it scores 0."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    return np.where(norms > 0, norms, np.inf)


def _directions(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.nan_to_num((vectors / norms[:, None]).astype(np.float32))


def _by_cell(cells: pa.ListArray) -> dict[int, np.ndarray]:
    """The rows that name each cell."""
    row = np.repeat(np.arange(len(cells)), pc.list_value_length(cells).to_numpy(zero_copy_only=False))
    cell = cells.flatten().to_numpy()
    order = np.argsort(cell, kind="stable")
    used, first = np.unique(cell[order], return_index=True)
    return dict(zip(used.tolist(), np.split(row[order], first[1:])))


class _Best:
    """The best k candidates of some queries, kept while candidates pass by in batches.

    Products of unit vectors in single precision only tell which pairs may reach a query's k-th score so
    far: `slack` exceeds their greatest error.  These few pairs are then scored in double precision.

    Tables hold vectors in `_v`, what is carried to the hits in the structs `_q` and `_c` (whose first field
    is the candidate's key), and times in `_at`, `_since` and `_until` if they count.  If queries have
    `_cells`, each meets only the candidates whose `_cell` is among them.  `propose` (see `knn_join`) then
    chooses the pairs to score.
    """

    TILE = 1024, 512  # candidates and queries of one product, which then stays in the processor's cache
    STRIP = 64  # candidates of a product that are looked at together; few strips hold a hit
    PENDING = 4_000_000  # scored pairs held at most before the best are picked
    NONE = np.float32(-3)  # below every cosine

    def __init__(self, queries: pa.Table, k: int, own_key: str | None, propose: Proposal | None = None) -> None:
        self.k, self.carried = k, queries["_q"].combine_chunks()
        self.vectors = _vectors(queries["_v"])
        self.norms = _norms(self.vectors)
        self.units = _directions(self.vectors, self.norms)
        self.slack = np.float32(2 * (self.vectors.shape[1] + 8) * 2.0**-24 + 2 * 10.0**-SCORE_DECIMALS)
        self.floor = np.full(len(self.vectors), self.NONE)
        self.own = None if own_key is None else pc.struct_field(self.carried, own_key).to_numpy(zero_copy_only=False)
        self.at = queries["_at"].to_numpy() if "_at" in queries.column_names else None
        self.asking, self.propose = None if "_cells" not in queries.column_names else _by_cell(queries["_cells"].combine_chunks()), propose
        self.likely = None if propose is None else np.full((len(self.vectors), propose[1]), -np.inf, np.float32)  # best estimates, the least first
        self.query, self.hit, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.held: pa.Array | None = None  # candidates that `hit` points to
        self.found, self.pending, self.room = [], 0, 100_000
        self.near = np.empty(self.TILE[0] * self.TILE[1], np.float32)  # one product, written in place
        self.enough = min(self.PENDING, max(100_000, 4 * k * len(self.vectors)))

    def _without_crowds(self, rows: pa.Table) -> pa.Table:
        """Of candidates with the same vector and times, only the first k + 1 by key can be hits (one may be the query itself)."""
        parts = [_vectors(rows["_v"]), *(rows[c].to_numpy()[:, None] for c in ("_since", "_until") if self.at is not None)]
        content = np.hstack([np.ascontiguousarray(p).view(np.uint8) for p in parts])
        _, group = np.unique(content.view(f"V{content.shape[1]}").ravel(), return_inverse=True)
        if np.bincount(group).max() <= self.k + 1:
            return rows
        order = _key_order(rows["_c"].combine_chunks())
        order = order[np.argsort(group[order], kind="stable")]
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        return rows.take(pa.array(np.sort(order[place <= self.k])))

    def add(self, rows: pa.Table) -> None:
        rows = self._without_crowds(rows)
        vectors, carried = _vectors(rows["_v"]), rows["_c"].combine_chunks()
        norms = _norms(vectors)
        units = _directions(vectors, norms)
        times = None if self.at is None else (rows["_since"].to_numpy(), rows["_until"].to_numpy())
        keys = None if self.own is None else carried.field(0).to_numpy(zero_copy_only=False)
        before = 0 if self.held is None else len(self.held)
        self.held = carried if self.held is None else pa.concat_arrays([self.held, carried])

        def allowed(q: np.ndarray, c: np.ndarray) -> np.ndarray:
            out = np.ones(np.broadcast_shapes(q.shape, c.shape), bool)
            if keys is not None:
                out &= self.own[q] != keys[c]
            if times is not None:
                out &= (times[0][c] <= self.at[q]) & (self.at[q] < times[1][c])
            return out

        for c, q in self._meetings(rows):
            if self.propose is not None:
                codes, cell = rows["_code"].take(pa.array(c)).to_pylist(), rows["_cell"][int(c[0])].as_py()
                estimate, wanted = self.propose
                step = max(1, self.PENDING // (len(c) + wanted))
                for part in (q[lo : lo + step] for lo in range(0, len(q), step)):
                    likely = estimate(self.units[part], codes, cell)
                    self.likely[part] = np.partition(np.hstack([self.likely[part], likely]), -wanted, axis=1)[:, -wanted:]
                    row, column = np.nonzero(likely >= self.likely[part, :1])
                    self._score(part[row], c[column], vectors, norms, before, allowed)
                continue
            height, width = self.TILE
            for part in (q[lo : lo + width] for lo in range(0, len(q), width)):
                asked, found = self.units[part].T, []
                for columns in (c[lo : lo + height] for lo in range(0, len(c), height)):
                    strips = self.near[: -(-len(columns) // self.STRIP) * self.STRIP * len(part)].reshape(-1, self.STRIP, len(part))
                    near = strips.reshape(-1, len(part))
                    np.matmul(units[columns], asked, out=near[: len(columns)])
                    near[len(columns) :] = -np.inf
                    floor = self.floor[part]
                    new = np.flatnonzero(floor == self.NONE)
                    if len(new):  # fewer than k hits so far: the first mark comes from this tile
                        usable = np.where(allowed(part[new][:, None], columns[None, :]), near[: len(columns), new].T, -np.inf)
                        near[: len(columns), new] = usable.T
                        if len(columns) >= self.k:
                            floor[new] = np.maximum(np.partition(usable, -self.k, axis=1)[:, -self.k] - self.slack, self.NONE)
                            self.floor[part] = floor
                    strip, row = np.nonzero(strips.max(axis=1) >= floor)
                    hit, place = np.nonzero(strips[strip, :, row] >= floor[row][:, None])
                    found.append((part[row[hit]], columns[strip[hit] * self.STRIP + place]))
                self._score(*(np.concatenate(x) for x in zip(*found)), vectors, norms, before, allowed)
        if len(self.held) > self.room:
            self._pick()
            used, self.hit = np.unique(self.hit, return_inverse=True)
            self.held = self.held.take(pa.array(used))
            self.room = max(self.room, 2 * len(used))

    def _meetings(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Candidates of a batch and the queries to compare them with."""
        if self.asking is None:
            yield np.arange(len(rows)), np.arange(len(self.units))
            return
        cell = rows["_cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            if len(own) and cell[own[0]] in self.asking:
                yield own, self.asking[cell[own[0]]]

    def _score(self, q: np.ndarray, c: np.ndarray, vectors: np.ndarray, norms: np.ndarray, before: int, allowed: Callable) -> None:
        """Note the exact scores of some pairs."""
        fits = allowed(q, c)
        q, c = q[fits], c[fits]
        score = np.nan_to_num(np.einsum("ij,ij->i", self.vectors[q], vectors[c], dtype=np.float64) / (self.norms[q] * norms[c]))
        fits = score >= self.floor[q]
        q, c, score = q[fits], c[fits], score[fits]
        self.found.append((q, c + before, score))
        self.pending += len(q)
        if self.pending > self.enough:
            self._pick()

    def _pick(self) -> None:
        """Keep each query's first k by rounded score, then key, and raise its mark."""
        query, hit, score = (np.concatenate(x) for x in zip((self.query, self.hit, self.score), *self.found))
        self.found, self.pending = [], 0
        place = np.empty(len(self.held), np.int64)
        place[_key_order(self.held)] = np.arange(len(place))
        order = np.lexsort((place[hit], -np.round(score, SCORE_DECIMALS), query))
        query, hit, score = query[order], hit[order], score[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        last = nth == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last].astype(np.float32) - self.slack)
        kept = nth < self.k
        self.query, self.hit, self.score = query[kept], hit[kept], score[kept]

    def rows(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        """Query keys, candidate key, score and payload of every hit."""
        if self.held is not None:
            self._pick()
        for lo in range(0, len(self.query), 50_000):
            part = slice(lo, lo + 50_000)
            key, *payload = self.held.take(pa.array(self.hit[part])).flatten()
            asked = self.carried.take(pa.array(self.query[part])).flatten()
            yield pa.RecordBatch.from_arrays([*asked, key, pa.array(self.score[part]), *payload], names=names)


def _key_order(candidates: pa.StructArray) -> np.ndarray:
    return pc.array_sort_indices(candidates.field(0), null_placement="at_start").to_numpy()


def _few_queries(queries: DataFrame) -> pa.Table | None:
    """The queries themselves if all their vectors hold no more than `SMALL_QUERY_BYTES`, else None."""
    cells = F.size("_cells") * 4 if "_cells" in queries.columns else F.lit(0)
    size = queries.agg(F.sum(F.size("_v").cast("long") * 8 + 64 + cells)).first()[0] or 0
    return queries.toArrow() if size <= SMALL_QUERY_BYTES else None


def _of_each_space(rows: pa.Table) -> Iterator[tuple[object, pa.Table]]:
    for space in pc.unique(rows["_space"]):
        yield space.as_py(), rows.filter(pc.equal(rows["_space"], space))


def _scan(queries: pa.Table, k: int, own_key: str | None, names: list[str], propose: Proposal | None):
    """mapInArrow function: each task's own top k per query, while the candidates stay where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {space: _Best(rows, k, own_key, propose) for space, rows in _of_each_space(queries)}
        for batch in batches:
            for space, rows in _of_each_space(pa.Table.from_batches([batch])):
                if space in best:
                    best[space].add(rows)
        for found in best.values():
            yield from found.rows(names)

    return run


def _meet(k: int, own_key: str | None, names: list[str], propose: Proposal | None):
    """mapInArrow function over groups of a block of queries followed by a block of candidates, which pass by in batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked, best = None, [], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kind = rows["_group"].to_numpy() * 2 + rows["_side"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                if kind[lo] // 2 != group:
                    if best is not None:
                        yield from best.rows(names)
                    group, asked, best = kind[lo] // 2, [], None
                if kind[lo] % 2 == 0:
                    asked.append(rows.slice(lo, hi - lo))
                elif best is not None or asked:
                    best = best or _Best(pa.concat_tables(asked), k, own_key, propose)
                    asked = []
                    best.add(rows.slice(lo, hi - lo))
        if best is not None:
            yield from best.rows(names)

    return run


def _blocks(queries: DataFrame, candidates: DataFrame, query_block: int | None, cand_block: int | None, blocks: tuple[int, int] | None):
    """For each space that both sides have: its number of query and candidate blocks, and of its first group; and the number of all groups.

    A query that meets many candidates in one task has a high mark for most of them, so queries are cut to
    give every core work, and candidates only if the queries are few.
    """
    spark = queries.sparkSession
    asked = queries.groupBy("_space").agg(F.count(F.lit(1)).alias("n_q"), F.max(F.size("_v")).alias("width"))
    sizes = asked.join(candidates.groupBy("_space").agg(F.count(F.lit(1)).alias("n_c")), "_space").collect()
    share = max(1e9, sum(s.n_q * s.n_c for s in sizes) / (3 * spark.sparkContext.defaultParallelism))
    rows, first = [], 0
    for s in sizes:
        tasks = math.ceil(s.n_q * s.n_c / share)
        held = query_block or max(1000, QUERY_BLOCK_BYTES // (8 * max(1, s.width)))
        qb = max(math.ceil(s.n_q / held), 1 if query_block else min(tasks, s.n_q // 2000))
        cb = math.ceil(s.n_c / cand_block) if cand_block else max(1, min(math.ceil(tasks / qb), s.n_c // 5000))
        qb, cb = blocks or (qb, cb)
        rows.append((s["_space"], qb, cb, first))
        first += qb * cb
    schema = T.StructType([queries.schema["_space"], *T._parse_datatype_string("_qbs int, _cbs int, _first long").fields])
    return spark.createDataFrame(rows, schema), first


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_keys: list[str],
    cand_key: str,
    query_vec: str = "embedding",
    cand_vec: str = "embedding",
    exclude_self: bool = False,
    query_block: int | None = None,
    cand_block: int | None = None,
    blocks: tuple[int, int] | None = None,
    cand_payload: list[str] | None = None,
    space: str | None = None,
    asked_at: str | None = None,
    cells: str | None = None,
    propose: Proposal | None = None,
) -> DataFrame:
    """Exact top-k candidates per query: query keys, rank (int), cand_key, score.

    `space` names a column of both sides that must be equal, such as the
    model behind the vectors; each space is compared on its own, so widths
    may differ.  `asked_at` names a column of the queries (long); candidates
    then count only from their `since` to just before their `until`.

    `cells` names a list column of the queries; candidates then count only if their `cell` is in the
    list.  A query is sent once however many cells it names.  `propose` estimates
    scores from the candidates' `code`; only the most promising pairs are then compared.

    `cand_payload` names candidate columns (such as a source) carried to
    the hits, so they need no second pass over the candidates.

    `exclude_self` drops pairs whose first query key equals the candidate
    key (self-joins of one table).  `query_block` and `cand_block` set the rows of a block, `blocks`
    fixes the number of blocks of both sides; by default they follow from the sizes of both sides.
    """
    spark = queries.sparkSession
    ship_package(spark)
    payload = list(cand_payload or [])
    shared = (F.lit("") if space is None else F.col(space)).alias("_space")
    times = [] if asked_at is None else [F.col("since").alias("_since"), F.col("until").alias("_until")]
    asked = [] if asked_at is None else [F.col(asked_at).alias("_at")]
    if cells is not None:
        asked, times = [*asked, F.col(cells).alias("_cells")], [*times, F.col("cell").alias("_cell")]
    if propose is not None:
        times = [*times, F.col("code").alias("_code")]
    q = queries.select(shared, F.col(query_vec).alias("_v"), *asked, F.struct(*query_keys).alias("_q")).where("_space is not null")
    c = candidates.select(shared, F.col(cand_vec).alias("_v"), *times, F.struct(cand_key, *payload).alias("_c")).where("_space is not null")
    out_schema = T.StructType(
        [T.StructField(name, queries.schema[name].dataType) for name in query_keys]
        + [T.StructField(cand_key, candidates.schema[cand_key].dataType), T.StructField("_raw", T.DoubleType())]
        + [T.StructField(name, candidates.schema[name].dataType) for name in payload]
    )
    own_key = query_keys[0] if exclude_self else None

    few = _few_queries(q) if blocks is None and query_block is None and cand_block is None else None
    if few is not None:
        local = c.mapInArrow(_scan(few, k, own_key, out_schema.names, propose), out_schema)
        return top_k_per_query(local, k, query_keys, cand_key, payload)
    spaces, n_groups = _blocks(q, c, query_block, cand_block, blocks)
    group = lambda mine, other: (F.col("_first") + mine * F.col("_cbs") + other).alias("_group")
    number = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias("_copy")
    qx = q.join(F.broadcast(spaces), "_space").select("*", copies("_cbs")).select(group(number("_q", "_qbs"), F.col("_copy")), F.lit(0).alias("_side"), *q.drop("_space").columns)
    cx = c.join(F.broadcast(spaces), "_space").select("*", copies("_qbs")).select(group(F.col("_copy"), number("_c", "_cbs")), F.lit(1).alias("_side"), *c.drop("_space").columns)
    n_tasks = max(1, min(n_groups, max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    met = qx.unionByName(cx, allowMissingColumns=True).repartitionById(n_tasks, (F.col("_group") % n_tasks).cast("int"))
    local = met.sortWithinPartitions("_group", "_side", *(["_cell"] if cells else [])).mapInArrow(_meet(k, own_key, out_schema.names, propose), out_schema)
    return top_k_per_query(local, k, query_keys, cand_key, payload)


def top_k_per_query(
    local: DataFrame, k: int, query_keys: list[str], cand_key: str, payload: list[str] | None = None
) -> DataFrame:
    """Global top k of local candidate lists: round, order by score then key, rank."""
    scored = local.withColumn("score", F.round(F.col("_raw"), SCORE_DECIMALS)).drop("_raw")
    order = Window.partitionBy(*query_keys).orderBy(F.desc("score"), F.asc(cand_key))
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(*query_keys, "rank", cand_key, "score", *(payload or []))
    )


# --------------------------------------------------------------------------
# k-means cells and inverted-file search
# --------------------------------------------------------------------------


def norm(vec: str) -> Column:
    """Length of a vector, in double precision."""
    return F.sqrt(F.aggregate(F.col(vec), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vectors(df: DataFrame, vec: str = "embedding") -> DataFrame:
    """Non-zero vectors scaled to unit length, as array<double>."""
    return (
        df.withColumn("_v", F.transform(F.col(vec), lambda x: x.cast("double")))
        .withColumn("_n", norm("_v"))
        .where(F.col("_n") > 0)
        .withColumn("unit", F.transform("_v", lambda x: x / F.col("_n")))
        .drop("_v", "_n")
    )


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Nearest centroid (least index on ties) of each row, from one matrix product."""
    return (np.einsum("ij,ij->i", centroids, centroids) - 2 * (x @ centroids.T)).argmin(axis=1)


def _assign(centroids: np.ndarray, schema: T.StructType):
    """mapInArrow function: cell and squared distance of each unit vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                key, unit = batch.columns
                x = _vectors(pa.chunked_array([unit]))
                cell = _nearest(x, centroids)
                dist = ((x - centroids[cell]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([key, pa.array(cell, pa.int32()), pa.array(dist), unit], names=schema.names)

    return run


def _cell_sums(centroids: np.ndarray):
    """mapInArrow function: per-task sum and count of the unit vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            if len(batch):
                x = _vectors(pa.chunked_array([batch.column("unit")]))
                cell = _nearest(x, centroids)
                sums += (cell == np.arange(len(centroids))[:, None]).astype(np.float64) @ x
                counts += np.bincount(cell, minlength=len(centroids))
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cell", "n", "s"])

    return run


def kmeans_cells(
    vectors: DataFrame,
    key: str,
    k: int = 16,
    max_iter: int = 1000,
    seed: int = 7,
    fixed_point: bool = True,
) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's k-means over unit vectors until no assignment changes.

    Starts from Spark ML's k-means|| centres.  Each pass is one distributed
    job: tasks assign vectors and emit at most k partial sums each, so only
    tasks x k x dim numbers reach the driver per pass.  A cell left empty is
    re-seeded with the vector farthest from its centroid, so every cell is
    used.  Returns the (key, unit, cell) rows and the centroids.

    With `fixed_point=False` the Spark ML centres are used as they are
    (enough for search cells, which only need nearest-centre assignment).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    spark = vectors.sparkSession
    ship_package(spark)
    units = vectors.select(key, "unit").persist()
    # A few rows nearly always hold k different vectors; only if they do not, all are compared.
    if units.select("unit").limit(10 * k).distinct().count() < k:
        k = min(k, units.select("unit").distinct().count())
    if k == 0:
        return units.withColumn("cell", F.lit(None).cast("int")), np.zeros((0, 0))
    dim = len(units.select("unit").first()[0])
    features = units.select(array_to_vector("unit").alias("features"))
    if k == 1:  # Spark ML fits two centres or more
        centres = [features.select(Summarizer.mean(F.col("features"))).first()[0]]
    else:
        centres = KMeans(k=k, seed=seed, maxIter=50 if fixed_point else 20, tol=1e-9, featuresCol="features").fit(features).clusterCenters()
    centroids = np.array([np.asarray(c, dtype=np.float64) for c in centres])
    assign_schema = T.StructType(
        [units.schema[key], T.StructField("cell", T.IntegerType()), T.StructField("dist", T.DoubleType()),
         T.StructField("unit", T.ArrayType(T.DoubleType()))]
    )
    sum_schema = "cell int, n long, s array<double>"
    for _ in range(max_iter if fixed_point else 0):
        # One stage per pass: each task returns at most k partial sums, combined here.
        partials = units.select("unit").mapInArrow(_cell_sums(centroids), sum_schema).collect()
        acc = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        for r in partials:
            acc[r["cell"]] += np.asarray(r["s"], dtype=np.float64)
            counts[r["cell"]] += r["n"]
        new = centroids.copy()
        used = set(int(c) for c in np.nonzero(counts)[0])
        for cell in used:
            new[cell] = acc[cell] / counts[cell]
        empty = [c for c in range(k) if c not in used]
        if empty:
            assigned = units.mapInArrow(_assign(centroids, assign_schema), assign_schema)
            far = assigned.orderBy(F.desc("dist"), F.asc(key)).select("unit").limit(len(empty)).collect()
            for cell, row in zip(empty, far):
                new[cell] = np.asarray(row[0], dtype=np.float64)
        moved = float(np.abs(new - centroids).max())
        centroids = new
        if not empty and moved < 1e-12:
            break
    else:
        if fixed_point:
            raise RuntimeError(f"k-means has not settled after {max_iter} passes; allow more")
    units.unpersist()
    final = vectors.select(key, "unit").mapInArrow(_assign(centroids, assign_schema), assign_schema).select(key, "unit", "cell")
    return final, centroids


def nearest_cells(df: DataFrame, vec: str, centroids: np.ndarray, nprobe: int) -> DataFrame:
    """Each row once for each of its `nprobe` nearest cells, by dot product with the centroids.

    Rows meet the centroids (cells x width numbers, sent to every task) in one matrix product
    per Arrow batch.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            near = np.argsort(-(_matrix(pdf[vec]) @ centroids.T), axis=1, kind="stable")[:, :nprobe]
            out = pdf.iloc[np.repeat(np.arange(len(pdf)), near.shape[1])].reset_index(drop=True)
            out["cell"] = near.ravel().astype(np.int32)
            yield out

    return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField("cell", T.IntegerType())]))


def ivf_join(
    queries: DataFrame,
    cells: DataFrame,
    centroids: np.ndarray,
    k: int,
    query_keys: list[str],
    cand_key: str,
    nprobe: int,
    query_vec: str = "embedding",
    cand_vec: str = "embedding",
    cand_payload: list[str] | None = None,
) -> DataFrame:
    """Approximate top-k: each query scores only the candidates of its nprobe nearest cells.

    `cells` holds (cand_key, cand_vec, cell).  Queries meet candidates cell by cell, in bounded blocks
    where a cell is crowded.
    """
    near = nearest_cells(queries.select(*query_keys, query_vec), query_vec, centroids, nprobe)
    return knn_join(near, cells, k, query_keys, cand_key, query_vec, cand_vec, cand_payload=cand_payload, space="cell")
