import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import knn
from quarry.operators.knn import ivf_join, kmeans_cells, knn_join, unit_vectors


def brute(qs, cs, k, exclude_self=False):
    out = []
    for qid, q in qs:
        scored = []
        for cid, c in cs:
            if exclude_self and qid == cid:
                continue
            qn, cn = np.linalg.norm(q), np.linalg.norm(c)
            s = 0.0 if qn == 0 or cn == 0 else float(np.dot(q, c) / (qn * cn))
            scored.append((round(s, 6), cid))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out += [(qid, r + 1, cid, s) for r, (s, cid) in enumerate(scored[:k])]
    return sorted(out)


def frames(spark, qs, cs):
    q = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in qs], "qid bigint, embedding array<float>")
    c = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in cs], "cid string, embedding array<float>")
    return q, c


def run(spark, qs, cs, k, blocks=None):
    q, c = frames(spark, qs, cs)
    rows = knn_join(q, c, k, ["qid"], "cid", blocks=blocks).collect()
    return sorted((r.qid, r.rank, r.cid, r.score) for r in rows)


def test_ties_fewer_candidates_and_zero_vectors(spark):
    qs = [(1, [1, 0]), (2, [0, 0])]
    cs = [("b", [1, 0]), ("a", [2, 0]), ("c", [0, 1])]
    got = run(spark, qs, cs, 4)
    assert got == brute([(i, np.array(v, float)) for i, v in qs], [(i, np.array(v, float)) for i, v in cs], 4)
    assert [r[2] for r in got if r[0] == 1] == ["a", "b", "c"]
    assert {r[3] for r in got if r[0] == 2} == {0.0}


@pytest.mark.parametrize("blocks", [None, (1, 1), (3, 5)])
def test_result_does_not_depend_on_blocking(spark, blocks):
    rng = np.random.default_rng(3)
    qs = [(i, rng.normal(size=8).astype(np.float32)) for i in range(30)]
    cs = [(f"k{j:03d}", rng.normal(size=8).astype(np.float32)) for j in range(120)]
    cs += [("dup", cs[0][1])]
    got = run(spark, [(i, v.tolist()) for i, v in qs], [(i, v.tolist()) for i, v in cs], 4, blocks)
    want = brute([(i, v.astype(float)) for i, v in qs], [(i, v.astype(float)) for i, v in cs], 4)
    assert got == want


def test_self_join_excludes_self(spark):
    rng = np.random.default_rng(5)
    vs = [(i, rng.normal(size=4).tolist()) for i in range(20)]
    df = spark.createDataFrame(vs, "vec_id bigint, embedding array<double>")
    rows = knn_join(df, df.withColumnRenamed("vec_id", "nid"), 4, ["vec_id"], "nid", exclude_self=True).collect()
    assert all(r.vec_id != r.nid for r in rows) and len(rows) == 80


def test_full_probe_equals_exact_and_cells_are_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    cs = [(f"k{j:03d}", rng.normal(size=6).tolist()) for j in range(200)]
    qs = [(i, rng.normal(size=6).tolist()) for i in range(25)]
    q, c = frames(spark, qs, cs)
    cells, cents = kmeans_cells(unit_vectors(c.withColumnRenamed("cid", "chunk_id")), "chunk_id", 5)
    pdf = cells.toPandas()
    x = np.stack(pdf["unit"].values)
    d = ((x[:, None, :] - cents[None]) ** 2).sum(axis=2)
    assert set(pdf["cell"]) == set(range(5))
    assert np.all(d[np.arange(len(x)), pdf["cell"]] <= d.min(axis=1) + 1e-12)
    for cell in range(5):
        assert np.allclose(x[pdf["cell"] == cell].mean(axis=0), cents[cell], atol=1e-4)
    rows = cells.select("chunk_id", "cell").join(c.withColumnRenamed("cid", "chunk_id"), "chunk_id")
    approx = ivf_join(q, rows, cents, 4, ["qid"], "chunk_id", nprobe=5).collect()
    got = sorted((r.qid, r.rank, r.chunk_id, r.score) for r in approx)
    assert got == run(spark, qs, cs, 4)


def test_many_small_blocks_match_reference_sql(spark, sf001):
    from quarry.operators import index as ix
    from quarry.operators.answering import index_questions, retrieve
    from quarry.operators.chunk_table import current_chunks
    from quarry.plans.retrieval import KNN_JOIN_SQL
    from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same_rows

    live = ix.live_index(spark.read.parquet(f"{sf001}/index_entries.parquet"))
    cur = current_chunks(spark.read.parquet(f"{sf001}/doc_chunks.parquet"))
    qs = index_questions(spark.read.parquet(f"{sf001}/question_vectors.parquet"))
    hits = retrieve(qs, live, cur, query_block=50, cand_block=40)
    got = rows_of_spark(hits.select("request_id", "record_pos", "rank", "chunk_id", "source", "content", "score"))
    want = rows_of_duck(duck(sf001), KNN_JOIN_SQL)
    assert same_rows(got, want), diff(got, want)


def test_caller_chooses_hit_columns(spark):
    import datetime as dt

    from quarry.operators.answering import retrieve

    live = spark.createDataFrame(
        [("a::0", "a", "h1", "m", 1, [1.0, 0.0], dt.datetime(2026, 1, 1))],
        "chunk_id string, source string, content_hash string, model_id string, sync_id bigint, "
        "embedding array<float>, synced_at timestamp",
    )
    cur = spark.createDataFrame([("a::0", "a", "text a", "0")], "chunk_id string, source string, content string, chunk_index string")
    qs = spark.createDataFrame([(1, 0, [1.0, 0.0])], "request_id bigint, record_pos int, embedding array<float>")
    hits = retrieve(qs, live, cur, model_id="m", width=2, entry_columns=("source", "sync_id"), text_column="chunk_index")
    assert hits.columns == ["request_id", "record_pos", "rank", "chunk_id", "source", "sync_id", "chunk_index", "score"]
    assert [tuple(r) for r in hits.collect()] == [(1, 0, 1, "a::0", "a", 1, "0", 1.0)]


def test_each_cell_is_sent_once_however_many_the_queries(spark, monkeypatch):
    from pyspark.sql import functions as F

    from quarry.operators import knn

    monkeypatch.setattr(knn, "SMALL_QUERY_BYTES", 0)
    vector = F.array(F.cos("id").cast("float"), F.sin("id").cast("float"))
    rows = spark.range(60_000).select("id", (F.col("id") % 40).cast("int").alias("cell"), vector.alias("embedding"))
    candidates = rows.where("id < 4000").withColumnRenamed("id", "cid")
    found = knn_join(rows.where("id >= 4000"), candidates, 1, ["id"], "cid", space="cell")
    assert found.where("id % 40 = cid % 40").count() == 56_000
    q, c = (df.select(F.col("cell").alias("_space"), F.col("embedding").alias("_v")) for df in (rows, candidates))
    assert knn._blocks(q, c, None, None, None)[1] == 40


def test_crowds_of_equal_vectors_times_and_the_own_row(spark, monkeypatch):
    from quarry.operators import knn

    rng = np.random.default_rng(11)
    vectors = [[1.0, 0.5, 0.0]] * 700 + rng.normal(size=(900, 3)).astype(np.float32).tolist()
    rows = [(i, v, int(i % 7), int(i % 7 + 3), int(i % 9)) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "id long, embedding array<float>, since long, until long, at long")
    candidates = df.withColumnRenamed("id", "cid")
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = []
    for row in rows[:60] + rows[-60:]:
        scores = np.round(x @ x[row[0]], 6)
        fits = [c for c in range(len(rows)) if c != row[0] and rows[c][2] <= row[4] < rows[c][3]]
        want += [(row[0], n + 1, c) for n, c in enumerate(sorted(fits, key=lambda c: (-scores[c], c))[:4])]
    asked = df.where(f"id < 60 or id >= {len(rows) - 60}")
    for size in (knn.SMALL_QUERY_BYTES, 0):
        monkeypatch.setattr(knn, "SMALL_QUERY_BYTES", size)
        got = knn_join(asked, candidates, 4, ["id"], "cid", exclude_self=True, asked_at="at").collect()
        assert sorted((r.id, r["rank"], r.cid) for r in got) == sorted(want)


def test_cells_are_no_more_than_the_different_vectors(spark):
    rows = [(f"k{i:03}", [1.0, 0.0] if i < 95 else [0.0, float(i)]) for i in range(100)]  # two directions
    cells, centres = kmeans_cells(unit_vectors(spark.createDataFrame(rows, "chunk_id string, embedding array<double>")), "chunk_id", 3)
    assert len(centres) == 2 and {r.cell for r in cells.collect()} == {0, 1}


def test_a_pass_over_the_cells_returns_sums_only():
    rng = np.random.default_rng(3)
    x, centres = rng.normal(size=(500, 6)), rng.normal(size=(4, 6))
    batch = pa.RecordBatch.from_arrays([pa.array(list(x))], names=["unit"])
    (found,) = knn._cell_sums(centres)(iter([batch, batch]))
    cell = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for c, n, s in zip(*(column.to_pylist() for column in found.columns)):
        assert n == 2 * (cell == c).sum() and np.allclose(s, 2 * x[cell == c].sum(axis=0))


def test_hits_at_the_edges_of_a_product_are_found():
    """More queries and candidates than one product takes, neither a multiple of it; with few candidates at first."""
    rng = np.random.default_rng(3)
    n_q, n_c = knn._Best.TILE[1] + 7, 2 * knn._Best.TILE[0] + 65
    q, c = rng.normal(size=(n_q, 8)).astype(np.float32), rng.normal(size=(n_c, 8)).astype(np.float32)
    keys = lambda n, name: pa.StructArray.from_arrays([pa.array(range(n))], names=[name])
    best = knn._Best(pa.table({"_q": keys(n_q, "q"), "_v": list(q)}), 3, None)
    candidates = pa.table({"_c": keys(n_c, "c"), "_v": list(c)})
    for lo, hi in ((0, 2), (2, n_c)):
        best.add(candidates.slice(lo, hi - lo))
    got = {(r["q"], r["c"]) for batch in best.rows(["q", "c", "score"]) for r in batch.to_pylist()}
    rows, columns = knn.local_top_k(knn.cosine_block(q.astype(float), c.astype(float)), 3)
    assert got == set(zip(rows.tolist(), columns.tolist()))
