"""Physical plan shapes and an exact round trip through the chunk table."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.chunk_table import reassemble_documents
from quarry.operators.chunking import chunk_corpus, chunk_documents


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunker_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a b c " * 500)], "doc_id bigint, text string")
    plan = plan_of(chunk_corpus(docs))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Generate" in plan


def test_top_k_is_limited_per_group_before_the_final_window(spark):
    from quarry.operators.knn import knn_join

    q = spark.createDataFrame([(1, [1.0, 0.0])], "qid bigint, embedding array<double>")
    c = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "cid string, embedding array<double>")
    plan = plan_of(knn_join(q, c, 4, ["qid"], "cid", blocks=(1, 1)))
    assert "WindowGroupLimit" in plan


def test_chunks_with_overlap_removed_rebuild_the_words(spark):
    # Made-up documents for the test, of lengths around the window edges.
    texts = {f"/docs/d{n}.txt": " ".join(f"w{n}_{i}" for i in range(n)) for n in (1, 99, 800, 801, 1500, 1501, 2950)}
    docs = spark.createDataFrame(list(texts.items()), "source string, content string").withColumn(
        "ingested_at", F.lit(dt.datetime(2026, 3, 1))
    )
    table = chunk_documents(docs)
    rebuilt = {r.source: r.text for r in reassemble_documents(table).collect()}
    assert rebuilt == texts


def test_whole_documents_are_not_joined_again(spark):
    schema = "chunk_id string, source string, content string, chunk_index string, ingested_at timestamp"
    rows = [("a::0", "a", "x y", "0", dt.datetime(2026, 3, 1))]
    plan = reassemble_documents(spark.createDataFrame(rows, schema))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # the plan's top comes first
