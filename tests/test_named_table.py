"""The chunk table in the catalog: created once, widened in place, appended to without repeats."""

import shutil
import uuid

import pytest
from pyspark.sql import functions as F
from quarry.session import load
from quarry.streaming.named_table import add_missing_columns, append_batch, create_chunk_table, read_chunks

OLD = ["chunk_id", "source", "content", "chunk_index", "ingested_at"]


@pytest.fixture
def name(spark):
    database = f"chunks_{uuid.uuid4().hex[:8]}"
    yield f"{database}.doc_chunks"
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_repeated_batch_replaces_itself_and_types_must_agree(spark, name):
    rows = lambda *r: spark.createDataFrame(list(r), "chunk_id string, n int")
    assert create_chunk_table(rows(("old", 0)), name) and not create_chunk_table(rows(("again", 0)), name)
    append_batch(rows(("a", 1), ("b", 1)), name, 0)
    append_batch(rows(("a", 2)).withColumn("more", F.lit("x")), name, 0)
    append_batch(rows(("c", 3)), name, 1)
    assert sorted(map(tuple, read_chunks(spark, name).collect())) == [("a", 2, "x"), ("c", 3, None), ("old", 0, None)]
    with pytest.raises(ValueError, match="n with another type"):
        add_missing_columns(spark, name, spark.createDataFrame([("a", "1")], "chunk_id string, n string"))
