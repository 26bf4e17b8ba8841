from pyspark.sql.types import LongType, StringType, StructField, StructType

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) rows."""

    def make(rows, *more):
        schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), *more])
        return spark.createDataFrame(rows, schema)

    return make
