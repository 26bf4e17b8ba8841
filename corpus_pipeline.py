"""From raw documents to training tokens: filter, clean, thin out, decontaminate, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written as Parquet
and read again before the next stage.  All stages but the last return the columns of
`documents`.  `folder` holds the tables that stages consult, as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import default_tokenizer, token_digests
from quarry.llm.decontamination import without_benchmark_documents
from quarry.llm.line_dedup import remove_widespread_lines
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.quality import good_documents
from quarry.scratch import Scratch
from quarry.session import load


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, load(spark, folder, "labels"))


def widespread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others repeat; n_chars follows the new text.

    Documents of which nothing but blanks is left are dropped; those that were blank before stay.
    """
    left = remove_widespread_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no notable part of a benchmark."""
    return without_benchmark_documents(docs, load(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return token_digests(docs, default_tokenizer())


STAGES = [
    ("quality", quality),
    ("widespread lines", widespread_lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
