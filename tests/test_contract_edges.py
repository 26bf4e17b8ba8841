"""Odd but valid input that jobs must take: repeated JSON keys, very long versions and chunk numbers. All rows are made up."""

import datetime as dt

from quarry.operators.chunk_table import reassemble_documents
from quarry.plans.logs import latest_model_version
from quarry.sources.requests import clean_questions, validate_questions

T = dt.datetime(2026, 4, 1, 12)


def test_repeated_json_keys_are_json(spark):
    body = '{"dataframe_records":[{"query":"a","query":"b"}]}'
    requests = spark.createDataFrame([(1, None, T, body)], "request_id bigint, conv_id bigint, sent_at timestamp, body string")
    assert [r.reject_reason for r in validate_questions(requests).collect()] == [None]
    assert [r["query"] for r in clean_questions(requests).collect()] == ["b"]


def test_versions_of_any_length_are_compared_as_integers(spark, tmp_path):
    long = "1" + "0" * 45
    versions = {"a": ["9", "10", long, "0" * 50 + "7"], "b": ["-3", "-20", "x"], "c": ["-1", "0"], "d": ["-" + long, "-5"]}
    rows = [(m, v, T, "READY", "r") for m, vs in versions.items() for v in vs]
    spark.createDataFrame(rows, "model_name string, version string, created_at timestamp, status string, run_id string").write.parquet(f"{tmp_path}/model_versions.parquet")
    assert {r.model_name: r.version for r in latest_model_version(spark, str(tmp_path)).collect()} == {"a": long, "b": "-3", "c": "0", "d": "-5"}


def test_sources_with_impossible_chunk_numbers_are_left_out(spark):
    rows = [("s::0", "s", "one two", "0", T), ("t::0", "t", "x", "0", T), ("t::9", "t", "y", "9" * 20, T)]
    chunks = spark.createDataFrame(rows, "chunk_id string, source string, content string, chunk_index string, ingested_at timestamp")
    assert [(r.source, r.text) for r in reassemble_documents(chunks).collect()] == [("s", "one two")]
