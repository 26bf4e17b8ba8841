import datetime as dt

from quarry.operators.conversations import append_turns
from quarry.sources import requests as R

T = dt.datetime(2026, 4, 1, 12)

# Made-up request bodies for the test, several deliberately malformed.
BODIES = [
    (1, '{"dataframe_records": [{"query": "  hi there "}]}', None),
    (2, '{"dataframe_records": [{"query": "a"}', "not_json"),
    (3, '{"records": []}', "bad_shape"),
    (4, '{"dataframe_records": []}', "no_records"),
    (5, '{"dataframe_records": [{"q": 1}]}', "query_missing"),
    (6, '{"dataframe_records": [{"query": 7}]}', "query_not_string"),
    (7, '{"dataframe_records": [{"query": "   "}]}', None),
    (8, 'query=hello', "not_json"),
]


def reqs(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, conv_id bigint, sent_at timestamp, body string")


def test_validation_reasons(spark):
    df = reqs(spark, [(i, None, T, b) for i, b, _ in BODIES] + [(1, None, T, BODIES[0][1])])
    got = {r.request_id: r.reject_reason for r in R.validate_questions(df).collect()}
    assert got == {i: why for i, _, why in BODIES}


def test_clean_questions_strip_and_drop_blanks(spark):
    df = reqs(spark, [(i, None, T, b) for i, b, _ in BODIES])
    got = [(r.request_id, r.query_raw, r.query) for r in R.clean_questions(df).collect()]
    assert got == [(1, "  hi there ", "hi there")]


def test_response_fallbacks_and_errors(spark):
    rows = [(1, 200, T, "{}"), (2, 200, T, '{"predictions": []}'), (3, 200, T, "<html>sign in</html>"),
            (4, 503, T, "down"), (5, 200, T, '{"predictions": ["yes", "no"]}')]
    df = spark.createDataFrame(rows, "request_id bigint, status_code int, received_at timestamp, body string")
    got = {r.request_id: (r.answer, r.error_kind, r.error) for r in R.response_records(df).collect()}
    assert got[1] == ("No answer returned from the endpoint.", None, None)
    assert got[2][0] == "No answer returned from the endpoint."
    assert got[3] == (None, "non_json", "Endpoint returned non-JSON response (status 200): <html>sign in</html>")
    assert got[4] == (None, "http", "down")
    assert got[5][0] == "yes"
    msgs = {r.request_id: r.message for r in R.capture_errors(df).collect()}
    assert msgs[4] == "HTTP error calling endpoint: 503 — down"


def test_append_turns_numbers_after_history_and_keeps_raw_text(spark):
    history = spark.createDataFrame(
        [(10, 0, "user", "q0", T), (10, 1, "assistant", "a0", T)],
        "conv_id bigint, turn bigint, role string, content string, created_at timestamp",
    )
    r = reqs(spark, [
        (1, 10, T, '{"dataframe_records": [{"query": " second "}]}'),
        (2, 10, T - dt.timedelta(minutes=1), '{"dataframe_records": [{"query": "first"}]}'),
        (3, 11, T, '{"dataframe_records": [{"query": "  "}]}'),
    ])
    replies = spark.createDataFrame(
        [(1, 200, T, '{"predictions": ["ans"]}')], "request_id bigint, status_code int, received_at timestamp, body string"
    )
    got = sorted((x.conv_id, x.turn, x.role, x.content) for x in append_turns(history, r, replies).collect())
    assert got[0] == (10, 2, "user", "first")
    assert got[1][:3] == (10, 3, "assistant") and got[1][3].startswith("Unexpected error: ")
    assert got[2:] == [(10, 4, "user", " second "), (10, 5, "assistant", "ans")]


def test_latest_version_compares_integers(spark):
    from quarry.plans.logs import latest_model_version
    import os
    import tempfile

    d = tempfile.mkdtemp()
    spark.createDataFrame(
        [("m", "9", T, "READY", "r1"), ("m", "10", T, "FAILED_REGISTRATION", "r2"), ("m", "x", T, "READY", "r3"),
         ("n", "beta", T, "READY", "r4")],
        "model_name string, version string, created_at timestamp, status string, run_id string",
    ).write.parquet(os.path.join(d, "model_versions.parquet"))
    got = [(r.model_name, r.version) for r in latest_model_version(spark, d).collect()]
    assert got == [("m", "10")]


def test_row_numbers_spread_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarry.operators.numbering import row_number_within

    # One key holds most rows; numbering must equal a plain window's.
    rows = [(1, i, f"r{i:05d}") for i in range(3000)] + [(k, i, f"s{i}") for k in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id string")
    got = row_number_within(df, "k", ["t", "id"], "rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(got.select("k", "t", "id", "rn").collect()) == sorted(want.collect())
    assert got.rdd.getNumPartitions() >= 1
