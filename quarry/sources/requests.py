"""The answer endpoint's logs: request bodies, reply bodies, and their checks.

Requests: `request_id, conv_id, sent_at, body` where body is JSON
`{"dataframe_records": [{"query": ...}, ...]}`; client retries repeat a whole
row.  Replies: `request_id, status_code, received_at, body`, a 200 body being
`{"predictions": [answer, ...]}`.  All parsing is done with variant
functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.defaults import HTTP_ERROR_PREFIX, NO_ANSWER, UNEXPECTED_ERROR_PREFIX
from quarry.functions import json as J
from quarry.functions.text import has_word, left_chars, strip_ws


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its number of logged copies (map-side combined)."""
    return (
        requests.groupBy("request_id")
        .agg(F.min(F.struct("conv_id", "sent_at", "body")).alias("_r"), F.count(F.lit(1)).alias("n_copies"))
        .select("request_id", "_r.conv_id", "_r.sent_at", "_r.body", "n_copies")
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests: retried copies are identical rows, so one is kept."""
    return requests.dropDuplicates(["request_id"])


def _records(body: Column) -> Column:
    v = J.parse(body)
    return F.when(J.json_type(v) == "object", J.as_array(J.field(v, "dataframe_records")))


def _reject_reason(body: Column) -> Column:
    v = J.parse(body)
    arr = J.as_array(J.field(v, "dataframe_records"))
    missing = F.exists(arr, lambda r: (J.json_type(r) != "object") | J.field(r, "query").isNull())
    not_string = F.exists(arr, lambda r: J.json_type(J.field(r, "query")) != "string")
    return (
        F.when(v.isNull(), "not_json")
        .when((J.json_type(v) != "object") | arr.isNull(), "bad_shape")
        .when(F.size(arr) == 0, "no_records")
        .when(missing, "query_missing")
        .when(not_string, "query_not_string")
    )


def validate_questions(requests: DataFrame) -> DataFrame:
    """Accept or reject every distinct request; the first failing rule names the reason."""
    reqs = unique_requests(requests)
    arr = J.as_array(J.field(J.parse(F.col("body")), "dataframe_records"))
    return reqs.select(
        "request_id",
        F.when(J.json_type(J.parse(F.col("body"))) == "object", F.size(arr)).cast("int").alias("n_records"),
        _reject_reason(F.col("body")).alias("reject_reason"),
    )


def request_records(requests: DataFrame) -> DataFrame:
    """One row per record of each distinct request whose body is a JSON object.

    query is kept as sent when it is a JSON string (else NULL); query_type
    names its JSON type, or 'missing'.
    """
    exploded = unique_requests(requests).select(
        "request_id", "conv_id", "sent_at", F.posexplode(_records(F.col("body"))).alias("record_pos", "rec")
    )
    q = J.field(F.col("rec"), "query")
    qtype = F.when(J.json_type(F.col("rec")) != "object", "missing").otherwise(F.coalesce(J.json_type(q), F.lit("missing")))
    return exploded.select(
        "request_id",
        F.col("record_pos").cast("int"),
        "conv_id",
        "sent_at",
        J.as_string(q).alias("query"),
        qtype.alias("query_type"),
    )


def accepted_records(requests: DataFrame) -> DataFrame:
    """Records of requests that pass validation, with the raw query string."""
    reqs = unique_requests(requests).where(_reject_reason(F.col("body")).isNull())
    exploded = reqs.select(
        "request_id", "conv_id", "sent_at", F.posexplode(_records(F.col("body"))).alias("record_pos", "rec")
    )
    return exploded.select(
        "request_id",
        F.col("record_pos").cast("int"),
        "conv_id",
        "sent_at",
        J.as_string(J.field(F.col("rec"), "query")).alias("query_raw"),
    )


def clean_questions(requests: DataFrame) -> DataFrame:
    """Questions of accepted requests: raw text kept, outer whitespace stripped, blanks dropped."""
    recs = accepted_records(requests)
    return recs.where(has_word("query_raw")).select(
        "request_id", "record_pos", "conv_id", "sent_at", "query_raw", strip_ws("query_raw").alias("query")
    )


def encode_requests(questions: DataFrame) -> DataFrame:
    """One single-record request body per clean question."""
    body = F.to_json(F.struct(F.array(F.struct(F.col("query").alias("query"))).alias("dataframe_records")))
    return questions.select("request_id", "record_pos", body.alias("body"))


# ----- replies ---------------------------------------------------------------

def _is_2xx(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def _predictions(body: Column) -> Column:
    v = J.parse(body)
    return F.when(J.json_type(v) == "object", J.field(v, "predictions"))


def _first_prediction(body: Column) -> Column:
    arr = J.as_array(_predictions(body))
    return F.when(F.size(arr) > 0, J.as_text(F.get(arr, 0)))


def non_json_message(status: Column, body: Column) -> Column:
    return F.concat(
        F.lit("Endpoint returned non-JSON response (status "), status.cast("string"), F.lit("): "), left_chars(body, 200)
    )


def response_records(replies: DataFrame) -> DataFrame:
    """One decoded answer or explicit error per reply row."""
    status, body = F.col("status_code"), F.col("body")
    ok = _is_2xx(status)
    parsed = J.parse(body).isNotNull()
    arr = J.as_array(_predictions(body))
    kind = F.when(~ok, "http").when(~parsed, "non_json")
    error = F.when(~ok, body).when(~parsed, non_json_message(status, body))
    answer = F.when(ok & parsed, F.coalesce(_first_prediction(body), F.lit(NO_ANSWER)))
    return replies.select(
        "request_id",
        "received_at",
        "status_code",
        answer.alias("answer"),
        F.when(ok & parsed, F.coalesce(F.size(arr), F.lit(0))).otherwise(0).cast("int").alias("n_predictions"),
        kind.alias("error_kind"),
        error.alias("error"),
    )


def chat_message(status: Column, body: Column) -> Column:
    """The text the chat shows for a reply: the answer, or the error as text."""
    ok = _is_2xx(status)
    parsed = J.parse(body).isNotNull()
    return (
        F.when(~ok, F.concat(F.lit(HTTP_ERROR_PREFIX), status.cast("string"), F.lit(" — "), body))
        .when(~parsed, F.concat(F.lit(UNEXPECTED_ERROR_PREFIX), non_json_message(status, body)))
        .otherwise(F.coalesce(_first_prediction(body), F.lit(NO_ANSWER)))
    )


def capture_errors(replies: DataFrame) -> DataFrame:
    """Every reply as the chat's message, failures written as error text."""
    ok = _is_2xx(F.col("status_code"))
    parsed = J.parse(F.col("body")).isNotNull()
    return replies.select(
        "request_id",
        "received_at",
        chat_message(F.col("status_code"), F.col("body")).alias("message"),
        (~ok | ~parsed).alias("is_error"),
    )


def reply_outcome(status: Column, body: Column) -> Column:
    """answered, http_error or bad_body for one reply."""
    ok = _is_2xx(status)
    arr = J.as_array(_predictions(body))
    bad = J.parse(body).isNull() | F.coalesce(F.size(arr) == 0, F.lit(True))
    return F.when(~ok, "http_error").when(bad, "bad_body").otherwise("answered")


def first_replies(replies: DataFrame) -> DataFrame:
    """Per request_id: the first reply (least received_at, then least status) and the count."""
    return (
        replies.groupBy("request_id")
        .agg(F.min(F.struct("received_at", "status_code", "body")).alias("_f"), F.count(F.lit(1)).alias("n_replies"))
        .select(
            "request_id",
            "n_replies",
            F.col("_f.received_at").alias("received_at"),
            F.col("_f.status_code").alias("status_code"),
            F.col("_f.body").alias("body"),
        )
    )


def request_reply_match(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each distinct request with its replies: count, first status, latency and outcome."""
    reqs = unique_requests(requests).select("request_id", "sent_at")
    firsts = first_replies(replies)
    j = reqs.join(firsts, "request_id", "left")
    latency = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
    return j.select(
        "request_id",
        F.coalesce("n_replies", F.lit(0)).cast("bigint").alias("n_replies"),
        F.col("status_code").cast("int").alias("first_status"),
        latency.cast("bigint").alias("latency_us"),
        F.when(F.col("status_code").isNull(), "no_reply")
        .otherwise(reply_outcome(F.col("status_code"), F.col("body")))
        .alias("outcome"),
    )


def question_answers(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every clean question with its request's first reply and the answer delivered for it.

    The answer is the prediction at the record's own position, blank records counted; NULL
    without a 2xx JSON reply that holds a string there.
    """
    return answers_by_position(clean_questions(requests).select("request_id", "record_pos", "sent_at", "query"), replies)


def answers_by_position(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions (request_id, record_pos, ...) with received_at, status_code and answer of the first reply."""
    firsts = first_replies(replies).select(
        "request_id",
        "received_at",
        "status_code",
        F.when(_is_2xx(F.col("status_code")), J.as_array(_predictions(F.col("body")))).alias("predictions"),
    )
    return questions.join(firsts, "request_id", "left").select(
        *questions.columns,
        "received_at",
        F.col("status_code").cast("int").alias("status_code"),
        J.as_string(F.get("predictions", F.col("record_pos"))).alias("answer"),
    )


def delivered_answers(replies: DataFrame) -> DataFrame:
    """Elements of 'predictions' of 2xx replies with a JSON object body."""
    v = J.parse(F.col("body"))
    arr = J.as_array(J.field(v, "predictions"))
    return replies.where(_is_2xx(F.col("status_code")) & (J.json_type(v) == "object")).select(
        "request_id", "received_at", F.explode(arr).alias("answer")
    )


def answer_is_blank(answer: Column) -> Column:
    return (J.json_type(answer) == "string") & ~has_word(J.as_string(answer))
