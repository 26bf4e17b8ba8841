"""Jobs over the request, reply, chat and model registry logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import conversations as C
from quarry.operators import monitoring as M
from quarry.session import load, new_work_dir
from quarry.sources import requests as R


def _req(spark, folder):
    return load(spark, folder, "ask_requests")


def _rep(spark, folder):
    return load(spark, folder, "endpoint_replies")


def validate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct request accepted or rejected against the endpoint's input schema, with the reason."""
    return R.validate_questions(_req(spark, folder))


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each distinct JSON-object request, with the raw query and its JSON type."""
    return R.request_records(_req(spark, folder))


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions of accepted requests: raw text kept, outer whitespace stripped, blanks dropped."""
    return R.clean_questions(_req(spark, folder))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request_id with the number of logged copies."""
    return R.dedupe_requests(_req(spark, folder))


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean question as a single-record request body."""
    return R.encode_requests(R.clean_questions(_req(spark, folder)))


def response_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each reply decoded into its first answer, the fixed fallback, or an explicit error."""
    return R.response_records(_rep(spark, folder))


def capture_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each reply as the chat's message, failures written as error text."""
    return R.capture_errors(_rep(spark, folder))


def request_reply_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request with its replies: count, first status, latency and outcome."""
    return R.request_reply_match(_req(spark, folder), _rep(spark, folder))


def reply_latency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p95 latency per hour of requests first answered with status 200."""
    return M.reply_latency_hourly(_req(spark, folder), _rep(spark, folder))


def reply_errors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of replies: HTTP errors, unusable bodies and the error rate."""
    return M.reply_errors_hourly(_rep(spark, folder))


def refusal_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: delivered answers, refusals, blank answers and the refusal rate."""
    return M.refusal_rate_daily(_rep(spark, folder))


def distinct_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: questions and distinct normal forms (case and spacing ignored)."""
    return M.distinct_questions(R.clean_questions(_req(spark, folder)))


def approx_distinct_questions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: questions and a HyperLogLog estimate of distinct normal forms."""
    return M.distinct_questions(R.clean_questions(_req(spark, folder)), approximate=True)


def top_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most asked questions by normal form, ranked."""
    return M.top_questions(R.clean_questions(_req(spark, folder)))


def question_answer_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean question with the first reply to its request and the answer delivered for it."""
    return R.question_answers(_req(spark, folder), _rep(spark, folder))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions the service refused for lack of information, to decide which documents to add."""
    return M.unanswered_questions(question_answer_log(spark, folder))


def open_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations whose last turn is a user message."""
    return C.open_conversations(load(spark, folder, "chat_history"))


def conversation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation: turns by role, failed, refused and empty answers, and its time span."""
    return C.conversation_stats(load(spark, folder, "chat_history"))


def append_turns(spark: SparkSession, folder: str) -> DataFrame:
    """New chat turns for logged exchanges, appended to a copy of the stored history."""
    history = load(spark, folder, "chat_history")
    turns = C.append_turns(history, _req(spark, folder), _rep(spark, folder))
    out = new_work_dir(spark, "chat-history")
    (
        history.select("conv_id", "turn", "role", "content", F.lit(None).cast("bigint").alias("request_id"))
        .unionByName(turns)
        .write.parquet(out)
    )
    return spark.read.parquet(out).where(F.col("request_id").isNotNull()).select(
        "conv_id", "turn", "role", "request_id", "content"
    )


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest registered version of each model, versions compared as integers of any length."""
    mv = load(spark, folder, "model_versions")
    digits = F.regexp_replace("version", "^[+-]?0*", "")
    # More digits make a greater number; below zero everything is turned round.
    positive = F.struct(F.when(digits == "", 0).otherwise(1).alias("sign"), F.length(digits).alias("size"), digits.alias("digits"))
    negative = F.struct(F.lit(-1).alias("sign"), (-F.length(digits)).alias("size"), F.translate(digits, "0123456789", "9876543210").alias("digits"))
    num = F.when(F.col("version").rlike(r"^[+-]?[0-9]+$"), F.when(F.startswith("version", F.lit("-")) & (digits != ""), negative).otherwise(positive))
    return (
        mv.where(num.isNotNull())
        .groupBy("model_name")
        .agg(F.max_by(F.struct("version", "created_at", "status"), F.struct(num, "version")).alias("_v"))
        .select("model_name", "_v.version", "_v.created_at", "_v.status")
    )


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

WS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

_REQ = """
req AS (SELECT * FROM ask_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
parsed AS (
  SELECT *, json_valid(body) AS ok,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$."dataframe_records"') = 'ARRAY'
              THEN json_extract(body, '$."dataframe_records"') END AS arr
  FROM req
),
recs AS (
  SELECT p.request_id, p.conv_id, p.sent_at, CAST(g.i - 1 AS INTEGER) AS record_pos,
         json_extract(p.arr, '$[' || (g.i - 1) || ']') AS rec
  FROM parsed p, generate_series(1, CAST(coalesce(json_array_length(p.arr), 0) AS BIGINT)) AS g(i)
  WHERE p.arr IS NOT NULL
),
validity AS (
  SELECT p.request_id,
    CASE WHEN NOT ok THEN 'not_json'
         WHEN arr IS NULL THEN 'bad_shape'
         WHEN json_array_length(arr) = 0 THEN 'no_records'
         WHEN EXISTS (SELECT 1 FROM recs r WHERE r.request_id = p.request_id
                      AND (json_type(r.rec) <> 'OBJECT' OR json_type(r.rec, '$."query"') IS NULL)) THEN 'query_missing'
         WHEN EXISTS (SELECT 1 FROM recs r WHERE r.request_id = p.request_id
                      AND json_type(r.rec, '$."query"') <> 'VARCHAR') THEN 'query_not_string'
    END AS reject_reason,
    CASE WHEN ok AND json_type(body) = 'OBJECT' THEN CAST(json_array_length(arr) AS INTEGER) END AS n_records
  FROM parsed p
)
"""

VALIDATE_QUESTIONS_SQL = "WITH " + _REQ + "SELECT request_id, n_records, reject_reason FROM validity"

REQUEST_RECORDS_SQL = "WITH " + _REQ + """
SELECT request_id, record_pos, conv_id, sent_at,
       CASE WHEN json_type(rec, '$."query"') = 'VARCHAR' THEN json_extract_string(rec, '$."query"') END AS query,
       CASE WHEN json_type(rec) <> 'OBJECT' OR json_type(rec, '$."query"') IS NULL THEN 'missing'
            WHEN json_type(rec, '$."query"') = 'VARCHAR' THEN 'string'
            WHEN json_type(rec, '$."query"') = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(rec, '$."query"') = 'NULL' THEN 'null'
            WHEN json_type(rec, '$."query"') = 'OBJECT' THEN 'object'
            WHEN json_type(rec, '$."query"') = 'ARRAY' THEN 'array'
            ELSE 'number' END AS query_type
FROM recs
"""

CLEAN_QUESTIONS_SQL = "WITH " + _REQ + f"""
, q AS (
  SELECT r.request_id, r.record_pos, r.conv_id, r.sent_at, json_extract_string(r.rec, '$."query"') AS query_raw
  FROM recs r JOIN validity v USING (request_id) WHERE v.reject_reason IS NULL
)
SELECT request_id, record_pos, conv_id, sent_at, query_raw,
       regexp_replace(query_raw, '^[{WS}]+|[{WS}]+$', '', 'g') AS query
FROM q WHERE regexp_matches(query_raw, '[^{WS}]')
"""

DEDUPE_REQUESTS_SQL = """
SELECT request_id, any_value(conv_id) AS conv_id, any_value(sent_at) AS sent_at, any_value(body) AS body,
       count(*) AS n_copies
FROM ask_requests GROUP BY request_id
"""

_REPLY = """
rep AS (
  SELECT *, status_code BETWEEN 200 AND 299 AS ok2, json_valid(body) AS isjson,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$."predictions"') END AS preds
  FROM endpoint_replies
), rep2 AS (
  SELECT *,
    CASE WHEN json_type(preds) = 'ARRAY' THEN json_array_length(preds) END AS n_preds,
    CASE WHEN json_type(preds) = 'ARRAY' AND json_array_length(preds) > 0 THEN
      CASE WHEN json_type(preds, '$[0]') = 'VARCHAR' THEN json_extract_string(preds, '$[0]')
           ELSE CAST(json_extract(preds, '$[0]') AS VARCHAR) END END AS first_pred
  FROM rep
)
"""

RESPONSE_RECORDS_SQL = "WITH " + _REPLY + """
SELECT request_id, received_at, status_code,
       CASE WHEN ok2 AND isjson THEN coalesce(first_pred, 'No answer returned from the endpoint.') END AS answer,
       CAST(CASE WHEN ok2 AND isjson THEN coalesce(n_preds, 0) ELSE 0 END AS INTEGER) AS n_predictions,
       CASE WHEN NOT ok2 THEN 'http' WHEN NOT isjson THEN 'non_json' END AS error_kind,
       CASE WHEN NOT ok2 THEN body
            WHEN NOT isjson THEN 'Endpoint returned non-JSON response (status ' || status_code || '): ' || substring(body, 1, 200)
       END AS error
FROM rep2
"""

CAPTURE_ERRORS_SQL = "WITH " + _REPLY + """
SELECT request_id, received_at,
  CASE WHEN NOT ok2 THEN 'HTTP error calling endpoint: ' || status_code || ' — ' || body
       WHEN NOT isjson THEN 'Unexpected error: Endpoint returned non-JSON response (status ' || status_code || '): ' || substring(body, 1, 200)
       ELSE coalesce(first_pred, 'No answer returned from the endpoint.') END AS message,
  (NOT ok2 OR NOT isjson) AS is_error
FROM rep2
"""

REQUEST_REPLY_MATCH_SQL = "WITH " + _REPLY + """
, firsts AS (
  SELECT request_id, count(*) OVER (PARTITION BY request_id) AS n, status_code, received_at, ok2, isjson, n_preds
  FROM rep2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, status_code, body) = 1
), req AS (SELECT request_id, any_value(sent_at) AS sent_at FROM ask_requests GROUP BY request_id)
SELECT req.request_id, coalesce(n, 0)::BIGINT AS n_replies, status_code AS first_status,
       (epoch_us(received_at) - epoch_us(sent_at))::BIGINT AS latency_us,
       CASE WHEN status_code IS NULL THEN 'no_reply' WHEN NOT ok2 THEN 'http_error'
            WHEN NOT isjson OR coalesce(n_preds, 0) = 0 THEN 'bad_body' ELSE 'answered' END AS outcome
FROM req LEFT JOIN firsts USING (request_id)
"""

REPLY_ERRORS_HOURLY_SQL = "WITH " + _REPLY + """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_replies,
       count(*) FILTER (NOT ok2) AS n_http_error,
       count(*) FILTER (ok2 AND (NOT isjson OR coalesce(n_preds, 0) = 0)) AS n_bad_body,
       (count(*) FILTER (NOT ok2) + count(*) FILTER (ok2 AND (NOT isjson OR coalesce(n_preds, 0) = 0))) / count(*) AS error_rate
FROM rep2 GROUP BY 1
"""

REFUSAL_RATE_DAILY_SQL = "WITH " + _REPLY + f"""
, ans AS (
  SELECT received_at, json_extract(preds, '$[' || (g.i - 1) || ']') AS a
  FROM rep2, generate_series(1, CAST(coalesce(n_preds, 0) AS BIGINT)) AS g(i)
  WHERE ok2 AND json_type(preds) = 'ARRAY'
)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_answers,
       count(*) FILTER (json_type(a) = 'VARCHAR' AND json_extract_string(a, '$') = 'I don''t have enough information to answer that.') AS n_refusals,
       count(*) FILTER (json_type(a) = 'VARCHAR' AND NOT regexp_matches(json_extract_string(a, '$'), '[^{WS}]')) AS n_empty,
       count(*) FILTER (json_type(a) = 'VARCHAR' AND json_extract_string(a, '$') = 'I don''t have enough information to answer that.') / count(*) AS refusal_rate
FROM ans GROUP BY 1
"""

_NORMAL = f"lower(regexp_replace(regexp_replace(query_raw, '^[{WS}]+|[{WS}]+$', '', 'g'), '[{WS}]+', ' ', 'g'))"

DISTINCT_QUESTIONS_SQL = f"""
WITH cq AS ({CLEAN_QUESTIONS_SQL})
SELECT CAST(sent_at AS DATE) AS day, count(*) AS n_questions, count(DISTINCT {_NORMAL}) AS n_distinct
FROM cq GROUP BY 1
"""

TOP_QUESTIONS_SQL = f"""
WITH cq AS ({CLEAN_QUESTIONS_SQL}), c AS (SELECT {_NORMAL} AS question, count(*) AS n FROM cq GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, question) AS INTEGER) AS rank, question, n
FROM c ORDER BY n DESC, question LIMIT 20
"""

QUESTION_ANSWER_LOG_SQL = f"WITH cq AS ({CLEAN_QUESTIONS_SQL}), " + _REPLY + """
, firsts AS (
  SELECT * FROM rep2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, status_code, body) = 1
), answers AS (
  SELECT cq.request_id, record_pos, sent_at, query, received_at, status_code,
         CASE WHEN ok2 AND json_type(preds) = 'ARRAY' THEN json_extract(preds, '$[' || record_pos || ']') END AS a
  FROM cq LEFT JOIN firsts USING (request_id)
)
SELECT request_id, record_pos, sent_at, query, received_at, status_code,
       CASE WHEN json_type(a) = 'VARCHAR' THEN json_extract_string(a, '$') END AS answer
FROM answers
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH qa AS ({QUESTION_ANSWER_LOG_SQL}),
n AS (SELECT *, answer = 'I don''t have enough information to answer that.' AS refused FROM qa WHERE answer IS NOT NULL)
SELECT {_NORMAL.replace("query_raw", "query")} AS question, count(*) AS n_answers, count(*) FILTER (refused) AS n_refusals,
       max(received_at) FILTER (refused) AS last_refused_at
FROM n GROUP BY 1 HAVING count(*) FILTER (refused) > 0
"""

OPEN_CONVERSATIONS_SQL = """
SELECT conv_id, turn AS last_turn, content, created_at, n_turns FROM (
  SELECT *, count(*) OVER (PARTITION BY conv_id) AS n_turns FROM chat_history
  QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) = 1
) WHERE role = 'user'
"""

CONVERSATION_STATS_SQL = """
SELECT conv_id, count(*) AS n_turns, count(*) FILTER (role = 'user') AS n_user,
       count(*) FILTER (role = 'assistant') AS n_assistant,
       count(*) FILTER (role = 'assistant' AND (starts_with(content, 'HTTP error calling endpoint: ')
                                               OR starts_with(content, 'Unexpected error: '))) AS n_errors,
       count(*) FILTER (role = 'assistant' AND content = 'I don''t have enough information to answer that.') AS n_refusals,
       count(*) FILTER (role = 'assistant' AND content = 'No answer returned from the endpoint.') AS n_no_answer,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM chat_history GROUP BY conv_id
"""

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, version, created_at, status FROM model_versions
WHERE TRY_CAST(version AS HUGEINT) IS NOT NULL AND regexp_full_match(version, '[+-]?[0-9]+')
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY CAST(version AS HUGEINT) DESC, version DESC) = 1
"""
