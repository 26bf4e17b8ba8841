"""Service metrics over the request and reply logs, per hour or per day (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.defaults import REFUSAL
from quarry.functions import json as J
from quarry.functions.text import normal_form
from quarry.sources.requests import (
    answer_is_blank,
    delivered_answers,
    first_replies,
    reply_outcome,
    unique_requests,
)


def hour_start(ts) -> F.Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)


def utc_date(ts) -> F.Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def reply_latency_hourly(requests: DataFrame, replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 latency per hour of requests first answered with 200."""
    firsts = first_replies(replies).where(F.col("status_code") == 200)
    lat = unique_requests(requests).join(firsts.select("request_id", "received_at"), "request_id").select(
        hour_start("sent_at").alias("window_start"),
        ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1000.0).alias("latency_ms"),
    )
    return lat.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("latency_ms", 0.95, accuracy).alias("p95_ms"),
    )


def reply_errors_hourly(replies: DataFrame) -> DataFrame:
    """HTTP errors, unusable bodies and the error rate per hour of received_at."""
    outcome = reply_outcome(F.col("status_code"), F.col("body"))
    per = replies.select(hour_start("received_at").alias("window_start"), outcome.alias("o"))
    agg = per.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("o") == "http_error").alias("n_http_error"),
        F.count_if(F.col("o") == "bad_body").alias("n_bad_body"),
    )
    return agg.withColumn("error_rate", (F.col("n_http_error") + F.col("n_bad_body")) / F.col("n_replies"))


def refusal_rate_daily(replies: DataFrame) -> DataFrame:
    """Delivered answers per day that are the fixed refusal or blank."""
    ans = delivered_answers(replies)
    is_refusal = F.coalesce(J.as_string(F.col("answer")) == F.lit(REFUSAL), F.lit(False))
    agg = ans.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if(is_refusal).alias("n_refusals"),
        F.count_if(F.coalesce(answer_is_blank(F.col("answer")), F.lit(False))).alias("n_empty"),
    )
    return agg.withColumn("refusal_rate", F.col("n_refusals") / F.col("n_answers"))


def distinct_questions(questions: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Questions and distinct normal forms per day of sent_at.

    `approximate` uses a HyperLogLog++ sketch of relative error `rsd`: its
    state is a few kilobytes per day whatever the volume.
    """
    nf = normal_form("query_raw")
    distinct = F.approx_count_distinct(nf, rsd) if approximate else F.count_distinct(nf)
    return questions.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_questions"), distinct.cast("bigint").alias("n_distinct")
    )


def top_questions(questions: DataFrame, n: int = 20) -> DataFrame:
    """The n most asked normal forms (ties: normal form ascending), ranked."""
    counts = questions.groupBy(normal_form("query_raw").alias("question")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("question")).limit(n)
    order = Window.orderBy(F.desc("n"), F.asc("question"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "question", "n")


def unanswered_questions(answered: DataFrame) -> DataFrame:
    """Normal forms refused at least once: answers, refusals and the time of the last refusal."""
    refused = F.col("answer") == F.lit(REFUSAL)
    per = answered.where(F.col("answer").isNotNull()).groupBy(normal_form("query").alias("question")).agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if(refused).alias("n_refusals"),
        F.max(F.when(refused, F.col("received_at"))).alias("last_refused_at"),
    )
    return per.where(F.col("n_refusals") > 0)
