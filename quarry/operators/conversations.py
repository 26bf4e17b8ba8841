"""Chat conversations: stored turns, waiting conversations and new exchanges.

History rows: `conv_id, turn (0-based, consecutive), role, content,
created_at`.  User turns are stored as typed; assistant turns hold the
answer or an error text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.defaults import HTTP_ERROR_PREFIX, NO_ANSWER, REFUSAL, UNEXPECTED_ERROR_PREFIX
from quarry.functions import json as J
from quarry.functions.text import has_word
from quarry.operators.numbering import row_number_within
from quarry.sources.requests import chat_message, first_replies, unique_requests


def last_turns(history: DataFrame) -> DataFrame:
    """Per conversation: its greatest turn's row and its number of rows."""
    return (
        history.groupBy("conv_id")
        .agg(
            F.max_by(F.struct("turn", "role", "content", "created_at"), "turn").alias("_l"),
            F.count(F.lit(1)).alias("n_turns"),
        )
        .select("conv_id", "_l.turn", "_l.role", "_l.content", "_l.created_at", "n_turns")
    )


def open_conversations(history: DataFrame) -> DataFrame:
    """Conversations whose last turn is a user message."""
    return last_turns(history).where(F.col("role") == "user").select(
        "conv_id", F.col("turn").alias("last_turn"), "content", "created_at", "n_turns"
    )


def waiting_conversations(history: DataFrame) -> DataFrame:
    """Open conversations whose last user message holds a word: they need a reply."""
    return open_conversations(history).where(has_word("content"))


def conversation_stats(history: DataFrame) -> DataFrame:
    """Turns by role, failed, refused and empty answers, and the time span."""
    role, content = F.col("role"), F.col("content")
    assistant = role == "assistant"
    failed = content.startswith(HTTP_ERROR_PREFIX) | content.startswith(UNEXPECTED_ERROR_PREFIX)
    return history.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.count_if(role == "user").alias("n_user"),
        F.count_if(assistant).alias("n_assistant"),
        F.count_if(assistant & failed).alias("n_errors"),
        F.count_if(assistant & (content == REFUSAL)).alias("n_refusals"),
        F.count_if(assistant & (content == NO_ANSWER)).alias("n_no_answer"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def chat_exchanges(requests: DataFrame) -> DataFrame:
    """Chat requests with exactly one record whose query is a string with a word."""
    v = J.parse(F.col("body"))
    arr = F.when(J.json_type(v) == "object", J.as_array(J.field(v, "dataframe_records")))
    query = J.as_string(J.field(F.get(arr, 0), "query"))
    return (
        unique_requests(requests)
        .where(F.col("conv_id").isNotNull())
        .select("request_id", "conv_id", "sent_at", F.size(arr).alias("_n"), query.alias("query"))
        .where((F.col("_n") == 1) & has_word("query"))
        .drop("_n")
    )


def append_turns(history: DataFrame, requests: DataFrame, replies: DataFrame) -> DataFrame:
    """New turns for each chat exchange: the user's message as typed, then the reply.

    Turns are numbered after the conversation's greatest stored turn, the
    exchanges taken by sent_at, then request_id.  The assistant turn is the
    chat's message for the first reply, or an error text without a reply.
    """
    ex = chat_exchanges(requests)
    base = history.groupBy("conv_id").agg((F.max("turn") + 1).alias("base"))
    first = first_replies(replies).select(
        "request_id", chat_message(F.col("status_code"), F.col("body")).alias("reply")
    )
    numbered = (
        row_number_within(ex, "conv_id", ["sent_at", "request_id"], "j")
        .join(base, "conv_id", "left")
        .join(first, "request_id", "left")
        .withColumn("t0", F.coalesce("base", F.lit(0)) + 2 * (F.col("j") - 1))
    )
    missing = F.lit(UNEXPECTED_ERROR_PREFIX + "no reply was received from the endpoint.")
    pair = F.array(
        F.struct(F.lit(0).alias("o"), F.lit("user").alias("role"), F.col("query").alias("content")),
        F.struct(F.lit(1).alias("o"), F.lit("assistant").alias("role"), F.coalesce("reply", missing).alias("content")),
    )
    return numbered.select("conv_id", "t0", "request_id", F.explode(pair).alias("p")).select(
        "conv_id",
        (F.col("t0") + F.col("p.o")).cast("bigint").alias("turn"),
        F.col("p.role").alias("role"),
        "request_id",
        F.col("p.content").alias("content"),
    )
