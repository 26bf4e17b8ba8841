"""Build conversations from messages that quote what they answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.scratch import Scratch

_MARKS = r"^[ \t]*((?:>[ \t]?)*)"


def _lines(text: Column) -> Column:
    """Every line with its quote level, its text without marks, and a hash of its normal form (null if blank)."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        bare = F.when(marks == "", line).otherwise(F.regexp_replace(line, _MARKS, ""))
        normal = F.lower(F.trim(F.regexp_replace(bare, r"\s+", " ")))
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), bare.alias("bare"), F.length(normal).alias("size"),
            F.when(normal != "", F.xxhash64(normal)).alias("hash"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), parse)


def link_quotations(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """What each message answers: (message_id, reply_to, known), for messages that quote an earlier one.

    `known` has the (level, hash) of its quoted lines that stand in an earlier message, there one level further out.

    A quoted line belongs to the latest earlier message of the same channel that wrote it.  Of several,
    those that quote what stands one level deeper come first, then those whose whole text is quoted.  The message whose
    lines make up most of the outermost quotation is the one answered; deeper quotations, which are of
    older messages, count only if the outer ones are unknown.
    """
    levels = "array_distinct(transform(filter(lines, x -> x.hash is not null), x -> x.level))"
    blocks = F.expr(f"map_from_entries(transform({levels}, l -> struct(l, xxhash64(transform(filter(lines, x -> x.level = l and x.hash is not null), x -> x.hash)))))")
    lines = messages.select("channel", "message_id", blocks.alias("blocks"), F.explode("lines").alias("x")).where("x.hash is not null")
    lines = lines.select(
        "channel", "message_id", "x.level", "x.hash", "x.size", F.expr("try_element_at(blocks, x.level)").alias("block"), F.expr("try_element_at(blocks, x.level + 1)").alias("deeper")
    )

    def latest(*alike: str) -> Column:
        earlier = Window.partitionBy("channel", "hash", *alike).orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
        return F.max(F.when(F.col("level") == 0, F.col("message_id"))).over(earlier)

    known = F.col("deeper").isNotNull()
    origin = F.coalesce(F.when(known, latest("deeper", "block")), F.when(known, latest("deeper")), latest("block"), latest())
    earlier = Window.partitionBy("channel", "hash").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    levels_before = F.collect_set("level").over(earlier)  # a few small numbers
    quoted = lines.repartition("channel", "hash").withColumns({"origin": origin, "held": F.array_contains(levels_before, F.col("level") - 1)})
    quoted = quoted.where("level > 0 and (origin is not null or held)")
    votes = quoted.groupBy("message_id", "level", "origin").agg(F.sum("size").alias("size"), F.collect_set(F.struct("level", "hash")).alias("known"))
    best = F.max_by("origin", F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), "size", "origin")))
    links = votes.groupBy("message_id").agg(best.alias("reply_to"), F.flatten(F.collect_list("known")).alias("known"))
    return scratch.keep(links.where("reply_to is not null"), "links")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in order of reply, without the quotations of earlier messages.

    Reads message_id (an integer that rises with time), channel, role and text.  Returns one row for each
    message: conversation_id (its first message), place (how many replies lead to it from there),
    message_id, reply_to, role and text, which keeps the lines that the message adds.  Rows sorted by
    conversation_id, place and message_id are the conversation.

    Quote marks may be nested ("> > older").  Messages without a known quotation start a conversation.
    Quoted lines that no earlier message holds, such as a command or a passage from elsewhere, are part of what
    the message adds: they stay, with their marks.
    Null texts count as empty; a null channel is a channel; rows with a null message_id are left out,
    and of rows that repeat one the least (role, text) counts.
    """
    scratch = Scratch(messages.sparkSession, "conversations")
    rows = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(
        F.min(F.struct(F.coalesce(F.col("channel").cast("string"), F.lit("")).alias("channel"), "role", "text")).alias("m")
    )
    rows = scratch.keep(rows.select("message_id", "m.*").withColumn("lines", _lines(F.col("text"))), "messages")
    links = link_quotations(rows, scratch)

    # Every message points at an ancestor; each round doubles how far.
    up = scratch.keep(links.select("message_id", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("place"), F.lit(True).alias("moved")), "up")
    while not up.where("moved").isEmpty():
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("place").alias("more"))
        further = up.join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place"), F.col("next").isNotNull().alias("moved")
        )
        further = scratch.keep(further, "up")
        scratch.drop(up)
        up = further
    # Blank quoted lines go with the quotations around them.
    cut = "reply_to is not null and x.level > 0 and (x.hash is null or array_contains(known, struct(x.level as level, x.hash as hash)))"
    own = F.expr(f"array_join(transform(filter(lines, x -> not ({cut})), x -> concat(repeat('> ', x.level), x.bare)), '\n')")
    return rows.join(links, "message_id", "left").join(up.select("message_id", "top", "place"), "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("place", F.lit(0)).alias("place"), "message_id", "reply_to", "role",
        F.regexp_replace(own, r"^\s+|\s+$", "").alias("text"),
    )
