"""Find and remove personal data, and the words that give its owners away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.scratch import Scratch
from quarry.session import load

GENERALISE, REMOVE = 0.6, 0.15  # bits that are left to guess an entity from a term

# A match starts where its first run of characters does, or where the last match ended; runs are
# possessive.  Long runs are then read once, and matches are those of the plain patterns:
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    ip [0-9]+(\.[0-9]+){3}
#   card [0-9]([ -]?[0-9])+ from 14 digits                     phone \+[0-9][ ().0-9-]+[0-9]
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": ".", "phone": "+"}  # a text without this has no match
_VALID = {
    "email": "true",
    "ip": r"forall(split(m, '\\.'), p -> length(trim(leading '0' from p)) <= 3 and int(concat('0', right(p, 3))) <= 255)",
    "card": "length(regexp_replace(m, '[ -]', '')) between 14 and 19 and luhn_check(regexp_replace(m, '[ -]', ''))",
    "phone": "length(regexp_replace(m, '[^0-9]', '')) between 10 and 15",
}
KINDS = list(_PATTERNS)
_SPAN = "array<struct<start: bigint, rank: int, end: bigint, kind: string, value: string>>"


def _spans(text: str, pattern: str, kind: str, valid: str, rank: int) -> Column:
    """Valid matches of a pattern (an SQL expression) in a text column, with code-point offsets."""
    found, pieces = f"regexp_extract_all({text}, {pattern}, 0)", f"split({text}, {pattern}, -1)"
    add = "(n, x) -> n + length(x)"
    start = f"aggregate(slice(p, 1, i + 1), 0L, {add}) + aggregate(slice(f, 1, i), 0L, {add})"
    located = f"transform(f, (m, i) -> struct({start} as start, {rank} as rank, {start} + length(m) as end, {kind} as kind, m as value))"
    return F.expr(
        f"transform(array({found}), f -> if(size(f) = 0, cast(array() as {_SPAN}), "
        f"transform(array({pieces}), p -> filter({located}, s -> transform(array(s.value), m -> {valid})[0]))[0]))[0]"
    )


def find_entities(docs: DataFrame) -> DataFrame:
    """All columns of `docs` and entities: emails, IP addresses, card and phone numbers in the text."""
    columns = []
    for rank, (kind, pattern) in enumerate(_PATTERNS.items()):
        quoted = "'" + pattern.replace("\\", "\\\\") + "'"
        spans = _spans("text", quoted, f"'{kind}'", _VALID[kind], rank)
        columns.append(F.when(F.contains("text", F.lit(_HINTS[kind])), spans).otherwise(F.expr(f"cast(array() as {_SPAN})")) if kind in _HINTS else spans)
    return docs.withColumn("entities", F.coalesce(F.concat(*columns), F.expr(f"cast(array() as {_SPAN})")))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}{3,}"), 0), F.lower))


def _masked(spans: str, mask: str) -> Column:
    """The text with each span s replaced by `mask`; of overlapping spans the first counts."""
    step = f"if(s.start < a.at, a, struct(concat(a.done, substring(text, int(a.at + 1), int(s.start - a.at)), {mask}) as done, s.end as at))"
    return F.expr(f"aggregate(array_sort({spans}), struct('' as done, 0L as at), (a, s) -> {step}, a -> concat(a.done, substring(text, int(a.at + 1))))")


def revealing_terms(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Terms that disclose an entity: (term_key, bits); the key is the term's hash.

    `docs` holds text (never null), text_key and entities.  `bits` is what is left to guess once the term is
    known: -log2 of the share of the term's documents that hold the entity.  Documents without the term do not
    matter, so the decision stays the same however large the corpus is.

    Evidence must come from more than one text, as any rare word of a single text would seem to reveal
    what stands beside it.  Only a term that the address itself contains may rest on a single text.
    """
    owners = F.array_distinct(F.transform("entities", lambda e: F.struct(F.xxhash64(e["kind"], F.lower(e["value"])).alias("entity"), F.lower(e["value"]).alias("value"))))
    words = F.transform(_terms(_masked("entities", "' '")), lambda t: F.xxhash64(t))
    holders = docs.where(F.size("entities") > 0).select("text_key", owners.alias("owners"), words.alias("words"))
    holders = scratch.keep(holders.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("owners").alias("owners"), F.first("words").alias("words")), "holders")
    seen = holders.select("copies", "words", F.explode("owners").alias("x")).select("copies", "words", "x.entity", F.transform(_terms(F.col("x.value")), lambda t: F.xxhash64(t)).alias("inside"))
    met = seen.select("copies", "entity", "inside", F.explode("words").alias("term_key"))
    met = met.groupBy("entity", "term_key").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"), F.max(F.array_contains("inside", F.col("term_key"))).alias("inside"))
    best = met.where("texts > 1 or inside").groupBy("term_key").agg(F.max("together").alias("together"))
    best = scratch.keep(best, "suspects")
    # Counted before the join, so that common words cross it once.
    everywhere = docs.select(F.explode(F.transform(_terms(F.col("text")), lambda t: F.xxhash64(t))).alias("term_key")).groupBy("term_key").agg(F.count("*").alias("df"))
    return best.join(everywhere, "term_key").select("term_key", F.log2(F.col("df") / F.col("together")).alias("bits")).where(F.col("bits") <= GENERALISE)


def sanitise(docs: DataFrame) -> DataFrame:
    """Personal data of every text, and the text without it: (doc_id, entities, terms, clean_text).

    Reads doc_id and text.  `entities` are the emails, IP addresses, card and phone numbers, each
    kind from the left without overlap.  `terms` are words that the corpus ties to an entity so
    closely that they disclose it even alone: if 0.6 bits or less are left to guess, they are replaced by
    their first letter (`general`), from 0.15 bits removed (`removed`), in every text.  In `clean_text`
    entities are replaced by their kind in brackets; of overlapping spans the first counts.

    Null texts count as empty; repeated rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "private-data")
    # Entities are found again when texts are cleaned: cheaper than a second copy of all texts.
    found = find_entities(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text")))
    none = F.expr(f"cast(array() as {_SPAN})")
    terms = scratch.keep(revealing_terms(found, scratch), "terms")
    if terms.isEmpty():
        marked = found.withColumn("terms", none)
    else:
        own = found.select("text_key", F.explode(_terms(F.col("text"))).alias("term")).withColumn("term_key", F.xxhash64("term")).join(terms, "term_key").distinct()
        own = scratch.keep(own.groupBy("text_key").agg(F.collect_list(F.struct("term", "bits")).alias("own")), "own-terms")
        pattern = r"concat('(?iu)(?<!\\p{L})(?:', array_join(transform(own, o -> o.term), '|'), ')(?!\\p{L})')"
        located = _spans("text", "pattern", "'general'", "true", len(KINDS))
        removed = F.expr(f"transform(located, s -> if(exists(own, o -> o.term = lower(s.value) and o.bits <= {REMOVE}), struct(s.start, s.rank, s.end, 'removed' as kind, s.value), s))")
        marked = found.join(own, "text_key", "left").withColumn("pattern", F.expr(pattern)).withColumn("located", F.when(F.col("own").isNotNull(), located))
        marked = marked.withColumn("terms", F.coalesce(removed, none))
    mask = "case s.kind when 'removed' then '' when 'general' then concat(left(s.value, 1), '.') else concat('[', s.kind, ']') end"
    clean = _masked("concat(entities, terms)", mask)
    return marked.select("doc_id", "entities", "terms", F.when(F.expr("size(entities) + size(terms) = 0"), F.col("text")).otherwise(clean).alias("clean_text"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform(array_sort({spans}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document, and its text without it."""
    found = sanitise(load(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(entities, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("entities").cast("binary"), 256).alias("base_sha256"), _listed("concat(entities, terms)").alias("spans"), "clean_text")
