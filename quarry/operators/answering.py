"""The answer chain as DataFrame operators: retrieve, assemble, prompt, generate.

Questions are rows keyed by (request_id, record_pos).  Retrieval returns at
most k hits per question; everything after it works on those few rows, so
the chain's shuffles are bounded by k rows per question.  Generation calls
a model inside Arrow-batched tasks and is written once before reuse,
because Spark may recompute a partition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.defaults import (
    ANSWER_K,
    CONTEXT_SEPARATOR,
    INDEX_MODEL_ID,
    INDEX_WIDTH,
    MAX_TOKENS,
    PROMPT_TEMPLATE,
    REFUSAL,
    TEMPERATURE,
)
from quarry.operators.embedding import HashingEmbedder
from quarry.operators.index import entry_lifetimes, embed_entries, searchable
from quarry.functions.text import words, sha256_hex
from quarry.operators.knn import knn_join
from quarry.session import materialize, ship_package

QKEYS = ["request_id", "record_pos"]


def index_questions(question_vectors: DataFrame, model_id: str = INDEX_MODEL_ID, width: int = INDEX_WIDTH) -> DataFrame:
    """Question vectors made with the index model and width, one per key."""
    return (
        question_vectors.where((F.col("model_id") == model_id) & (F.size("embedding") == width))
        .dropDuplicates(QKEYS)
        .select(*QKEYS, "embedding")
    )


def retrieve(
    questions: DataFrame,
    live: DataFrame,
    current: DataFrame,
    k: int = ANSWER_K,
    keys: list[str] = QKEYS,
    model_id: str = INDEX_MODEL_ID,
    width: int = INDEX_WIDTH,
    entry_columns: tuple[str, ...] = ("source",),
    text_column: str = "content",
    **knn_options,
) -> DataFrame:
    """Top-k live entries per question by exact cosine, with chosen entry columns and the text.

    `entry_columns` are carried from the index entries through the ranking
    (default: the source); `text_column` is taken from the current chunks
    and joined to the k hits afterwards, so text never enters the
    similarity join.
    """
    cands = searchable(live, model_id, width)
    hits = knn_join(questions, cands, k, keys, "chunk_id", cand_payload=list(entry_columns), **knn_options)
    return hits.join(current.select("chunk_id", text_column), "chunk_id", "left").select(
        *keys, "rank", "chunk_id", *entry_columns, text_column, "score"
    )


def passages_behind(asked: DataFrame, entries: DataFrame, chunks: DataFrame, k: int = ANSWER_K) -> DataFrame:
    """The passages that each question's search found when it was asked: (request_id, record_pos, passages).

    `asked` holds the question vectors with model_id and sent_at.  Each is compared with the
    entries of its own model, old models included, that the index held at that time.  The text is
    that of any ingest whose hash the entry names; NULL where the chunk table has none.
    """
    space = F.concat_ws(":", "model_id", F.size("embedding"))
    questions = asked.select(*QKEYS, "embedding", space.alias("space"), F.coalesce(F.unix_micros("sent_at"), F.lit(-(2**63))).alias("at"))
    history = entry_lifetimes(entries).select("chunk_id", "source", "content_hash", "embedding", "since", "until", space.alias("space"))
    hits = knn_join(questions, history, k, QKEYS, "chunk_id", cand_payload=["source", "content_hash"], space="space", asked_at="at")
    hits = materialize(hits, "past-hits")
    named = ["chunk_id", "content_hash"]
    texts = chunks.select("chunk_id", sha256_hex("content").alias("content_hash"), "content")
    texts = texts.join(hits.select(*named).distinct(), named, "left_semi").groupBy(*named).agg(F.min("content").alias("content"))
    ranked = _ranked(hits.join(texts, named, "left"), QKEYS, "chunk_id", "source", "content")
    return ranked.select(*QKEYS, F.transform("hits", lambda h: F.struct(h["chunk_id"], h["source"], h["content"])).alias("passages"))


def retrieve_by_text(questions: DataFrame, current: DataFrame, k: int = ANSWER_K, keys: list[str] = QKEYS, embedder=None) -> DataFrame:
    """Top-k current chunks per question text (`query`), both embedded by the same model.

    The chunks' vectors are written once; an index that already holds vectors of this model
    is searched faster with `retrieve`.
    """
    embedder = embedder or HashingEmbedder()
    asked = materialize(questions.select(*keys, embedder.column(F.col("query")).alias("embedding")), "query-vectors")
    passages = materialize(embed_entries(current.select("chunk_id", "source", "content"), 0, embedder), "passages")
    return retrieve(asked, passages, current, k, keys, embedder.model_id, embedder.width)


def _ranked(hits: DataFrame, keys: list[str], *fields: str) -> DataFrame:
    return hits.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", *fields))).alias("hits")
    )


def assemble_context(questions: DataFrame, hits: DataFrame, keys: list[str] = QKEYS) -> DataFrame:
    """Hit texts in rank order joined by two newlines; no hits give ''."""
    ranked = _ranked(hits, keys, "content")
    ctx = F.array_join(F.transform("hits", lambda h: F.coalesce(h["content"], F.lit(""))), CONTEXT_SEPARATOR)
    return questions.select(*keys).join(ranked, keys, "left").select(
        *keys, F.coalesce(ctx, F.lit("")).alias("context")
    )


def cite_sources(questions: DataFrame, hits: DataFrame, keys: list[str] = QKEYS) -> DataFrame:
    """Distinct hit sources in first-retrieved order; a missing source reads 'unknown'."""
    ranked = _ranked(hits, keys, "source")
    srcs = F.array_distinct(F.transform("hits", lambda h: F.coalesce(h["source"], F.lit("unknown"))))
    return questions.select(*keys).join(ranked, keys, "left").select(
        *keys, F.coalesce(srcs, F.array().cast("array<string>")).alias("sources")
    )


def source_documents(questions: DataFrame, hits: DataFrame, keys: list[str] = QKEYS) -> DataFrame:
    """Hits as (chunk_id, source, content) structs in rank order."""
    ranked = _ranked(hits, keys, "chunk_id", "source", "content")
    docs = F.transform(
        "hits",
        lambda h: F.struct(h["chunk_id"].alias("chunk_id"), h["source"].alias("source"), h["content"].alias("content")),
    )
    empty = F.array().cast("array<struct<chunk_id:string,source:string,content:string>>")
    return questions.select(*keys).join(ranked, keys, "left").select(
        *keys, F.coalesce(docs, empty).alias("source_documents")
    )


def render_prompt(context: Column, question: Column, template: str = PROMPT_TEMPLATE) -> Column:
    """Fill `{context}` and `{question}` literally: the template is split once on the
    driver and the pieces concatenated with the columns, so braces or % in the
    values stay as they are."""
    parts = re.split(r"(\{context\}|\{question\})", template)
    cols = []
    for p in parts:
        if p == "{context}":
            cols.append(context)
        elif p == "{question}":
            cols.append(question)
        elif p:
            cols.append(F.lit(p))
    return F.concat(*cols)


# ----- generation ------------------------------------------------------------

GENERATION_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _error_kind(exc: BaseException) -> str:
    if getattr(exc, "status_code", None) is not None or getattr(exc, "response", None) is not None:
        return "http"
    if "http" in type(exc).__name__.lower():
        return "http"
    return "other"


_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


@dataclass(frozen=True)
class ExtractiveGenerator:
    """Offline default model: the context sentence sharing the most tokens with the
    question (ties: earlier sentence), cut to `max_tokens` words; the refusal
    when no sentence shares a token.  It reads the prompt the way a model
    would: the context after 'Context:' and the question after the last
    'Question:'."""

    def __call__(self) -> Callable[[list[str], int, float], list[str]]:
        def generate(prompts: list[str], max_tokens: int, temperature: float) -> list[str]:
            return [self.answer(p, max_tokens) for p in prompts]

        return generate

    @staticmethod
    def answer(prompt: str, max_tokens: int) -> str:
        head, _, tail = prompt.rpartition("\n\nQuestion: ")
        question = tail.rsplit("\n\nAnswer:", 1)[0]
        context = head.split("Context:\n", 1)[-1]
        q = {t.lower() for t in _TOKEN.findall(question)}
        best, best_n = None, 0
        for s in _SENTENCE.split(context):
            n = len(q & {t.lower() for t in _TOKEN.findall(s)})
            if n > best_n:
                best, best_n = s, n
        if best is None:
            return REFUSAL
        return " ".join(best.split()[:max_tokens])


def generate_answers(
    prompts: DataFrame,
    generator_factory: Callable | None = None,
    keys: list[str] = QKEYS,
    prompt_col: str = "prompt",
    max_tokens: int = MAX_TOKENS,
    temperature: float = TEMPERATURE,
    batch_size: int = 16,
) -> DataFrame:
    """One result per prompt from a model loaded once per task.

    `generator_factory()` returns `generate(prompts, max_tokens, temperature)
    -> answers`.  A batch that fails is retried row by row so one bad row
    gets `error_kind` ('http' or 'other') and `error` while the others keep
    their answers; nothing stops the job.
    """
    factory = generator_factory or ExtractiveGenerator()
    ship_package(prompts.sparkSession)
    key_fields = [prompts.schema[k] for k in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + list(GENERATION_SCHEMA.fields))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        load_error = None
        try:
            model = factory()
        except Exception as exc:  # a model that cannot load fails its rows, not the job
            load_error = exc
        for pdf in batches:
            for lo in range(0, len(pdf), batch_size):
                part = pdf.iloc[lo : lo + batch_size]
                texts = part[prompt_col].fillna("").tolist()
                results, kinds, errors = [None] * len(texts), [None] * len(texts), [None] * len(texts)
                if load_error is not None:
                    kinds = [_error_kind(load_error)] * len(texts)
                    errors = [f"{type(load_error).__name__}: {load_error}"] * len(texts)
                else:
                    try:
                        out = list(model(texts, max_tokens, temperature))
                        if len(out) != len(texts):
                            raise ValueError("model returned a different number of answers")
                        results = [None if o is None else str(o) for o in out]
                    except Exception:
                        for i, t in enumerate(texts):
                            try:
                                results[i] = str(model([t], max_tokens, temperature)[0])
                            except Exception as exc:
                                kinds[i] = _error_kind(exc)
                                errors[i] = f"{type(exc).__name__}: {exc}"
                frame = {k: part[k].to_numpy() for k in keys}
                frame.update(result=results, error_kind=kinds, error=errors)
                yield pd.DataFrame(frame)

    # Prompts are few bytes but heavy to answer: spread them over at least as many tasks as
    # there are cores or shuffle partitions (an explicit count that AQE does not coalesce).
    spark = prompts.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return prompts.select(*keys, prompt_col).repartition(n, *keys).mapInPandas(run, schema)


def grounding(answers: DataFrame, contexts: DataFrame, keys: list[str] = QKEYS) -> DataFrame:
    """Share of each answer's distinct lower-cased words that occur in its context.

    Answers without words (or without a result) get NULL; a low share flags
    answers the retrieved passages do not support.
    """
    aw = F.array_distinct(words(F.lower(F.col("result"))))
    cw = F.array_distinct(words(F.lower(F.col("context"))))
    j = answers.select(*keys, "result").join(contexts.select(*keys, "context"), keys)
    return j.select(
        *keys,
        F.size(aw).cast("int").alias("n_answer_words"),
        F.size(F.array_intersect(aw, cw)).cast("int").alias("n_supported"),
    ).select(
        *keys,
        F.coalesce(F.col("n_answer_words"), F.lit(0)).alias("n_answer_words"),
        F.coalesce(F.col("n_supported"), F.lit(0)).alias("n_supported"),
        F.when(F.col("n_answer_words") > 0, F.col("n_supported") / F.col("n_answer_words")).alias("grounded_share"),
    )


def abstained(questions: DataFrame, hits: DataFrame, min_score: float | None = None, keys: list[str] = QKEYS) -> DataFrame:
    """Questions with no hit at or above `min_score` (unset: with no hit at all)."""
    h = hits if min_score is None else hits.where(F.col("score") >= F.lit(min_score))
    evidence = h.select(*keys).distinct()
    flagged = questions.select(*keys).join(evidence.withColumn("_has", F.lit(True)), keys, "left")
    return flagged.select(*keys, F.col("_has").isNull().alias("abstained"))
