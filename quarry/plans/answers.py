"""Answer jobs: questions from the request log, answered from the index."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import ANSWER_K, REFUSAL, UNEXPECTED_ERROR_PREFIX
from quarry.functions.text import strip_ws, word_count
from quarry.operators import answer_store
from quarry.operators import answering as A
from quarry.operators import index as ix
from quarry.operators import outdated
from quarry.operators.chunk_table import CHUNK_COLUMNS, current_chunks, latest_ingest_rows
from quarry.operators.conversations import waiting_conversations
from quarry.session import load, materialize, new_work_dir
from quarry.sources.requests import answers_by_position, clean_questions, question_answers, request_records, unique_requests, validate_questions

QKEYS = A.QKEYS


def _index(spark: SparkSession, folder: str):
    live = ix.live_index(load(spark, folder, "index_entries").select(*ix.ENTRY_COLUMNS))
    current = current_chunks(load(spark, folder, "doc_chunks").select(*CHUNK_COLUMNS))
    return live, current


def answerable_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean questions of accepted requests that have a vector of the index model."""
    qs = clean_questions(load(spark, folder, "ask_requests"))
    vecs = A.index_questions(load(spark, folder, "question_vectors"))
    return qs.join(vecs, QKEYS).select(*QKEYS, "query", "embedding")


def _retrieval(spark: SparkSession, folder: str, k: int = ANSWER_K, among: DataFrame | None = None):
    # Questions feed retrieval, prompts, abstention and the final join: parse them once.
    questions = answerable_questions(spark, folder)
    if among is not None:
        questions = questions.join(among, QKEYS, "left_semi")
    questions = materialize(questions, "questions")
    live, current = _index(spark, folder)
    hits = materialize(A.retrieve(questions.select(*QKEYS, "embedding"), live, current, k), "hits")
    return questions, hits


def _vector_questions(spark: SparkSession, folder: str, k: int = ANSWER_K):
    questions = A.index_questions(load(spark, folder, "question_vectors"))
    live, current = _index(spark, folder)
    return questions, A.retrieve(questions, live, current, k)


def assemble_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each question vector's retrieved passages joined in rank order by two newlines ('' without hits)."""
    questions, hits = _vector_questions(spark, folder)
    return A.assemble_context(questions, hits)


def cite_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources of each question vector's hits in first-retrieved order ('unknown' for a missing one)."""
    questions, hits = _vector_questions(spark, folder)
    return A.cite_sources(questions, hits)


def _prompts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    ctx = A.assemble_context(questions, hits)
    return questions.select(*QKEYS, "query").join(ctx, QKEYS).select(
        *QKEYS, "query", "context", A.render_prompt(F.col("context"), F.col("query")).alias("prompt")
    )


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The grounded-answer prompt of every answerable question, filled with its stripped text and context."""
    questions, hits = _retrieval(spark, folder)
    return _prompts(questions, hits).select(*QKEYS, "prompt")


def prompt_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and words of every prompt, with its number of passages and context length."""
    questions, hits = _retrieval(spark, folder)
    n_hits = hits.groupBy(*QKEYS).agg(F.count(F.lit(1)).cast("int").alias("n_passages"))
    return (
        _prompts(questions, hits)
        .join(n_hits, QKEYS, "left")
        .select(
            *QKEYS,
            F.length("prompt").cast("bigint").alias("n_chars"),
            word_count("prompt").alias("n_words"),
            F.coalesce("n_passages", F.lit(0)).cast("int").alias("n_passages"),
            F.length("context").cast("bigint").alias("context_chars"),
        )
    )


def _answered(
    spark: SparkSession,
    questions: DataFrame,
    hits: DataFrame,
    generator_factory=None,
    min_score: float | None = None,
) -> DataFrame:
    """Prompts answered once and written, abstaining rows given the refusal without a model call.

    The generated rows are written to a table under the checkpoint root and
    read back, so later reuse never calls the model again.
    """
    prompts = _prompts(questions, hits)
    flags = A.abstained(questions, hits, min_score)
    to_model = prompts.join(flags.where(~F.col("abstained")), QKEYS, "left_semi")
    generated = A.generate_answers(to_model, generator_factory)
    out = new_work_dir(spark, "answers")
    generated.write.parquet(out)
    stored = spark.read.parquet(out)
    return (
        flags.join(stored, QKEYS, "left")
        .select(
            *QKEYS,
            "abstained",
            F.when(F.col("abstained"), F.lit(REFUSAL)).otherwise(F.col("result")).alias("result"),
            F.when(F.col("abstained"), F.lit(None)).otherwise(F.col("error_kind")).alias("error_kind"),
            F.when(F.col("abstained"), F.lit(None)).otherwise(F.col("error")).alias("error"),
        )
    )


def generate_answers(spark: SparkSession, folder: str, generator_factory=None) -> DataFrame:
    """Every rendered prompt sent to the model, one row each, failures captured."""
    questions, hits = _retrieval(spark, folder)
    prompts = _prompts(questions, hits)
    out = new_work_dir(spark, "generated")
    A.generate_answers(prompts, generator_factory).write.parquet(out)
    return spark.read.parquet(out)


def answer_from_store(spark: SparkSession, folder: str, path: str | None = None, model: str = "extractive", generator_factory=None) -> DataFrame:
    """Every rendered prompt with its answer; prompts that the model has answered before are looked up in the store at `path`."""
    questions, hits = _retrieval(spark, folder)
    prompts = _prompts(questions, hits).select(*QKEYS, "prompt")
    found = answer_store.answer_from_store(prompts, path or new_work_dir(spark, "answer-store"), model, generator_factory)
    return found.select(*QKEYS, "prompt_hash", "result")


def abstain(spark: SparkSession, folder: str, min_score: float | None = None, generator_factory=None) -> DataFrame:
    """Per question: whether it abstains (no hit at or above min_score) and its answer or the fixed refusal."""
    questions, hits = _retrieval(spark, folder)
    return _answered(spark, questions, hits, generator_factory, min_score).select(*QKEYS, "abstained", "result")


def answer_questions(spark: SparkSession, folder: str, generator_factory=None, min_score: float | None = None) -> DataFrame:
    """The whole chain: answer, stripped query and the retrieved passages per question."""
    questions, hits = _retrieval(spark, folder)
    answers = _answered(spark, questions, hits, generator_factory, min_score)
    docs = A.source_documents(questions, hits)
    return (
        questions.select(*QKEYS, "query")
        .join(answers, QKEYS)
        .join(docs, QKEYS)
        .select(*QKEYS, "query", "result", "source_documents", "error_kind", "error")
    )


def answer_grounding(spark: SparkSession, folder: str, generator_factory=None) -> DataFrame:
    """Per answered question: answer words, how many occur in its context, and that share."""
    questions, hits = _retrieval(spark, folder)
    answered = _answered(spark, questions, hits, generator_factory)
    contexts = A.assemble_context(questions, hits)
    return A.grounding(answered.where(~F.col("abstained")), contexts)


def answer_only(spark: SparkSession, folder: str, generator_factory=None) -> DataFrame:
    """The served form: the answer text alone."""
    return answer_questions(spark, folder, generator_factory).select(*QKEYS, "result")


def replay_answers(spark: SparkSession, folder: str, generator_factory=None) -> DataFrame:
    """Logged questions asked again: the delivered answer, the chain's answer now, and what changed.

    Only questions that got an answer are asked.  A failed generation has no new answer and
    reads 'failed', never as a refusal.
    """
    delivered = question_answers(load(spark, folder, "ask_requests"), load(spark, folder, "endpoint_replies"))
    delivered = materialize(delivered.where(F.col("answer").isNotNull()).select(*QKEYS, F.col("answer").alias("old_answer")), "delivered")
    questions, hits = _retrieval(spark, folder, among=delivered)
    new = _answered(spark, questions, hits, generator_factory).select(*QKEYS, F.col("result").alias("new_answer"))
    change = (
        F.when(F.col("new_answer").isNull(), "failed")
        .when(F.col("new_answer") == F.col("old_answer"), "same")
        .when(F.col("new_answer") == REFUSAL, "newly_refused")
        .when(F.col("old_answer") == REFUSAL, "newly_answered")
        .otherwise("reworded")
    )
    return questions.select(*QKEYS, "query").join(delivered, QKEYS).join(new, QKEYS).withColumn("change", change)


def trace_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The passages behind every past answer, from the index as it stood when the question was asked."""
    requests = load(spark, folder, "ask_requests")
    vectors = load(spark, folder, "question_vectors").select(*QKEYS, "model_id", "embedding").dropDuplicates(QKEYS)
    asked = materialize(vectors.join(unique_requests(requests).select("request_id", "sent_at"), "request_id"), "asked")
    passages = A.passages_behind(asked, load(spark, folder, "index_entries"), load(spark, folder, "doc_chunks"))
    questions = asked.select(*QKEYS).join(request_records(requests).select(*QKEYS, "query"), QKEYS, "left")
    answers = answers_by_position(questions, load(spark, folder, "endpoint_replies"))
    none = F.array().cast("array<struct<chunk_id:string,source:string,content:string>>")
    return answers.join(passages, QKEYS, "left").select(*QKEYS, "query", "answer", F.coalesce("passages", none).alias("passages"))


def outdated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Past answers with a supporting passage that the documents no longer hold, so that the people who asked can be told."""
    found = outdated.outdated_answers(trace_answers(spark, folder), latest_ingest_rows(load(spark, folder, "doc_chunks")))
    asked = unique_requests(load(spark, folder, "ask_requests")).select("request_id", "conv_id")
    return found.join(asked, "request_id").select(*QKEYS, "conv_id", "query", "answer", "outdated")


def serve_requests(spark: SparkSession, folder: str, embedder=None, generator_factory=None) -> DataFrame:
    """Request bodies to response bodies: 400 with the reason, or 200 with one answer per record.

    Questions without a stored vector are searched by their text, with passages embedded by
    the same embedder.  Blank records get the refusal, so the predictions list always has one
    string per record.  If generation fails for a record, its request gets status 500 and the error.
    """
    reqs = load(spark, folder, "ask_requests")
    validity = validate_questions(reqs)
    questions, hits = _retrieval(spark, folder)
    questions = questions.select(*QKEYS, "query")
    by_text = materialize(clean_questions(reqs).select(*QKEYS, "query").join(questions, QKEYS, "left_anti"), "questions-by-text")
    if not by_text.isEmpty():
        _, current = _index(spark, folder)
        found = materialize(A.retrieve_by_text(by_text, current, embedder=embedder), "hits-by-text")
        questions, hits = questions.unionByName(by_text), hits.unionByName(found)
    answers = _answered(spark, questions, hits, generator_factory).select(*QKEYS, "result", "error")
    accepted = validity.where(F.col("reject_reason").isNull()).select(
        "request_id", F.explode(F.sequence(F.lit(0), F.col("n_records") - 1)).alias("record_pos")
    )
    per_record = accepted.join(answers, QKEYS, "left").select(
        "request_id", "record_pos", F.coalesce("result", F.lit(REFUSAL)).alias("answer"), "error"
    )
    ok = per_record.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("record_pos", "answer"))).alias("a"), F.min("error").alias("error")
    ).select(
        "request_id",
        F.when(F.col("error").isNull(), 200).otherwise(500).alias("status_code"),
        F.when(F.col("error").isNull(), F.to_json(F.struct(F.transform("a", lambda x: x["answer"]).alias("predictions"))))
        .otherwise(F.to_json(F.struct(F.lit("INTERNAL_ERROR").alias("error_code"), F.col("error").alias("message")))).alias("body"),
    )
    bad = validity.where(F.col("reject_reason").isNotNull()).select(
        "request_id",
        F.lit(400).alias("status_code"),
        F.to_json(
            F.struct(
                F.lit("BAD_REQUEST").alias("error_code"),
                F.concat(F.lit("Invalid input: "), F.col("reject_reason")).alias("message"),
            )
        ).alias("body"),
    )
    return ok.unionByName(bad)


def chat_reply(spark: SparkSession, folder: str, embedder=None, generator_factory=None) -> DataFrame:
    """The assistant's turn for every conversation waiting on a user message.

    The stripped user text and the current chunks are embedded by the same
    embedder, so their vectors can be compared.  Each message is answered alone (earlier turns are not sent); a failure becomes the chat's
    error text.  The new turns are appended to a copy of the history.
    """
    history = load(spark, folder, "chat_history")
    waiting = waiting_conversations(history).select(
        F.col("conv_id").alias("request_id"),
        F.lit(0).alias("record_pos"),
        (F.col("last_turn") + 1).alias("turn"),
        strip_ws("content").alias("query"),
    )
    _, current = _index(spark, folder)
    hits = materialize(A.retrieve_by_text(waiting, current, embedder=embedder), "hits")
    answers = _answered(spark, waiting, hits, generator_factory)
    failed = F.concat(
        F.when(F.col("error_kind") == "http", F.lit("HTTP error calling endpoint: ")).otherwise(F.lit(UNEXPECTED_ERROR_PREFIX)),
        F.coalesce(F.col("error"), F.lit("no answer")),
    )
    replies = waiting.join(answers, QKEYS).select(
        F.col("request_id").alias("conv_id"),
        F.col("turn").cast("bigint"),
        F.lit("assistant").alias("role"),
        F.when(F.col("result").isNotNull(), F.col("result")).otherwise(failed).alias("content"),
    )
    out = new_work_dir(spark, "chat-history")
    history.select("conv_id", "turn", "role", "content", "created_at").unionByName(
        replies.withColumn("created_at", F.current_timestamp())
    ).write.parquet(out)
    return spark.read.parquet(out).join(replies.select("conv_id", "turn"), ["conv_id", "turn"], "left_semi").drop(
        "created_at"
    )


# ----- reference SQL (DuckDB dialect), used by the tests as oracles --------------

from quarry.plans.logs import _REPLY, _REQ, WS
from quarry.plans.retrieval import _SCORED

ASSEMBLE_CONTEXT_SQL = "WITH " + _SCORED + """
, cur AS (
  SELECT chunk_id, content FROM (
    SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
  ) QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source, chunk_index) = 1
)
SELECT qs.request_id, qs.record_pos,
       coalesce(string_agg(coalesce(cur.content, ''), chr(10) || chr(10) ORDER BY h.rank), '') AS context
FROM qs LEFT JOIN hits h USING (request_id, record_pos) LEFT JOIN cur ON cur.chunk_id = h.chunk_id
GROUP BY qs.request_id, qs.record_pos
"""

CITE_SOURCES_SQL = "WITH " + _SCORED + """
, firsts AS (
  SELECT request_id, record_pos, coalesce(source, 'unknown') AS s, min(rank) AS r FROM hits GROUP BY ALL
)
SELECT qs.request_id, qs.record_pos,
       coalesce(list(f.s ORDER BY f.r) FILTER (f.s IS NOT NULL), []) AS sources
FROM qs LEFT JOIN firsts f USING (request_id, record_pos) GROUP BY qs.request_id, qs.record_pos
"""

from quarry.plans.logs import CLEAN_QUESTIONS_SQL

_PROMPTS = "WITH " + _SCORED + f"""
, cur AS (
  SELECT chunk_id, content FROM (
    SELECT * FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
  ) QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY content, source, chunk_index) = 1
), ctx AS (
  SELECT qs.request_id, qs.record_pos, count(h.rank) AS n_passages,
         coalesce(string_agg(coalesce(cur.content, ''), chr(10) || chr(10) ORDER BY h.rank), '') AS context
  FROM qs LEFT JOIN hits h USING (request_id, record_pos) LEFT JOIN cur ON cur.chunk_id = h.chunk_id
  GROUP BY qs.request_id, qs.record_pos
), cq AS ({CLEAN_QUESTIONS_SQL}),
p AS (
  SELECT cq.request_id, cq.record_pos, ctx.context, ctx.n_passages,
    'You are a helpful assistant. Answer the question using ONLY the provided context.' || chr(10) ||
    'If the answer cannot be found in the context, respond with "I don''t have enough information to answer that."' || chr(10) ||
    'Do not make up information.' || chr(10) || chr(10) || 'Context:' || chr(10) || ctx.context || chr(10) || chr(10) ||
    'Question: ' || cq.query || chr(10) || chr(10) || 'Answer:' AS prompt
  FROM cq JOIN ctx USING (request_id, record_pos)
)
"""

RENDER_PROMPTS_SQL = _PROMPTS + "SELECT request_id, record_pos, prompt FROM p"

PROMPT_LENGTHS_SQL = _PROMPTS + """
SELECT request_id, record_pos, CAST(length(prompt) AS BIGINT) AS n_chars,
       CAST(len(regexp_extract_all(prompt, '[^""" + r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}" + """]+')) AS BIGINT) AS n_words,
       CAST(n_passages AS INTEGER) AS n_passages, CAST(length(context) AS BIGINT) AS context_chars
FROM p
"""

TRACE_ANSWERS_SQL = "WITH " + _REQ + ", " + _REPLY + """
, firsts AS (
  SELECT * FROM rep2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, status_code, body) = 1
), asked AS (
  SELECT DISTINCT v.request_id, v.record_pos, v.model_id, CAST(v.embedding AS DOUBLE[]) AS q, r.sent_at
  FROM question_vectors v JOIN req r USING (request_id)
), then_live AS (
  SELECT a.request_id, a.record_pos, a.model_id AS asked_model, a.q, e.chunk_id, e.source, e.content_hash, e.deleted, e.model_id,
         CAST(e.embedding AS DOUBLE[]) AS e
  FROM asked a JOIN index_entries e ON e.synced_at <= a.sent_at
  QUALIFY row_number() OVER (PARTITION BY a.request_id, a.record_pos, e.chunk_id ORDER BY e.sync_id DESC) = 1
), scored AS (
  SELECT *, round(CASE WHEN list_dot_product(q, q) = 0 OR list_dot_product(e, e) = 0 THEN 0
                  ELSE list_dot_product(q, e) / (sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(e, e))) END, 6) AS score
  FROM (SELECT * FROM then_live WHERE NOT deleted AND model_id = asked_model AND len(e) = len(q))
), hits AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, record_pos ORDER BY score DESC, chunk_id) AS rank
  FROM scored QUALIFY rank <= 4
), texts AS (
  SELECT DISTINCT chunk_id, sha256(content) AS content_hash, content FROM doc_chunks
), passages AS (
  SELECT request_id, record_pos, list(struct_pack(chunk_id := h.chunk_id, source := h.source, content := t.content) ORDER BY rank) AS passages
  FROM hits h LEFT JOIN texts t USING (chunk_id, content_hash) GROUP BY ALL
), answers AS (
  SELECT request_id, record_pos, CASE WHEN ok2 AND json_type(preds) = 'ARRAY' THEN json_extract(preds, '$[' || record_pos || ']') END AS a
  FROM asked LEFT JOIN firsts USING (request_id)
)
SELECT request_id, record_pos,
       CASE WHEN json_type(rec, '$."query"') = 'VARCHAR' THEN json_extract_string(rec, '$."query"') END AS query,
       CASE WHEN json_type(a) = 'VARCHAR' THEN json_extract_string(a, '$') END AS answer,
       coalesce(passages, []) AS passages
FROM answers LEFT JOIN recs USING (request_id, record_pos) LEFT JOIN passages USING (request_id, record_pos)
"""

OUTDATED_ANSWERS_SQL = f"""
WITH traced AS ({TRACE_ANSWERS_SQL}), now_held AS (
  SELECT source, content FROM doc_chunks QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source)
), used AS (
  SELECT request_id, record_pos, query, answer, unnest(passages) AS p, generate_subscripts(passages, 1) AS pos FROM traced
  WHERE regexp_matches(answer, '[^{WS}]') AND answer <> '{REFUSAL.replace("'", "''")}'
)
SELECT request_id, record_pos, (SELECT min(conv_id) FROM ask_requests r WHERE r.request_id = used.request_id) AS conv_id,
       query, answer, list(p.chunk_id ORDER BY pos) AS outdated
FROM used
WHERE p.content IS NULL OR NOT EXISTS (SELECT 1 FROM now_held h WHERE h.source = used.p.source AND contains(h.content, used.p.content))
GROUP BY request_id, record_pos, query, answer
"""
