import pytest
from pyspark.sql import functions as F

from quarry.defaults import REFUSAL
from quarry.operators import answering as A


def test_prompt_keeps_braces_and_percent_literally(spark):
    df = spark.createDataFrame([("ctx {question} %s", "q {context}?")], "context string, query string")
    p = df.select(A.render_prompt(F.col("context"), F.col("query"))).first()[0]
    assert "Context:\nctx {question} %s\n\nQuestion: q {context}?\n\nAnswer:" in p
    assert p.startswith("You are a helpful assistant.")


def test_context_and_sources(spark):
    qs = spark.createDataFrame([(1, 0), (2, 0)], "request_id bigint, record_pos int")
    hits = spark.createDataFrame(
        [(1, 0, 1, "c1", "b", "x"), (1, 0, 2, "c2", "a", None), (1, 0, 3, "c3", "b", "z"), (1, 0, 4, "c4", None, "w")],
        "request_id bigint, record_pos int, rank int, chunk_id string, source string, content string",
    )
    ctx = {r.request_id: r.context for r in A.assemble_context(qs, hits).collect()}
    assert ctx == {1: "x\n\n\n\nz\n\nw", 2: ""}
    src = {r.request_id: r.sources for r in A.cite_sources(qs, hits).collect()}
    assert src == {1: ["b", "a", "unknown"], 2: []}


class FlakyModel:
    """Made-up model for the test: fails on prompts containing 'boom'."""

    def __call__(self):
        def generate(prompts, max_tokens, temperature):
            out = []
            for p in prompts:
                if "boom" in p:
                    raise ConnectionError("service unavailable")
                out.append(f"answer {len(p)}")
            return out

        return generate


def test_one_failing_row_does_not_stop_the_rest(spark):
    prompts = spark.createDataFrame(
        [(1, 0, "fine"), (2, 0, "boom"), (3, 0, "also fine")], "request_id bigint, record_pos int, prompt string"
    )
    rows = {r.request_id: r for r in A.generate_answers(prompts, FlakyModel()).collect()}
    assert rows[1].result == "answer 4" and rows[1].error_kind is None
    assert rows[2].result is None and rows[2].error_kind == "other" and "service unavailable" in rows[2].error
    assert rows[3].result == "answer 9"


def test_extractive_default_abstains_without_evidence():
    gen = A.ExtractiveGenerator()()
    prompt = A.PROMPT_TEMPLATE.replace("{context}", "Cats sleep. Dogs bark loudly.").replace("{question}", "Do dogs bark?")
    assert gen([prompt], 512, 0.1) == ["Dogs bark loudly."]
    empty = A.PROMPT_TEMPLATE.replace("{context}", "").replace("{question}", "Anything?")
    assert gen([empty], 512, 0.1) == [REFUSAL]


def test_abstain_flags_questions_without_hits(spark):
    qs = spark.createDataFrame([(1, 0), (2, 0)], "request_id bigint, record_pos int")
    hits = spark.createDataFrame([(1, 0, 0.2)], "request_id bigint, record_pos int, score double")
    flags = {r.request_id: r.abstained for r in A.abstained(qs, hits).collect()}
    assert flags == {1: False, 2: True}
    strict = {r.request_id: r.abstained for r in A.abstained(qs, hits, min_score=0.5).collect()}
    assert strict == {1: True, 2: True}


def test_every_valid_question_gets_one_answer(spark, sf001):
    from quarry.plans import answers

    out = answers.answer_questions(spark, sf001)
    keys = answers.answerable_questions(spark, sf001).select("request_id", "record_pos")
    assert out.count() == keys.count() == out.select("request_id", "record_pos").distinct().count()


def test_grounding_counts_answer_words_found_in_context(spark):
    ans = spark.createDataFrame(
        [(1, 0, "Dogs bark LOUDLY"), (2, 0, "cats fly"), (3, 0, "   ")], "request_id bigint, record_pos int, result string"
    )
    ctx = spark.createDataFrame(
        [(1, 0, "dogs bark loudly at night"), (2, 0, "cats sleep"), (3, 0, "x")], "request_id bigint, record_pos int, context string"
    )
    got = {r.request_id: (r.n_answer_words, r.n_supported, r.grounded_share) for r in A.grounding(ans, ctx).collect()}
    assert got == {1: (3, 3, 1.0), 2: (2, 1, 0.5), 3: (0, 0, None)}


def test_grounding_job_matches_python(spark, sf001):
    from quarry.plans import answers

    rows = answers.answer_grounding(spark, sf001).collect()
    assert rows and all(r.grounded_share is None or 0 <= r.grounded_share <= 1 for r in rows)
    # The extractive default answers with a context sentence, so every word is supported.
    assert all(r.grounded_share in (None, 1.0) for r in rows)


class LengthEmbedder:
    """Made-up embedding model for the test: [len(text), words, 1]."""

    def __init__(self, width=3):
        self.width = width

    def __call__(self):
        width = self.width

        def embed(texts):
            return [[float(len(t)), float(len(t.split())), 1.0][:width] for t in texts]

        return embed


class HttpFailure(Exception):
    """Made-up service error for the test, shaped like an HTTP client's."""

    status_code = 503


class HttpFlakyModel:
    def __call__(self):
        def generate(prompts, max_tokens, temperature):
            raise HttpFailure("upstream unavailable")

        return generate


def test_http_failures_are_told_apart(spark):
    prompts = spark.createDataFrame([(1, 0, "p")], "request_id bigint, record_pos int, prompt string")
    r = A.generate_answers(prompts, HttpFlakyModel()).first()
    assert r.result is None and r.error_kind == "http" and "upstream unavailable" in r.error
