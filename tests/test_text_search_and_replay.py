"""Search by text, and logged questions asked again. Questions, replies and passages are made up for the test."""

import datetime as dt
import json

import pytest

from quarry.defaults import REFUSAL
from quarry.plans import answers, logs, retrieval

NOW = dt.datetime(2026, 3, 1, 12)
PASSAGES = {"a": "solar panels turn light into power", "b": "the cat sleeps on the warm roof", "c": "bread needs flour water and salt"}


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    """Four requests: two records with a blank between, a refused one, one without a reply, one without a vector."""
    folder = str(tmp_path_factory.mktemp("service"))
    asked = {1: ["first?", " ", "third?"], 2: ["light power"], 3: ["nobody replied"], 4: ["flour and salt"]}
    requests = [(i, 0, NOW, json.dumps({"dataframe_records": [{"query": q} for q in qs]})) for i, qs in asked.items()]
    table(spark, folder, "ask_requests", requests + requests[:1], "request_id long, conv_id long, sent_at timestamp, body string")
    replies = [(1, ["one", "blank", "three"], 1), (1, ["late", "late", "late"], 9), (2, [REFUSAL], 2), (4, ["salt"], 3)]
    table(spark, folder, "endpoint_replies", [(i, NOW + dt.timedelta(seconds=s), 200, json.dumps({"predictions": p})) for i, p, s in replies],
          "request_id long, received_at timestamp, status_code int, body string")
    vector = [1.0] + [0.0] * 63
    table(spark, folder, "question_vectors", [(i, p, "embed-base-v2", vector) for i, p in [(1, 0), (1, 2), (2, 0), (3, 0)]],
          "request_id long, record_pos int, model_id string, embedding array<float>")
    table(spark, folder, "doc_chunks", [(f"{s}::0", s, t, "0", NOW) for s, t in PASSAGES.items()],
          "chunk_id string, source string, content string, chunk_index string, ingested_at timestamp")
    table(spark, folder, "index_entries", [("b::0", "b", "", "embed-base-v2", 1, False, vector, NOW)],
          "chunk_id string, source string, content_hash string, model_id string, sync_id long, deleted boolean, embedding array<float>, synced_at timestamp")
    return folder


def test_a_blank_record_keeps_its_position(spark, service):
    got = {(r.request_id, r.record_pos): r.answer for r in logs.question_answer_log(spark, service).collect()}
    assert got == {(1, 0): "one", (1, 2): "three", (2, 0): REFUSAL, (3, 0): None, (4, 0): "salt"}
    assert [(r.question, r.n_answers, r.n_refusals) for r in logs.unanswered_questions(spark, service).collect()] == [("light power", 1, 1)]


def test_a_passage_finds_itself_whatever_else_is_asked(spark, service):
    alone = retrieval.search_by_text(spark, service, [PASSAGES["c"]]).collect()
    assert (alone[0].chunk_id, alone[0].score, len(alone)) == ("c::0", 1.0, 3)
    together = retrieval.search_by_text(spark, service, [*PASSAGES.values(), "zzz", "zzz"]).collect()
    assert sorted(r for r in together if r.query == PASSAGES["c"]) == sorted(alone)
    assert {r.query: r.source for r in together if r.rank == 1 and r.query != "zzz"} == {t: s for s, t in PASSAGES.items()}


def context_model():
    return lambda prompts, max_tokens, temperature: [p.split("Context:\n")[1].split("\n")[0] for p in prompts]


def broken_model():
    def fail(prompts, max_tokens, temperature):
        raise RuntimeError("model is down")

    return fail


def test_replay_names_what_changed(spark, service):
    def changes(model):
        return {(r.request_id, r.record_pos): (r.new_answer, r.change) for r in answers.replay_answers(spark, service, model).collect()}

    cat = PASSAGES["b"]
    assert changes(context_model) == {(1, 0): (cat, "reworded"), (1, 2): (cat, "reworded"), (2, 0): (cat, "newly_answered")}
    assert set(changes(broken_model).values()) == {(None, "failed")}


def test_served_questions_without_a_vector_are_answered_from_their_text(spark, service):
    served = {r.request_id: json.loads(r.body)["predictions"] for r in answers.serve_requests(spark, service, generator_factory=context_model).collect()}
    assert served[4] == [PASSAGES["c"]] and served[2] == [PASSAGES["b"]]
    assert served[1] == [PASSAGES["b"], REFUSAL, PASSAGES["b"]]
    failed = answers.serve_requests(spark, service, generator_factory=broken_model).collect()
    assert {r.status_code for r in failed} == {500} and not any(REFUSAL in r.body for r in failed)
