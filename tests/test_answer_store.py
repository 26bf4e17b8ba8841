"""Stored answers: the model is asked once for each new prompt. Prompts are made up for the test."""

import os
import uuid

from quarry.operators.answer_store import answer_from_store
from quarry.plans import answers


class Counting:
    """A model that notes every prompt it is given, and fails on some while `broken` exists."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __call__(self):
        def generate(prompts, max_tokens, temperature):
            if any("bad" in p for p in prompts) and os.path.exists(f"{self.folder}/broken"):
                raise RuntimeError("no answer")
            for p in prompts:
                with open(f"{self.folder}/{uuid.uuid4().hex}.asked", "w") as file:
                    file.write(p)
            return [f"re: {p}" for p in prompts]

        return generate

    def asked(self):
        names = [n for n in os.listdir(self.folder) if n.endswith(".asked")]
        return sorted(open(f"{self.folder}/{n}").read() for n in names)


def test_each_prompt_is_paid_for_once(spark, tmp_path):
    calls, store = tmp_path / "calls", str(tmp_path / "store")
    calls.mkdir()
    (calls / "broken").touch()
    model = Counting(str(calls))
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, "bad"), (5, None), (6, "a")]
    prompts = spark.createDataFrame(rows, "id long, prompt string")
    run = lambda df=prompts, name="m", **settings: {r.id: r.result for r in answer_from_store(df, store, name, model, **settings).collect()}

    first = run()
    assert first == {1: "re: a", 2: "re: a", 3: "re: A", 4: None, 5: None, 6: "re: a"} and model.asked() == ["A", "a"]
    (calls / "broken").unlink()
    assert run() == first | {4: "re: bad"} and model.asked() == ["A", "a", "bad"]  # only the failure is asked again
    assert run() == first | {4: "re: bad"} and len(model.asked()) == 3
    run(name="other")
    run(temperature=0.9)
    assert len(model.asked()) == 9  # neither shares the answers
    assert run(prompts.where("id = 0")) == {}


def test_questions_get_the_answers_of_their_prompts(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    got = answers.answer_from_store(spark, sf001, path)
    want = answers.generate_answers(spark, sf001).select("request_id", "record_pos", "result")
    assert sorted(map(tuple, got.drop("prompt_hash").collect())) == sorted(map(tuple, want.collect()))
    assert got.groupBy("prompt_hash").agg({"result": "count"}).count() <= got.count()
