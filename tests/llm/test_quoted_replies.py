"""Threads rebuilt from made-up messages that quote each other."""

import random

from quarry.llm.quoted_replies import build_conversations

SCHEMA = "message_id long, channel string, role string, text string"


def quote(text):
    return "\n".join("> " + line for line in text.split("\n"))


def rebuilt(spark, rows):
    return {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_threads_of_nested_quotations(spark):
    rng = random.Random(4)
    rows, sent, parent = [], {}, {}
    for i in range(300):
        channel = str(rng.randrange(4))
        older = [j for j, c, *_ in rows if c == channel]
        own = f"Message {i} says:\nsomething {rng.random()}"
        parent[i] = rng.choice(older) if older and rng.random() < 0.9 else None
        body = own if parent[i] is None else f"{quote(sent[parent[i]])}\n\n{own}"
        sent[i] = body
        rows.append((i, channel, rng.choice(["user", "assistant"]), body))
    got = rebuilt(spark, rows)
    assert len(got) == 300
    for i, *_ in rows:
        path = [i]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        assert (got[i].reply_to, got[i].conversation_id, got[i].place) == (parent[i], path[-1], len(path) - 1)
        assert got[i].text.startswith(f"Message {i} says:\nsomething") and ">" not in got[i].text


def test_recurring_texts_are_told_apart(spark):
    texts = [
        "Coming?", "> Coming?\n\nYes.", "Hungry?", "> Hungry?\n\nYes.", "> > Coming?\n> Yes.\nGood", "> > Hungry?\n> Yes.\nFine", "> Yes.\nHm", "Coming?", "> Coming?\nNo",
        "ok\nsure", "sure", "ok", "> ok\n> sure\nThen go",
    ]
    got = rebuilt(spark, [(i, "a", "user", t) for i, t in enumerate(texts, 1)])
    assert [got[i].reply_to for i in range(1, 14)] == [None, 1, None, 3, 2, 4, 4, None, 8, None, None, None, 10]


def test_partial_quotations_and_odd_rows(spark):
    rows = [
        (1, "a", "user", "First line\nSecond   LINE"), (2, "a", "assistant", ">second line\nYes"), (3, "a", "user", "> > second line\n> lost words\nAnd?"),
        (4, "b", "user", "> second line\nelsewhere"), (5, "a", None, None), (5, "a", None, None), (None, "a", "user", "x"), (6, None, "user", "> "), (7, "a", "user", "> Yes\r\n\r\nok"),
    ]
    got = rebuilt(spark, rows)
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: 2}
    assert (got[7].conversation_id, got[7].place, got[7].text, got[5].text) == (1, 2, "ok", "")
    assert rebuilt(spark, []) == {}


def test_quotations_of_no_message_stay(spark):
    rows = [
        (1, "a", "user", "Run this:\n> ls -l\nthanks"), (2, "a", "assistant", "> Run this:\n> > ls -l\n> thanks\n\nDone.\n> total 0"),
        (3, "a", "user", "> > > ls -l\n> Done.\n> > never said\nGood"), (4, "b", "user", "> ls -l\n>\n> pwd"),
    ]
    got = rebuilt(spark, rows)
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: None}
    assert [got[i].text for i in range(1, 5)] == [rows[0][3], "Done.\n> total 0", "> > never said\nGood", "> ls -l\n> \n> pwd"]
