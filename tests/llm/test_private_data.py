"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from quarry.llm.private_data import private_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def brute_force(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


PARTS = [
    "a.b@c.example", "x_@y-z.example.org_q@r.example", "@", "é", "\U0001f600", " ", ", ", "\n", "+1 (555) 010-9999", "+", "1", "255", ".", "10.0.0.1",
    "10.0.0.256", "0001.2.3.4.5", "4000 0000 0000 0002", "4000-0000-0000-0003", "40000000000000028", "79927398713", "-", "word", "007", "(", "a" * 300,
]


def test_entities_equal_plain_patterns(spark, documents, tmp_path):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randrange(12)))) for i in range(4000)] + [(9000, None), (9001, "7" * 30_000), (9002, "1 " * 9000)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in private_data(spark, str(tmp_path)).collect()}
    for i, text in rows:
        expected = brute_force(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [s for s in got[i].spans.split(",") if s and s.split(":")[0] in PLAIN] == expected
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in expected) for k in PLAIN]


def test_terms_that_disclose_an_entity_go_too(documents):
    rng = random.Random(3)
    common = ["over", "green", "river", "walked", "house", "slowly", "then", "under"]
    prose = lambda n: " ".join(rng.choices(common, k=n))
    rows = [(i, prose(30)) for i in range(200)]
    rows += [(300 + i, f"{prose(5)} Zarquon writes from zq@mail.example {prose(5)}") for i in range(6)]
    rows += [(400, f"{prose(9)} zarquon. {prose(9)}"), (401, "to q@mail.example"), (401, "to q@mail.example"), (402, None)]
    got = {r.doc_id: r for r in sanitise(documents(rows)).collect()}
    assert "arquon" not in got[300].clean_text and "[email]" in got[300].clean_text and "zq@" not in got[300].clean_text
    assert "zarquon" not in got[400].clean_text and got[400].terms
    assert all(got[i].clean_text == text and not got[i].terms for i, text in rows[:200])
    assert got[401].clean_text == "to [email]" and got[402].clean_text == ""


def test_entities_of_one_or_two_documents_are_rated(documents):
    rows = [(i, "the river walked slowly under a green house") for i in range(3000)]
    rows += [(5000, "the river Quillon at q1@mail.example slowly"), (5001, "green Vantrix, v2@mail.example"), (5002, "a house, Vantrix: v2@mail.example"), (5003, "under vantrix")]
    got = {r.doc_id: r.clean_text for r in sanitise(documents(rows)).collect()}
    assert got[5000] == "the river Quillon at [email] slowly"  # a rare neighbour, met once
    assert [got[i] for i in (5001, 5002, 5003)] == ["green V., [email]", "a house, V.: [email]", "under v."]
    assert got[0] == rows[0][1]


def test_terms_far_from_the_entity_are_rated(documents):
    filler = "the river walked slowly under a green house\n" * 20
    rows = [(i, filler) for i in range(3000)] + [(5000 + i, f"Zarquon {i}\n{filler}z@mail.example") for i in range(4)]
    got = {r.doc_id: r.clean_text for r in sanitise(documents(rows)).collect()}
    assert [got[5000 + i] for i in range(4)] == [f" {i}\n{filler}[email]" for i in range(4)]
    assert got[0] == filler


def test_words_of_the_address_and_unrelated_documents(documents):
    rows = [(1, "ask Zarquon Smith: zarquon@mail.example"), (2, "Vantrix, v@mail.example"), (3, "v@mail.example, says Vantrix"), (4, "mail mail"), (5, "the mail came")]
    few = {r.doc_id: r.clean_text for r in sanitise(documents(rows)).collect()}
    assert few == {1: "ask  Smith: [email]", 2: ", [email]", 3: "[email], says ", 4: "mail mail", 5: "the mail came"}
    many = {r.doc_id: r.clean_text for r in sanitise(documents(rows + [(100 + i, f"river {i} house") for i in range(5000)])).collect()}
    assert {i: many[i] for i in few} == few


def test_empty_table(documents):
    assert sanitise(documents([])).collect() == []
