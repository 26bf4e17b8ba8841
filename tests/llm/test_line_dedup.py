"""Widespread lines against a plain count of sites."""

import random
from collections import defaultdict

from pyspark.sql.types import LongType, StringType, StructField

from quarry.llm.line_dedup import remove_widespread_lines

SOURCE = StructField("source", StringType())


def brute_force(rows, min_sites=3):
    sites, first = defaultdict(set), {}
    for i, text, source in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" \t\r")].add(source)
            first[line.strip(" \t\r")] = min(first.get(line.strip(" \t\r"), i), i)
    out = {}
    for i, text, source in rows:
        lines = [x for x in (text or "").split("\n") if (k := x.strip(" \t\r")) == "" or len(sites[k]) < min_sites or first[k] == i]
        out[i] = None if text is None else "\n".join(lines)
    return out


def test_lines_on_many_sites_stay_in_their_first_document_only(documents):
    rng = random.Random(1)
    common = [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(common, k=5) + [f"own {i}", ""]), f"s{rng.randrange(30)}") for i in range(40)]
    rows += [(100, None, "s1"), (101, "", None), (102, " line 1\t\nx", None)]
    got = {r.doc_id: r.text for r in remove_widespread_lines(documents(rows, SOURCE)).collect()}
    assert got == brute_force(rows)


def test_near_the_threshold_sites_are_counted_exactly(documents):
    rows = [(i, f"a{n}\nb{i}", f"site {i}") for n in range(180, 221, 5) for i in range(n * 1000, n * 1000 + n)]
    got = remove_widespread_lines(documents(rows, SOURCE), min_sites=200).where("n_removed > 0").select("text").collect()
    removed = len(got)
    assert removed == sum(n - 1 for n in range(180, 221, 5) if n >= 200)


def test_long_lines_of_two_documents_stay_once(documents):
    passage, short = " ".join(f"w{i}" for i in range(51)), " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"{passage}\n{short}", "a"), (2, f"x\n {passage}\n{short}", "a"), (3, f"{short}\n{passage}\ny", "b"), (None, passage, "a"), (4, f"own {passage}", "a")]
    got = {r.doc_id: r.text for r in remove_widespread_lines(documents(rows, SOURCE)).collect()}
    assert got == {1: rows[0][1], 2: f"x\n{short}", 3: f"{short}\ny", None: "", 4: rows[4][1]}


def test_odd_tables(documents):
    assert remove_widespread_lines(documents([], SOURCE)).collect() == []
    rows = [(None, "x", "a", 1), (2, "x", "b", 2), (2, "x", "b", 2), (3, "x\ny", "c", 3)]
    got = remove_widespread_lines(documents(rows, SOURCE, StructField("line", LongType())))
    assert sorted((str(r.doc_id), r.text, r.line, r.n_removed) for r in got.collect()) == [("2", "x", 2, 0), ("2", "x", 2, 0), ("3", "y", 3, 1), ("None", "", 1, 1)]
