"""Benchmark passages against a plain search of word windows."""

import random
import re

import pytest
from pyspark.sql.types import StringType, StructField

import quarry.llm.decontamination as module
from quarry.llm.decontamination import benchmark_passages, without_benchmark_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        words = WORD.findall(folded(text))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item))
    out = []
    for doc, text in docs:
        spans = [m.span() for m in WORD.finditer(folded(text))]
        words = [folded(text)[a:b] for a, b in spans]
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= owners
        marked = [(spans[i][0], spans[i][1]) for i in sorted(hit)]
        out.append((doc, len(words), len(hit), sorted(found), marked, len(hit) > 0 and 20 * len(hit) >= len(words)))
    return out


@pytest.fixture
def rows():
    rng = random.Random(3)
    words = ["Été", "la", "Of", "to", "x1", "ß", "the", "and", "in", "été"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 13, 20])))) for i in range(12)] + [(50, ""), (51, None), (52, "?!"), (3, "was  TO")]
    docs = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice([1, 5, 40, 400]))
        for _ in range(rng.choice([0, 1, 2])):
            text += (rng.choice(items[:12])[1]).upper().split() if i % 2 else rng.choice(items[:12])[1].split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text) + "\U0001f600"))
    return [*docs, (90, None), (91, ""), (92, "...")], items


@pytest.mark.parametrize("chars", [20_000_000, 300])
def test_hits_equal_a_search_of_every_window(spark, documents, rows, monkeypatch, chars):
    monkeypatch.setattr(module, "_AUTOMATON_CHARS", chars)
    docs, items = rows
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_passages(documents(docs), benchmark).collect()}
    for doc, n_words, n_hit, found, marked, contaminated in brute_force(docs, items):
        r = got[doc]
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (n_words, n_hit, found, contaminated)
        assert [m for m in marked if not any(s.start <= m[0] and m[1] <= s.end for s in r.spans)] == []
        assert {s.start for s in r.spans} <= {m[0] for m in marked} and {s.end for s in r.spans} <= {m[1] for m in marked}


def test_contaminated_documents_go(spark, documents, rows):
    docs, items = rows
    docs = [(i, t, "kept") for i, t in docs] + [(None, items[0][1], "kept")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = without_benchmark_documents(documents(docs, StructField("n_hit", StringType())), benchmark)
    assert kept.columns == ["doc_id", "text", "n_hit"]
    bad = {d for d, *_, c in brute_force([d[:2] for d in docs[:-1]], items) if c}
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs[:-1]} - bad  # the one without an id is an item's text


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(documents([]), none).collect() == []
    assert [tuple(r)[:3] for r in benchmark_passages(documents([(1, "a b")]), none).collect()] == [(1, 2, 0)]
