"""Near-duplicate groups against all pairs compared in plain Python."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql.types import StringType, StructField

from quarry.llm import minhash_groups
from quarry.llm.minhash_groups import documents_in_groups, estimated_similarity, near_duplicate_groups, packed
from quarry.session import load


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    holders, top = {}, list(range(len(rows)))
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, s in enumerate(sets):
        common = {}
        for g in s:
            for j in holders[g]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n):
                top[root(i)] = root(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[root(i)] = min(d, least.get(root(i), d))
    return sorted((d, len(s), least.get(root(i)), d == least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, documents):
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "one", "one two", "ONE  two", "a b c", "b c a", "x " * 3000, "é É ß", "É É ß", "a\x00 b c d"]
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 60, 200, 400]))]
        texts += [edited(rng, words, rng.randrange(12)) for _ in range(rng.choice([1, 2, 9]))]
    rows = list(enumerate(texts)) + [(7, texts[6]), (7, texts[6])]
    got = near_duplicate_groups(documents([(d, t, "x") for d, t in rows], StructField("key", StringType())))
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows)


def test_a_large_group_is_compared_in_blocks_without_losing_links(spark, documents, monkeypatch):
    monkeypatch.setattr(minhash_groups, "_BLOCK_SETS", 10)
    monkeypatch.setattr(minhash_groups, "_BUCKET", 20)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    # Versions that drift apart: each differs little from the one before, the last has nothing of the first.
    rows, text = [], words
    for i in range(150):
        text = edited(rng, text, 4).split()
        rows.append((i, " ".join(text)))
    rows += [(200 + i, edited(rng, words, rng.choice([1, 5, 30]))) for i in range(150)]
    assert sorted(map(tuple, near_duplicate_groups(documents(rows)).collect())) == by_all_pairs(rows)


def test_rows_without_id_or_text(documents):
    got = near_duplicate_groups(documents([(None, "a b c d"), (3, "a b c d"), (None, "only here"), (4, None), (None, None)])).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 3, False), (3, 2, 3, True), (None, 1, None, True), (4, 0, 4, True), (None, 0, None, True)], key=str
    )
    assert near_duplicate_groups(documents([])).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**32, (2000, 128), dtype=np.uint64)
    b = np.where(rng.random((2000, 128)) < 0.85, a, rng.integers(0, 2**32, (2000, 128), dtype=np.uint64))
    found = estimated_similarity(packed(a), packed(b))
    assert abs(found.mean() - 0.85) < 0.01 and found.min() > 0.65


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_given_documents(spark, sf001, sf):
    folder = os.path.join(os.path.dirname(sf001), sf)
    rows = [tuple(r) for r in load(spark, folder, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, documents_in_groups(spark, folder).collect())) == by_all_pairs(rows)
