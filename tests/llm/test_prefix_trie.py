"""The prefix trie against one built from nested dictionaries' keys in plain Python."""

import hashlib
import random

from quarry.llm import prefix_trie as module
from quarry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_trie(convs):
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), children.get(node, 0), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, held in members.items()
    )


def nodes(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def made_up(seed, most, texts):
    """Conversations made up for the test: few texts, so that many begin alike."""
    rng = random.Random(seed)
    convs = {}
    for c in rng.sample(range(10_000), 300):
        n = rng.choice([0, 1, 2, 3, 3, 8, most])
        convs[c] = tuple((rng.choice(["user", ""]), rng.choice(texts)) if i < 4 or rng.random() < 0.02 else ("user", "é same") for i in range(n))
    return convs


def tables(spark, convs):
    rows = [(c, i, role, text, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in convs], "conv_id long")


def test_equals_a_plain_trie(spark):
    convs = made_up(1, 150, ["", "a", "long text"])
    assert nodes(prefix_trie(*tables(spark, convs))) == plain_trie(convs)


def test_nodes_that_many_shards_share_are_put_together(spark, monkeypatch):
    monkeypatch.setattr(module, "_SHARD_TURNS", 100)
    convs = made_up(2, 40, ["a", "b"]) | {c: (("user", "hot"), ("user", "é")) for c in range(20_000, 20_400)}
    assert nodes(prefix_trie(*tables(spark, convs))) == plain_trie(convs)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "user", "first", "x"), (1, 0, None, None, "x"), (2, 5, "user", "first", "x"), (2, 6, "", "", "x"), (None, 1, "user", "lost", "x"), (3, 1, "a", "b", "x"), (3, 1, "a", "b", "x")]
    got = nodes(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain_trie({1: (("user", "first"), ("", "")), 2: (("user", "first"), ("", "")), 3: (("a", "b"), ("a", "b"))})
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    assert nodes(prefix_trie(none, spark.createDataFrame([(4,), (7,), (None,)], "conv_id long"))) == plain_trie({4: (), 7: ()})
