"""Shards: the schedule's balance, groups kept whole, gapless slots."""

import random
import zlib
from collections import Counter, defaultdict

import quarry.llm.sharding as module
from quarry.llm.sharding import assign_shards, schedule


def test_the_longest_items_go_to_the_least_loaded_shard():
    assert schedule([(7, "a"), (6, "b"), (5, "c"), (4, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_equal_texts_stay_together_and_sizes_are_near_equal(documents, monkeypatch):
    monkeypatch.setattr(module, "_BUCKET_ROWS", 20)
    rng = random.Random(0)
    rows = [(i, "é" * rng.randrange(1, 400) if rng.random() < 0.7 else rng.choice(["copy", "c" * 900, "", None])) for i in range(3000)]
    got = assign_shards(documents(rows), shards=5).collect()
    text = dict(rows)
    assert sorted(r.doc_id for r in got) == sorted(text)
    load, shard_of, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in got:
        raw = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        load[r.shard] += r.size
        shard_of[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) < 1.02 * min(load.values())


def test_odd_tables(documents):
    assert assign_shards(documents([])).collect() == []
    got = assign_shards(documents([(None, None), (1, "a"), (1, "a")])).collect()
    assert len({(r.shard, r.slot) for r in got}) == 3
