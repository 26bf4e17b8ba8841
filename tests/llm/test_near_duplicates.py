"""The similarity join against all pairs, compared one by one."""

import random
import re

from quarry.llm.near_duplicates import keep_one_of_each, near_duplicates, runs_needed


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    linked = {i: {j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in linked[i])]) for i in sets}
    return {(i, label[i], len(linked[i])) for i in sets}


def texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=40))
    out = []
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 20, 120, 300]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + rng.choice(["", "", "\n" + passage]))
    family = rng.choices(words, k=400)
    for _ in range(90):  # more than one bucket holds
        copy = list(family)
        copy[rng.randrange(400)] = "changed"
        out.append(" ".join(copy))
    return [*enumerate(out), (9000, None), (9001, ""), (9002, "?!"), (9003, out[0].upper() + "!"), (9004, "One"), (9005, "one")]


def test_links_and_classes_equal_all_pairs(documents):
    rows = texts(5)
    got = {tuple(r) for r in near_duplicates(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_blocks_give_the_same_links(documents, monkeypatch):
    import quarry.llm.near_duplicates as module

    monkeypatch.setattr(module, "_BLOCK_SETS", 20)
    rows = texts(6)
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == brute_force(rows)


def test_an_empty_block_adds_no_links(documents, monkeypatch):
    import quarry.llm.near_duplicates as module

    monkeypatch.setattr(module, "_BLOCK_SETS", 2)  # groups of three are dealt to two blocks
    words = [f"w{i}" for i in range(100)]
    rows = [(3 * g + k, " ".join([f"g{g}x{w}" for w in words] + [f"end{k}"])) for g in range(30) for k in range(3)]
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == {(i, i - i % 3, 2) for i, _ in rows}


def test_empty_table_and_repeated_rows(documents):
    assert near_duplicates(documents([])).collect() == []
    got = near_duplicates(documents([(1, "a b c"), (1, "a b c"), (2, "d"), (None, "d")])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1), (1, 1, 1), (2, 2, 1), (None, 2, 1)]


def test_one_document_of_each_class_stays(documents):
    rows = texts(7)
    kept = {r.doc_id for r in keep_one_of_each(documents(rows)).collect()}
    assert kept == {i for i, c, _ in brute_force(rows) if i == c}


def test_more_runs_for_more_recall():
    assert runs_needed(0.8, 0.5) < runs_needed(0.8, 0.98) < runs_needed(0.8, 0.9999)


def test_rows_that_share_an_id_are_judged_by_their_own_text(documents):
    a, b = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(1, a), (1, b), (2, b), (3, a), (None, "alone"), (None, "alone"), (4, None), (4, None)]
    got = sorted(near_duplicates(documents(rows)).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (None, None, 1), (None, None, 1), (4, 4, 0), (4, 4, 0)], key=str)
    kept = sorted((tuple(r) for r in keep_one_of_each(documents(rows)).collect()), key=str)
    assert kept == sorted([(1, a), (1, b), (None, "alone"), (4, None), (4, None)], key=str)


def test_large_classes_are_found_without_comparing_all_with_all(documents, monkeypatch):
    import quarry.llm.minhash_groups as groups
    import quarry.llm.near_duplicates as module

    def all_pairs(similarity):
        raise AssertionError("links were counted although only classes are needed")

    monkeypatch.setattr(module, "_exact", all_pairs)
    monkeypatch.setattr(groups, "_BLOCK_SETS", 20)
    rows = texts(8)
    kept = {r.doc_id for r in keep_one_of_each(documents(rows)).collect()}
    assert kept == {i for i, c, _ in brute_force(rows) if i == c}
