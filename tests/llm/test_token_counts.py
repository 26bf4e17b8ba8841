"""Trie-shared counts against the plain recurrence and every segmentation."""

import math
import os
import random

from quarry.llm.token_counts import VOCABULARY, Unigram, count_tokens, read_vocabulary

PIECES = ["▁", "a", "b", "ab", "▁a", "aba", "bab", "é", "▁ab", "abab"]


def every_segmentation(word):
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        piece = word[:end]
        if piece in PIECES:
            cost, n = math.log(PIECES.index(piece) + 1), 1
        elif end == 1:
            n = len(piece.encode())
            cost = n * math.log(len(PIECES) + 1)
        else:
            continue
        for rest, m in every_segmentation(word[end:]):
            yield cost + rest, n + m


def least(word):
    total = math.log(sum(1 / (i + 1) for i in range(len(PIECES))))
    return min((round(cost + n * total, 5), n) for cost, n in every_segmentation(word))[1]


def test_counts_equal_the_best_of_all_segmentations():
    rng = random.Random(0)
    words = ["▁" + "".join(rng.choices("aabbé中\U0001f600", k=rng.randrange(9))) for _ in range(400)]
    model = Unigram(tuple(PIECES))
    assert model.counts(words).tolist() == [least(w) for w in words] == [model.count_one(w) for w in words]


def test_counts_of_documents(spark, documents, sf001):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(40).collect()]
    rows += [(5000, None), (5001, " \n"), (5002, "x" * 70 + " 中\x00"), (5002, "x" * 70 + " 中\x00"), (None, "the")]
    model = Unigram(tuple(vocabulary))
    expected = [(i, len((t or "").split()), sum(model.count_one("▁" + w) for w in (t or "").split())) for i, t in rows]
    assert sorted(map(tuple, count_tokens(documents(rows), vocabulary).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(documents([]), vocabulary).collect() == []


def test_words_of_any_length_and_with_nul_share_tries():
    rng = random.Random(1)
    model = Unigram(tuple(PIECES))
    words = ["a", "a\x00", "a\x00", "a\x00b", "\x00", ""] + ["".join(rng.choices("aabb\x00", k=k)) for k in (31, 32, 33, 64, 65, 700, 10_000)]
    assert model.counts(words).tolist() == [model.count_one(w) for w in words]
