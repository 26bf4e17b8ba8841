"""Token counts of a unigram tokenizer without tokenizing text by text."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import load

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"

_TEXT_BYTES = 12_000_000  # text whose distinct words share one trie
_DEPTH = 32  # characters of the words of the first trie; each further one holds words of up to twice as many
_CELLS = 3_200_000  # characters of a trie's words that are held at a time
_BASE = 0x9E3779B97F4A7C15


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece file in order of rank, without control, byte and blank pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p for p in pieces if p == WORD_START or p.strip(WORD_START)]


class Unigram:
    """Most probable segmentation of words, where the piece of rank r has a probability in proportion to 1 / (r + 1).

    A character that is no piece costs one token for each of its UTF-8 bytes, each as probable as a
    piece beyond the last.  Of equally probable segmentations the one with the fewest tokens counts.
    """

    def __init__(self, pieces: tuple[str, ...]) -> None:
        total = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
        self.scores = {p: float(-np.log(r + 1) - total) for r, p in reversed(list(enumerate(pieces)))}
        self.byte = float(-np.log(len(pieces) + 1) - total)
        self.longest = max(map(len, pieces), default=1)
        by_hash = {self._hash(p): s for p, s in self.scores.items()}
        self.hashes = np.array(sorted(by_hash), np.uint64)
        self.of_hash = np.array([by_hash[int(h)] for h in self.hashes])

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * _BASE + ord(c) + 1) % 2**64  # NUL counts too
        return value

    def count_one(self, word: str) -> int:
        """Tokens of one word, by the plain recurrence."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            options = [(best[end - 1][0] + size * self.byte, best[end - 1][1] + size)] if word[end - 1] not in self.scores else []
            for start in range(max(0, end - self.longest), end):
                score = self.scores.get(word[start:end])
                if score is not None:
                    options.append((best[start][0] + score, best[start][1] + 1))
            best.append(max(options, key=lambda o: (round(o[0], 6), -o[1])))
        return best[-1][1]

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of every word; words of up to 32, 64, 128 and so on characters share a trie of their prefixes."""
        out = np.zeros(len(words), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        above, depth = -1, _DEPTH
        while above < sizes.max(initial=0):
            own = np.flatnonzero((sizes > above) & (sizes <= depth))
            texts = np.array([words[i] for i in own], f"U{depth}")
            order, rows = np.argsort(texts), max(1, _CELLS // depth)
            for at in range(0, len(order), rows):
                part = order[at : at + rows]
                out[own[part]] = self._trie(texts[part], sizes[own[part]], depth)
            above, depth = depth, 2 * depth
        return out

    def _trie(self, words: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        """Scores of all prefixes of sorted words, one depth of their trie after another.

        A node is a prefix; the first word that has it stands for it.  Its best score follows from
        its ancestors', so a prefix that many words share is scored once; a word's count is read
        where it ends.
        """
        chars = words.view(np.uint32).reshape(len(words), width)
        deep = int(sizes.max(initial=0))
        differ = np.ones((len(words), deep), bool)
        # Words are padded with NUL, which they may also hold: where the word before has ended, they differ.
        ended = np.arange(deep) >= sizes[:-1, None]
        differ[1:] = np.logical_or.accumulate((chars[1:, :deep] != chars[:-1, :deep]) | ended, axis=1)
        power = arrays.powers(_BASE, self.longest + 1)
        hashes = np.zeros((deep + 1, len(words)), np.uint64)
        node = np.zeros((deep + 1, len(words)), np.int32)
        score, tokens = [np.zeros(1)], [np.zeros(1, np.int64)]
        out = np.zeros(len(words), np.int64)
        for depth in range(1, deep + 1):
            char = chars[:, depth - 1]
            hashes[depth] = hashes[depth - 1] * np.uint64(_BASE) + char.astype(np.uint64) + np.uint64(1)
            new = differ[:, depth - 1] & (sizes >= depth)
            node[depth] = np.cumsum(new) - 1
            first = np.flatnonzero(new)
            code = char[first]
            size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            best, fewest = np.full(len(first), -np.inf), np.zeros(len(first), np.int64)
            for length in range(1, min(depth, self.longest) + 1):
                key = hashes[depth, first] - hashes[depth - length, first] * power[length]
                place = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
                known = self.hashes[place] == key
                above = node[depth - length, first]
                value = np.where(known, self.of_hash[place], size * self.byte if length == 1 else -np.inf)
                total = np.round(score[depth - length][above] + value, 6)
                used = tokens[depth - length][above] + (np.where(known, 1, size) if length == 1 else 1)
                better = (total > best) | (total == best) & (used < fewest)
                best, fewest = np.where(better, total, best), np.where(better, used, fewest)
            score.append(best)
            tokens.append(fewest)
            ended = np.flatnonzero(sizes == depth)
            out[ended] = fewest[node[depth, ended]]
        return out


@lru_cache(maxsize=2)
def _loaded(pieces: tuple[str, ...]) -> Unigram:
    return Unigram(pieces)


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Words and unigram tokens of every text: (doc_id, n_words, n_tokens).

    Reads doc_id and text.  Words are split at white space, which itself costs nothing; each starts
    with the piece that marks a word's start.  Each task scores the distinct words of about 12 MB of
    text together.  Null and blank texts have no tokens; repeated rows count alike.
    """
    arrays.prepare(docs.sparkSession)
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(pieces.value)
        for part in arrays.slices(batches, "text", _TEXT_BYTES):
            numbers: dict[str, int] = defaultdict(count().__next__)
            used = []
            for text in part.column("text").to_pylist():
                found = (text or "").split()
                used.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            of_word = model.counts([WORD_START + w for w in numbers])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(u) for u in used], pa.int64()), pa.array([int(of_word[u].sum()) for u in used], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    counted = count_tokens(load(spark, folder, "documents"), vocabulary)
    return counted.withColumn("tokens_per_word", F.expr("n_tokens / nullif(n_words, 0)"))
