"""Quality classifier: kernel ridge regression on document statistics, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.scratch import Scratch
from quarry.session import load

FEATURES = 192  # random Fourier features
RIDGE = 1e-3  # penalty, as a share of the mean sum of squares of a feature
ACCEPT = 0.7
FOLDS = 3

_BINS = 1000  # scores are calibrated on a grid, so what the driver holds is bounded
_PRIOR = 0.01  # weight, in documents, of the overall share of good ones in each bin
_STATISTICS = (
    "length", "upper", "digits", "ordinary punctuation", "other symbols", "blanks", "non-ASCII", "line length",
    "word length", "distinct words", "repeated neighbours", "distinct word pairs", "words in a line",
)


def _classes() -> np.ndarray:
    code = np.arange(256)
    letter = lambda c: chr(c).isalpha() and c < 128
    return np.stack([
        np.array([letter(c) and chr(c).isupper() for c in code]),
        (code >= 48) & (code <= 57),
        np.isin(code, [ord(c) for c in ".,;:'\"?()"]),
        np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) not in ".,;:'\"?()" for c in code]),
        (code <= 32),
        code >= 128,
        code == 10,
    ])


_CLASSES = _classes()


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; they describe its form, never its topic or origin."""
    raw, at = arrays.raw_text(texts)
    size = np.maximum(np.diff(at), 1)

    def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    counts = np.stack([total(c[raw], at) for c in _CLASSES], 1)
    doc, hashes = arrays.words(texts)
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    n = np.diff(bounds)
    some = np.maximum(n, 1)
    same = (doc[1:] == doc[:-1]) if len(doc) else np.zeros(0, bool)

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))[: len(keys)]
        return np.bincount(owner[new], minlength=len(texts))

    pairs = arrays.mix(hashes[:-1] + np.uint64(3) * hashes[1:])[same] if len(doc) else hashes
    repeats = np.bincount(doc[1:][same & (hashes[1:] == hashes[:-1])], minlength=len(texts)) if len(doc) else n
    letters = size - counts[:, 2] - counts[:, 3] - counts[:, 4]
    out = np.stack([
        np.log1p(np.diff(at)), *(counts[:, :6] / size[:, None]).T, np.log1p(size / (counts[:, 6] + 1)),
        letters / some, distinct(hashes, doc) / some, repeats / some,
        (distinct(pairs, doc[1:][same]) if len(doc) else n) / np.maximum(n - 1, 1), np.log1p(n / (counts[:, 6] + 1)),
    ], 1)
    out[:, 8] = np.minimum(out[:, 8], 40)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        found = statistics(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(found), pa.list_(pa.float64()))], names=["doc_id", "stats"])


def describe(docs: DataFrame) -> DataFrame:
    """The statistics of every text: (doc_id, stats)."""
    arrays.prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


def _stack(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """What a task needs to score statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # one column for each fold that was left out, and one for all rows
    at: np.ndarray  # calibration: raw scores and the share of good documents there
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features (Rahimi and Recht, 2007) of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(0)
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        drawn = rng.normal(size=(x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
        z = np.cos(x @ drawn + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([z, np.ones(len(x))])

    def raw(self, stats: np.ndarray, fold: int = FOLDS) -> np.ndarray:
        return self.features(stats) @ self.weights[:, fold]

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.at, self.share), 0, 1)


def _isotonic(at: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of good documents rises with the score.

    Each bin is first given a good document in proportion to the whole, so that a share of a few is not
    taken for certain; pooling comes last and keeps the shares in order.
    """
    pools: list[list[float]] = []  # weighted sum of scores, good, all
    good, n = good + _PRIOR * good.sum() / n.sum(), n + _PRIOR
    for x, g, c in zip(at, good, n, strict=True):
        pools.append([x * c, g, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, g, c = np.array(pools).T
    return x / c, g / c


def fit(examples: DataFrame) -> QualityModel:
    """Fit on all rows of (stats, quality 0 or 1, fold 0..2).

    Each partition adds up its part of the normal equations for each fold; the sums alone
    reach the driver, whatever the number of rows.  Leaving out a fold's sums gives weights
    that have not seen it, and the calibration is made on such scores only.  Without examples
    of both kinds every score is the share of good ones (a half without any).
    """
    width = len(_STATISTICS)
    x = [F.col("stats")[i] for i in range(width)]
    first = examples.agg(F.count("*"), F.sum("quality"), *[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    n, good = first[0], first[1] or 0
    if good in (0, n):
        share = good / n if n else 0.5
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((FEATURES + 1, FOLDS + 1)), np.zeros(1), np.array([share]))
    scale = np.array(first[2 + width :])
    blank = QualityModel(np.array(first[2 : 2 + width]), np.where(scale > 1e-9, scale, 1), np.zeros(0), np.zeros(0), np.zeros(0))
    upper = np.triu_indices(FEATURES + 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, len(upper[0])))
        for batch in batches:
            z = np.column_stack([blank.features(_stack(batch.column("stats"))), batch.column("quality").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for k in range(FOLDS):
                total[k] += (z[fold == k].T @ z[fold == k])[upper]
        for k in range(FOLDS):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(upper[0]), k)), pa.array(np.arange(len(upper[0]))), pa.array(total[k])], names=["fold", "cell", "v"])

    summed = examples.select("stats", "quality", "fold").mapInArrow(sums, "fold long, cell long, v double").groupBy("fold", "cell").agg(F.sum("v").alias("v")).toPandas()
    parts = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
    parts[summed.fold, upper[0][summed.cell], upper[1][summed.cell]] = summed.v
    parts[summed.fold, upper[1][summed.cell], upper[0][summed.cell]] = summed.v
    weights = []
    for left_out in [*range(FOLDS), None]:
        m = parts.sum(0) - (parts[left_out] if left_out is not None else 0)
        penalty = np.eye(FEATURES + 1) * (RIDGE * n / FEATURES + 1e-3)
        penalty[-1, -1] = 1e-9
        weights.append(np.linalg.solve(m[:-1, :-1] + penalty, m[:-1, -1]))
    fitted = QualityModel(blank.mean, blank.scale, np.array(weights).T, blank.at, blank.share)

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = fitted.features(_stack(batch.column("stats"))) @ fitted.weights
            own = raw[np.arange(len(raw)), batch.column("fold").to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(own * _BINS), -_BINS, 2 * _BINS).astype(np.int64)), batch.column("quality")], names=["bin", "quality"])

    bins = examples.select("stats", "quality", "fold").mapInArrow(unseen, "bin long, quality long").groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    at, share = _isotonic(bins.bin.to_numpy() / _BINS, bins.good.to_numpy(float), bins.n.to_numpy(float))
    return QualityModel(fitted.mean, fitted.scale, fitted.weights, at, share)


def _remainder(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def learned(stats: DataFrame, labels: DataFrame, scratch: Scratch) -> QualityModel:
    """The model that the labelled ones among described documents (doc_id, stats) give."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
    examples = stats.join(known, "doc_id").withColumn("fold", _remainder("doc_id")).where("fold <> 2")
    return fit(scratch.keep(examples.select("stats", "quality", F.when(F.col("fold") == 3, 2).otherwise(F.col("fold")).cast("long").alias("fold")), "examples"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A calibrated quality score for every document, learned from labelled ones.

    Reads doc_id and text of `docs`, doc_id and quality (0 or 1) of `labels`; nothing but the
    text's statistics enters a score.  A quarter of the documents (CRC-32 of the doc_id, modulo
    4, is 2) never takes part in fitting.  Returns one row for each document: doc_id, held_out,
    score (0 to 1), predicted (1 from 0.7).

    Null texts count as empty and get a score like any other text.  Repeated labels of a document
    that disagree count as 0; labels other than 0 and 1 are ignored.  A null doc_id is not held out.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stats = scratch.keep(describe(docs), "statistics")
    model = learned(stats, labels, scratch)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_stack(batch.column("stats"))))], names=["doc_id", "score"])

    scored = stats.mapInArrow(score, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(_remainder("doc_id") == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(load(spark, folder, "documents"), load(spark, folder, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    Each row is judged by its own text, whatever its doc_id.  Texts are described once more as they
    pass, which is cheaper than to join them with their scores.
    """
    scratch = Scratch(docs.sparkSession, "good-documents")
    model = learned(scratch.keep(describe(docs), "statistics"), labels, scratch)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            yield part.filter(pa.array(model.score(statistics(part.column("text"))) >= ACCEPT))

    return docs.mapInArrow(accepted, docs.schema)
