"""Find passages of test sets in a corpus with one Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import load

WINDOW = 13
SHARE = 20  # a document is contaminated from one hit word in twenty

_MOST_BENCHMARK_BYTES = 64_000_000  # shipped to every task
_AUTOMATON_CHARS = 20_000_000  # patterns held by a task at a time
_SCAN_BYTES = 16_000_000

# A-Z become a-z; ASCII characters other than letters and digits become blanks.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _padded(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "  # one character for each byte


def _patterns(items: list[tuple[str, bytes]], window: int) -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    """Each window's text with its length in words and its items, in parts of bounded size."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            found.setdefault(_padded(part), (len(part), set()))[1].add(item)
    parts, room = [{}], _AUTOMATON_CHARS
    for text, (n, owners) in found.items():
        if room < len(text) and parts[-1]:
            parts.append({})
            room = _AUTOMATON_CHARS
        parts[-1][text] = (n, tuple(sorted(owners)))
        room -= len(text)
    return parts


def _automaton(patterns: dict[str, tuple[int, tuple[str, ...]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, value in patterns.items():
        automaton.add_word(text, value)
    if patterns:
        automaton.make_automaton()
    return automaton


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code-point offsets in the text as it was given."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], np.frombuffer(text.translate(_FOLD), np.uint8) != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).reshape(-1, 2)
    return [{"start": int(points[edges[a, 0]]), "end": int(points[edges[b - 1, 1]])} for a, b in runs]


def _scanner(parts: list[dict[str, tuple[int, tuple[str, ...]]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = _automaton(parts[0]) if len(parts) == 1 else None
        for rows in arrays.slices(batches, "text", _SCAN_BYTES):
            texts = rows.column("text").cast(pa.binary()).to_pylist()
            counts = [0] * len(texts)
            hits: dict[int, np.ndarray] = {}
            items: dict[int, set[str]] = defaultdict(set)
            for patterns in parts:
                automaton = only or _automaton(patterns)
                for row, text in enumerate(texts if patterns else []):
                    words = _words(text)
                    counts[row] = len(words)
                    found = list(automaton.iter(_padded(words)))
                    if found:
                        hit = hits.setdefault(row, np.zeros(len(words), bool))
                        ends = np.cumsum([len(w) + 1 for w in words])  # where the blank after each word lies
                        last = np.searchsorted(ends, [end for end, _ in found])
                        for word, (_, (n, owners)) in zip(last, found, strict=True):
                            hit[word - n + 1 : word + 1] = True
                            items[row].update(owners)
                if not patterns:
                    counts = [len(_words(text)) for text in texts]
            none = np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(counts, pa.int64()),
                    pa.array([int(hits.get(i, none).sum()) for i in range(len(texts))], pa.int64()),
                    pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                    pa.array([_original_spans(texts[i], hits[i]) if i in hits else [] for i in range(len(texts))], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return scan


def _windows(benchmark: DataFrame, window: int) -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).distinct()
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > _MOST_BENCHMARK_BYTES:
        raise ValueError(f"The test set holds {size} bytes of text; at most {_MOST_BENCHMARK_BYTES} can be sent to every task. Split it.")
    return _patterns([(r.item_id, bytes(r.text)) for r in benchmark.collect()], window)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a passage of a test set.

    Reads doc_id and text of `docs`, item_id and text of `benchmark`.  Returns one row for each
    document: doc_id, n_words, n_hit, items (ids found, sorted as strings), spans (hit passages
    as code-point offsets of the original text) and contaminated (at least one word in twenty hit).

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.  A passage is
    `window` consecutive words of an item, or a whole item of fewer.  Null and empty texts have no
    words; items without words or id are left out.  Items that repeat count once.

    Every task holds the test set, which is small by nature: over 64 MB it is refused.  Its
    passages fill one automaton, or several of bounded size that scan each text in turn.
    """
    arrays.prepare(docs.sparkSession)
    found = docs.select("doc_id", "text").mapInArrow(
        _scanner(_windows(benchmark, window)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    )
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and {SHARE} * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its share of benchmark passages and a digest of the items found."""
    found = benchmark_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "items", "spans",
    )


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns; each row is judged by its own text."""
    scan = _scanner(_windows(benchmark, WINDOW))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.slices(batches, "text", _SCAN_BYTES):
            (found,) = scan(iter([rows]))
            hit, words = (found.column(c).to_numpy() for c in ("n_hit", "n_words"))
            yield rows.filter(pa.array((hit == 0) | (SHARE * hit < words)))

    arrays.prepare(docs.sparkSession)
    return docs.mapInArrow(clean, docs.schema)
