"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file."""

from __future__ import annotations

import heapq
import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import load

TOKENIZER = "byte_bpe_50k.json"

_TEXT_BYTES = 1_000_000  # text whose distinct pieces are encoded together
_DECODED_IDS = 300_000  # tokens decoded together
_BREAK = "\u2028"  # white space that hardly any text holds
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class ByteBPE:
    """A byte-level BPE vocabulary: merges of token pairs by rank, and the bytes of each token."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], _letters()
        byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.markers = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.of_byte = np.array([vocab[c] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int32)
        self.right = np.array([vocab[b] for _, b in pairs], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = self.left.astype(np.int64) << 32 | self.right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            tokens[i] = bytes(byte[c] for c in text) if all(c in byte for c in text) else text.encode()
        for text, i in self.special.items():
            tokens[i] = text.encode()
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges; -1 if it never does."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and where each piece's begin (plus the end).

        An index maps every pair to all its positions.  Ranks are taken in ascending order; a rank
        merges all its positions at once, from left to right where they overlap, and puts the new
        pairs on both sides into the index.  Positions that another merge has changed are skipped.
        """
        raw, bounds = arrays.raw_text(pa.array(pieces, pa.string()))
        n = len(raw)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(pieces) + 1, np.int64)
        # One unused cell at the end stands for "no neighbour"; its token pairs with nothing.
        token = np.concatenate((self.of_byte[raw], np.array([-1], np.int32)))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[bounds[1:][np.diff(bounds) > 0] - 1] = n
        before[bounds[:-1][np.diff(bounds) > 0]] = n
        after[n] = before[n] = n

        table = np.full((256, 256), -1)
        table[:] = self.rank(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256)).reshape(256, 256)
        first = table[raw[:-1], raw[1:]]
        first[after[: n - 1] == n] = -1
        order = np.argsort(first, kind="stable")[int((first < 0).sum()) :].astype(np.int32)
        ranks, starts = np.unique(first[order], return_index=True)
        index = dict(zip(ranks.tolist(), np.split(order, starts[1:]), strict=True)) if len(order) else {}
        later: dict[int, list[int]] = defaultdict(list)
        active = list(index)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            at = index.pop(rank, None)
            if more := later.pop(rank, None):
                more = np.unique(np.array(more, np.int32))
                at = more if at is None else np.union1d(at, more)
            if at is None:
                continue
            left, right = self.left[rank], self.right[rank]
            other = after[at]
            valid = (token[at] == left) & (token[other] == right)
            at, other = at[valid], other[valid]
            if left == right and len(at) > 1:
                chained = np.concatenate(([False], other[:-1] == at[1:]))
                run = np.flatnonzero(~chained)
                place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
                at, other = at[place % 2 == 0], other[place % 2 == 0]
            if not len(at):
                continue
            beyond = after[other]
            token[at], token[other] = self.merged[rank], -1
            after[at], before[beyond] = beyond, at
            after[n] = before[n] = n
            sides = np.concatenate((before[at], at))
            new = self.rank(token[sides], token[after[sides]])
            known = new >= 0
            for r, position in zip(new[known].tolist(), sides[known].tolist(), strict=True):
                if r not in later and r not in index:
                    heapq.heappush(active, r)
                later[r].append(position)
        alive = token[:n] >= 0
        return token[:n][alive], np.concatenate(([0], np.cumsum(alive)))[bounds]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (plus the end).

        Texts are cut at single blanks first: a chunk's pieces do not depend on its neighbours,
        unless white space meets across the cut.  So each distinct chunk is split and merged once.
        """
        numbers: dict[str, int] = defaultdict(count().__next__)
        codes = []
        for text in texts:
            parts = text.split(" ")
            codes.append(np.fromiter(map(numbers.__getitem__, parts), np.int32, len(parts)))
        chunks = list(numbers)
        touchy = np.array([not c or c[0].isspace() or c[-1].isspace() or _BREAK in c for c in chunks], bool)

        # All chunks are split in one go; a break after each keeps their pieces apart.
        pieces: dict[str, int] = defaultdict(count().__next__)
        found = _SPLIT.findall("".join(f" {'x' if bad else c}{_BREAK}" for c, bad in zip(chunks, touchy.tolist(), strict=True)))
        flat = np.fromiter(map(pieces.__getitem__, found), np.int64, len(found))
        ends = np.flatnonzero(flat == pieces[_BREAK])
        sizes = [np.diff(ends, prepend=-1) - 1]
        flat = [flat[flat != pieces[_BREAK]]]

        # The first chunk has no blank before it; touchy texts and special tokens are split as they are.
        for i, text in enumerate(texts):
            run: list[int] = []
            if self.markers.search(text) or touchy[codes[i]].any():
                at = 0
                for m in self.markers.finditer(text):
                    run += [*map(pieces.__getitem__, _SPLIT.findall(text[at : m.start()])), -1 - self.special[m[0]]]
                    at = m.end()
                run += map(pieces.__getitem__, _SPLIT.findall(text[at:]))
                codes[i] = codes[i][:1].copy()
            else:
                run += map(pieces.__getitem__, _SPLIT.findall(chunks[codes[i][0]]))
            codes[i][0] = len(chunks) + i
            flat.append(np.array(run, np.int64))
            sizes.append(np.array([len(run)]))

        ids, starts = self.merge(list(pieces))
        flat = np.concatenate(flat)
        special = np.unique(flat[flat < 0])
        flat[flat < 0] = len(pieces) + np.searchsorted(special, flat[flat < 0])
        starts = np.concatenate((starts, starts[-1] + np.arange(1, len(special) + 1)))
        ids = np.concatenate((ids, (-1 - special).astype(np.int32)))

        of_run = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        ids, starts = _gather(ids, starts, flat), np.concatenate(([0], np.cumsum(np.diff(starts)[flat])))[of_run]
        used = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.cumsum(np.diff(starts)[used])))
        return _gather(ids, starts, used), ends[np.concatenate(([0], np.cumsum([len(c) for c in codes], dtype=np.int64)))]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        raw = _gather(self.blob, np.append(self.starts, len(self.blob)), ids)
        texts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(ends[starts].astype(np.int64)), pa.py_buffer(raw)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _gather(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The values of the given runs in a row; run i holds values starts[i] to starts[i + 1]."""
    sizes = np.diff(starts)[runs]
    ends = np.cumsum(sizes)
    step = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return values[:0]
    first, last = starts[runs[full]], starts[runs[full]] + sizes[full] - 1
    step[np.concatenate(([0], ends[full[:-1]]))] = np.concatenate(([first[0]], first[1:] - last[:-1]))
    return values[np.cumsum(step, out=step)]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBPE:
    return ByteBPE(definition)


def _definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every text: (doc_id, ids).

    `tokenizer` is the path of a byte-level BPE file (JSON) that the driver can read; tasks get its
    contents.  Null and empty texts have no tokens.  Strings of special tokens in a text become
    those tokens; none are added.
    """
    arrays.prepare(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for part in arrays.slices(batches, "text", _TEXT_BYTES):
            ids, starts = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """The text of every list of token ids: all columns of `tokens`, and decoded. Null ids give an empty text."""
    arrays.prepare(tokens.sparkSession)
    definition = tokens.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            column = batch.column("ids")
            ends = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)))
            row = 0
            while row < len(batch):  # a few rows at a time, to bound memory
                end = max(row + 1, int(np.searchsorted(ends, ends[row] + _DECODED_IDS, "right")) - 1)
                part = batch.slice(row, end - row)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                texts = bpe.decode(ids, ends[row : end + 1] - ends[row])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])
                row = end

    kept = tokens.select([c for c in tokens.columns if c.lower() != "decoded"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(work, f"{fields}, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    One worker does both for a slice of text, so a task needs one tokenizer and passes on digests only.
    """
    arrays.prepare(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for part in arrays.slices(batches, "text", _TEXT_BYTES):
            ids, starts = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            texts = bpe.decode(ids.astype(np.int64), starts)
            digests = [hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            decoded = [hashlib.sha256(t.encode()).hexdigest() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(starts), pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(load(spark, folder, "documents"), default_tokenizer())
