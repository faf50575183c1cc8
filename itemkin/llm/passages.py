"""Removing passages that an earlier document already has, with a count-min prefilter.

A window is ``window`` (50) consecutive words. A word is removed if a window
that covers it also starts in a document with a smaller id.

Grouping every window of a corpus would shuffle several times its size, so a
first pass only counts. It doesn't count the windows themselves but their
anchors: of the runs of ``window / 2`` words inside a window, the one with the
smallest hash. Equal windows have equal anchors, neighbouring windows mostly
share theirs, and so there are about thirteen times fewer. Each partition sums
up its anchors in the cells of a count-min sketch, and the partitions' sketches
are added up. The sketch stays spread over the cluster, where width is cheap,
so a single row of 2^40 cells takes the place of several narrow rows. A cell's
count is never less than that of any window behind it.

The second pass reads only documents with a cell that counts two or more, and
groups exactly only the windows behind such cells, by 96 bits of hash. No
repeated window is lost, whatever the sketch's errors.

Null texts have no words. Texts shorter than a window keep all words. Rows with
a null id lose what documents with an id have, and nobody loses words to them.
Rows that share an id don't lose words to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

CELLS = 1 << 40
#: Odd multipliers of two rolling hashes modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
KNOWN_WORDS = 500_000


class Words:
    """Words of texts as two independent 64-bit numbers each, remembered from text to text."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.powers = [np.ones(1, np.uint64) for _ in BASES]
        self.inverse = [np.ones(1, np.uint64) for _ in BASES]

    def codes(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def hashes(self, codes: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Hash of each run of ``size`` words: the sum of code times a power of the base, from any start."""
        n = len(codes)
        if len(self.powers[which]) <= n:
            base = BASES[which]
            for table, factor in ((self.powers, base), (self.inverse, pow(base, -1, 1 << 64))):
                steps = np.full(2 * n + 1, factor, np.uint64)
                steps[0] = 1
                table[which] = np.multiply.accumulate(steps)
        if which:
            codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[which][:n], dtype=np.uint64)])
        found = (sums[size:] - sums[:-size]) * self.inverse[which][: n - size + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def _anchors(codes: np.ndarray, words: Words, window: int) -> np.ndarray:
    """Anchor of each window: the smallest hash among its runs of half its length."""
    runs = words.hashes(codes, window // 2)
    inside = window - window // 2 + 1
    # Smallest of each stretch of ``inside`` values, by doubling the stretch.
    low, length = runs, 1
    while 2 * length <= inside:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    if length < inside:
        low = np.minimum(low[: len(runs) - inside + 1], low[inside - length:])
    return low


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *others, texts = batch.columns
        for row in zip(*[c.to_pylist() for c in others], texts):
            yield *row[:-1], (row[-1].as_py() or "").encode().split()


def _batched(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of at least 50,000 rows from many short columns."""
    waiting, n = [], 0
    for columns in rows:
        waiting.append(columns)
        n += len(columns[0])
        if n > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)
            waiting, n = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)


def removed_starts(docs: DataFrame, window: int = 50) -> DataFrame:
    """``key, starts``: for each document that loses words, where its repeated windows start.

    ``docs`` has ``key, doc_id, text``; ``key`` is the same for the same id and text.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()

        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for key, text in _documents(batches):
                if len(text) >= window:
                    found = np.unique(_anchors(words.codes(text), words, window) % np.uint64(CELLS)).astype(np.int64)
                    yield np.full(len(found), key), found

        yield from _batched(rows(), ["key", "cell"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()

        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for key, doc_id, cells, text in _documents(batches):
                codes = words.codes(text)
                at = np.flatnonzero(np.isin(
                    (_anchors(codes, words, window) % np.uint64(CELLS)).astype(np.int64), np.array(cells, np.int64)))
                yield (words.hashes(codes, window, 0)[at].view(np.int64), words.hashes(codes, window, 1)[at].astype(np.uint32).view(np.int32),
                       np.full(len(at), np.iinfo(np.int64).max if doc_id is None else doc_id), np.full(len(at), key),
                       at.astype(np.int32))

        yield from _batched(rows(), ["a", "b", "doc_id", "key", "start"])

    cells = docs.select("key", "text").mapInArrow(anchors, "key bigint, cell bigint")
    sketch = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    suspects = cells.join(sketch, "cell").groupBy("key").agg(F.collect_set("cell").alias("cells"))
    repeated = docs.join(suspects, "key").select("key", "doc_id", "cells", "text").mapInArrow(
        windows, "a bigint, b int, doc_id bigint, key bigint, start int")
    first = repeated.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    return (
        repeated.join(first, ["a", "b"]).where(F.col("doc_id") > F.col("first"))
        .groupBy("key").agg(F.collect_set("start").alias("starts"))
    )


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs`` (needs ``doc_id`` and ``text``).

    ``kept_text`` joins the kept words by one space.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for starts, text in _documents(iter([batch.select(["starts", "text"])])):
                covered = np.zeros(len(text) + 1, np.int64)
                at = np.array(starts or [], np.int64)
                covered[at] += 1
                covered[at + window] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                counts.append(len(text))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(text, gone.tolist()) if not g) if removed[-1] else b" ".join(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(removed_starts(docs, window), "key", "left").select("doc_id", "starts", "text").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
