"""Deleting lines that a later document shares with an earlier one, by patience diff.

Documents that overlap are found through the hashes of their lines, of each two
lines that follow each other, and of the whole text. Each of these leads only to
the first document that has it (the one with the smallest id), so a group of
copies gives one pair per copy and not all pairs, and a line in a third of all
documents costs one row for each of them. Common lines therefore need no limit;
a shared rare line and a shared common one count alike. Neighbours and whole
texts lead a copy to its original even if other documents have all its lines in
another order.

Of each pair, all lines that both documents have are aligned by patience diff,
whichever document had them first. Equal lines at the beginning and end align. Of
the rest, lines that both have exactly once are the anchors: the longest series
of them in the same order in both. The stretches between anchors are aligned in the same
way, where lines that were repeated before may now be the only ones. A stretch without such lines
matches the first occurrence of a line with the first in the other, the second with the second, and so on.

Aligned lines that follow each other in the later document form a block. Blocks
of at least ``min_words`` words (5) are deleted there; single short lines such as
"Yes." stay.

Lines without words match nothing, stay, and don't end a block. Null texts stay
null. A text that loses all its lines becomes empty. Documents with a null id
count as later than all others. Rows that share an id don't lose lines to each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from itemkin.session import checkpoint_root

LAST = (1 << 63) - 1


def _lines(text: str | None) -> Iterator[tuple[int, int, bytes]]:
    """``(position in the text, words, line)`` of each line with a word."""
    for at, line in enumerate((text or "").encode().split(b"\n")):
        if words := len(line.split()):
            yield at, words, line


def aligned(pairs: list[tuple[int, int]]) -> list[int]:
    """First members of the longest series of pairs that rises in both members."""
    pairs = sorted(pairs)
    tops: list[int] = []  # of each pile: the smallest second member
    ends: list[int] = []  # and the pair that it belongs to
    before = [-1] * len(pairs)
    for i, (_, other) in enumerate(pairs):
        pile = bisect_left(tops, other)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [other], [i]
    series, i = [], ends[-1] if ends else -1
    while i >= 0:
        series.append(pairs[i][0])
        i = before[i]
    return series[::-1]


def patience(own: list, other: list) -> list[int]:
    """Positions in ``own`` of the lines that patience diff aligns with ``other``, in order."""
    found = []
    waiting = [(0, len(own), 0, len(other))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and own[a] == other[c]:
            found.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and own[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            found.append(b)
        if a == b or c == d:
            continue
        here, there = Counter(own[a:b]), Counter(other[c:d])
        where = {line: at for at, line in enumerate(other[c:d], c)}
        unique = [(at, where[line]) for at, line in enumerate(own[a:b], a) if here[line] == there[line] == 1]
        if not unique:
            places = defaultdict(list)
            for at in range(d - 1, c - 1, -1):
                places[other[at]].append(at)
            found += aligned([(at, places[own[at]].pop()) for at in range(a, b) if places.get(own[at])])
            continue
        partner = dict(unique)
        anchors = [(at, partner[at]) for at in aligned(unique)]
        found += [at for at, _ in anchors]
        waiting += [(x + 1, y, z + 1, w) for (x, z), (y, w) in pairwise([(a - 1, c - 1), *anchors, (b, d)])]
    return sorted(found)


def _aligned_lines(lines: Column, others: Column) -> Column:
    """Positions in the first document of the lines that align, from two columns of arrays of ``at, line``."""

    @F.arrow_udf("array<int>")
    def align(lines: pa.Array, others: pa.Array) -> pa.Array:
        (at, line, ends), (_, other, other_ends) = (
            (*(rows.flatten().field(i).to_pylist() for i in (0, 1)), np.cumsum([0, *(len(r) for r in rows)]).tolist())
            for rows in (lines, others))
        series = [[at[a + i] for i in patience(line[a:b], other[c:d])]
                  for (a, b), (c, d) in zip(pairwise(ends), pairwise(other_ends))]
        return pa.array(series, pa.list_(pa.int32()))

    return align(lines, others)


def without_lines(text: str | None, shared: list[int] | None, min_words: int) -> tuple[str | None, int, int]:
    """``text`` without its blocks of ``shared`` lines, its number of lines with words, and how many were deleted."""
    if text is None:
        return None, 0, 0
    found, wanted = list(_lines(text)), set(shared or [])
    gone: set[int] = set()
    block: list[int] = []
    words = 0
    for at, n, _ in [*found, (-1, 0, b"")]:
        if at in wanted:
            block.append(at)
            words += n
        else:
            if words >= min_words:
                gone.update(block)
            block, words = [], 0
    if gone:
        text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
    return text, len(found), len(gone)


def shared_lines(docs: DataFrame) -> DataFrame:
    """``key, lines``: positions of the lines that align with an earlier document.

    ``docs`` has ``key, doc_id, text``; ``key`` is the same for the same id and text.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                digests = []
                doc_id = LAST if doc_id is None else doc_id
                for at, _, line in _lines(text.as_py()):
                    digests.append(xxhash.xxh3_128_digest(line))
                    rows.append((key, doc_id, at, digests[-1]))
                if len(digests) > 1:
                    series = {b"".join(digests), *(a + b for a, b in pairwise(digests))}
                    rows += [(key, doc_id, None, xxhash.xxh3_128_digest(s, seed=1)) for s in series]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["key", "doc_id", "at", "line"])

    lines = docs.select("key", "doc_id", "text").mapInArrow(hashed, "key bigint, doc_id bigint, at int, line binary")
    lines = lines.select("key", "doc_id", "at", *[
        F.conv(F.hex(F.substring("line", start, 8)), 16, -10).cast("bigint").alias(name) for name, start in (("a", 1), ("b", 9))])
    first = lines.groupBy("a", "b").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    # Rows without a position only lead to a document. Within a pair, half a hash tells lines apart.
    checkpoint_root(docs.sparkSession)
    shared = lines.join(first.drop("last"), ["a", "b"]).groupBy("key", "doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("at").isNotNull(), F.struct("at", F.col("a").alias("line"))))).alias("lines"),
        F.collect_set(F.when(F.col("holder") < F.col("doc_id"), F.col("holder"))).alias("holders")).checkpoint()
    pairs = shared.select("key", "lines", F.explode("holders").alias("holder")).join(
        shared.select(F.col("doc_id").alias("holder"), F.col("lines").alias("others")), "holder")
    return pairs.select("key", _aligned_lines(F.col("lines"), F.col("others")).alias("own")).groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("lines"))


def without_shared_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with the blocks that an earlier document has deleted from ``text``.

    A struct column ``__lines`` tells each text's number of lines and how many were deleted.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    shared = shared_lines(keyed.select(F.col("__key").alias("key"), "doc_id", "text"))

    @F.arrow_udf("struct<text:string,n_lines:int,n_removed:int>")
    def cut(texts: pa.Array, lines: pa.Array) -> pa.Array:
        rows = [without_lines(t.as_py(), s.as_py(), min_words) for t, s in zip(texts, lines)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32()))],
                                          ["text", "n_lines", "n_removed"])

    joined = keyed.join(shared.withColumnRenamed("key", "__key").withColumnRenamed("lines", "__shared"), "__key", "left")
    return joined.withColumn("__cut", cut("text", "__shared")).select(
        *[F.col("__cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.struct("__cut.n_lines", "__cut.n_removed").alias("__lines"))
