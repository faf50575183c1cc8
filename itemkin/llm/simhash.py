"""Near-duplicate groups by SimHash, found with a binary trie self-join.

A document's fingerprint has one bit per hash bit: set when more than half of
the hashes of its word shingles have it set. Similar texts differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and linked documents form groups.

The distinct fingerprints are stored in binary tries. Two nodes of a trie are
visited together with the number of bits in which their prefixes differ; as
soon as that exceeds ``max_bits`` the pair is left, with everything below it.
Starting from one root would keep nearly all pairs of short prefixes alive, so
the fingerprint is cut into ``max_bits + 2`` blocks. Two fingerprints within
``max_bits`` bits agree on at least two whole blocks. For every choice of two
blocks there is a trie that reads those two first, and only sub-tries that
agree on them are joined. Spark deals these sub-tries to tasks; inside a task
one level of all of them is visited at once, on sorted arrays.

Within a task, links are found for one differing bit, then for two, and so on.
Pairs of sub-tries that already lie in one group are skipped, so thousands of
variants of one page don't cost all their pairs. A task returns at most one
link for each fingerprint and trie, not every pair.

Null and empty texts, and texts without words, have the fingerprint zero and
are linked like any other. Texts shorter than a shingle are one shingle.
Repeated rows and repeated ids are separate rows of one group. A group is
named by its smallest id; a group whose ids are all null has a null name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from itemkin.operators.graph import bipartite_components
from itemkin.session import checkpoint_root

SEED = 42
BITS = 64
#: Node pairs visited at once; more are put off, which bounds the memory of a task.
FRONTIER = 1 << 18


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lowers A-Z only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(BITS, np.int64), len(stops)
    for at in range(0, n, 65536):
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 65536], stops[at:at + 65536])),
                             np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Fingerprint of column ``text`` as a signed bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(F.col(text))


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """``(lowest bit, width)`` of the blocks that a fingerprint is cut into."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _tries(max_bits: int) -> list[tuple[tuple[int, int], ...]]:
    """For each trie the blocks in the order in which it reads them."""
    blocks = _blocks(max_bits)
    return [(a, b, *[c for c in blocks if c not in (a, b)]) for a, b in combinations(blocks, 2)]


def _reordered(values: np.ndarray, order: tuple[tuple[int, int], ...]) -> np.ndarray:
    out = np.zeros_like(values)
    for low, width in order:
        out = (out << np.uint64(width)) | ((values >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def merged_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (smallest member's position) after linking positions ``a`` and ``b``."""
    labels = labels.copy()
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
        if np.array_equal(labels[a], labels[b]):
            return labels


def linked(values: np.ndarray, shared: int, max_bits: int) -> np.ndarray:
    """Component labels of sorted distinct ``values``, linked within ``max_bits`` bits.

    Only values that agree on their ``shared`` highest bits are compared.
    """
    n = len(values)
    labels = np.arange(n)
    top = values >> np.uint64(BITS - shared)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    last = np.r_[first[1:], n]
    roots = np.stack([first, last])[:, last - first > 1]
    for budget in range(1, max_bits + 1):
        # Counts of positions where the component changes tell whether a node lies in one component.
        changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        known = labels
        waiting = [(shared, np.vstack([roots, roots, np.zeros(roots.shape[1], np.int64)]))]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            a0, a1, b0, b1, differing = pairs
            same = a0 == b0
            joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (known[a0] == known[b0])
            live = ~joined & ~(same & (a1 - a0 == 1))
            single = live & (a1 - a0 == 1) & (b1 - b0 == 1)
            if single.any():
                x, y = a0[single], b0[single]
                near = np.bitwise_count(values[x] ^ values[y]) <= budget
                if near.any():
                    labels = merged_labels(labels, x[near], y[near])
            live &= ~single
            if depth == BITS or not live.any():
                continue
            a0, a1, b0, b1, differing = pairs[:, live]
            same = a0 == b0
            bit = np.uint64(BITS - 1 - depth)
            ones = np.r_[0, np.cumsum((values >> bit) & np.uint64(1), dtype=np.int64)]
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            children = np.hstack([
                np.vstack([a0, am, b0, bm, differing]),
                np.vstack([am, a1, bm, b1, differing]),
                np.vstack([a0, am, bm, b1, differing + 1]),
                np.vstack([am, a1, b0, bm, differing + 1])[:, ~same],
            ])
            keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
            waiting.append((depth + 1, children[:, keep]))
    return labels


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``fp, hub``: members of the groups that each task finds, with one member as the hub.

    ``fingerprints`` has distinct bigints ``fp``. Following the links gives
    exactly the groups of fingerprints within ``max_bits`` bits.
    """
    tries = _tries(max_bits)
    signed = [int(np.uint64(sum(((1 << w) - 1) << low for low, w in order[:2])).astype(np.int64)) for order in tries]
    shared = [order[0][1] + order[1][1] for order in tries]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not rows:
            return
        trie = np.concatenate([r[0] for r in rows])
        fps = np.concatenate([r[1] for r in rows])
        for t, order in enumerate(tries):
            own = fps[trie == t].view(np.uint64)
            if len(own) < 2:
                continue
            values = _reordered(own, order)
            by_value = np.argsort(values)
            own = own[by_value].view(np.int64)
            labels = linked(values[by_value], shared[t], max_bits)
            grouped = np.bincount(labels, minlength=len(labels))[labels] > 1
            yield pa.RecordBatch.from_arrays([pa.array(own[grouped]), pa.array(own[labels[grouped]])], ["fp", "hub"])

    masks = F.array(*[F.struct(F.lit(t).alias("trie"), F.lit(m).alias("mask")) for t, m in enumerate(signed)])
    dealt = (
        fingerprints.select("fp", F.explode(masks).alias("m"))
        .select("m.trie", "fp", F.col("fp").bitwiseAND(F.col("m.mask")).alias("blocks"))
        .repartition("trie", "blocks")
    )
    return dealt.select("trie", "fp").mapInArrow(join, "fp bigint, hub bigint")


def _grouped_rows(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``near_duplicate_groups`` with ``component``, a fingerprint that names the group even if its ids are null or repeated."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       fingerprint("text", shingle_words).alias("fp")).checkpoint()
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    links = fingerprint_links(smallest.select("fp"), max_bits)
    groups = bipartite_components(links, "fp", "hub")
    named = smallest.join(groups, "fp", "left").select(
        "fp", "doc_id", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named.drop("doc_id").join(names, "component"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, text_hash, fp, component_id`` for each row of ``docs`` (needs ``doc_id`` and ``text``)."""
    return _grouped_rows(docs, shingle_words, max_bits).select("doc_id", "text_hash", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, and its columns unchanged.

    Unlike texts under one id are in different groups and all stay.
    """
    chosen = (
        _grouped_rows(docs, shingle_words, max_bits).groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("one"))
        .select(*_row_key(F.col("one.doc_id"), F.col("one.text_hash")))
    )
    keys = chosen.columns
    # Rows repeated as a whole share their key; the join leaves them in one place, sorted by it.
    return (
        docs.select("*", *_row_key(F.col("doc_id"), F.xxhash64("text")))
        .join(chosen, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
    )


def _row_key(doc_id: Column, text_hash: Column) -> list[Column]:
    """Columns without nulls that tell documents apart."""
    return [F.coalesce(doc_id, F.lit(0)).alias("__key_id"), doc_id.isNull().alias("__key_no_id"),
            text_hash.alias("__key_text")]
