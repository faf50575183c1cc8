"""A trie of conversation prefixes: what conversations share, and what sharing saves.

A node stands for the first turns of one or more conversations. All conversations
that begin so are its members, and the smallest of their ids, with the depth,
names the node. The trie is never stored as linked objects. A prefix is a 128-bit
digest of its turns. For many prefixes at once, each distinct digest gets a slot,
numbered without gaps (``digest_slots``). Counts, smallest ids and parents' slots
are scattered into flat arrays, and a pass over these from the deepest level to
the shallowest adds up the subtrees.

Spark deals whole subtrees to tasks. A prefix whose members have more than
``subtree_rows`` turns from there on would be too much for one task, which a
popular first turn or thousands of copies soon are. Such heavy prefixes are taken out,
and the subtrees below them are dealt separately. Their sums then go into a last,
small trie of the heavy prefixes alone. There are at most ``rows / subtree_rows``
of these on each level; by default the limit grows as the square root of the table.

Rows without a ``conv_id`` are left out, and of rows with the same one only one
counts. Null turns count as none. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from itemkin.llm.tables import counted
from itemkin.session import checkpoint_root

#: Prefixes that a task handles at once. It may be one subtree more.
SHARD_ROWS = 1 << 18
LEAST_SUBTREE_ROWS = 10_000
#: Ids that are joined into one string before they are hashed.
CHUNK_IDS = 100_000
NO_IDS = hashlib.sha256().hexdigest()

CHAIN_SCHEMA = "conv_id bigint, high array<bigint>, low array<bigint>, chars array<bigint>"
NODE_SCHEMA = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def digest_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """Slots 0 to n-1 for the n distinct digests among ``high, low``, and n.

    A minimal perfect hash, built level by level. On each level every digest
    left over is hashed to a place, and one of those that meet there takes it. Its
    copies are recognised by comparing the whole digest and share the slot; the
    others go on to the next level, where another hash applies.
    """
    slots = np.empty(len(high), np.int64)
    left, taken, level = np.arange(len(high)), 0, 0
    while len(left):
        place = ((low[left] + np.uint64(level) * high[left]) % np.uint64(len(left))).astype(np.int64)
        holder = np.full(len(left), -1)
        holder[place] = left
        held = holder[place]
        same = (high[held] == high[left]) & (low[held] == low[left])
        number = np.cumsum(holder >= 0)
        slots[left[same]] = taken + number[place[same]] - 1
        left, taken, level = left[~same], taken + int(number[-1]), level + 1
    return slots, taken


def add_to_parents(parent: np.ndarray, depth: np.ndarray, *totals: np.ndarray) -> None:
    """Add each node's totals to its parent's, deepest level first. Slot -1 is no parent."""
    order = np.argsort(-depth, kind="stable")
    order = order[parent[order] >= 0]
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, from none of its turns to all of them."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen = hashlib.blake2b(digest_size=16)
            digests, chars = [seen.digest()], [0]
            for turn in turns or []:
                role, text = (((turn or {}).get(part) or "") for part in ("role", "text"))
                for part in (role.encode(), text.encode()):
                    seen.update(struct.pack("<q", len(part)))
                    seen.update(part)
                digests.append(seen.digest())
                chars.append(len(text))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows.append((conv_id, halves[:, 0], halves[:, 1], chars))
        if rows:
            ids, high, low, chars = zip(*rows)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(high, longs), pa.array(low, longs), pa.array(chars, longs)],
                ["conv_id", "high", "low", "chars"])


def _hashed_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, np.sort(ids).tolist())).encode()).hexdigest()


def _subtrees(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of whole subtrees, given the part of each member's chain that lies in them."""
    flat = lambda name, kind=np.int64: rows[name].combine_chunks().flatten().to_numpy().view(kind)
    column = lambda name: rows[name].to_numpy()
    length = np.diff(rows["high"].combine_chunks().offsets.to_numpy())
    start = np.cumsum(length) - length
    slot, n = digest_slots(flat("high", np.uint64), flat("low", np.uint64))
    conv = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(conv, slot, np.repeat(column("conv_id"), length))
    depth, chars, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1)
    depth[slot] = np.arange(len(slot)) - np.repeat(start - column("n_heavy"), length)
    chars[slot] = flat("chars")
    parent[slot[1:]] = slot[:-1]
    parent[slot[start]] = -1  # the first of a chain has its parent among the heavy prefixes
    n_convs = np.bincount(slot, minlength=n)
    n_children = np.bincount(parent[parent >= 0], minlength=n)
    n_leaves, saved = (n_children == 0).astype(np.int64), (n_convs - 1) * chars
    add_to_parents(parent, depth, n_leaves, saved)
    last = slot[start + length - 1]
    by_node = np.argsort(last, kind="stable")
    ends = np.full(n, NO_IDS, object)
    for members in np.split(by_node, np.flatnonzero(np.diff(last[by_node])) + 1):
        ends[last[members[0]]] = _hashed_ids(column("conv_id")[members])
    above = pa.array(conv[parent], mask=parent < 0).to_pylist()
    for node, heavy in zip(slot[start].tolist(), rows["heavy_conv_id"].to_pylist()):
        above[node] = heavy
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (conv, depth)] + [pa.array(above, pa.int64())]
        + [pa.array(x) for x in (n_convs, n_children, n_leaves, saved)]
        + [pa.array(ends, pa.string()), pa.array(parent < 0)], LIGHT_COLUMNS)


LIGHT_SCHEMA = f"{NODE_SCHEMA}, top boolean"
LIGHT_COLUMNS = [c.split()[0] for c in LIGHT_SCHEMA.split(", ")]


def _light_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all subtrees in a partition, which is sorted by their topmost digests."""
    waiting, n_rows = [], 0
    for batch in batches:
        waiting.append(batch)
        n_rows += len(batch.column("high").flatten())
        if n_rows < SHARD_ROWS:
            continue
        rows = pa.Table.from_batches(waiting)
        tops = np.stack([rows["top_high"].to_numpy(), rows["top_low"].to_numpy()])
        new = np.flatnonzero((tops[:, 1:] != tops[:, :-1]).any(axis=0))
        if len(new):  # the last subtree may go on in the next batch
            cut = int(new[-1]) + 1
            yield _subtrees(rows.slice(0, cut).combine_chunks())
            waiting = rows.slice(cut).combine_chunks().to_batches()
            n_rows = sum(len(b.column("high").flatten()) for b in waiting)
    if n_rows:
        yield _subtrees(pa.Table.from_batches(waiting).combine_chunks())


def _heavy_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the heavy prefixes, which already have the sums of the subtrees below them."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    column = lambda name: rows[name].to_numpy()
    n, depth = len(rows), column("depth")
    joined = lambda own, above: np.concatenate([column(own), column(above)]).view(np.uint64)
    slot, n_slots = digest_slots(joined("high", "above_high"), joined("low", "above_low"))
    at = np.full(n_slots, -1)
    at[slot[:n]] = np.arange(n)
    parent = np.where(depth > 0, at[slot[n:]], -1)
    n_children = column("light_children") + np.bincount(parent[parent >= 0], minlength=n)
    n_leaves = column("light_leaves") + (n_children == 0)
    saved = column("light_saved") + (column("n_convs") - 1) * column("chars")
    add_to_parents(parent, depth, n_leaves, saved)
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (column("conv_id"), depth)] + [pa.array(column("conv_id")[parent], mask=parent < 0)]
        + [pa.array(x) for x in (column("n_convs"), n_children, n_leaves, saved)]
        + [rows["ends_sha256"].combine_chunks().cast(pa.string())], LIGHT_COLUMNS[:-1])


def hashed_members(members: DataFrame) -> DataFrame:
    """``node_conv_id, node_depth, ends_sha256`` from one row per node and member (``conv_id``).

    A node can have any number of members. They are sorted and joined into long
    strings by many tasks, and only the hash itself runs through a node's strings in turn.
    """
    node = ["node_conv_id", "node_depth"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, depth, ids = (batch.column(c).to_numpy() for c in (*node, "conv_id"))
            bounds = np.flatnonzero((np.diff(conv) != 0) | (np.diff(depth) != 0)) + 1
            for run in np.split(np.arange(len(ids)), bounds):
                for part in range(0, len(run), CHUNK_IDS):
                    chunk = run[part:part + CHUNK_IDS]
                    yield pa.RecordBatch.from_pydict({
                        "node_conv_id": conv[chunk[:1]], "node_depth": depth[chunk[:1]], "first": ids[chunk[:1]],
                        "ids": [",".join(map(str, ids[chunk].tolist()))]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, seen = None, None
        done = lambda: pa.RecordBatch.from_pydict({
            "node_conv_id": [open_node[0]], "node_depth": [open_node[1]], "ends_sha256": [seen.hexdigest()]})
        for batch in batches:
            for conv, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv, depth) == open_node:
                    seen.update(b",")
                else:
                    if open_node:
                        yield done()
                    open_node, seen = (conv, depth), hashlib.sha256()
                seen.update(ids.encode())
        if open_node:
            yield done()

    keys = "node_conv_id bigint, node_depth bigint"
    chunks = (
        members.select(*node, "conv_id").repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
        .mapInArrow(join, f"{keys}, first bigint, ids string")
    )
    return chunks.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digest, f"{keys}, ends_sha256 string")


def prefix_nodes(conversations: DataFrame, subtree_rows: int | None = None) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id``, ``turns``: array of ``role, text``).

    ``parent_conv_id`` names the parent (null for the root), ``n_convs`` counts the
    members, ``n_children`` the nodes one turn deeper and ``n_leaves`` the childless
    nodes of the subtree. ``saved_tokens`` is how many characters of text needn't be
    processed again in the subtree if every node is processed once. ``ends_sha256``
    is the hash of the ids of members that end here, in order and joined by commas.
    """
    checkpoint_root(conversations.sparkSession)
    chains = (
        conversations.where("conv_id IS NOT NULL").select("conv_id", "turns").mapInArrow(_chains, CHAIN_SCHEMA)
        .groupBy("conv_id").agg(F.min(F.struct("high", "low", "chars")).alias("chain"))
        .select("conv_id", "chain.*").checkpoint()
    )
    if subtree_rows is None:
        n_rows = chains.agg(F.sum(F.size("high"))).first()[0] or 0
        subtree_rows = max(LEAST_SUBTREE_ROWS, math.isqrt(n_rows))
    prefixes = chains.select("conv_id", "high", "low", "chars", F.posexplode("high").alias("depth", "own")).select(
        "conv_id", "depth", F.col("own").alias("high"), F.get("low", F.col("depth")).alias("low"),
        F.get("chars", F.col("depth")).alias("chars"), (F.size("high") - F.col("depth")).alias("rows"),
        F.coalesce(F.get("high", F.col("depth") - 1), F.lit(0)).alias("above_high"),
        F.coalesce(F.get("low", F.col("depth") - 1), F.lit(0)).alias("above_low"))
    same = ["depth", "chars", "above_high", "above_low"]
    heavy = counted(
        prefixes.groupBy("high", "low")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
             *[F.min(c).cast("bigint").alias(c) for c in same]).where(F.col("rows") > subtree_rows))
    # Heavy prefixes come first in a chain, as a prefix has all rows of those that continue it.
    cuts = prefixes.select("conv_id", "high", "low").join(
        heavy.select("high", "low", "depth", F.col("conv_id").alias("heavy_conv_id")), ["high", "low"]).groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_heavy"), F.max_by("heavy_conv_id", "depth").alias("heavy_conv_id"))
    cut = chains.join(cuts, "conv_id", "left").withColumn("n_heavy", F.coalesce("n_heavy", F.lit(0)))
    below = lambda c: F.slice(c, F.col("n_heavy").cast("int") + 1, F.size(c)).alias(c)
    top = lambda c: F.get(c, F.col("n_heavy").cast("int"))
    light = (
        cut.where(F.size("high") > F.col("n_heavy"))
        .select("conv_id", "n_heavy", "heavy_conv_id", top("high").alias("top_high"), top("low").alias("top_low"),
                below("high"), below("low"), below("chars"))
        .repartition("top_high", "top_low").sortWithinPartitions("top_high", "top_low")
        .mapInArrow(_light_nodes, LIGHT_SCHEMA).checkpoint()
    )
    node = ["node_conv_id", "node_depth"]
    sums = light.where(F.col("top") & F.col("parent_conv_id").isNotNull()).groupBy(
        F.col("parent_conv_id").alias("node_conv_id"), (F.col("depth") - 1).alias("node_depth")).agg(
        F.count(F.lit(1)).alias("light_children"), F.sum("n_leaves").alias("light_leaves"),
        F.sum("saved_tokens").alias("light_saved"))
    ends = hashed_members(cut.where(F.size("high") == F.col("n_heavy")).select(
        F.col("heavy_conv_id").alias("node_conv_id"), (F.col("n_heavy") - 1).alias("node_depth"), "conv_id"))
    numbers = ["light_children", "light_leaves", "light_saved"]
    top_nodes = (
        heavy.withColumns({"node_conv_id": F.col("conv_id"), "node_depth": F.col("depth")})
        .join(sums, node, "left").join(ends, node, "left")
        .fillna(0, numbers).fillna(NO_IDS, ["ends_sha256"])
        .select("high", "low", "conv_id", "n_convs", *same, *numbers, "ends_sha256")
        .repartition(1).mapInArrow(_heavy_nodes, NODE_SCHEMA)
    )
    return light.drop("top").unionByName(top_nodes)
