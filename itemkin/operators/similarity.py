"""Finding each query's most similar items by inner product of latent vectors.

The lookups (query → key → vector, key → product) are ordinary joins. The
scoring is the expensive part: every query against every item. Instead of a
nested-loop join that would materialise all query × item pairs, queries and
items are hashed into blocks; each (query block, item block) pair meets in
one task of a cogrouped ``applyInPandas``, where NumPy scores a few thousand
rows at a time and keeps only the block's best ``k`` per query. A final
``row_number() <= k`` window merges the per-block winners. Both sides are
replicated only by the number of blocks on the other side, so no task ever
holds all queries or all items, and the shuffle carries at most ``k`` rows per
query and item block. Items that a query has already seen travel with it, each
to the block that holds the item.

Scores are summed component by component, left to right, in double, so they
equal the SQL expression ``aggregate(zip_with(q, v, (a, b) -> a * b), 0D, ...)``
bit for bit.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F, types as T

from itemkin.functions.vectors import dot, norm
from itemkin.session import checkpoint_root

DEFAULT_K = 10
BLOCK_ROWS = 32768
#: Queries and items scored at once inside a block: a matrix of 32 MB.
_QUERY_CHUNK = 1024
_CHUNK = 4096

# The block scorer runs in Python workers; shipping this module's code with
# the task means executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(vectors: pd.Series) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def _scores(q: np.ndarray, y: np.ndarray) -> np.ndarray:
    """q @ y.T accumulated one component at a time, left to right."""
    s = np.zeros((q.shape[0], y.shape[0]))
    for d in range(q.shape[1]):
        s += q[:, d : d + 1] * y[None, :, d]
    return s


def _norms(m: np.ndarray) -> np.ndarray:
    acc = np.zeros(m.shape[0])
    for d in range(m.shape[1]):
        acc += m[:, d] * m[:, d]
    return np.sqrt(acc)


def _best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Which columns hold each row's ``k`` best finite scores; of equal ones the first."""
    if scores.shape[1] <= k:
        return np.isfinite(scores)
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    best = (scores >= kth) & np.isfinite(scores)
    tied = np.flatnonzero(best.sum(axis=1) > k)
    if len(tied):
        better = scores[tied] > kth[tied]
        equal = best[tied] & ~better
        best[tied] = better | (equal & (np.cumsum(equal, axis=1) <= k - better.sum(axis=1, keepdims=True)))
    return best


def _seen_positions(seen: pd.Series, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each query and position in the sorted ``keys`` of each item that it has seen."""
    lists = [() if s is None else s for s in seen]
    rows = np.repeat(np.arange(len(lists)), [len(s) for s in lists])
    items = np.concatenate([np.asarray(s, dtype=np.int64) for s in lists])
    at = np.minimum(np.searchsorted(keys, items), len(keys) - 1)
    known = keys[at] == items
    return rows[known], at[known]


def best_in_block(qdf: pd.DataFrame, idf: pd.DataFrame, k: int, min_similarity: float | None,
                 metric: str, exclude_self: bool) -> pd.DataFrame:
    """Best ``k`` items per query within one pair of blocks, leaving out those it has seen."""
    idf = idf.sort_values("item_key", kind="stable")
    y_all = _matrix(idf["features"])
    keys = idf["item_key"].to_numpy(dtype=np.int64)
    yn = _norms(y_all) if metric == "cosine" else None
    parts = []
    for first in range(0, len(qdf), _QUERY_CHUNK):
        some = qdf.iloc[first : first + _QUERY_CHUNK]
        q = _matrix(some["qvec"])
        qkeys = some["query_key"].to_numpy(dtype=np.float64)  # NaN where the query has no key
        seen_row, seen_at = _seen_positions(some["seen"], keys)
        found = []
        for start in range(0, len(keys), _CHUNK):
            end = min(start + _CHUNK, len(keys))
            s = _scores(q, y_all[start:end])
            if metric == "cosine":
                s /= _norms(q)[:, None] * yn[None, start:end]
            valid = np.isfinite(s)
            if exclude_self:
                valid &= keys[None, start:end] != qkeys[:, None]
            if min_similarity is not None:
                valid &= s > min_similarity
            here = (seen_at >= start) & (seen_at < end)
            valid[seen_row[here], seen_at[here] - start] = False
            s[~valid] = -np.inf
            qi, ci = np.nonzero(_best_columns(s, k))
            found.append((qi, keys[start + ci], s[qi, ci]))
        qi, item, score = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((item, -score, qi))
        qi, item, score = qi[order], item[order], score[order]
        top = np.arange(len(qi)) - np.searchsorted(qi, qi) < k
        parts.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[qi[top]],
                                   "item_key": item[top].astype(np.int32), "similarity": score[top]}))
    return pd.concat(parts, ignore_index=True)


def _block_top_k_pruned(qdf: pd.DataFrame, idf: pd.DataFrame, k: int, min_similarity: float,
                        exclude_self: bool, slack: float) -> pd.DataFrame:
    """Best ``k`` by inner product, scanning items longest first and stopping early.

    By Cauchy-Schwarz no remaining item can score above ``|q| * |y|`` of the
    longest remaining item, so a query stops once that bound, shrunk by
    ``slack``, falls below its current k-th best. With ``slack == 0`` the
    result equals the full scan; a positive slack skips more items and may
    miss a neighbour whose score is within that margin of the k-th.
    """
    q = _matrix(qdf["qvec"])
    y = _matrix(idf["features"])
    keys = idf["item_key"].to_numpy(dtype=np.int64)
    yn = _norms(y)
    order = np.lexsort((keys, -yn))
    y, keys, yn = y[order], keys[order], yn[order]
    qn = _norms(q)
    qkeys = qdf["query_key"].to_numpy(dtype=np.float64)
    nq = len(q)
    best_s = np.full((nq, k), -np.inf)
    best_k = np.full((nq, k), np.iinfo(np.int64).max)
    active = np.arange(nq)
    chunk = 1024
    for start in range(0, len(keys), chunk):
        bound = qn[active] * yn[start] * (1.0 - slack)
        active = active[~((bound < best_s[active, k - 1]) | (bound <= min_similarity))]
        if len(active) == 0:
            break
        ys, ks = y[start : start + chunk], keys[start : start + chunk]
        sc = _scores(q[active], ys)
        valid = np.isfinite(sc) & (sc > min_similarity)
        if exclude_self:
            valid &= ks[None, :] != qkeys[active, None]
        sc = np.where(valid, sc, -np.inf)
        all_s = np.concatenate([best_s[active], sc], axis=1)
        all_k = np.concatenate([best_k[active], np.broadcast_to(ks, sc.shape)], axis=1)
        top = np.lexsort((all_k, -all_s), axis=1)[:, :k]
        best_s[active] = np.take_along_axis(all_s, top, axis=1)
        best_k[active] = np.take_along_axis(all_k, top, axis=1)
    qi, slot = np.nonzero(np.isfinite(best_s))
    return pd.DataFrame({
        "query_id": qdf["query_id"].to_numpy()[qi],
        "item_key": best_k[qi, slot].astype(np.int32),
        "similarity": best_s[qi, slot],
    })


def score_items(queries: DataFrame, items: DataFrame, k: int | None = DEFAULT_K,
                min_similarity: float | None = 0.0, metric: str = "dot", exclude_self: bool = True,
                query_block_rows: int = BLOCK_ROWS, item_block_rows: int = BLOCK_ROWS,
                prune_slack: float | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Score queries against items; keep the best ``k`` per query (all when k is None).

    ``queries``: ``query_id, query_key, qvec``; ``items``: ``item_key, features``.
    Returns ``query_id, item_key, similarity`` with ``rank`` added when k is set.
    Pairs with the query's own key are skipped; with ``min_similarity`` only
    scores strictly above it are kept. ``seen`` lists ``query_id, item_key`` pairs
    to leave out, so the next best items take their ranks. With ``prune_slack``
    (inner product, ``k`` and a threshold set, nothing seen) each block is
    scanned longest items first and stops early; see ``_block_top_k_pruned``.
    """
    # Written to the checkpoint folder, as they are counted and then scored.
    checkpoint_root(queries.sparkSession)
    queries = queries.select("query_id", F.col("query_key").cast("bigint").alias("query_key"), "qvec").checkpoint()
    n_queries = queries.count()
    n_items = items.count()
    qblocks = max(1, math.ceil(n_queries / query_block_rows))
    iblocks = max(1, math.ceil(n_items / item_block_rows))
    # Spread the scan over the cluster even when one block would fit, as long
    # as each item block keeps a few thousand rows to amortise per-task cost.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    if qblocks * iblocks < parallelism:
        iblocks = max(iblocks, min(math.ceil(parallelism / qblocks), math.ceil(n_items / 4096)))

    # Both sides need block numbers of the same type, since int and bigint hash differently.
    def block(key: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every_block(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    items = items.select(F.col("item_key").cast("bigint").alias("item_key"), "features")
    q = queries.select("*", block("query_id", qblocks).alias("qb"), every_block(iblocks).alias("ib"))
    i = items.select("*", block("item_key", iblocks).alias("ib"), every_block(qblocks).alias("qb"))
    # The blocks are small to send and slow to score, so they are dealt by number and not merged by size.
    dealt = 2 * qblocks * iblocks if qblocks * iblocks > 1 else 1
    if k is None:
        similarity = dot("qvec", "features")
        if metric == "cosine":
            similarity = similarity / (norm("qvec") * norm("features"))
        scored = q.repartition(dealt, "qb", "ib").join(i.repartition(dealt, "qb", "ib"), ["qb", "ib"]).select(
            "query_id", "query_key", F.col("item_key").cast("int").alias("item_key"), similarity.alias("similarity"))
        kept = F.abs("similarity") < float("inf")
        if exclude_self:
            kept &= F.coalesce(F.col("query_key") != F.col("item_key"), F.lit(True))
        if min_similarity is not None:
            kept &= F.col("similarity") > min_similarity
        if seen is not None:
            scored = scored.join(seen.select("query_id", F.col("item_key").cast("int").alias("item_key")),
                                 ["query_id", "item_key"], "left_anti")
        return scored.where(kept).select("query_id", "item_key", "similarity")

    if seen is None:
        q = q.withColumn("seen", F.lit(None).cast("array<bigint>"))
    else:
        in_block = (
            seen.select("query_id", F.col("item_key").cast("bigint").alias("item_key"))
            .groupBy("query_id", block("item_key", iblocks).alias("ib")).agg(F.collect_set("item_key").alias("seen"))
        )
        q = q.join(in_block, ["query_id", "ib"], "left")
    pruned = prune_slack is not None and min_similarity is not None and metric == "dot" and seen is None

    def per_block(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(idf) == 0:
            return pd.DataFrame({"query_id": qdf["query_id"].iloc[:0], "item_key": pd.Series([], dtype="int32"),
                                 "similarity": pd.Series([], dtype="float64")})
        if pruned:
            return pd.concat([
                _block_top_k_pruned(qdf.iloc[at : at + _QUERY_CHUNK], idf, k, min_similarity, exclude_self, prune_slack)
                for at in range(0, len(qdf), _QUERY_CHUNK)])
        return best_in_block(qdf, idf, k, min_similarity, metric, exclude_self)

    out_schema = T.StructType([
        T.StructField("query_id", queries.schema["query_id"].dataType),
        T.StructField("item_key", T.IntegerType()),
        T.StructField("similarity", T.DoubleType()),
    ])
    scored = (
        q.repartition(dealt, "qb", "ib").groupBy("qb", "ib")
        .cogroup(i.repartition(dealt, "qb", "ib").groupBy("qb", "ib")).applyInPandas(per_block, out_schema)
    )
    return rank_within(scored, "query_id", "item_key", k)


def rank_within(scored: DataFrame, group_col: str, key_col: str, k: int) -> DataFrame:
    """Rank by similarity descending then key ascending inside each group; keep k."""
    w = Window.partitionBy(group_col).orderBy(F.desc("similarity"), F.asc(key_col))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def resolve_queries(queries: DataFrame, product_keys: DataFrame) -> DataFrame:
    """``query_id, item_key`` for each query; the key is NULL when unknown.

    ``product_keys`` holds one ``(product_id, item_key)`` row per product. A
    query is never rehashed: a product missing from it stays unknown.
    """
    # Written as a right join so that the query side, usually the small one,
    # is the side adaptive execution may broadcast; the dictionary stays put.
    keys = product_keys.select(F.col("product_id").alias("query_id"), "item_key")
    return keys.join(queries, "query_id", "right").select("query_id", "item_key")


def attach_status(resolved: DataFrame, factors: DataFrame, require_nonzero: bool = False) -> DataFrame:
    """Add the query's vector and a status: ``ok``, ``no_factors`` or ``unknown_id``."""
    vecs = factors.select(F.col("item_key"), F.col("features").alias("qvec"))
    if require_nonzero:
        vecs = vecs.where(norm("qvec") > 0)
    joined = vecs.join(resolved, "item_key", "right")
    status = (
        F.when(F.col("item_key").isNull(), "unknown_id")
        .when(F.col("qvec").isNull(), "no_factors")
        .otherwise("ok")
    )
    return joined.select("query_id", "item_key", "qvec", status.alias("status"))


def query_vectors(status: DataFrame) -> DataFrame:
    """The answerable queries in the shape ``score_items`` expects."""
    return status.where(F.col("status") == "ok").select(
        "query_id", F.col("item_key").alias("query_key"), "qvec"
    )


def decode_items(ranked: DataFrame, decoder: DataFrame) -> DataFrame:
    """Map result keys to product ids through a one-row-per-key decoder; NULL when absent."""
    # Right join: the ranked rows (queries x k) may be broadcast, the decoder is not shuffled.
    return decoder.select("item_key", "product_id").join(ranked, "item_key", "right").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "item_key", "product_id", "similarity"
    )


def similar_items(queries: DataFrame, product_keys: DataFrame, decoder: DataFrame, factors: DataFrame,
                  k: int = DEFAULT_K, metric: str = "dot", prune_slack: float | None = None) -> DataFrame:
    """Each answerable query's ``k`` most similar other items, decoded to product ids."""
    nonzero = metric == "cosine"
    status = attach_status(resolve_queries(queries, product_keys), factors, require_nonzero=nonzero)
    items = factors.where(norm("features") > 0) if nonzero else factors
    ranked = score_items(query_vectors(status), items.select("item_key", "features"), k=k, metric=metric,
                         prune_slack=prune_slack)
    return decode_items(ranked, decoder)


def max_product_decoder(dictionary: DataFrame) -> DataFrame:
    """One product per key for a dictionary without line order: the greatest id."""
    return dictionary.groupBy("item_key").agg(F.max("product_id").alias("product_id"))
