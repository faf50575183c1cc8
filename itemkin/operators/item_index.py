"""An index of item vectors that finds each query's best items without scoring most of the others.

Items are grouped into cells of nearby vectors. No item of a cell can score
above ``q·centre + |q| * radius`` with a query q, nor above ``|q|`` times the cell's longest
vector. A few long vectors of every cell are scored first; the k-th best of them is a
score that the query's k best items reach at least. Only cells whose bound reaches it are
visited, so the result is exact, whatever cells the items were given.

Queries travel to the cells that they visit. Cells with many items or many visitors are
cut into pieces, so that no task holds more than one block of either.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F, types as T

from itemkin.functions.vectors import norm
from itemkin.operators.similarity import BLOCK_ROWS, DEFAULT_K, best_in_block, rank_within
from itemkin.session import checkpoint_root

#: There are as many cells as the square root of the number of items, up to this number.
MOST_CELLS = 4096
#: Centres are fitted on about this many items for each cell; every item is then indexed.
FITTED_PER_CELL = 100
#: Long vectors of each cell that every query is scored against first.
LONGEST_PER_CELL = 8
_CHUNK = 1024

# The bounds are computed in Python workers; executors then need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ItemIndex:
    """``items`` has ``item_key, features, cell``; the arrays have one row per cell or per long vector."""

    items: DataFrame
    centres: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    n_items: np.ndarray
    long_vectors: np.ndarray


def finite_vectors(items: DataFrame) -> DataFrame:
    """Items whose inner products can be compared: no missing vector, and no entry missing or not finite."""
    return items.where(F.coalesce(norm("features") < float("inf"), F.lit(False)))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` over enough tasks for work that costs far more than reading them, as one file may hold them all."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK_ROWS))
    return rows.repartition(tasks, key)


def build_index(items: DataFrame, seed: int = 42) -> ItemIndex | None:
    """Index ``item_key, features``; None if no item has a finite vector."""
    checkpoint_root(items.sparkSession)
    items = finite_vectors(items).select("item_key", F.col("features").cast("array<double>").alias("features")).checkpoint()
    n_items = items.count()
    if n_items == 0:
        return None
    n_cells = min(MOST_CELLS, max(2, math.isqrt(n_items)))
    one_in = max(1, n_items // (n_cells * FITTED_PER_CELL))
    fitted = items.where(F.pmod(F.xxhash64("item_key"), F.lit(one_in)) == 0)
    if one_in == 1 or fitted.isEmpty():
        fitted = items
    # Spark's k-means needs as many different vectors as cells, and starts from that many.
    points = fitted.select("features").distinct().select(array_to_vector("features").alias("point")).checkpoint()
    n_cells = min(n_cells, points.count())
    if n_cells > 1:
        means = KMeans(k=n_cells, seed=seed, maxIter=10, initMode="random", featuresCol="point")
        centres = np.array(means.fit(points).clusterCenters())
    else:
        centres = np.array([points.first()["point"].toArray()])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = (centres**2).sum(axis=1) / 2
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                some = batch.iloc[at : at + _CHUNK]
                y = np.vstack(some["features"])
                cell = np.argmin(half - y @ centres.T, axis=1)
                yield some.assign(cell=cell.astype(np.int32), distance=np.linalg.norm(y - centres[cell], axis=1),
                                  length=np.linalg.norm(y, axis=1))

    placed = spread(items, "item_key").mapInPandas(
        nearest, "item_key bigint, features array<double>, cell int, distance double, length double").checkpoint()
    # At most one row per cell, and a few per cell.
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.max("length").alias("longest"),
                                       F.count(F.lit(1)).alias("n_items")).toPandas().set_index("cell")
    cells = cells.reindex(range(len(centres)), fill_value=0)
    by_length = Window.partitionBy("cell").orderBy(F.desc("length"), "item_key")
    long_vectors = placed.withColumn("place", F.row_number().over(by_length)).where(
        F.col("place") <= LONGEST_PER_CELL).select("features").toPandas()
    return ItemIndex(placed.select("item_key", "features", "cell"), centres, cells["radius"].to_numpy(float),
                     cells["longest"].to_numpy(float), cells["n_items"].to_numpy(), np.vstack(long_vectors["features"]))


def cells_to_visit(index: ItemIndex, queries: DataFrame, k: int = DEFAULT_K,
                   min_similarity: float | None = 0.0) -> DataFrame:
    """``query_id, query_key, qvec, cell``: every cell that may hold one of a query's ``k`` best other items.

    Only items with a positive inner product count, or all if ``min_similarity`` is None. Where
    ``queries`` has ``n_seen``, so many items of a query may be left out besides its own.
    """
    if min_similarity not in (0.0, None):
        raise ValueError("the threshold must be 0 or None")
    centres, radius, longest, long_vectors = index.centres, index.radius, index.longest, index.long_vectors
    filled = index.n_items > 0
    lowest = -np.inf if min_similarity is None else 0.0

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                some = batch.iloc[at : at + _CHUNK]
                q = np.vstack(some["qvec"])
                length = np.linalg.norm(q, axis=1)[:, None]
                reached = np.full((len(q), 1), lowest)
                # Some of them may be left out: the query's own item, and those seen, rounded up to a power of two.
                left_out = 2 ** np.ceil(np.log2(1 + some["n_seen"].to_numpy(float))).astype(np.int64)
                for n in np.unique(left_out[left_out + k <= len(long_vectors)]):
                    rows, place = np.flatnonzero(left_out == n), k + n - 1
                    kth = -np.partition(-(q[rows] @ long_vectors.T), place, axis=1)[:, place : place + 1]
                    reached[rows] = np.maximum(kth, lowest)
                bound = np.minimum(q @ centres.T + length * radius, length * longest)
                rounding = 1e-9 * length * longest.max()
                useful = filled if min_similarity is None else filled & (length * longest > 0)
                row, cell = np.nonzero(useful & (bound + rounding >= reached))
                yield some.iloc[row].drop(columns="n_seen").assign(cell=cell.astype(np.int32))

    kind = queries.schema["query_id"].dataType.simpleString()
    n_seen = F.coalesce("n_seen", F.lit(0)) if "n_seen" in queries.columns else F.lit(0)
    return finite_vectors(spread(queries, "query_id").withColumnRenamed("qvec", "features")).select(
        "query_id", F.col("query_key").cast("bigint").alias("query_key"),
        F.col("features").cast("array<double>").alias("qvec"), n_seen.cast("bigint").alias("n_seen"),
    ).mapInPandas(visits, f"query_id {kind}, query_key bigint, qvec array<double>, cell int")


def scored_share(index: ItemIndex, visits: DataFrame, n_queries: int) -> float:
    """Which share of all pairs of a query and an item is scored."""
    visited = {row["cell"]: row["count"] for row in visits.groupBy("cell").count().collect()}
    return sum(n * int(index.n_items[cell]) for cell, n in visited.items()) / (n_queries * int(index.n_items.sum()))


def indexed_top_k(index: ItemIndex | None, queries: DataFrame, k: int = DEFAULT_K, block_rows: int = BLOCK_ROWS,
                  min_similarity: float | None = 0.0, seen: DataFrame | None = None) -> DataFrame:
    """Each query's ``k`` best other items by positive inner product: ``query_id, item_key, similarity, rank``.

    ``queries`` has ``query_id, query_key, qvec``. Ties go to the lower item key. Queries
    without a finite vector find nothing, nor does any query without an index. With ``min_similarity``
    None, items count whatever their inner product. ``seen`` lists ``query_id, item_key`` pairs to leave out, so
    the next best items take their ranks.
    """
    if index is None:
        return queries.where(F.lit(False)).select("query_id", F.lit(0).alias("item_key"), F.lit(0.0).alias("similarity"),
                                                  F.lit(0).alias("rank"))
    checkpoint_root(queries.sparkSession)
    if seen is not None:
        seen = seen.select("query_id", F.col("item_key").cast("bigint").alias("item_key")).join(
            index.items.select("item_key", "cell"), "item_key").groupBy("query_id", "cell").agg(
            F.collect_set("item_key").alias("seen")).checkpoint()
        queries = queries.join(seen.groupBy("query_id").agg(F.sum(F.size("seen")).alias("n_seen")), "query_id", "left")
    visits = cells_to_visit(index, queries, k, min_similarity).checkpoint()
    pieces = [F.ceil(F.col(n) / block_rows).cast("int").alias(name)
              for n, name in (("n_items", "item_pieces"), ("n_visits", "query_pieces"))]
    # One row per cell, so it may be broadcast.
    shapes = index.items.groupBy("cell").agg(F.count(F.lit(1)).alias("n_items")).join(
        visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n_visits")), "cell").select("cell", *pieces).checkpoint()
    n_groups = shapes.agg(F.sum(F.col("item_pieces") * F.col("query_pieces"))).first()[0] or 1
    # Groups are small to send and slow to score, so they are dealt by number and not merged by size.
    dealt = max(math.ceil(n_groups / 8), min(n_groups, visits.sparkSession.sparkContext.defaultParallelism))

    def dealt_side(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return rows.join(F.broadcast(shapes), "cell").select(
            *rows.columns, F.pmod(F.xxhash64(key), F.col(f"{own}_pieces")).cast("int").alias(f"{own}_piece"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1)).alias(f"{other}_piece"))

    group = ["cell", "item_piece", "query_piece"]
    visits = (visits.withColumn("seen", F.lit(None).cast("array<bigint>")) if seen is None
              else visits.join(seen, ["query_id", "cell"], "left"))
    asked = dealt_side(visits, "query_id", "query", "item")
    held = dealt_side(index.items, "item_key", "item", "query")

    def best(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(idf) == 0:
            return pd.DataFrame({"query_id": qdf["query_id"].iloc[:0], "item_key": pd.Series([], dtype="int32"),
                                 "similarity": pd.Series([], dtype="float64")})
        return best_in_block(qdf, idf, k, min_similarity, "dot", True)

    found = T.StructType([
        T.StructField("query_id", queries.schema["query_id"].dataType),
        T.StructField("item_key", T.IntegerType()),
        T.StructField("similarity", T.DoubleType()),
    ])
    scored = asked.repartition(dealt, *group).groupBy(*group).cogroup(
        held.repartition(dealt, *group).groupBy(*group)).applyInPandas(best, found)
    return rank_within(scored, "query_id", "item_key", k)
