"""Recommending unrated items to reviewers from latent vectors.

A reviewer who came after the last training gets a vector from their own ratings
and the fixed item vectors: the least-squares solution that training itself would
compute. Its equations need only sums over the reviewer's ratings, one for each
pair of components. Spark adds these up before and after the shuffle, so a
very active reviewer is no more than one row per task. An index of the item vectors
then finds the best items that the reviewer has not rated, without scoring most others.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from itemkin.functions.vectors import norm
from itemkin.operators.item_index import build_index, indexed_top_k
from itemkin.operators.model import DEFAULT_REG
from itemkin.operators.similarity import DEFAULT_K, decode_items

# The solver runs in Python workers; executors then need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vector_length(factors: DataFrame) -> int:
    """Number of components of the vectors, 0 for an empty table."""
    row = factors.select(F.size("features").alias("n")).first()
    return row["n"] if row else 0


def solve_vectors(ratings: DataFrame, factors: DataFrame, reg: float = DEFAULT_REG, solve: str = "user_key",
                  given: str = "item_key", skip_zero: bool = True, count: str | None = None) -> DataFrame:
    """``user_key, features``: the vector that fits each user's ratings best, given the items' vectors.

    ``ratings`` has ``item_key, user_key, score``. A vector x minimises the sum of
    ``(x·y - score)^2`` over the user's n ratings, y being the item's vector, plus
    ``reg * n * |x|^2``. Ratings of items without a vector don't count, nor do those of items with
    a zero vector if ``skip_zero`` is set; users without any other rating get no vector.
    With ``solve`` and ``given`` exchanged, items are solved from the users' vectors. ``count`` names a
    column for the number of ratings that a vector was solved from. There is
    one sum per pair of components, which suits vectors of up to a few dozen.
    """
    rank = vector_length(factors)
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    usable = factors.where(norm("features") > 0) if skip_zero else factors
    rated = ratings.join(usable.select(given, "features"), given)
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy(solve).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        *[F.sum(y[i] * y[j]).alias(f"yy_{i}_{j}") for i, j in pairs],
        *[F.sum(y[i] * F.col("score")).alias(f"yr_{i}") for i in range(rank)])

    @F.arrow_udf("array<double>")
    def solved(rows: pa.Array) -> pa.Array:
        table = np.stack([column.to_numpy(zero_copy_only=False) for column in rows.flatten()])
        left = np.zeros((table.shape[1], rank, rank))
        for (i, j), values in zip(pairs, table[1:]):
            left[:, i, j] = left[:, j, i] = values
        left += reg * table[0][:, None, None] * np.eye(rank)
        vectors = np.linalg.solve(left, table[1 + len(pairs):].T[:, :, None])[:, :, 0]
        return pa.array(list(vectors), pa.list_(pa.float64()))

    counted = [F.col("n").cast("bigint").alias(count)] if count else []
    return sums.select(solve, *counted, solved(F.struct(*sums.columns[1:])).alias("features"))


def recommend_items(users: DataFrame, factors: DataFrame, rated: DataFrame, decoder: DataFrame,
                    k: int = DEFAULT_K) -> DataFrame:
    """Each user's ``k`` best items that they have not rated, or all that exist.

    ``users`` has ``user_key, features`` and ``rated`` the ``user_key, item_key`` pairs to
    leave out. The score is the inner product, without a threshold; ties go to the lower item key.
    """
    ranked = indexed_top_k(
        build_index(factors),
        users.select(F.col("user_key").alias("query_id"), F.lit(None).alias("query_key"), F.col("features").alias("qvec")),
        k, min_similarity=None, seen=rated.select(F.col("user_key").alias("query_id"), "item_key"))
    return decode_items(ranked, decoder).select(
        F.col("query_id").alias("user_key"), "rank", "item_key", "product_id", F.col("similarity").alias("predicted_score"))
