"""What a retrained model would change, looked at before it is published.

Vectors of two models can't be multiplied with each other, as each training has
its own axes. What can be compared is what each model answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.operators.item_index import build_index, indexed_top_k
from itemkin.operators.similarity import DEFAULT_K, attach_status, query_vectors, resolve_queries, score_items
from itemkin.plans.lookup_jobs import query_lines, valid_dictionary
from itemkin.plans.tables import load
from itemkin.sources import files


def changed_answers(resolved: DataFrame, current: DataFrame, retrained: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """How each query's ``k`` similar items differ between two models.

    ``resolved`` has ``query_id, item_key``, the models ``item_key, features``. Each list has at most
    ``k`` keys, so they are compared as arrays, in one row per query.
    """
    def answers(model: DataFrame, name: str) -> DataFrame:
        model = model.select(F.col("item_key").cast("int").alias("item_key"), "features")
        ranked = score_items(query_vectors(attach_status(resolved, model)), model, k=k)
        listed = F.array_sort(F.collect_list(F.struct("rank", "item_key")))["item_key"]
        return ranked.groupBy("query_id").agg(listed.alias(name))

    nothing = F.array().cast("array<int>")
    return (
        resolved.join(answers(current, "before"), "query_id", "left").join(answers(retrained, "after"), "query_id", "left")
        .select("query_id", "item_key", F.coalesce("before", nothing).alias("before"),
                F.coalesce("after", nothing).alias("after"))
        .select("query_id", "item_key", F.size("before").alias("n_current"), F.size("after").alias("n_retrained"),
                F.size(F.array_intersect("before", "after")).alias("n_shared"),
                F.coalesce(F.get("before", F.lit(0)) == F.get("after", F.lit(0)), F.lit(False)).alias("same_first"))
    )


def compare_retrained_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query, how many of its ten similar items a retrained model would keep."""
    resolved = resolve_queries(files.distinct_queries(query_lines(spark, tables_dir)),
                               files.winning_dictionary_lines(valid_dictionary(spark, tables_dir)))
    return changed_answers(resolved.where(F.col("item_key").isNotNull()), load(spark, tables_dir, "item_factors"),
                           load(spark, tables_dir, "retrained_factors"))


def exposure(factors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """How many items each item finds, how many list it among their ``k`` best, and how many list it first.

    Each place in a list counts once for the item that has the list and once for the item listed. Both
    are added up before the shuffle, so an item that is shown everywhere fills no task.
    """
    def counts(key: str, *values) -> F.Column:
        names = ("item_key", "n_neighbours", "n_lists", "n_first")
        return F.struct(*[F.lit(v).cast("bigint").alias(n) if isinstance(v, int) else v.cast("bigint").alias(n)
                          for n, v in zip(names, (F.col(key), *values))])

    rows = factors.select(counts("item_key", 0, 0, 0).alias("row"))
    index = build_index(factors)
    if index:
        lists = indexed_top_k(index, factors.select(
            F.col("item_key").alias("query_id"), F.col("item_key").alias("query_key"), F.col("features").alias("qvec")), k)
        first = (F.col("rank") == 1).cast("bigint")
        rows = rows.unionByName(lists.select(F.explode(F.array(
            counts("query_id", 1, 0, 0), counts("item_key", 0, 1, first))).alias("row")))
    return rows.select("row.*").groupBy("item_key").agg(
        F.sum("n_neighbours").cast("int").alias("n_neighbours"), F.sum("n_lists").alias("n_lists"),
        F.sum("n_first").alias("n_first"))


def neighbour_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a retrained model would show everywhere, or never."""
    return exposure(load(spark, tables_dir, "retrained_factors"))
