"""Similar-item jobs over a given table of item vectors.

Queries come from the query list and resolve through the dictionary files
(last valid line wins); candidates are all items with a vector; similarity is
the inner product (or cosine). See ``itemkin.operators.similarity`` for how
the all-pairs scan is blocked so that only per-block winners are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.operators.similarity import DEFAULT_K, query_vectors, score_items, similar_items
from itemkin.plans.lookup_jobs import query_lines, query_status_frame, valid_dictionary
from itemkin.plans.reports import latest_catalog
from itemkin.plans.tables import load
from itemkin.sources import files
from itemkin.sources.sinks import write_with_header


APPROX_SLACK = 0.05  # may miss a neighbour scoring within 5% of the bound that stopped the scan


def neighbours_from_tables(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                           metric: str = "dot", prune_slack: float | None = None) -> DataFrame:
    valid = valid_dictionary(spark, tables_dir)
    return similar_items(
        files.distinct_queries(query_lines(spark, tables_dir)),
        files.winning_dictionary_lines(valid),
        files.decode_table(valid),
        load(spark, tables_dir, "item_factors"),
        k=k,
        metric=metric,
        prune_slack=prune_slack,
    )


def similar_items_from_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's ten most similar other items by positive inner product."""
    return neighbours_from_tables(spark, tables_dir)


def cosine_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's ten most similar other items by positive cosine similarity."""
    return neighbours_from_tables(spark, tables_dir, metric="cosine")


def run_similar_items(spark: SparkSession, query_path: str, dictionary_path: str, factors_path: str,
                      output_path: str, k: int = DEFAULT_K, fmt: str = "parquet") -> None:
    """Answer a query list from dictionary files and item vectors; write CSV with a header.

    ``fmt`` is the format of the query and dictionary inputs: ``parquet``
    line tables or ``text`` files.
    """
    from itemkin.sources.lines import read_lines

    queries = files.distinct_queries(read_lines(spark, query_path, fmt))
    valid = files.parse_dictionary_lines(read_lines(spark, dictionary_path, fmt))
    factors = spark.read.parquet(factors_path)
    result = similar_items(queries, files.winning_dictionary_lines(valid), files.decode_table(valid),
                           factors, k=k)
    write_with_header(result, output_path)


def score_all_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answerable query against every other item, unfiltered and unranked."""
    status = query_status_frame(spark, tables_dir)
    items = load(spark, tables_dir, "item_factors")
    return score_items(query_vectors(status), items, k=None, min_similarity=None)


def all_item_neighbours(factors: DataFrame, k: int = DEFAULT_K, prune_slack: float | None = None) -> DataFrame:
    """Every item's ``k`` most similar other items by positive inner product."""
    queries = factors.select(
        F.col("item_key").alias("query_id"), F.col("item_key").alias("query_key"), F.col("features").alias("qvec")
    )
    ranked = score_items(queries, factors.select("item_key", "features"), k=k, prune_slack=prune_slack)
    return ranked.select(
        F.col("query_id").alias("item_key"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item_key").alias("neighbour_key"),
        "similarity",
    )


def all_items_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_item_neighbours(load(spark, tables_dir, "item_factors"))


def approx_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-best neighbours per query from a norm-ordered scan that stops early.

    Similarities are exact for the returned items; a neighbour can be missed
    only when its score lies within the slack of the bound that ended the scan.
    """
    return neighbours_from_tables(spark, tables_dir, prune_slack=APPROX_SLACK)


def approx_all_items_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-best neighbours of every item, by the same early-stopping scan."""
    return all_item_neighbours(load(spark, tables_dir, "item_factors"), prune_slack=APPROX_SLACK)


def neighbours_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours with the title and price of each product's latest titled review."""
    neighbours = neighbours_from_tables(spark, tables_dir)
    catalog = latest_catalog(load(spark, tables_dir, "reviews")).select("product_id", "title", "price")
    return neighbours.join(catalog, "product_id", "left").select(
        "query_id", "rank", "item_key", "product_id", "similarity", "title", "price"
    )



def run_all_items_top_k(spark: SparkSession, factors_path: str, output_path: str, k: int = DEFAULT_K) -> None:
    """Write every item's ``k`` nearest items as a table; fails if it exists."""
    from itemkin.sources.sinks import write_table

    write_table(all_item_neighbours(spark.read.parquet(factors_path), k=k), output_path)
