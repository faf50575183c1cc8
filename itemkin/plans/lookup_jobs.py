"""Jobs over the raw ratings, dictionary and query-list files.

These read the text exports that connect the pipeline's steps, validate
them, and resolve the query list against the dictionary and item vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.functions.keys import string_key
from itemkin.operators.similarity import attach_status, resolve_queries
from itemkin.plans.tables import load
from itemkin.sources import files


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.parse_rating_lines(load(spark, tables_dir, "rating_lines"))


def valid_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.parse_dictionary_lines(load(spark, tables_dir, "dictionary_lines"))


def query_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.query_line_table(load(spark, tables_dir, "query_lines"))


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid ratings line."""
    return valid_ratings(spark, tables_dir)


def rating_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid ratings line with the first reason."""
    return files.rating_lines_quarantine(load(spark, tables_dir, "rating_lines"))


def parse_dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid dictionary line."""
    return valid_dictionary(spark, tables_dir)


def decode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per key (last valid line wins) and how many products share the key."""
    return files.decode_table(valid_dictionary(spark, tables_dir))


def parse_query_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct queries with their first line and number of lines."""
    return files.parse_query_lines(query_lines(spark, tables_dir))


def query_status_frame(spark: SparkSession, tables_dir: str, require_nonzero: bool = False) -> DataFrame:
    """``query_id, item_key, qvec, status`` for every distinct query."""
    queries = files.distinct_queries(query_lines(spark, tables_dir))
    winning = files.winning_dictionary_lines(valid_dictionary(spark, tables_dir))
    factors = load(spark, tables_dir, "item_factors")
    return attach_status(resolve_queries(queries, winning), factors, require_nonzero)


def query_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's key and whether it can be answered."""
    return query_status_frame(spark, tables_dir).select("query_id", "item_key", "status")


def query_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries and query lines per status."""
    status = query_status_frame(spark, tables_dir).select("query_id", "status")
    per_query = parse_query_lines(spark, tables_dir).select("query_id", "n_lines")
    return status.join(per_query, "query_id").groupBy("status").agg(
        F.count(F.lit(1)).alias("n_queries"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )


def dictionary_hash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid dictionary lines whose key is not their product's hash, or whose product repeats."""
    valid = valid_dictionary(spark, tables_dir)
    repeated = valid.groupBy("product_id").count().where(F.col("count") >= 2).select(
        "product_id", F.lit(True).alias("repeated")
    )
    problem = (
        F.when(F.col("item_key") != string_key("product_id"), "wrong_key")
        .when(F.col("repeated"), "repeated_product")
    )
    return (
        valid.join(repeated, "product_id", "left")
        .select("file_name", "line_no", "item_key", "product_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def rating_lines_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating triples (score as a number) written on two or more valid lines."""
    return (
        valid_ratings(spark, tables_dir)
        .groupBy("item_key", "user_key", "score")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item key: ratings, distinct users and score statistics."""
    return valid_ratings(spark, tables_dir).groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_key").alias("n_users"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key: ratings, distinct items and mean score."""
    return valid_ratings(spark, tables_dir).groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_key").alias("n_items"),
        F.avg("score").alias("mean_score"),
    )


def rating_matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, valid lines, distinct triples, items, users, density, top item share.

    Per-item partial results carry the item-side figures; the single-row
    aggregates are stacked with a union and folded by one final aggregate.
    """
    lines = load(spark, tables_dir, "rating_lines")
    valid = files.parse_rating_lines(lines)
    per_triple = valid.groupBy("item_key", "user_key", "score").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_triple.groupBy("item_key").agg(
        F.sum("n").alias("c"),
        F.countDistinct("user_key").alias("pairs"),
        F.count(F.lit(1)).alias("triples"),
    )
    parts = [
        lines.agg(F.count(F.lit(1)).alias("n_lines")),
        per_item.agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("c").alias("n_valid"),
            F.sum("triples").alias("n_distinct"),
            F.sum("pairs").alias("n_pairs"),
            F.max("c").alias("top"),
        ),
        valid.select("user_key").distinct().agg(F.count(F.lit(1)).alias("n_users")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in
                        ["n_lines", "n_items", "n_valid", "n_distinct", "n_pairs", "top", "n_users"]])
    return row.select(
        "n_lines",
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "n_items",
        "n_users",
        F.try_divide(F.col("n_pairs"), F.col("n_items") * F.col("n_users")).alias("density"),
        F.try_divide(F.col("top"), F.col("n_valid")).alias("top_item_share"),
    )


def run_rating_lines_quarantine(spark: SparkSession, input_path: str, output_path: str,
                                fmt: str = "text") -> None:
    """Write the rejected ratings lines with their reasons as a table; fails if it exists."""
    from itemkin.sources.lines import read_lines
    from itemkin.sources.sinks import write_table

    write_table(files.rating_lines_quarantine(read_lines(spark, input_path, fmt)), output_path)


def dictionary_line_counts(lines: DataFrame) -> DataFrame:
    """One row: dictionary lines read, valid and rejected."""
    valid = files.parse_dictionary_lines(lines).select("file_name", "line_no").withColumn("ok", F.lit(1))
    flagged = lines.select("file_name", "line_no").join(valid, ["file_name", "line_no"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("ok").alias("n_valid"),
        (F.count(F.lit(1)) - F.count("ok")).alias("n_rejected"),
    )
