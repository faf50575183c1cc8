"""Parsers for the raw ratings, dictionary and query-list files.

Each takes a numbered line table and returns typed rows; the quarantine
variants return the rejected lines with the first reason that applies, so
that bad exports can be traced back to a file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.functions.parsing import (
    INTEGER_PATTERN,
    int32_field,
    is_finite_decimal,
    split_fields,
    strip_spaces,
)
from itemkin.sources.lines import read_lines

RATINGS_SCHEMA = "file_name string, line_no bigint, item_key int, user_key int, score double"


def _rating_parts(lines: DataFrame) -> DataFrame:
    parts = split_fields("line")
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("n_fields"),
        strip_spaces(parts.getItem(0)).alias("f0"),
        strip_spaces(F.get(parts, 1)).alias("f1"),
        strip_spaces(F.get(parts, 2)).alias("f2"),
    )


def _rating_reason() -> F.Column:
    def bad_int(c):
        return ~F.coalesce(F.col(c).rlike(INTEGER_PATTERN) & F.col(c).try_cast("int").isNotNull(), F.lit(False))

    return (
        F.when(F.col("line").rlike(r"^ *$"), "blank")
        .when(F.col("n_fields") < 3, "too_few_fields")
        .when(bad_int("f0"), "bad_item_key")
        .when(bad_int("f1"), "bad_user_key")
        .when(~is_finite_decimal(F.col("f2")), "bad_score")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid ``item_key,user_key,score`` lines as typed rows, repeats kept.

    A line is valid when it has at least three comma-separated fields, the
    first two are integers in the signed 32-bit range and the third is a
    finite decimal number; spaces around fields are allowed and extra fields
    are ignored.
    """
    return (
        _rating_parts(lines)
        .where(_rating_reason().isNull())
        .select(
            "file_name",
            "line_no",
            F.col("f0").try_cast("int").alias("item_key"),
            F.col("f1").try_cast("int").alias("user_key"),
            F.col("f2").try_cast("double").alias("score"),
        )
    )


def rating_line_metrics() -> list[F.Column]:
    """Aggregates for ``DataFrame.observe`` on a ratings line table: lines read and rejected."""
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(_rating_reason().isNotNull()).alias("n_rejected"),
    ]


def observed_rating_lines(lines: DataFrame, observation) -> DataFrame:
    """Valid rating rows; counts of read and rejected lines land in ``observation``."""
    parts = _rating_parts(lines).observe(observation, *rating_line_metrics())
    return parts.where(_rating_reason().isNull()).select(
        "file_name",
        "line_no",
        F.col("f0").try_cast("int").alias("item_key"),
        F.col("f1").try_cast("int").alias("user_key"),
        F.col("f2").try_cast("double").alias("score"),
    )


def rating_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected ratings lines with the first failing reason."""
    return (
        _rating_parts(lines)
        .withColumn("reason", _rating_reason())
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Valid ``item_key,product_id`` lines; the product id is kept exactly.

    Valid means the first field is a signed 32-bit integer (spaces around it
    allowed) and the second field is non-empty; further fields are ignored.
    Swapped columns, blank lines and out-of-range keys are dropped.
    """
    parts = split_fields("line")
    return (
        lines.select(
            "file_name",
            "line_no",
            int32_field(parts.getItem(0)).alias("item_key"),
            F.get(parts, 1).alias("product_id"),
        )
        .where(F.col("item_key").isNotNull() & (F.coalesce(F.length("product_id"), F.lit(0)) > 0))
    )


def winning_dictionary_lines(valid: DataFrame) -> DataFrame:
    """One row per product: the key from its last valid line by (file_name, line_no)."""
    pos = F.struct("file_name", "line_no")
    return valid.groupBy("product_id").agg(F.max_by("item_key", pos).alias("item_key"))


def decode_table(valid: DataFrame) -> DataFrame:
    """One row per key: the product of its last valid line and how many products share it."""
    pos = F.struct("file_name", "line_no")
    return valid.groupBy("item_key").agg(
        F.max_by("product_id", pos).alias("product_id"),
        F.countDistinct("product_id").alias("n_products"),
    )


def parse_query_lines(lines: DataFrame) -> DataFrame:
    """Distinct queries as typed, with the first line they appear on and their count.

    Queries are not trimmed or case-folded; empty lines are ignored but a
    line of spaces is a query.
    """
    return (
        lines.where(F.length("line") > 0)
        .groupBy(F.col("line").alias("query_id"))
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("n_lines"))
    )


def distinct_queries(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("line") > 0).select(F.col("line").alias("query_id")).distinct()


def query_line_table(df: DataFrame) -> DataFrame:
    """Normalise a query-list table ``(line_no, line)`` to the line-table shape."""
    if "file_name" in df.columns:
        return df
    return df.select(F.lit("queries").alias("file_name"), "line_no", "line")


def read_ratings(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Typed ``item_key, user_key, score`` rows from ratings files (invalid lines dropped)."""
    return parse_rating_lines(read_lines(spark, path, fmt)).select("item_key", "user_key", "score")


def read_dictionary(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Valid ``item_key, product_id`` rows of dictionary files, with their position."""
    return parse_dictionary_lines(read_lines(spark, path, fmt))


def read_queries(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Distinct queries of a query-list file, exactly as typed."""
    lines = read_lines(spark, path, fmt) if fmt == "text" else query_line_table(spark.read.parquet(path))
    return distinct_queries(lines)


__all__ = [
    "rating_line_metrics",
    "observed_rating_lines",
    "read_ratings",
    "read_dictionary",
    "read_queries",
    "RATINGS_SCHEMA",
    "parse_rating_lines",
    "rating_lines_quarantine",
    "parse_dictionary_lines",
    "winning_dictionary_lines",
    "decode_table",
    "parse_query_lines",
    "distinct_queries",
    "query_line_table",
]
