"""Loading the named input tables of a data folder with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemkin.sources.feed import REVIEWS_SCHEMA
from itemkin.sources.lines import LINES_SCHEMA

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "dump_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "dictionary_lines": LINES_SCHEMA,
    "query_lines": "line_no bigint, line string",
    "item_factors": "item_key int, features array<float>",
    "retrained_factors": "item_key bigint, features array<float>",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
