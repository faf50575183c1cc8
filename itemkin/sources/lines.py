"""Numbered line tables: ``(file_name, line_no, line)``.

Every raw input (review dumps, ratings, dictionaries, query lists) is handled
as a table of numbered lines. It can come from a Parquet table that already
has that shape, or from plain text files, numbered here in a distributed way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of numbered lines with a fixed schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str, numbering: str = "exact") -> DataFrame:
    """Read text files as numbered lines, one row per ``\\n``-terminated line.

    ``file_name`` is the file's full path, since files in different folders
    may have the same name.

    Lines are split on ``\\n`` only, so a ``\\r`` before it stays in the line
    and callers decide how to treat it.

    ``numbering="exact"`` gives true 1-based line numbers whatever the split
    size: each input split is numbered locally, then shifted by the number of
    lines in the earlier splits of the same file. That prefix sum runs over
    one row per split, so no task ever holds a whole file, but the files are
    read twice.

    ``numbering="order"`` reads the files once and gives an order key instead
    of a line number, for jobs that only need line order within a file: the
    split's start offset in bytes plus the row's index in its task. Every line
    but a file's last takes at least one byte, and Spark starts each
    full-size split in a task of its own (only a file's last, shorter split
    may share a task), so the key increases strictly along each file.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    if numbering == "order":
        in_task = F.col("row_id").bitwiseAND(F.lit((1 << 33) - 1))
        key = F.col("block_start") + in_task
        return raw.select(F.col("file_path").alias("file_name"), key.alias("line_no"), "line")
    if numbering != "exact":
        raise ValueError(f"unknown numbering: {numbering!r}")
    split_key = ["file_path", "block_start"]
    splits = raw.groupBy(*split_key).agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(splits.select(*split_key, "first_row_id", "offset"), split_key).select(
        F.col("file_path").alias("file_name"),
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", numbering: str = "exact") -> DataFrame:
    """Numbered lines from a Parquet line table or from text files (see ``read_text_lines``)."""
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path, numbering)
    raise ValueError(f"unknown line source format: {fmt!r}")
