"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of input tables, and returns a
DataFrame. ``run`` applies them to the ``documents`` table; each stage's result
is written as Parquet and read again, so a lost executor never repeats more
than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.llm.compression_quality import fit_quality_model, quality_score
from itemkin.llm.line_dedup import without_shared_lines
from itemkin.llm.mixing import mixed_documents
from itemkin.llm.packing import pack_documents
from itemkin.llm.queries import GOOD, TOKENIZER, held_out
from itemkin.llm.simhash import drop_near_duplicates
from itemkin.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier finds bad."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(quality_score(fit_quality_model(docs, labels), "text") >= GOOD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes lines that an earlier document has, and brings ``n_chars`` up to date."""
    cut = without_shared_lines(docs)
    changed = F.col("__lines.n_removed") > 0
    return cut.select(*[
        F.when(changed, F.length("text").cast("bigint")).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(c)
        for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents so that the sources reach their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and places them in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
