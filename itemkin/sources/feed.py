"""The review feed: one row per delivered review, delivered at least once.

Rows with the same ``review_id`` are identical copies of one review. Most
feed jobs either work on one row per ``review_id`` or use an aggregate that
is insensitive to copies (distinct triples, distinct ids), which avoids the
extra shuffle of a full deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

REVIEWS_SCHEMA = (
    "review_id bigint, product_id string, title string, price string, user_id string, "
    "profile_name string, helpfulness string, score string, review_time timestamp, "
    "summary string, text string, ingested_at timestamp"
)

REVIEW_COLUMNS = [c.split()[0] for c in REVIEWS_SCHEMA.split(", ")]


def review_schema() -> T.StructType:
    return T.StructType.fromDDL(REVIEWS_SCHEMA)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed with a fixed schema."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(path)


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id`` (copies are identical, so any row will do).

    The shuffle is on ``review_id``, which is spread evenly whatever the
    product skew.
    """
    return reviews.dropDuplicates(["review_id"])
