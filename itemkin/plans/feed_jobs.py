"""Ratings, dictionary and key jobs over the review feed.

The feed delivers every review at least once; copies share a ``review_id``.
Ratings are distinct triples, so copies collapse without a separate
deduplication. The dictionary counts distinct ``review_id`` values, so copies
count once but a repost under a new id counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from itemkin.functions.keys import string_key
from itemkin.functions.parsing import is_anonymous
from itemkin.operators.ratings import (
    build_dictionary,
    dealt_anew,
    prepare_ratings,
    rating_drop_metrics,
    rating_triples,
)
from itemkin.plans.tables import load
from itemkin.sources.dump import records_from_lines
from itemkin.sources.feed import unique_reviews
from itemkin.sources.sinks import write_table


def feed_ratings(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    return prepare_ratings(reviews, min_reviews, score_col="score")


def feed_dictionary(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    return build_dictionary(reviews, min_reviews, distinct_col="review_id")


def reviews_to_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings from the feed, by the same rules as the dump job."""
    return feed_ratings(load(spark, tables_dir, "reviews"))


def reviews_to_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least two distinct named reviews, with their keys."""
    return feed_dictionary(load(spark, tables_dir, "reviews"))


def run_reviews_to_ratings(spark: SparkSession, reviews_path: str, output_path: str,
                           min_reviews: int = 2) -> dict:
    """Write the ratings table; returns reviews read and dropped (anonymous, malformed)."""
    obs = Observation("feed_ratings")
    reviews = spark.read.parquet(reviews_path).observe(obs, *rating_drop_metrics(score_col="score"))
    write_table(feed_ratings(reviews, min_reviews), output_path)
    return dict(obs.get)


def run_reviews_to_dictionary(spark: SparkSession, reviews_path: str, output_path: str,
                              min_reviews: int = 2) -> None:
    write_table(feed_dictionary(spark.read.parquet(reviews_path), min_reviews), output_path)


def encode_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct product id of the feed with its item key."""
    ids = load(spark, tables_dir, "reviews").select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.select("product_id", string_key("product_id").alias("item_key"))


def encode_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user id of the feed (anonymous ones too) with its user key."""
    ids = load(spark, tables_dir, "reviews").select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.select("user_id", string_key("user_id").alias("user_key"))


def key_collisions(ids: DataFrame, id_col: str, key_col: str, count_col: str, list_col: str) -> DataFrame:
    """Keys held by two or more distinct ids, with the ids sorted by code point."""
    distinct_ids = ids.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    keyed = distinct_ids.select(string_key(id_col).alias(key_col), id_col)
    counts = keyed.groupBy(key_col).count().where(F.col("count") >= 2)
    return (
        keyed.join(counts.select(key_col), key_col, "left_semi")
        .groupBy(key_col)
        .agg(F.count(F.lit(1)).alias(count_col), F.array_sort(F.collect_list(id_col)).alias(list_col))
    )


def product_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys shared by several product ids of the feed or the dump."""
    feed_ids = load(spark, tables_dir, "reviews").select("product_id")
    dump_ids = records_from_lines(
        load(spark, tables_dir, "dump_lines"), [("product/productId", "product_id")]
    ).select("product_id")
    return key_collisions(feed_ids.unionByName(dump_ids), "product_id", "item_key", "n_products", "product_ids")


def user_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User keys shared by several user ids of the feed."""
    users = load(spark, tables_dir, "reviews").select("user_id")
    return key_collisions(users, "user_id", "user_key", "n_users", "user_ids")


def count_reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews per product, all and named only."""
    reviews = unique_reviews(load(spark, tables_dir, "reviews").select("review_id", "product_id", "user_id"))
    return reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(~is_anonymous("user_id")).alias("n_named"),
    )


def ratings_dictionary_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys in only one of the feed's ratings and dictionary."""
    reviews = load(spark, tables_dir, "reviews")
    r = feed_ratings(reviews).select("item_key").distinct().withColumn("in_r", F.lit(True))
    d = feed_dictionary(reviews).select("item_key").distinct().withColumn("in_d", F.lit(True))
    both = r.join(d, "item_key", "full")
    return both.where(F.col("in_r").isNull() | F.col("in_d").isNull()).select(
        "item_key", F.when(F.col("in_r"), "ratings_only").otherwise("dictionary_only").alias("side")
    )


def min_support_sweep(spark: SparkSession, tables_dir: str, max_threshold: int = 10) -> DataFrame:
    """Items, ratings and users that survive each minimum-review threshold 1..max.

    A user survives threshold t when one of their items has at least t
    triples, so per-user maxima give all thresholds in one pass.
    """
    triples = rating_triples(load(spark, tables_dir, "reviews"), score_col="score")
    per_item = triples.groupBy("item_key").agg(F.count(F.lit(1)).alias("c"))
    per_user = triples.join(dealt_anew(per_item, "item_key"), "item_key").groupBy("user_key").agg(F.max("c").alias("m"))
    upto = F.sequence(F.lit(1), F.least(F.col("c"), F.lit(max_threshold)))
    items = per_item.select("c", F.explode(upto).alias("min_reviews")).groupBy("min_reviews").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("c").alias("n_ratings")
    )
    users = per_user.select(
        F.explode(F.sequence(F.lit(1), F.least(F.col("m"), F.lit(max_threshold)))).alias("min_reviews")
    ).groupBy("min_reviews").agg(F.count(F.lit(1)).alias("n_users"))
    thresholds = spark.range(1, max_threshold + 1).select(F.col("id").cast("int").alias("min_reviews"))
    return thresholds.join(items, "min_reviews", "left").join(users, "min_reviews", "left").select(
        "min_reviews",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
    )
