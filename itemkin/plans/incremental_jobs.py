"""Jobs that keep published tables current as new data arrives.

All of them are restartable without loss or duplication and never modify
files in place: every unit of work writes a new folder, and a small marker
file, created only after the data is complete, says which folders count.
Readers union the marked folders; folders of an interrupted attempt are
simply never marked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.functions.keys import string_key
from itemkin.functions.parsing import is_anonymous
from itemkin.operators import model as als
from itemkin.operators.ratings import RATING_COLUMNS, filter_min_support, rating_triples
from itemkin.operators.similarity import DEFAULT_K, max_product_decoder, similar_items
from itemkin.plans.lookup_jobs import query_lines, valid_dictionary
from itemkin.plans.tables import load
from itemkin.session import checkpoint_root, scratch_path
from itemkin.sources import files
from itemkin.sources.dump import records_from_lines
from itemkin.sources.sinks import committed_units, publish_version, read_published, read_units, write_unit


# Dictionary upsert ---------------------------------------------------------

def merge_dictionary(existing: DataFrame, reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Existing entries plus feed products that now have ``min_reviews`` named reviews.

    ``existing`` has one ``(item_key, product_id)`` row per product; those
    rows keep their key even if it is not the product's hash, and their
    ``origin`` if they have one, so merging again changes nothing.
    """
    named = reviews.where(F.col("product_id").isNotNull() & ~is_anonymous("user_id"))
    counts = named.groupBy("product_id").agg(F.countDistinct("review_id").alias("n"))
    new = (
        counts.where(F.col("n") >= min_reviews)
        .join(existing.select("product_id"), "product_id", "left_anti")
        .select(string_key("product_id").alias("item_key"), "product_id", F.lit("new").alias("origin"))
    )
    origin = F.col("origin") if "origin" in existing.columns else F.lit("existing").alias("origin")
    old = existing.select("item_key", "product_id", origin)
    return old.unionByName(new)


def dictionary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary files' entries merged with products newly qualified in the feed."""
    existing = files.winning_dictionary_lines(valid_dictionary(spark, tables_dir))
    return merge_dictionary(existing, load(spark, tables_dir, "reviews"))


def run_dictionary_upsert(spark: SparkSession, table_path: str, reviews_path: str,
                          dictionary_lines_path: str | None = None, min_reviews: int = 2) -> dict:
    """Merge into the published dictionary table (seeded from dictionary files on first run).

    Returns the number of invalid dictionary lines seen when seeding and the
    published folder. Rerunning, also after a failure, publishes the same rows.
    """
    current = read_published(spark, table_path)
    invalid = 0
    if current is None:
        if dictionary_lines_path is None:
            raise ValueError("first run needs the dictionary files to seed the table")
        lines = spark.read.parquet(dictionary_lines_path)
        valid = files.parse_dictionary_lines(lines)
        invalid = lines.count() - valid.count()
        current = files.winning_dictionary_lines(valid)
    merged = merge_dictionary(current, spark.read.parquet(reviews_path),
                              min_reviews)
    return {"invalid_lines": invalid, "published": publish_version(merged, table_path)}


# Incremental ratings ---------------------------------------------------------

TRIPLE_SCHEMA = "item_key int, user_key int, score_text string"


MERGED_SCHEMA = "bucket bigint, n_reviews bigint"
#: Units of one bucket that came later are numbered in steps of this.
LATER_UNIT = 1_000_000_000


def merge_ratings_batch(batch_reviews: DataFrame, state_dir: str, batch: int, min_reviews: int = 2,
                        score_col: str = "score") -> bool:
    """Upsert one batch of feed reviews into the incremental ratings state.

    New distinct triples are kept; every item they touch is recounted over
    all triples seen so far, and the item's triples that the ratings table
    does not hold yet are added once the item has ``min_reviews``. A batch
    that is already marked done is skipped, so replays add nothing. The
    number of rows that it read is recorded beside the triples.
    """
    spark = batch_reviews.sparkSession
    if batch in committed_units(spark, state_dir):
        return False
    checkpoint_root(spark)
    seen = read_units(spark, state_dir, "triples", TRIPLE_SCHEMA)
    published = read_units(spark, state_dir, "ratings", TRIPLE_SCHEMA)
    fresh = rating_triples(batch_reviews, score_col=score_col).join(seen, RATING_COLUMNS, "left_anti")
    fresh = fresh.checkpoint()
    touched = fresh.select("item_key").distinct()
    candidates = seen.join(touched, "item_key", "left_semi").unionByName(fresh)
    added = filter_min_support(candidates, min_reviews).join(published, RATING_COLUMNS, "left_anti")
    merged = batch_reviews.agg(F.count(F.lit(1)).alias("n_reviews")).select(
        F.lit(batch % LATER_UNIT).cast("bigint").alias("bucket"), "n_reviews")
    return write_unit({"triples": fresh, "ratings": added, "merged": merged}, state_dir, batch)


def ratings_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_units(spark, state_dir, "ratings", TRIPLE_SCHEMA)


def run_ratings_incremental(spark: SparkSession, reviews: DataFrame, state_dir: str, min_reviews: int = 2,
                            batch_seconds: int = 365 * 86400) -> DataFrame:
    """Process the feed in ``ingested_at`` batches, oldest first; return the ratings table.

    A batch is read again only if the feed, to which rows are only added, now
    holds more rows of it than were merged; triples already seen add nothing.
    So a restarted run continues where it stopped, and reviews that reach the
    feed after their batch was merged are still counted.
    """
    checkpoint_root(spark)
    bucket = F.floor(F.unix_seconds("ingested_at") / batch_seconds).cast("bigint")
    in_feed = {r["bucket"]: r["n"] for r in reviews.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    merged = {r["bucket"]: r["n"] for r in read_units(spark, state_dir, "merged", MERGED_SCHEMA).groupBy(
        "bucket").agg(F.max("n_reviews").alias("n")).collect()}
    done = committed_units(spark, state_dir)
    for b in sorted(b for b, n in in_feed.items() if b is not None and n > merged.get(b, 0)):
        unit = b
        while unit in done:
            unit += LATER_UNIT
        arrived = F.col("ingested_at")
        batch = reviews.where((arrived >= F.timestamp_seconds(F.lit(b * batch_seconds)))
                              & (arrived < F.timestamp_seconds(F.lit((b + 1) * batch_seconds))))
        merge_ratings_batch(batch, state_dir, unit, min_reviews)
    return ratings_table(spark, state_dir)


def ratings_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table after merging the whole feed batch by batch."""
    state = scratch_path(spark, "incremental-ratings")
    return run_ratings_incremental(spark, load(spark, tables_dir, "reviews"), state)


# Periodic retraining -----------------------------------------------------------

def combined_ratings_and_dictionary(dump_lines: DataFrame, reviews: DataFrame, min_reviews: int = 2):
    """Ratings and dictionary over dump records and feed reviews together.

    Ratings are distinct triples over both sources. The dictionary counts
    every named dump record plus every distinct named feed review.
    """
    dump = records_from_lines(
        dump_lines, [("product/productId", "product_id"), ("review/userId", "user_id"), ("review/score", "score_text")]
    )
    feed = reviews.select("product_id", "user_id", F.col("score").alias("score_text"), "review_id")
    both = dump.select("product_id", "user_id", "score_text").unionByName(feed.drop("review_id"))
    ratings = filter_min_support(rating_triples(both), min_reviews)
    dump_named = dump.where(F.col("product_id").isNotNull() & ~is_anonymous("user_id"))
    feed_named = feed.where(F.col("product_id").isNotNull() & ~is_anonymous("user_id"))
    counts = (
        dump_named.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(feed_named.groupBy("product_id").agg(F.countDistinct("review_id").alias("n")))
        .groupBy("product_id").agg(F.sum("n").alias("n"))
    )
    dictionary = counts.where(F.col("n") >= min_reviews).select(string_key("product_id").alias("item_key"),
                                                                 "product_id")
    return ratings, dictionary


def retrain_and_publish(dump_lines: DataFrame, reviews: DataFrame, query_table: DataFrame, table_path: str,
                        k: int = DEFAULT_K, **params) -> str:
    """Rebuild, retrain, answer the query list and publish the neighbours as a new version."""
    ratings, dictionary = combined_ratings_and_dictionary(dump_lines, reviews)
    typed = ratings.select("item_key", "user_key", F.col("score_text").try_cast("double").alias("score"))
    factors = als.item_factors(als.train_als(typed, **params))
    neighbours = similar_items(files.distinct_queries(query_table), dictionary.select("product_id", "item_key"),
                               max_product_decoder(dictionary), factors, k=k)
    return publish_version(neighbours, table_path)


def retrain_and_publish_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the periodic job once and return the newly published neighbour table."""
    target = scratch_path(spark, "published-neighbours")
    folder = retrain_and_publish(load(spark, tables_dir, "dump_lines"), load(spark, tables_dir, "reviews"),
                                 query_lines(spark, tables_dir), target)
    return spark.read.parquet(folder)
