"""Recommendations for reviewers, and vectors for new items, from given item vectors or a newly trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.functions.parsing import score_value
from itemkin.operators import model as als
from itemkin.operators.recommend import recommend_items, solve_vectors
from itemkin.operators.similarity import DEFAULT_K
from itemkin.plans.feed_jobs import feed_ratings
from itemkin.plans.lookup_jobs import valid_dictionary, valid_ratings
from itemkin.plans.tables import load
from itemkin.session import checkpoint_root, scratch_path
from itemkin.sources import files
from itemkin.sources.sinks import publish_version


def recommend_without_training(reviews: DataFrame, factors: DataFrame, decoder: DataFrame,
                               k: int = DEFAULT_K) -> DataFrame:
    """Items for every reviewer of the feed, with vectors solved from their own ratings."""
    checkpoint_root(reviews.sparkSession)
    ratings = feed_ratings(reviews).select(
        "item_key", "user_key", score_value("score_text").alias("score")).checkpoint()
    return recommend_items(solve_vectors(ratings, factors), factors, ratings, decoder, k)


def user_recommendations_from_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated products for every reviewer in the feed, so that new ones needn't wait for the next training."""
    return recommend_without_training(load(spark, tables_dir, "reviews"), load(spark, tables_dir, "item_factors"),
                                      files.decode_table(valid_dictionary(spark, tables_dir)))


def new_item_vectors(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """``item_key, n_ratings, features`` of items that ``factors`` lacks, in the space of its vectors.

    The users' vectors are solved from the items that have one, then the new items' from their users'. New
    items have no say in the users' vectors, so they don't influence each other.
    """
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.select("item_key", "user_key", "score").checkpoint()
    users = solve_vectors(ratings, factors)
    new = ratings.join(factors.select("item_key"), "item_key", "left_anti")
    return solve_vectors(new, users.checkpoint(), solve="item_key", given="user_key", skip_zero=False, count="n_ratings")


def vectors_for_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of products that came after the last training, so that they can be answered without another."""
    ratings = feed_ratings(load(spark, tables_dir, "reviews")).withColumn("score", score_value("score_text"))
    return spark.read.parquet(publish_version(
        new_item_vectors(ratings, load(spark, tables_dir, "item_factors")), scratch_path(spark, "new-item-vectors")))


def train_and_recommend(ratings: DataFrame, decoder: DataFrame, output_path: str, k: int = DEFAULT_K, **params) -> str:
    """Train on ``item_key, user_key, score`` and publish every user's recommendations as a table."""
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.select("item_key", "user_key", "score").checkpoint()
    model = als.train_als(ratings, stored=True, **params)
    return publish_version(
        recommend_items(als.user_factors(model), als.item_factors(model), ratings, decoder, k), output_path)


def ratings_to_user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated products for every reviewer in the ratings files, by a model trained on them."""
    decoder = files.decode_table(valid_dictionary(spark, tables_dir))
    return spark.read.parquet(train_and_recommend(
        valid_ratings(spark, tables_dir), decoder, scratch_path(spark, "user-recommendations")))
