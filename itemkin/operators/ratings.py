"""Building the training ratings and the item dictionary from reviews.

Both jobs start from reviews with ``product_id, user_id, score_text`` and
drop anonymous reviewers, but their "at least two reviews" thresholds count
different things:

* ratings group by the *hashed* product and count distinct
  ``(user key, score text)`` pairs, so a review posted twice counts once and
  two colliding products merge;
* the dictionary groups by the *original* product id and counts every named
  review, so colliding products stay apart.

Thresholds are applied with an aggregate plus a join rather than a window, so
a product holding a large share of all reviews is counted with map-side partial
aggregation. Its rows are then spread over tasks, see ``dealt_anew``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from itemkin.functions.keys import string_key
from itemkin.functions.parsing import is_anonymous, is_valid_score

RATING_COLUMNS = ["item_key", "user_key", "score_text"]


def drop_anonymous(reviews: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Remove reviews whose user id starts with ``unknown``; NULL users stay."""
    return reviews.where(~is_anonymous(user_col))


def rating_defect(product_col: str = "product_id", user_col: str = "user_id",
                  score_col: str = "score_text") -> Column:
    """Why a review cannot become a rating, first reason first; NULL when it can."""
    return (
        F.when(is_anonymous(user_col), "anonymous")
        .when(F.col(product_col).isNull(), "missing_product")
        .when(F.col(user_col).isNull(), "missing_user")
        .when(~is_valid_score(score_col), "invalid_score")
    )


def usable_ratings(reviews: DataFrame, product_col: str = "product_id",
                   user_col: str = "user_id", score_col: str = "score_text") -> DataFrame:
    """Named reviews with a product, a user and a valid score."""
    return reviews.where(rating_defect(product_col, user_col, score_col).isNull())


def rating_triples(reviews: DataFrame, product_col: str = "product_id",
                   user_col: str = "user_id", score_col: str = "score_text") -> DataFrame:
    """Distinct ``(item_key, user_key, score_text)`` triples of usable reviews.

    The score stays text, so ``5`` and ``5.0`` are two ratings, and a user
    who scored one item twice keeps both rows.
    """
    return (
        usable_ratings(reviews, product_col, user_col, score_col)
        .select(
            string_key(product_col).alias("item_key"),
            string_key(user_col).alias("user_key"),
            F.col(score_col).alias("score_text"),
        )
        .distinct()
    )


def dealt_anew(grouped: DataFrame, key: str) -> DataFrame:
    """``grouped``, which has one row per ``key``, shuffled once more before it is joined on it.

    Spark splits a key that holds much of the other side only if both sides of
    the join come straight from a shuffle. An aggregate is already partitioned by its
    key, so Spark joins it in place and the hot key stays in one task. The rows sent
    again are only the groups.
    """
    return grouped.repartition(F.xxhash64(key))


def filter_min_support(triples: DataFrame, min_reviews: int = 2, key: str = "item_key") -> DataFrame:
    """Keep every row of each key that has at least ``min_reviews`` rows.

    The counts have one row per key, so an inner join keeps each row once.
    Unlike a semi join, Catalyst does not push it below the deduplicating
    aggregate that usually produces ``triples``; both sides then share one
    exchange and the input is read and parsed only once.
    """
    supported = triples.groupBy(key).count().where(F.col("count") >= min_reviews).select(key)
    return triples.join(dealt_anew(supported, key), key, "inner").select(*triples.columns)


def prepare_ratings(reviews: DataFrame, min_reviews: int = 2, product_col: str = "product_id",
                    user_col: str = "user_id", score_col: str = "score_text") -> DataFrame:
    """Training ratings: usable reviews → keyed distinct triples → min support."""
    triples = rating_triples(reviews, product_col, user_col, score_col)
    return filter_min_support(triples, min_reviews).select(*RATING_COLUMNS)


def count_reviews(reviews: DataFrame, id_col: str = "product_id",
                  distinct_col: str | None = None) -> DataFrame:
    """Reviews per original id, NULL ids left out.

    With ``distinct_col`` (e.g. ``review_id``) copies of one review count
    once; without it every row counts.
    """
    counted = F.countDistinct(distinct_col) if distinct_col else F.count(F.lit(1))
    return reviews.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(counted.alias("n_reviews"))


def build_dictionary(reviews: DataFrame, min_reviews: int = 2, id_col: str = "product_id",
                     key_col: str = "item_key", user_col: str = "user_id",
                     distinct_col: str | None = None) -> DataFrame:
    """Ids with at least ``min_reviews`` named reviews, with their keys."""
    counts = count_reviews(drop_anonymous(reviews, user_col), id_col, distinct_col)
    return counts.where(F.col("n_reviews") >= min_reviews).select(
        string_key(id_col).alias(key_col), F.col(id_col)
    )


def rating_drop_metrics(product_col: str = "product_id", user_col: str = "user_id",
                        score_col: str = "score_text") -> list[Column]:
    """Aggregates for ``DataFrame.observe``: how many reviews were dropped and why."""
    defect = rating_defect(product_col, user_col, score_col)
    return [
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(defect == "anonymous").alias("n_anonymous"),
        F.count_if(defect.isNotNull() & (defect != "anonymous")).alias("n_malformed"),
    ]
