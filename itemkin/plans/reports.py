"""Reports over the review feed: activity, quality, catalog and sketches.

Most reports work on one row per ``review_id`` (the feed repeats rows).
Dates and hours are computed from epoch seconds, so they are UTC whatever
the session time zone. Top-k lists use ordered limits or windows with a
rank limit, which Spark evaluates as partial top-k before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from itemkin.functions.parsing import DECIMAL_PATTERN, is_anonymous, is_valid_score, score_value
from itemkin.plans.tables import load
from itemkin.sources.feed import unique_reviews


def utc_day(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def named_user() -> Column:
    """The user id when it is a named reviewer, else NULL."""
    return F.when(F.col("user_id").isNotNull() & ~is_anonymous("user_id"), F.col("user_id"))


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_reviews(load(spark, tables_dir, "reviews"))


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, named reviewers, scored reviews, mean score, first and last review."""
    return _reviews(spark, tables_dir).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct(named_user()).alias("n_users"),
        F.count_if(is_valid_score("score")).alias("n_scored"),
        F.avg(score_value("score")).alias("mean_score"),
        F.min("review_time").alias("first_review"),
        F.max("review_time").alias("last_review"),
    )


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and score value, how many reviews gave it."""
    r = _reviews(spark, tables_dir).where(F.col("product_id").isNotNull() & is_valid_score("score"))
    return r.groupBy("product_id", score_value("score").alias("score")).agg(F.count(F.lit(1)).alias("n_reviews"))


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting day: reviews, products, named reviewers and mean score."""
    r = _reviews(spark, tables_dir)
    return r.groupBy(utc_day("review_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("product_id").alias("n_products"),
        F.countDistinct(named_user()).alias("n_users"),
        F.avg(score_value("score")).alias("mean_score"),
    )


def monthly_product_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and month: reviews, mean score and the running review total."""
    r = _reviews(spark, tables_dir).where(F.col("product_id").isNotNull())
    monthly = r.groupBy("product_id", F.trunc(utc_day("review_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(score_value("score")).alias("mean_score")
    )
    running = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_reviews", F.sum("n_reviews").over(running))


def top_products(reviews: DataFrame, n: int = 100) -> DataFrame:
    counts = reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    total = counts.agg(F.sum("n_reviews")).scalar()
    top = counts.orderBy(F.desc("n_reviews"), F.asc("product_id")).limit(n)
    order = Window.orderBy(F.desc("n_reviews"), F.asc("product_id"))
    return top.select(
        F.row_number().over(order).alias("rank"), "product_id", "n_reviews",
        F.try_divide(F.col("n_reviews"), total).alias("share"),
    )


def top_products_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most reviewed products and their share of all reviews."""
    return top_products(_reviews(spark, tables_dir))


def top_reviewers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The hundred most active named reviewers."""
    r = _reviews(spark, tables_dir).where(named_user().isNotNull())
    counts = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("product_id").alias("n_products")
    )
    top = counts.orderBy(F.desc("n_reviews"), F.asc("user_id")).limit(n)
    order = Window.orderBy(F.desc("n_reviews"), F.asc("user_id"))
    return top.select(F.row_number().over(order).alias("rank"), "user_id", "n_reviews", "n_products")


def conflicting_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named reviewers who gave one product two or more different score values."""
    r = _reviews(spark, tables_dir).where(
        F.col("product_id").isNotNull() & named_user().isNotNull() & is_valid_score("score")
    ).withColumn("value", score_value("score"))
    return (
        r.groupBy("product_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.countDistinct("value").alias("n_values"),
            F.min("value").alias("min_score"),
            F.max("value").alias("max_score"),
        )
        .where(F.col("n_values") >= 2)
    )


def repost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical reviews posted under two or more review ids.

    Review bodies are compared through their SHA-256 digests, computed in
    the scan, so the shuffles carry 32 bytes per review instead of the text.
    """
    r = load(spark, tables_dir, "reviews").select(
        "review_id", "product_id", "user_id", "score", "review_time", F.sha2("text", 256).alias("text_digest")
    )
    content = ["product_id", "user_id", "score", "text_digest"]
    r = unique_reviews(r)
    for c in content:
        r = r.where(F.col(c).isNotNull())
    return (
        r.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("n_review_ids"),
            F.min("review_id").alias("first_review_id"),
            F.min("review_time").alias("first_posted"),
            F.max("review_time").alias("last_posted"),
        )
        .where(F.col("n_review_ids") >= 2)
        .select("product_id", "user_id", "n_review_ids", "first_review_id", "first_posted", "last_posted")
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered more than once."""
    return (
        load(spark, tables_dir, "reviews")
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("ingested_at").alias("first_ingested"))
        .where(F.col("n_copies") >= 2)
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day: reviews, how many arrived over a day or a week late, and the worst delay."""
    r = _reviews(spark, tables_dir).withColumn(
        "lateness", F.unix_seconds("ingested_at") - F.unix_seconds("review_time")
    )
    return r.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("lateness") > 86400).alias("n_late_1d"),
        F.count_if(F.col("lateness") > 604800).alias("n_late_7d"),
        F.max("lateness").alias("max_lateness_s"),
    )


def score_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw score spelling: how often, whether it is accepted, and its value."""
    return (
        _reviews(spark, tables_dir)
        .groupBy(F.col("score").alias("score_text"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .select("score_text", "n_reviews", is_valid_score("score_text").alias("valid"),
                score_value("score_text").alias("value"))
    )


def malformed_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviews carry each kind of defect (defects may overlap)."""
    padded = F.col("product_id").rlike(r"^\s|\s$") | F.col("user_id").rlike(r"^\s|\s$")
    defects = F.array_compact(F.array(
        F.when(F.col("product_id").isNull(), "null_product"),
        F.when(F.col("user_id").isNull(), "null_user"),
        F.when(is_anonymous("user_id"), "anonymous"),
        F.when(~is_valid_score("score"), "invalid_score"),
        F.when(F.coalesce(padded, F.lit(False)), "padded_id"),
        F.when(F.col("title").isNull(), "null_title"),
    ))
    per_defect = (
        _reviews(spark, tables_dir)
        .select(F.explode(defects).alias("defect"))
        .groupBy("defect")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    redelivered = (
        redelivery_report(spark, tables_dir)
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .where(F.col("n_reviews") > 0)
        .select(F.lit("redelivered").alias("defect"), "n_reviews")
    )
    return per_defect.unionByName(redelivered)


def most_helpful_reviews(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per product, the reviews with the most helpful votes."""
    r = _reviews(spark, tables_dir).where(F.col("product_id").isNotNull())
    m = F.regexp_extract("helpfulness", r"^([0-9]+)/([0-9]+)$", 1)
    n = F.regexp_extract("helpfulness", r"^([0-9]+)/([0-9]+)$", 2)
    r = r.where(F.col("helpfulness").rlike(r"^[0-9]+/[0-9]+$")).select(
        "product_id", "review_id", "summary",
        m.try_cast("bigint").alias("helpful_votes"), n.try_cast("bigint").alias("total_votes"),
    ).where(
        F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull()
        & (F.col("helpful_votes") <= F.col("total_votes")) & (F.col("total_votes") > 0)
    )
    w = Window.partitionBy("product_id").orderBy(F.desc("helpful_votes"), F.asc("total_votes"), F.asc("review_id"))
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "product_id", "rank", "review_id", "helpful_votes", "total_votes", "summary"
    )


def latest_catalog(reviews: DataFrame) -> DataFrame:
    """Per product: title and price of its latest review with a title, and distinct titles."""
    r = unique_reviews(reviews.select("review_id", "product_id", "title", "price", "review_time"))
    r = r.where(F.col("product_id").isNotNull())
    latest = F.max_by(
        F.struct("title", "price"),
        F.when(F.col("title").isNotNull(), F.struct("review_time", "review_id")),
    )
    cat = r.groupBy("product_id").agg(latest.alias("latest"), F.countDistinct("title").alias("n_titles"))
    return cat.select(
        "product_id",
        F.col("latest.title").alias("title"),
        F.col("latest.price").alias("price"),
        F.when(F.col("latest.price").rlike(DECIMAL_PATTERN), F.col("latest.price").try_cast("double")).alias(
            "price_value"
        ),
        "n_titles",
    )


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per product from its latest titled review."""
    return latest_catalog(load(spark, tables_dir, "reviews"))


# Sketches: cheap, mergeable per-group summaries with bounded error.

HLL_LG_K = 14  # 16384 buckets: about 0.8% relative error, exact in the sketch's small-set mode


def _approx_distinct(col: Column) -> Column:
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))).cast("bigint")


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct named reviewers per product (HLL sketches, merged map-side)."""
    r = load(spark, tables_dir, "reviews").where(F.col("product_id").isNotNull() & named_user().isNotNull())
    return r.groupBy("product_id").agg(_approx_distinct(F.col("user_id")).alias("approx_users"))


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct named reviewers per posting day."""
    r = load(spark, tables_dir, "reviews").select("review_time", named_user().alias("u"))
    days = r.groupBy(utc_day("review_time").alias("day")).agg(
        F.hll_sketch_agg("u", HLL_LG_K).alias("sketch"), F.count("u").alias("n_named")
    )
    return days.select(
        "day",
        F.when(F.col("n_named") == 0, F.lit(0).cast("bigint"))
        .otherwise(F.round(F.hll_sketch_estimate("sketch")).cast("bigint"))
        .alias("approx_users"),
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of valid scores per product."""
    r = _reviews(spark, tables_dir).where(F.col("product_id").isNotNull() & is_valid_score("score"))
    q = r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(score_value("score"), [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("product_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_products(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of the rows, by one pass of a sketch of frequent items.

    Each task fills a sketch of fixed size and Spark merges these, so no count per product
    is shuffled. The sketch tracks ``100 / share`` products and its counts are off by less than
    ``share / 10`` of all rows. Everything from three quarters of ``share`` on is reported: that misses no product
    above ``share`` and takes in none below half of it.
    """
    sketch = reviews.where(F.col("product_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(product_id, {math.ceil(2 / share)}, {math.ceil(100 / share)})").alias("top"))
    return sketch.select("total", F.inline("top").alias("product_id", "approx_reviews")).where(
        F.col("approx_reviews") >= F.lit(0.75 * share) * F.col("total")).select("product_id", "approx_reviews")


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all reviews, with approximate counts."""
    return heavy_products(_reviews(spark, tables_dir))
