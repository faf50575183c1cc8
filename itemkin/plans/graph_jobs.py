"""Item-to-item signals from shared reviewers: co-reviewed pairs and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from itemkin.operators.graph import bipartite_components
from itemkin.operators.ratings import dealt_anew
from itemkin.plans.reports import named_user
from itemkin.plans.tables import load


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (product, named user) links."""
    return (
        reviews.where(F.col("product_id").isNotNull() & named_user().isNotNull())
        .select("product_id", "user_id")
        .distinct()
    )


def co_reviewed(edges: DataFrame, min_shared: int = 3, cell_products: int = 1000) -> DataFrame:
    """Product pairs with at least ``min_shared`` common reviewers.

    A pair can only reach the threshold if both products have that many
    reviewers, and only users with two or more such products contribute
    pairs, so both are pruned first. A user's pairs are the product of their
    products with themselves. For a very active one this square is cut into a grid,
    whose cells of about ``cell_products`` products on each side are joined
    separately, in any number of tasks. The pair counts are combined map-side before
    the final shuffle.
    """
    popular = edges.groupBy("product_id").count().where(F.col("count") >= min_shared).select("product_id")
    kept = edges.join(dealt_anew(popular, "product_id"), "product_id")
    active = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    width = F.ceil(F.col("n") / cell_products).cast("int")
    kept = kept.join(dealt_anew(active, "user_id"), "user_id").select(
        "user_id", "product_id", F.pmod(F.hash("product_id"), width).alias("own"), F.sequence(F.lit(0), width - 1).alias("all"))
    a = kept.select("user_id", F.col("own").alias("row"), F.explode("all").alias("column"), F.col("product_id").alias("product_a"))
    b = kept.select("user_id", F.explode("all").alias("row"), F.col("own").alias("column"), F.col("product_id").alias("product_b"))
    return (
        a.join(b, ["user_id", "row", "column"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_shared_users"))
        .where(F.col("n_shared_users") >= min_shared)
    )


def co_reviewed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_reviewed(review_edges(load(spark, tables_dir, "reviews")))


def co_review_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed product's connected component and its size."""
    edges = review_edges(load(spark, tables_dir, "reviews"))
    labels = bipartite_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("product_id", "component", "component_size")
