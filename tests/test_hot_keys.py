"""Products and reviewers that hold a large share of all rows are spread over tasks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemkin.operators.ratings import filter_min_support
from itemkin.plans.graph_jobs import co_reviewed

SMALL_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def splitting(spark):
    """Settings under which Spark treats the small tables of a test as it treats large ones."""
    before = {key: spark.conf.get(key, None) for key in SMALL_SPLITS}
    for key, value in SMALL_SPLITS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_product_with_half_of_the_ratings_is_split(spark, splitting):
    number = F.col("id").cast("int")
    triples = spark.range(400_000).select(
        F.when(number % 2 == 0, 0).otherwise(number % 5000).alias("item_key"), number.alias("user_key"),
        F.lit("5.0").alias("score_text")).distinct()
    kept = filter_min_support(triples)
    assert len(kept.collect()) == 400_000
    assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cell_products", [1, 3, 1000])
def test_an_active_reviewers_pairs_are_cut_into_cells(spark, cell_products):
    rng = random.Random(2)
    edges = {("hot", p) for p in range(40)} | {(f"u{rng.randrange(12)}", rng.randrange(40)) for _ in range(150)}
    shared = Counter(pair for user in {u for u, _ in edges}
                     for pair in itertools.combinations(sorted(f"P{p:02d}" for u, p in edges if u == user), 2))
    table = spark.createDataFrame([(f"P{p:02d}", u) for u, p in edges], "product_id string, user_id string")
    found = {(r["product_a"], r["product_b"]): r["n_shared_users"] for r in co_reviewed(table, 3, cell_products).collect()}
    assert found == {pair: n for pair, n in shared.items() if n >= 3} and found
