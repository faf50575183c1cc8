"""The item index, item exposure, and training for new or colliding products."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemkin.functions.keys import dense_numbers
from itemkin.functions.parsing import score_value
from itemkin.operators.item_index import build_index, cells_to_visit, indexed_top_k, scored_share
from itemkin.plans import feed_jobs, recommendation_jobs, release_jobs, reports, training_jobs
from itemkin.plans.tables import load
from itemkin.sources.feed import REVIEWS_SCHEMA

VECTORS = "item_key bigint, features array<float>"


def as_queries(factors):
    return factors.select(F.col("item_key").alias("query_id"), F.col("item_key").alias("query_key"),
                          F.col("features").alias("qvec"))


def best_lists(keys, vectors, k=10):
    """Each item's best other items by positive inner product, added up in the order of the components."""
    order = np.argsort(keys)
    lists = {}
    for key, vector in zip(keys, vectors):
        scores = sum(vector[d] * vectors[order, d] for d in range(vectors.shape[1]))
        scores[keys[order] == key] = 0
        top = np.argsort(-scores, kind="stable")[:k]
        lists[int(key)] = [int(keys[order][i]) for i in top if scores[i] > 0]
    return lists


def test_exposure_counts_all_lists(spark, sf001):
    factors = load(spark, sf001, "retrained_factors").toPandas()
    lists = best_lists(factors["item_key"].to_numpy(), np.vstack(factors["features"]).astype(float))
    shown, first = defaultdict(int), defaultdict(int)
    for found in lists.values():
        for place, key in enumerate(found):
            shown[key] += 1
            first[key] += place == 0
    rows = release_jobs.neighbour_exposure(spark, sf001).collect()
    assert {tuple(r) for r in rows} == {(k, len(f), shown[k], first[k]) for k, f in lists.items()}
    assert len(rows) == len(lists)


def test_index_skips_most_items(spark, sf001):
    factors = load(spark, sf001, "retrained_factors")
    index = build_index(factors)
    assert scored_share(index, cells_to_visit(index, as_queries(factors)), factors.count()) < 0.05


@pytest.mark.parametrize("dimensions", [2, 12])
def test_index_with_ties_and_small_blocks(spark, dimensions):
    """Repeated vectors, zero vectors and blocks of a few rows give the same lists as a full scan."""
    draw = np.random.default_rng(dimensions)
    vectors = np.round(draw.normal(size=(600, dimensions)), 1)
    vectors[100:250] = vectors[0]
    vectors[250:260] = 0
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], VECTORS)
    found = defaultdict(list)
    for r in indexed_top_k(build_index(factors), as_queries(factors), block_rows=50).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["item_key"])
    wanted = best_lists(np.arange(600), vectors.astype(np.float32).astype(float))
    assert found == {k: v for k, v in wanted.items() if v}


def test_exposure_of_odd_vectors(spark):
    """Vectors that are missing or not finite find nothing and are never listed."""
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 1.0]), (7, [0.0, 0.0])]
    found = {tuple(r) for r in release_jobs.exposure(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found == {(1, 1, 1, 1), (2, 1, 1, 1)} | {(k, 0, 0, 0) for k in range(3, 8)}
    assert release_jobs.exposure(spark.createDataFrame([], VECTORS)).collect() == []
    only = release_jobs.exposure(spark.createDataFrame([(9, [1.0, 1.0])], VECTORS)).collect()
    assert [tuple(r) for r in only] == [(9, 0, 0, 0)]


def test_a_model_compared_with_itself(spark):
    model = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], VECTORS)
    resolved = spark.createDataFrame([("a", 1), ("b", 77)], "query_id string, item_key int")
    rows = {tuple(r) for r in release_jobs.changed_answers(resolved, model, model).collect()}
    assert rows == {("a", 1, 4, 4, 4, True), ("b", 77, 0, 0, 0, False)}


def test_vectors_for_new_items(spark, sf001):
    ratings = feed_jobs.reviews_to_ratings(spark, sf001).withColumn("score", score_value("score_text")).collect()
    given = {r["item_key"]: np.array(r["features"], float) for r in load(spark, sf001, "item_factors").collect()}

    def solved(pairs):
        y, scores = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        return np.linalg.solve(y.T @ y + 0.01 * len(y) * np.eye(3), y.T @ scores)

    by_user, by_item = defaultdict(list), defaultdict(list)
    for r in ratings:
        if r["item_key"] in given and given[r["item_key"]].any():
            by_user[r["user_key"]].append((given[r["item_key"]], r["score"]))
    users = {user: solved(pairs) for user, pairs in by_user.items()}
    for r in ratings:
        if r["item_key"] not in given and r["user_key"] in users:
            by_item[r["item_key"]].append((users[r["user_key"]], r["score"]))
    found = {r["item_key"]: r for r in recommendation_jobs.vectors_for_new_items(spark, sf001).collect()}
    assert found and found.keys() == by_item.keys()
    for key, pairs in by_item.items():
        assert found[key]["n_ratings"] == len(pairs)
        assert np.allclose(found[key]["features"], solved(pairs), atol=1e-6)


def test_dense_numbers_follow_the_ids(spark):
    ids = spark.range(5000).select(F.format_string("p%05d", F.col("id") % 1000).alias("name"))
    with_null = ids.unionByName(spark.createDataFrame([(None,)], "name string"))
    rows = sorted(tuple(r) for r in dense_numbers(with_null.repartition(13), "name", "number").collect())
    assert rows == [(f"p{i:05d}", i) for i in range(1000)]


def test_colliding_products_get_their_own_vectors(spark):
    """Ids that end in 10 and 0O have the same key, but these two products are rated differently."""
    empty = dict.fromkeys(c.split()[0] for c in REVIEWS_SCHEMA.split(", "))
    reviews = [
        {**empty, "review_id": 100 * p + u, "product_id": product, "user_id": f"A{u}", "score": score}
        for p, (product, score) in enumerate([("B000000010", "5.0"), ("B00000000O", "1.0"), ("B000000077", "3")])
        for u in range(4 + p)]
    feed = spark.createDataFrame(reviews + [{**empty, "review_id": 999, "product_id": "LONE", "user_id": "A1", "score": "2"}],
                                 REVIEWS_SCHEMA)
    rows = {r["product_id"]: r for r in training_jobs.collision_free_factors(feed).collect()}
    assert {p: r["n_ratings"] for p, r in rows.items()} == {"B000000010": 4, "B00000000O": 5, "B000000077": 6}
    assert rows["B000000010"]["item_key"] == rows["B00000000O"]["item_key"]
    assert np.linalg.norm(rows["B000000010"]["features"]) > 2 * np.linalg.norm(rows["B00000000O"]["features"])


def test_heavy_products_stay_within_their_bounds(spark):
    """Three products of 2%, 1% and 0.4% among very many small ones."""
    n = 1_000_000
    spot = F.col("id") % 1000
    feed = spark.range(0, n, 1, 16).select(
        F.when(spot < 20, "two").when(spot < 30, "one").when(spot < 34, "less")
        .otherwise(F.concat(F.lit("p"), F.floor(F.col("id") / 3))).alias("product_id"))
    found = {r["product_id"]: r["approx_reviews"] for r in reports.heavy_products(feed).collect()}
    assert found.keys() == {"two", "one"}
    assert abs(found["two"] - 0.02 * n) <= 0.001 * n and abs(found["one"] - 0.01 * n) <= 0.001 * n
    assert reports.heavy_products(feed.limit(0)).collect() == []


def test_heavy_products_of_the_feed(spark, sf001):
    counts = {r["product_id"]: r["n_reviews"] for r in feed_jobs.count_reviews_per_product(spark, sf001).collect()}
    n = sum(counts.values())
    found = {r["product_id"]: r["approx_reviews"] for r in reports.approx_heavy_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= found.keys()
    assert all(counts[p] >= 0.005 * n and abs(c - counts[p]) <= 0.001 * n for p, c in found.items())
