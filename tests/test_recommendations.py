"""Recommendations and converging fits against plain Python versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemkin.functions.parsing import score_value
from itemkin.operators import item_index
from itemkin.operators.recommend import solve_vectors
from itemkin.plans import feed_jobs, recommendation_jobs, training_jobs
from itemkin.plans.lookup_jobs import valid_dictionary, valid_ratings
from itemkin.plans.tables import load
from itemkin.sources import files
from itemkin.sources.sinks import read_published


def check_recommendations(found, vectors, users, rated, names):
    """Every user has the ten best unrated items, in order, with their scores and names."""
    keys = np.array(sorted(vectors))
    matrix = np.array([vectors[k] for k in keys])
    by_user = defaultdict(list)
    for row in found:
        by_user[row["user_key"]].append(row)
    assert by_user.keys() == {u for u in users if len(rated[u] & set(keys.tolist())) < len(keys)}
    for user, rows in by_user.items():
        scores = matrix @ users[user]
        open_items = ~np.isin(keys, list(rated[user]))
        best = np.sort(scores[open_items])[::-1][:10]
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert np.allclose([r["predicted_score"] for r in rows], best, atol=1e-6)
        assert len({r["item_key"] for r in rows} - rated[user]) == len(rows)
        order = [(-r["predicted_score"], r["item_key"]) for r in rows]
        assert order == sorted(order)
        assert all(r["product_id"] == names.get(r["item_key"]) for r in rows)


def decoded(spark, tables):
    return {r["item_key"]: r["product_id"] for r in files.decode_table(valid_dictionary(spark, tables)).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_without_training(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ratings = feed_jobs.reviews_to_ratings(spark, tables).withColumn("score", score_value("score_text")).collect()
    vectors = {r["item_key"]: np.array(r["features"], float) for r in load(spark, tables, "item_factors").collect()}
    rated, usable = defaultdict(set), defaultdict(list)
    for r in ratings:
        rated[r["user_key"]].add(r["item_key"])
        if r["item_key"] in vectors and vectors[r["item_key"]].any():
            usable[r["user_key"]].append((vectors[r["item_key"]], r["score"]))
    users = {}
    for user, pairs in usable.items():
        y, scores = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        users[user] = np.linalg.solve(y.T @ y + 0.01 * len(y) * np.eye(3), y.T @ scores)
    found = recommendation_jobs.user_recommendations_from_factors(spark, tables).collect()
    assert users
    check_recommendations(found, vectors, users, rated, decoded(spark, tables))


def test_users_with_few_items_left(spark):
    """A user gets all items that are left, even if these are fewer than asked for, or none."""
    factors = spark.createDataFrame([(i, [float(i), 1.0, 0.0]) for i in range(6)], "item_key int, features array<float>")
    reviews = spark.createDataFrame(
        [(i, 100, 5.0) for i in range(6)] + [(i, 200, 1.0) for i in range(5)] + [(77, 300, 3.0)],
        "item_key int, user_key int, score double")
    decoder = spark.createDataFrame([(5, "P5")], "item_key int, product_id string")
    users = solve_vectors(reviews, factors)
    rows = recommendation_jobs.recommend_items(users, factors, reviews, decoder).collect()
    assert [(r["user_key"], r["rank"], r["item_key"], r["product_id"]) for r in rows] == [(200, 1, 5, "P5")]
    nothing = recommendation_jobs.recommend_items(solve_vectors(reviews, factors.limit(0)), factors, reviews, decoder)
    assert nothing.collect() == []


def test_recommendations_score_few_pairs(spark, monkeypatch):
    """The ten best unrated items are found exactly, though most pairs of a user and an item are never scored."""
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(np.float32(rng.normal(size=(3000, 3))).astype(float))}
    users = {u: v for u, v in enumerate(rng.normal(size=(300, 3)))}
    users[0] = np.zeros(3)  # all items are equally good for this one
    rated = defaultdict(set, {u: {int(i) for i in rng.integers(0, 3000, u % 7)} for u in users})
    rated[1] = set(range(2995))
    rated[2] = {int(i) for i in np.argsort([-vectors[i] @ users[2] for i in vectors])[:40]}
    shares = []

    def visited(index, queries, *options):
        visits = item_index_visits(index, queries, *options)
        shares.append(item_index.scored_share(index, visits, len(users)))
        return visits

    item_index_visits = item_index.cells_to_visit
    monkeypatch.setattr(item_index, "cells_to_visit", visited)
    table = lambda rows, names: spark.createDataFrame([(k, v.tolist()) for k, v in rows.items()], names)
    found = recommendation_jobs.recommend_items(
        table(users, "user_key int, features array<double>"), table(vectors, "item_key int, features array<float>"),
        spark.createDataFrame([(u, i) for u in rated for i in rated[u]] * 2, "user_key int, item_key int"),
        spark.createDataFrame([], "item_key int, product_id string")).collect()
    check_recommendations(found, vectors, users, rated, {})
    assert len(shares) == 1 and shares[0] < 0.2


def test_converged_training_resumes_and_repeats(spark, sf0001, scratch):
    ratings = valid_ratings(spark, sf0001)
    rows = lambda fit: sorted((r["item_key"], *r["features"]) for r in fit["item_factors"].collect())
    whole = training_jobs.fit_until_converged(ratings, f"{scratch}/whole", tolerance=1e-3, max_iterations=6)
    stopped = training_jobs.fit_until_converged(ratings, f"{scratch}/parts", tolerance=1e-3, max_iterations=2)
    assert stopped["iterations"] == 2 and stopped["rmse"] >= whole["rmse"]
    resumed = training_jobs.fit_until_converged(ratings, f"{scratch}/parts", tolerance=1e-3, max_iterations=6)
    again = training_jobs.fit_until_converged(ratings, f"{scratch}/parts", tolerance=1e-3, max_iterations=6)
    assert whole["iterations"] == resumed["iterations"] == again["iterations"]
    assert np.allclose(rows(whole), rows(resumed), atol=1e-4) and rows(again) == rows(resumed)
    assert {r[0] for r in rows(whole)} == {r["item_key"] for r in ratings.select("item_key").distinct().collect()}


def test_converged_tables_are_published_again_after_a_restart(spark, sf0001, scratch):
    lines = f"{sf0001}/rating_lines.parquet"
    first = training_jobs.run_train_als_converged(spark, lines, scratch)
    table = lambda: sorted(map(str, read_published(spark, f"{scratch}/item_factors").collect()))
    before = table()
    assert training_jobs.run_train_als_converged(spark, lines, scratch) == first
    assert table() == before
