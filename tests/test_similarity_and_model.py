"""Similarity operators against hand-made vectors and brute force; ALS invariants."""

from __future__ import annotations

import numpy as np
import pytest
from itemkin.operators.similarity import score_items, similar_items
from itemkin.plans.similarity_jobs import all_item_neighbours

FACTORS = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [2.0, 1.0, 0.0]), (4, [0.0, 1.0, 0.0]),
           (5, [-1.0, 0.0, 0.0]), (6, [0.0, 0.0, 0.0]), (7, [0.5, 0.0, 3.0])]


@pytest.fixture()
def factors(spark):
    return spark.createDataFrame(FACTORS, "item_key int, features array<float>")


def queries_for(spark, keys):
    rows = [(f"q{k}", k, dict(FACTORS)[k]) for k in keys]
    return spark.createDataFrame(rows, "query_id string, query_key int, qvec array<float>")


def ranked(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["item_key"], r["similarity"]))
    return out


def test_hand_made_factors(spark, factors):
    got = ranked(score_items(queries_for(spark, [1, 4, 5, 6]), factors, k=10))
    assert got["q1"] == [(2, 2.0), (3, 2.0), (7, 0.5)]
    assert got["q4"] == [(3, 1.0)]
    assert "q5" not in got and "q6" not in got
    assert ranked(score_items(queries_for(spark, [1]), factors, k=2))["q1"] == [(2, 2.0), (3, 2.0)]


def brute_force(qs, items, k, metric="dot"):
    out = {}
    for qid, qkey, qv in qs:
        scores = []
        for key, v in items:
            if key == qkey:
                continue
            s = float(np.dot(np.asarray(qv, np.float64), np.asarray(v, np.float64)))
            if metric == "cosine":
                s /= float(np.linalg.norm(np.asarray(qv, np.float64)) * np.linalg.norm(np.asarray(v, np.float64)))
            if s > 0:
                scores.append((key, s))
        scores.sort(key=lambda t: (-t[1], t[0]))
        if scores:
            out[qid] = scores[:k]
    return out


@pytest.mark.parametrize("metric,slack", [("dot", None), ("cosine", None), ("dot", 0.0)])
def test_blocked_scan_equals_brute_force(spark, metric, slack):
    rng = np.random.default_rng(3)
    vecs = np.round(rng.normal(size=(300, 3)), 1).astype(np.float32)  # rounding creates exact ties
    items = [(int(i), [float(x) for x in v]) for i, v in zip(range(-150, 150), vecs)]
    items = [(k, v) for k, v in items if any(v)]
    qs = [(f"q{k}", k, v) for k, v in items[:40]] + [("outside", 10_000, [1.0, 2.0, 3.0])]
    qdf = spark.createDataFrame(qs, "query_id string, query_key int, qvec array<float>")
    idf = spark.createDataFrame(items, "item_key int, features array<float>")
    got = score_items(qdf, idf, k=7, metric=metric, query_block_rows=9, item_block_rows=50, prune_slack=slack)
    want = brute_force(qs, items, 7, metric)
    got = ranked(got)
    assert set(got) == set(want)
    for q in want:
        assert [k for k, _ in got[q]] == [k for k, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)


@pytest.mark.parametrize("k", [5, None])
def test_blocks_meet_in_any_number_of_partitions(spark, k):
    """Adaptive execution must not be needed to bring the two sides of a block together."""
    rng = np.random.default_rng(8)
    items = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(200, 3)), 1))]
    qdf = spark.createDataFrame([(i, i, v) for i, v in items[:50]], "query_id int, query_key int, qvec array<float>")
    idf = spark.createDataFrame(items, "item_key int, features array<float>")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        found = score_items(qdf, idf, k=k, min_similarity=None, query_block_rows=10, item_block_rows=30).count()
    finally:
        spark.conf.unset(key)
    assert found == 50 * (k or 199)


def test_seen_items_give_way_to_the_next_best(spark):
    rng = np.random.default_rng(9)
    items = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(120, 3)), 1))]
    users = [(u, [float(x) for x in v]) for u, v in enumerate(np.round(rng.normal(size=(30, 3)), 1))] + [(99, [0.0] * 3)]
    seen = {(u, int(i)) for u, _ in users for i in rng.choice(120, size=rng.integers(0, 119), replace=False)}
    seen |= {(0, i) for i in range(117)} | {(5, 10_000)}
    got = ranked(score_items(
        spark.createDataFrame([(u, None, v) for u, v in users], "query_id int, query_key int, qvec array<double>"),
        spark.createDataFrame(items, "item_key bigint, features array<float>"), k=10, min_similarity=None,
        query_block_rows=7, item_block_rows=40, seen=spark.createDataFrame(list(seen) * 2, "query_id int, item_key int")))
    for u, x in users:
        scores = [(i, float(np.dot(x, np.asarray(y, np.float32).astype(float)))) for i, y in items if (u, i) not in seen]
        want = sorted(scores, key=lambda t: (-round(t[1], 9), t[0]))[:10]
        assert [round(s, 9) for _, s in got[u]] == [round(s, 9) for _, s in want]
        assert not {(u, i) for i, _ in got[u]} & seen and len(got[u]) == min(10, len(scores))
    assert [i for i, _ in got[99]] == sorted(i for i in range(120) if (99, i) not in seen)[:10]  # all tied at zero


def test_all_pairs_mode_keeps_zero_and_negative(spark, factors):
    got = score_items(queries_for(spark, [1]), factors, k=None, min_similarity=None).collect()
    assert len(got) == 6
    assert {r["item_key"]: r["similarity"] for r in got}[5] == -1.0


def test_all_items_neighbours_excludes_self_and_non_positive(spark, factors):
    rows = all_item_neighbours(factors).collect()
    assert all(r["item_key"] != r["neighbour_key"] and r["similarity"] > 0 for r in rows)
    assert {r["item_key"] for r in rows} == {1, 2, 3, 4, 7}


def test_similar_items_statuses_and_decoding(spark, factors):
    queries = spark.createDataFrame([("P1",), ("P4",), ("P8",), ("NOPE",)], "query_id string")
    keys = spark.createDataFrame([("P1", 1), ("P4", 4), ("P8", 8)], "product_id string, item_key int")
    decoder = spark.createDataFrame([(2, "P2"), (3, "P3")], "item_key int, product_id string")
    out = similar_items(queries, keys, decoder, factors).collect()
    assert {r["query_id"] for r in out} == {"P1", "P4"}
    assert {(r["query_id"], r["rank"], r["product_id"]) for r in out if r["query_id"] == "P1"} == {
        ("P1", 1, "P2"), ("P1", 2, "P3"), ("P1", 3, None)}


def ratings_frame(spark):
    rng = np.random.default_rng(11)
    rows = []
    for u in range(40):
        for i in rng.choice(25, size=8, replace=False):
            rows.append((int(i) - 12, u * 7919 - 100000, float(rng.integers(1, 6))))
    rows.append(rows[0])  # a repeated rating trains twice
    return spark.createDataFrame(rows, "item_key int, user_key int, score double")


def test_pruned_scan_recall_on_given_vectors(spark, data_root):
    from itemkin.plans.similarity_jobs import APPROX_SLACK

    factors = spark.read.parquet(f"{data_root}/sf0.1/item_factors.parquet")
    exact = all_item_neighbours(factors).select("item_key", "neighbour_key").collect()
    approx = all_item_neighbours(factors, prune_slack=APPROX_SLACK).collect()
    want = {}
    for r in exact:
        want.setdefault(r["item_key"], set()).add(r["neighbour_key"])
    got = {}
    for r in approx:
        got.setdefault(r["item_key"], set()).add(r["neighbour_key"])
    recall = np.mean([len(want[i] & got.get(i, set())) / len(want[i]) for i in want])
    assert recall >= 0.9
    ranks = {}
    for r in approx:
        ranks.setdefault(r["item_key"], []).append((r["rank"], r["similarity"]))
    for rows in ranks.values():
        rows.sort()
        assert [rank for rank, _ in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] >= b[1] > 0 for a, b in zip(rows, rows[1:]))
