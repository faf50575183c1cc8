"""Restartable jobs, streams, components and sketches on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from itemkin.operators.graph import bipartite_components
from itemkin.operators.item_index import build_index
from itemkin.plans import feed_jobs, reports
from itemkin.plans.graph_jobs import co_reviewed
from itemkin.plans.incremental_jobs import merge_ratings_batch, ratings_table, run_ratings_incremental
from itemkin.sources.feed import REVIEWS_SCHEMA
from itemkin.sources.sinks import committed_units, publish_version, read_published
from itemkin.streaming import feed as streams

UTC = dt.timezone.utc


def review(rid, product, user, score, posted_day, arrived_day, text="t"):
    base = dt.datetime(2010, 1, 1, tzinfo=UTC)
    posted = base + dt.timedelta(days=posted_day, hours=3)
    arrived = base + dt.timedelta(days=arrived_day, hours=5, microseconds=rid)
    return (rid, product, "title", "1.00", user, "name", "1/2", score, posted, "s", text, arrived)


# Made-up feed rows: copies, a repost, anonymous users, a bad score and a late review.
FEED = [
    review(1, "P1", "U1", "5.0", 0, 0), review(1, "P1", "U1", "5.0", 0, 0),
    review(2, "P1", "U2", "4.0", 0, 1), review(3, "P2", "U1", "3.0", 1, 1),
    review(4, "P2", "unknown", "3.0", 1, 2), review(5, "P2", "U3", "x", 2, 2),
    review(6, "P3", "U2", "2.0", 2, 40), review(7, "P3", "U3", "2", 3, 41),
    review(8, "P1", "U1", "5.0", 5, 45), review(9, None, "U4", "1.0", 6, 46),
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, REVIEWS_SCHEMA)


def test_incremental_ratings_equal_full_rebuild_and_resume(spark, feed, scratch):
    state = os.path.join(scratch, "state")
    full = {tuple(r) for r in feed_jobs.feed_ratings(feed).collect()}
    got = {tuple(r) for r in run_ratings_incremental(spark, feed, state, batch_seconds=86400 * 10).collect()}
    assert got == full
    # A replayed batch adds nothing, and a second run over the same state is a no-op.
    first_batch = int(FEED[0][-1].timestamp()) // (86400 * 10)
    assert merge_ratings_batch(feed, state, first_batch) is False
    again = run_ratings_incremental(spark, feed, state, batch_seconds=86400 * 10)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ratings_table(spark, state).collect()))
    assert ratings_table(spark, state).count() == len(full)


def test_reviews_that_arrive_between_runs_are_counted(spark, scratch):
    state = os.path.join(scratch, "state")
    for part in (FEED[:5], FEED[:7], FEED):
        rows = spark.createDataFrame(part, REVIEWS_SCHEMA)
        got = run_ratings_incremental(spark, rows, state, batch_seconds=86400 * 365)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, feed_jobs.feed_ratings(rows).collect()))


def test_published_versions(spark, scratch):
    table = os.path.join(scratch, "table")
    assert read_published(spark, table) is None
    publish_version(spark.range(3), table)
    publish_version(spark.range(5), table)
    assert read_published(spark, table).count() == 5


def land(spark, rows, folder, groups):
    for i, group in enumerate(groups):
        spark.createDataFrame([rows[j] for j in group], REVIEWS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"staging-{i}"))
        for name in os.listdir(os.path.join(folder, f"staging-{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"staging-{i}", name), os.path.join(folder, "landed", f"{i:03d}.parquet"))


def test_streams_match_batch_results_and_survive_restart(spark, feed, scratch):
    os.makedirs(os.path.join(scratch, "landed"))
    land(spark, FEED, scratch, [[0, 1, 2, 3], [4, 5], [6, 7, 8, 9]])
    source = os.path.join(scratch, "landed")
    dedupe_root = os.path.join(scratch, "dedupe")
    first = streams.feed_dedupe(spark, source, dedupe_root)
    assert sorted(r["review_id"] for r in first.collect()) == list(range(1, 10))
    # Restarting over the same checkpoint and markers writes nothing twice.
    again = streams.feed_dedupe(spark, source, dedupe_root)
    assert again.count() == 9
    ratings = streams.ratings_stream(spark, source, os.path.join(scratch, "ratings"))
    assert {tuple(r) for r in ratings.collect()} == {tuple(r) for r in feed_jobs.feed_ratings(feed).collect()}
    dictionary = streams.dictionary_stream(spark, source, os.path.join(scratch, "dict"))
    assert {tuple(r) for r in dictionary.collect()} == {tuple(r) for r in feed_jobs.feed_dictionary(feed).collect()}
    root = os.path.join(scratch, "daily")
    streams.daily_counts_stream(spark, source, root)
    late = {r["review_id"]: r["days_late"] for r in streams.late_reviews_table(spark, root).collect()}
    assert set(late) == {6, 7, 8, 9} and late[6] == 37
    days = {r["day"]: (r["n_reviews"], r["n_products"]) for r in streams.daily_counts_table(spark, root).collect()}
    assert days == {dt.date(2010, 1, 1): (2, 1), dt.date(2010, 1, 2): (2, 1), dt.date(2010, 1, 3): (1, 1)}
    # The feed ran 46 days past these days, so all of them are closed.
    assert {r["day"] for r in streams.closed_daily_counts(spark, root).collect()} == set(days)


def test_ratings_keep_one_state_per_group_of_items(spark, scratch):
    # Made-up items: of four, one gets its second rating at once, one later, one only a copy and one none.
    first = [review(i, f"P{i}", "U1", "5.0", 0, 0) for i in range(1200)]
    first += [review(2000 + i, f"P{i}", "U2", "4.0", 0, 0) for i in range(0, 1200, 4)]
    then = [review(4000 + i, f"P{i}", "U3", "3", 1, 1) for i in range(0, 1200, 8)]
    then += [review(4000 + i, f"P{i}", "U3", "3", 1, 1) for i in range(1, 1200, 4)]
    then += [review(4000 + i, f"P{i}", "U1", "5.0", 1, 1) for i in range(2, 1200, 4)]
    source, root = os.path.join(scratch, "landed"), os.path.join(scratch, "ratings")
    for part, arrived in ((first, first), (then, first + then)):
        spark.createDataFrame(part, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        expected = feed_jobs.feed_ratings(spark.createDataFrame(arrived, REVIEWS_SCHEMA))
        assert rows_of(streams.ratings_stream(spark, source, root)) == rows_of(expected)
    states = spark.read.format("statestore").load(f"{root}/_checkpoint").count()
    assert 0 < states <= streams.ITEM_GROUPS


def rows_of(table):
    return sorted(map(str, table.collect()))


FEED_STREAMS = {
    "feed_dedupe": streams.feed_dedupe,
    "dictionary": streams.dictionary_stream,
    "hourly_top": streams.hourly_top_stream,
    "late_reviews": lambda spark, source, root, **options: (
        streams.daily_counts_stream(spark, source, root, **options) or streams.late_reviews_table(spark, root)),
    "ratings": streams.ratings_stream,
    "review_counts": streams.review_counts_stream,
    "closed_days": lambda *at, **options: streams.closed_days_stream(*at, ended=True, **options),
}


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_a_backlog_is_taken_several_files_at_once(spark, scratch, name):
    os.makedirs(os.path.join(scratch, "landed"))
    land(spark, FEED, scratch, [[0, 1, 2, 3], [4, 5], [6, 7], [8, 9]])
    source, one, two = (os.path.join(scratch, folder) for folder in ("landed", "one", "two"))
    expected = rows_of(FEED_STREAMS[name](spark, source, one))
    assert rows_of(FEED_STREAMS[name](spark, source, two, files_per_trigger=2)) == expected and expected
    assert len(committed_units(spark, two)) < len(committed_units(spark, one))


def test_daily_counts_keep_few_files_per_month(spark, scratch):
    os.makedirs(os.path.join(scratch, "landed"))
    rows = [review(i, f"P{i}", "U1", "5.0", i % 50, i % 50) for i in range(400)]  # made-up reviews of two months
    land(spark, rows, scratch, [range(200), range(200, 300), range(300, 400)])
    source, root = os.path.join(scratch, "landed"), os.path.join(scratch, "daily")
    streams.daily_counts_stream(spark, source, root, files_per_trigger=2)
    assert sum((r["n_reviews"], r["n_products"]) == (8, 8) for r in streams.daily_counts_table(spark, root).collect()) == 50
    assert streams.late_reviews_table(spark, root).count() == 0
    written = [name for _, _, names in os.walk(os.path.join(root, "pairs")) for name in names if name.endswith(".parquet")]
    assert len(written) <= 4 * streams.MONTH_FILES  # two micro-batches with two months each


def test_dump_files_are_taken_several_at_once(spark, scratch):
    source = os.path.join(scratch, "landed")
    for i in range(4):  # made-up dump files
        lines = [(f"f{i}", n, line) for n, line in enumerate(["product/productId: P", "review/userId: U", "", "review/time: 7"], 1)]
        spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(source)
    root = os.path.join(scratch, "ingested")
    found = streams.dump_ingest(spark, source, root, files_per_trigger=2)
    assert sorted((r["file_name"], r["first_line_no"]) for r in found.collect()) == [(f"f{i}", n) for i in range(4) for n in (1, 4)]
    assert len(committed_units(spark, root)) == 2


def test_queries_are_answered_once_from_prepared_vectors(spark, scratch, monkeypatch):
    built = []
    monkeypatch.setattr(streams, "build_index", lambda factors: built.append(1) or build_index(factors))
    source, root = os.path.join(scratch, "landed"), os.path.join(scratch, "answers")
    for i in range(4):  # each query comes again in the next file
        spark.createDataFrame([(i, f"P{i}"), (10 + i, f"P{i - 1}")], "line_no bigint, line string").coalesce(1).write.mode(
            "append").parquet(source)
    dictionary = spark.createDataFrame([("d", i, f"{i},P{i}") for i in range(4)], "file_name string, line_no bigint, line string")
    factors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "item_key int, features array<float>")
    answers = streams.query_answers_stream(spark, source, dictionary, factors, root, k=2, files_per_trigger=2).collect()
    expected = [(f"P{i}", rank, item) for i in range(4)
                for rank, item in enumerate(sorted({*range(5)} - {i}, key=lambda j: (-1 - i * j, j))[:2], 1)]
    assert sorted((r["query_id"], r["rank"], r["item_key"]) for r in answers) == expected
    assert len(built) == 1 and len(committed_units(spark, root)) == 2


def components_brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_user = {}
    for p, u in edges:
        find(p)
        by_user.setdefault(u, []).append(p)
    for ps in by_user.values():
        for p in ps[1:]:
            parent[find(p)] = find(ps[0])
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: min(g) for g in groups.values() for p in g}


def test_components_match_union_find(spark):
    edges = [("b", "u1"), ("a", "u1"), ("c", "u2"), ("d", "u2"), ("d", "u3"), ("e", "u3"), ("f", "u4"),
             ("g", "u5"), ("h", "u5"), ("h", "u6"), ("i", "u6"), ("j", "u6"), ("a", "u7"), ("k", "u7")]
    df = spark.createDataFrame(edges, "product_id string, user_id string")
    got = {r["product_id"]: r["component"] for r in bipartite_components(df).collect()}
    assert got == components_brute_force(edges)


def test_components_on_a_long_chain(spark):
    # A made-up chain p000 - u0 - p001 - u1 - ... in shuffled order, plus a separate pair.
    edges = [(f"p{i:03d}", f"u{i}") for i in range(60)] + [(f"p{i + 1:03d}", f"u{i}") for i in range(60)]
    edges += [("x1", "v"), ("x2", "v")]
    df = spark.createDataFrame(edges[::-1], "product_id string, user_id string")
    got = {r["product_id"]: r["component"] for r in bipartite_components(df).collect()}
    assert got == components_brute_force(edges)


def test_co_reviewed_pairs_match_brute_force(spark):
    edges = [(p, u) for u in ["u1", "u2", "u3", "u4"] for p in ["a", "b", "c"]] + [("d", "u1"), ("d", "u2"),
                                                                                   ("e", "u9")]
    df = spark.createDataFrame(edges, "product_id string, user_id string")
    got = {tuple(r) for r in co_reviewed(df).collect()}
    assert got == {("a", "b", 4), ("a", "c", 4), ("b", "c", 4)}


def test_sketches_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    named = reports.named_user()
    r = spark.read.parquet(f"{tables}/reviews.parquet")
    exact = {row["product_id"]: row["n"] for row in r.where(F.col("product_id").isNotNull() & named.isNotNull())
             .groupBy("product_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {row["product_id"]: row["approx_users"] for row in reports.approx_distinct_reviewers(spark, tables).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert (approx[p] == n) if n < 20 else abs(approx[p] - n) <= 0.05 * n
    quantiles = reports.approx_score_quantiles(spark, tables).collect()
    assert all(q["p50"] <= q["p90"] for q in quantiles)


def test_dictionary_upsert_rerun_adds_nothing(spark, data_root, scratch):
    from itemkin.plans.incremental_jobs import run_dictionary_upsert

    tables = f"{data_root}/sf0.001"
    table = os.path.join(scratch, "dictionary")
    first = run_dictionary_upsert(spark, table, f"{tables}/reviews.parquet", f"{tables}/dictionary_lines.parquet")
    assert first["invalid_lines"] >= 0
    once = sorted(map(tuple, read_published(spark, table).collect()))
    assert {row[-1] for row in once} == {"existing", "new"}
    run_dictionary_upsert(spark, table, f"{tables}/reviews.parquet")
    assert sorted(map(tuple, read_published(spark, table).collect())) == once


def test_retrain_publishes_a_readable_version(spark, data_root, scratch):
    from itemkin.plans.incremental_jobs import retrain_and_publish
    from itemkin.sources.files import query_line_table

    tables = f"{data_root}/sf0.001"
    target = os.path.join(scratch, "neighbours")
    folder = retrain_and_publish(spark.read.parquet(f"{tables}/dump_lines.parquet"),
                                 spark.read.parquet(f"{tables}/reviews.parquet"),
                                 query_line_table(spark.read.parquet(f"{tables}/query_lines.parquet")), target)
    published = read_published(spark, target)
    assert published.columns == ["query_id", "rank", "item_key", "product_id", "similarity"]
    assert published.count() == spark.read.parquet(folder).count()
    rows = published.collect()
    assert all(r["similarity"] > 0 for r in rows)


def test_each_day_is_emitted_once_when_it_closes(spark, scratch):
    day = lambda n: dt.datetime(2010, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)
    micro = dt.timedelta(microseconds=1)

    def row(rid, product, posted, arrived):  # made-up reviews
        return (rid, product, "t", "1", "U1", "n", "0/0", "5.0", posted, "s", "b", arrived)

    rows = [
        row(1, "P1", day(0), day(0)), row(1, "P1", day(0), day(0)), row(2, "P2", day(0.9), day(1)), row(3, None, day(1), day(2)),
        # Day 0 closes at the beginning of day 8: the first of these still counts, the second is too late and closes it.
        row(4, "P1", day(0), day(8)), row(1, "P1", day(0), day(0)), row(5, "P9", day(0), day(8) + micro),
        row(6, "P3", day(8), day(8.5)), row(3, None, day(1), day(2)), row(7, "P4", day(1), day(9)),
        row(8, "P5", day(9), day(9.5)), row(9, "P5", day(9), day(17)),
    ]
    os.makedirs(os.path.join(scratch, "landed"))
    source, root = os.path.join(scratch, "landed"), os.path.join(scratch, "closed")
    found = lambda table: sorted((r["day"].day - 1, r["n_reviews"], r["n_products"], r["flushed"]) for r in table.collect())
    parts = [[0, 1, 2, 3], [4, 5], [6, 7, 8], [9], [10, 11]]
    emitted = [[], [], [(0, 3, 2, False)], [(0, 3, 2, False)], [(0, 3, 2, False), (1, 2, 1, False), (8, 1, 1, False)]]
    for i, part in enumerate(parts):  # each pass is a restart over the same state
        staged = os.path.join(scratch, f"part-{i}")
        os.makedirs(os.path.join(staged, "landed"))
        land(spark, rows, staged, [part])
        os.rename(os.path.join(staged, "landed", "000.parquet"), os.path.join(source, f"{i:03d}.parquet"))
        assert found(streams.closed_days_stream(spark, source, root)) == emitted[i]
    final = [(0, 3, 2, False), (1, 2, 1, False), (8, 1, 1, False), (9, 2, 1, True)]
    assert found(streams.closed_days_stream(spark, source, root, ended=True)) == final
    assert found(streams.closed_days_stream(spark, source, root, ended=True)) == final
