"""Whitened embeddings against NumPy's eigenvectors, and tables with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemkin.llm.whitening import leading_components, on_grid, whiten

SCHEMA = "vec_id bigint, vec array<float>, __row string, line int"


def rotated(values: list[float]) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("matrix", [
    np.array([[2.5]]), np.array([[2.0, 1.0], [1.0, 2.0]]), np.zeros((6, 6)), np.eye(20), np.diag([3.0, 3, 3, 1, 1, 0, 0]),
    rotated([9, 7, 7, 7 - 1e-12, 7 - 1e-9, 2, 1, 0.5, 0, 0, 0]), rotated(list(np.linspace(1, 1e-8, 70)))])
def test_components_are_eigenvectors(matrix):
    count = min(8, len(matrix))
    values, components = leading_components(matrix, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-13)
    assert np.allclose(matrix @ components.T, components.T * values, atol=1e-13)
    assert np.allclose(components @ components.T, np.eye(count), atol=1e-13)


def whitened(spark, rows, count=4):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("grid", on_grid(F.col("vec")))
    white, model, error = whiten(table, "grid", count)
    return white.select("vec_id", "__white.*").collect(), model, error


def test_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    vectors[100:200] = vectors[100]  # one vector fills a third of the table
    rows = [(i % 290, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [3e38] * 6]
    found, model, error = whitened(spark, rows + [(1000 + i, v, None, None) for i, v in enumerate(bad)])
    x = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ components / np.sqrt(values))[:, ::-1][:, :4]
    assert model.n == n == len(found) and error < 1e-10
    assert model.total_variance == pytest.approx(values.sum())
    assert sorted(r["deviation"] for r in found) == sorted(((n * x - sums) ** 2).sum(axis=1).tolist())
    by_deviation = lambda ids, deviations, rows: [r for _, _, r in sorted(zip(ids, deviations, rows.tolist()))]
    got = np.array(by_deviation([r["vec_id"] for r in found], [r["deviation"] for r in found],
                                np.array([r["values"] for r in found])))
    wanted = np.array(by_deviation([r[0] for r in rows], ((n * x - sums) ** 2).sum(axis=1).tolist(), expected))
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got * signs, wanted, atol=1e-9)


def test_a_deviation_beyond_64_bits_is_null(spark):
    found, _, error = whitened(spark, [(i, [float(i % 2) * 4e8, float(i)], None, None) for i in range(20)], count=1)
    assert {r["deviation"] for r in found} == {None} and error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(i, [1.0, 2.0], None, None) for i in range(5)]])
def test_tables_without_variance_give_no_rows(spark, rows):
    found, _, error = whitened(spark, rows)
    assert found == [] and error == 0
