"""Whitening of embeddings: uncorrelated components of variance one.

Tasks first add up the vectors, then the products of their centred entries, so
the covariance is never a difference of large sums. Only these sums, whose size
depends on the width of the vectors and not on their number, reach the driver.
There the covariance matrix is made tridiagonal by Householder reflections.
Bisection on Sturm counts gives its largest eigenvalues, inverse iteration their
vectors, and vectors of close eigenvalues are made orthogonal to each other.
Every task then projects its rows on the few components that it is sent.

Vectors are whole numbers (see ``on_grid``), so counts, sums and deviations are
exact. A row is left out if its vector is null or empty, has an entry that is
null, not finite or beyond the grid, or is not as long as most vectors of the
table (of equally frequent lengths, the longest counts). Repeated rows and ids
all count. Components without variance are left out, so a table whose vectors
are all equal has none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from itemkin.session import checkpoint_root

#: Grid values stay below this, so that the sums of millions of them fit 64 bits.
GRID_LIMIT = 1 << 40
EPSILON = np.finfo(float).eps


class Whitening(NamedTuple):
    """What a task needs to whiten a vector, and how much the components explain."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float


def on_grid(vector: Column, steps: int = 1024, shift: int = 100_000) -> Column:
    """The entries of a vector as whole numbers ``floor(steps * entry) + shift``; null if one can't be."""
    entry = lambda c: F.floor(c.cast("double") * steps) + shift
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < GRID_LIMIT, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(vector, entry))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``vectors`` less the mean ``sums / n``, of which the whole part is taken off first and loses no digit."""
    whole = sums // n
    return (vectors - whole) - (sums - n * whole) / n


def _added(partial: DataFrame, kind: str) -> np.ndarray:
    """The sum of the matrices that the tasks made, of which ``partial`` has one row per task and matrix row.

    Numbers are sorted before they are added, so that a rerun gives the same last digits.
    """
    def total(rows: pa.Table) -> pa.Table:
        values = np.sort(_matrix(rows["total"].combine_chunks()), axis=0).sum(axis=0)
        return pa.table({"line": rows["line"][:1], "total": pa.array([values])})

    lines = partial.groupBy("line").applyInArrow(total, f"line int, total array<{kind}>").orderBy("line").collect()
    return np.array([line["total"] for line in lines])


def vector_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors in the only column of ``vectors``."""
    kind = vectors.schema[0].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.num_rows, _matrix(b.column(0)).sum(axis=0)) for b in batches if b.num_rows]
        if parts:
            n, total = sum(p[0] for p in parts), np.sum([p[1] for p in parts], axis=0)
            yield pa.RecordBatch.from_pydict({"line": pa.array([0], pa.int32()), "total": [np.append(total, n)]})

    added = _added(vectors.mapInArrow(add, f"line int, total array<{kind}>"), kind)
    return (int(added[0, -1]), added[0, :-1]) if len(added) else (0, np.zeros(0))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance matrix of ``n`` vectors with the given sums, centred before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0
        for batch in batches:
            if batch.num_rows:
                centred = _centred(_matrix(batch.column(0)), n, sums)
                products = products + centred.T @ centred
        if np.ndim(products):
            yield pa.RecordBatch.from_pydict({
                "line": pa.array(range(len(products)), pa.int32()), "total": list(products)})

    return _added(vectors.mapInArrow(multiply, "line int, total array<double>"), "double") / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix made tridiagonal."""
    a = np.array(matrix, float)
    reflections = []
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            below = a[i + 1:, i + 1:]
            p = below @ v
            w = 2 * (p - (v @ p) * v)
            below -= np.outer(v, w) + np.outer(w, v)
            a[i + 1:, i] -= 2 * v * (v @ a[i + 1:, i])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number of ``at``."""
    tiny = np.finfo(float).tiny / EPSILON * max(1.0, np.max(off * off, initial=0))
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, o in zip(diagonal, np.r_[0.0, off]):
        pivot = d - at - o * o / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)  # a zero counts as negative here and below
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, each halved in until no number lies between."""
    reach = np.r_[np.abs(off), 0] + np.r_[0, np.abs(off)]
    spare = 4 * EPSILON * np.max(np.abs(diagonal) + reach)
    low = np.full(count, np.min(diagonal - reach) - spare)
    high = np.full(count, np.max(diagonal + reach) + spare)
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = sturm_counts(diagonal, off, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solved(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of ``(T - shift) x = right`` by elimination with row swaps; pivots are ``least`` at least."""
    n = len(diagonal)
    d, above, second, x = diagonal - shift, np.r_[off, 0.0], np.zeros(n), right.copy()
    for i in range(n - 1):
        lower, below = off[i], d[i + 1]
        if abs(d[i]) >= abs(lower):
            d[i] = d[i] if abs(d[i]) > least else least
            factor = lower / d[i]
            d[i + 1] = below - factor * above[i]
        else:
            factor = d[i] / lower
            d[i], d[i + 1] = lower, above[i] - factor * below
            second[i], above[i], above[i + 1] = above[i + 1], below, -factor * above[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i]
        x[i + 1] -= factor * x[i]
    d[-1] = d[-1] if abs(d[-1]) > least else least
    for i in reversed(range(n)):
        x[i] -= (above[i] * x[i + 1] if i + 1 < n else 0) + (second[i] * x[i + 2] if i + 2 < n else 0)
        x[i] /= d[i]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, in falling order, and their unit vectors as rows."""
    diagonal, off, reflections = tridiagonal(matrix)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    values = largest_eigenvalues(diagonal, off, count)
    found = np.zeros((count, len(diagonal)))
    start = np.random.default_rng(0)
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i  # a gap ends the cluster of close eigenvalues
        x = start.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solved(diagonal, off, value, x / np.linalg.norm(x), EPSILON * size)
            for _ in range(2):
                x -= found[first:i].T @ (found[first:i] @ x)
        found[i] = x / np.linalg.norm(x)
    for i, v in reversed(list(enumerate(reflections))):
        found[:, i + 1:] -= 2 * np.outer(found[:, i + 1:] @ v, v)
    return values, found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening | None:
    """The leading components of the grid vectors in the only column of ``vectors``; None without rows."""
    n, sums = vector_sums(vectors)
    if n == 0:
        return None
    matrix = covariance(vectors, n, sums)
    values, components = leading_components(matrix, min(count, len(matrix)))
    varying = values > len(matrix) * EPSILON * np.trace(matrix)
    return Whitening(n, sums, values[varying], components[varying], float(np.trace(matrix)))


def whiten(table: DataFrame, vector: str, count: int = 8) -> tuple[DataFrame, Whitening | None, float]:
    """``table`` with a struct ``__white``, the fitted whitening, and how far the result is from white.

    ``__white`` has ``deviation``, the exact sum of ``(n * entry - sum)^2`` over the
    dimensions (null if beyond 64 bits), and ``values``, one number per component.
    The last result is the largest absolute entry of the measured covariance of
    ``values`` minus the identity matrix. Column ``vector`` holds grid vectors.
    """
    checkpoint_root(table.sparkSession)
    lengths = table.groupBy(F.size(vector).alias("size")).count().where("size > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    kept = table.where(F.size(vector) == (usual["size"] if usual else 0))
    model = fit_whitening(kept.select(vector), count)
    if model is None or not len(model.eigenvalues):
        empty = F.lit(None).cast("struct<deviation:bigint,values:array<double>>")
        return kept.where(F.lit(False)).drop(vector).withColumn("__white", empty), model, 0.0
    n, sums = model.n, model.sums
    projection = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    @F.arrow_udf("struct<deviation:bigint,values:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        centred = _centred(rows, n, sums)
        beyond = (centred ** 2).sum(axis=1) * float(n) ** 2 > 2.0 ** 63 * (1 - 1e-9)
        scaled = np.where(beyond[:, None], 0, n * rows - sums)
        return pa.StructArray.from_arrays([
            pa.array((scaled * scaled).sum(axis=1), mask=beyond),
            pa.array(list(centred @ projection), pa.list_(pa.float64()))], ["deviation", "values"])

    white = kept.withColumn("__white", project(vector)).drop(vector).checkpoint()
    values = white.select("__white.values")
    measured = covariance(values, *vector_sums(values))
    return white, model, float(np.abs(measured - np.eye(len(measured))).max())
