"""Array expressions for latent vectors (``array<float>`` columns)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product in double, summed left to right over the components."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    """Euclidean length in double."""
    return F.sqrt(dot(a, a))
