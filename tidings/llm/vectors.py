"""Conditions and measures on embedding columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components present and finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors in double precision."""
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))
