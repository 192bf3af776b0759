"""Dense-vector algebra on ``ARRAY<DOUBLE>`` columns.

Null handling is by construction: ``zip_with`` pads the shorter array with nulls and a
null term makes the fold null, so a null vector, a null element or a length mismatch
all give a null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    return _fold_sum(F.zip_with(a, b, lambda x, y: x * y))


def sum_squares(a: Column) -> Column:
    return _fold_sum(F.transform(a, lambda x: x * x))


def norm(a: Column) -> Column:
    return F.sqrt(sum_squares(a))


def cosine(a: Column, b: Column) -> Column:
    """Dot product over both L2 norms; null when either norm is zero."""
    denom = norm(a) * norm(b)
    return F.when(denom != 0, dot(a, b) / denom)


def squared_distance(a: Column, b: Column) -> Column:
    return _fold_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def as_doubles(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def has_null(a: Column) -> Column:
    return F.exists(a, lambda x: x.isNull())


def all_finite(a: Column) -> Column:
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
