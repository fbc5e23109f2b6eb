"""Column expressions over numeric arrays, kept inside Spark's own expression engine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def first_argmax(arr: Column) -> Column:
    """0-based index of the largest element; the lowest index wins ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def exp_all(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.exp(x))


def norm(arr: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def entropy(p: Column) -> Column:
    """−Σ p·ln p with 0·ln 0 = 0."""
    return -F.aggregate(p, F.lit(0.0), lambda acc, x: acc + F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0)))


def identity_matrix(d: Column, scale: Column) -> Column:
    """A d×d matrix (array of rows) with ``scale`` on the diagonal."""
    idx = F.sequence(F.lit(0), d - 1)
    return F.transform(idx, lambda i: F.transform(idx, lambda j: F.when(i == j, scale).otherwise(F.lit(0.0))))
