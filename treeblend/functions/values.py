"""Column checks and arithmetic on labels and feature arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite (never null)."""
    return F.coalesce(F.abs(col) < F.lit(INF), F.lit(False))


def all_finite(arr: Column) -> Column:
    """True when every element of the array is finite and non-null."""
    return F.coalesce(F.forall(arr, lambda v: is_finite(v)), F.lit(False))


def clean_features(features: Column, width: int) -> Column:
    """Exactly ``width`` elements, each finite and non-null."""
    return F.coalesce(F.size(features) == F.lit(width), F.lit(False)) & all_finite(features)


def clean_example(label: Column, features: Column, width: int) -> Column:
    """A usable training example: finite label and a clean feature array."""
    return is_finite(label) & clean_features(features, width)


def scaled(features: Column, scales: Column) -> Column:
    """Divide feature j by scales[j]; a scale of 0 (or a missing one) leaves it unchanged."""
    return F.transform(
        features,
        lambda v, i: F.when(F.coalesce(scales[i], F.lit(0.0)) == 0.0, v).otherwise(v / scales[i]),
    )


def scales_literal(values) -> Column:
    """A literal array<double> of per-feature scales."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def half_squared_error(label: Column, prediction: Column) -> Column:
    return F.pow(label - prediction, 2) / 2.0


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
