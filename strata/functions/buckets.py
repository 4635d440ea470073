"""Threshold buckets: the first matching rule wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import ColumnOrName, _col


def bucketize(c: ColumnOrName, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by ascending exclusive upper bounds: value < upper_bounds[i] gives labels[i].

    ``labels`` holds one more entry than ``upper_bounds``; the last label takes every
    other value, including null.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    value = _col(c)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])


def age_band(age: ColumnOrName) -> Column:
    """Age bands used for road users; null or negative ages are 'unknown'."""
    a = _col(age)
    return (
        F.when(a.isNull() | (a < 0), "unknown")
        .when(a < 18, "0-17")
        .when(a < 25, "18-24")
        .when(a < 35, "25-34")
        .when(a < 45, "35-44")
        .when(a < 55, "45-54")
        .when(a < 65, "55-64")
        .otherwise("65+")
    )
