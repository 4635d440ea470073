"""Rows that lie close to each other on the globe."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in metres along the great circle between two points in degrees, on a sphere."""
    half = "power(sin(radians({b} - {a}) / 2), 2)"
    part = f"{half.format(a=lat_a, b=lat_b)} + cos(radians({lat_a})) * cos(radians({lat_b})) * {half.format(a=lon_a, b=lon_b)}"
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(least(1D, sqrt({part})))")


def great_circle_between(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """The same distance for arrays of points in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    part = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(part)))


CUBE = ["__x", "__y", "__z"]


def _in_cubes(rows: DataFrame, lat: str, lon: str, edge: float, reach: float = 0) -> DataFrame:
    """Put each point of the globe into its cube, and copy it to all others that hold points within ``reach``.

    Only cubes that the surface of the globe passes through are used.  ``reach`` is at most ``edge``.
    Rows with a null or NaN coordinate are left out.
    """
    known = rows.where(f"NOT isnan({lat}) AND NOT isnan({lon}) AND {lat} IS NOT NULL AND {lon} IS NOT NULL")
    axes = (f"cos(radians({lat})) * cos(radians({lon}))", f"cos(radians({lat})) * sin(radians({lon}))", f"sin(radians({lat}))")
    at = {f"{name}_at": F.expr(f"{EARTH_RADIUS_M} * {axis} / {float(edge)!r}") for name, axis in zip(CUBE, axes)}  # in edges
    if not reach:
        return known.withColumns({name: F.floor(place).cast("int") for name, place in zip(CUBE, at.values())})
    near = known.withColumns(at)
    for name in CUBE:
        near = near.withColumn(name, F.explode(F.expr(f"transform(array(-1, 0, 1), step -> CAST(floor({name}_at) AS INT) + step)")))
    total = lambda part: " + ".join(f"power({part.format(name)}, 2)" for name in CUBE)
    gap, radius = "greatest({0} - {0}_at, {0}_at - {0} - 1, 0)", EARTH_RADIUS_M / edge
    near = near.where(f"{total(gap)} <= {(reach / edge * (1 + 1e-6)) ** 2!r}D")
    near = near.where(f"{total('greatest({0}, -{0} - 1)')} <= {(radius * (1 + 1e-9)) ** 2!r}D")
    near = near.where(f"{total('greatest({0} + 1, -{0})')} >= {(radius * (1 - 1e-9)) ** 2!r}D")
    return near.drop(*at)


def summarise_nearby(
    left: DataFrame, right: DataFrame, places: Sequence[str], metres: float, on: Sequence[str],
    summary: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """Summarise what lies near each row where the rows meet, so that pairs are never shuffled.

    ``summary`` gets rows of ``left``, and the rows of ``right`` that are equal in the columns ``on`` and
    may be near.  It has to leave out those more than ``metres`` away.  Each left row comes once,
    with all right rows near it.  Space is cut as in :func:`pairs_within`.
    """
    left = _in_cubes(left, *places[:2], 4 * metres)
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # both may come from one table
    right = _in_cubes(right, *places[2:], 4 * metres, metres)

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        return summary(some, others) if some.num_rows else pa.table({})

    return left.groupBy(*on, *CUBE).cogroup(right.groupBy(*on, *CUBE)).applyInArrow(run, schema)


def pairs_within(left: DataFrame, right: DataFrame, places: Sequence[str], metres: float, on: Sequence[Column] = ()) -> DataFrame:
    """Join rows of ``left`` and ``right`` that lie at most ``metres`` apart, adding ``distance_m``.

    ``places`` names latitude and longitude (degrees) of the left and then of the right rows; all
    column names must differ.  ``on`` holds further conditions between the two.  Rows with a null or
    NaN coordinate are near nothing.

    Space is cut into cubes, so that near rows are in the same or in touching cubes, also at the poles
    and across the date line.  Left rows are copied to the cubes within reach and meet the right
    rows there, through an ordinary join on the cube.
    """
    pairs = _in_cubes(left, *places[:2], 2 * metres, metres).join(_in_cubes(right, *places[2:], 2 * metres), CUBE)
    for condition in on:
        pairs = pairs.where(condition)
    return pairs.drop(*CUBE).withColumn("distance_m", great_circle_m(*places)).where(F.col("distance_m") <= metres)
