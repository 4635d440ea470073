"""Rows near each other on the globe, and the reports built on them."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from strata.operators.nearby import EARTH_RADIUS_M, pairs_within
from strata.plans.sales import comparable_home_sales
from strata.plans.tables import PROPERTY_SALES


def metres(a, b):
    (y, x), (v, u) = [map(math.radians, p) for p in (a, b)]
    half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(half))


def test_pairs_match_brute_force_everywhere(spark):
    """Clusters in a town, at a pole and on both sides of the date line."""
    pick = random.Random(6)
    centres = [(48.85, 2.35), (89.995, 10.0), (10.0, 179.998), (10.0, -179.998), (-33.0, 0.0)]
    points = [(y + pick.uniform(-0.01, 0.01), x + pick.uniform(-0.01, 0.01) * (1 if abs(y) < 80 else 9000)) for y, x in centres for _ in range(30)]
    points = [(min(y, 90.0), (x + 180) % 360 - 180) for y, x in points]
    rows = [(i, y, x) for i, (y, x) in enumerate(points)] + [(900, None, 1.0), (901, float("nan"), 1.0)]
    left = spark.createDataFrame(rows, "a long, lat double, lon double")
    right = spark.createDataFrame(rows, "b long, y double, x double")
    found = pairs_within(left, right, ["lat", "lon", "y", "x"], 700, [F.expr("a < b")])
    want = {(i, j) for j, q in enumerate(points) for i, p in enumerate(points[:j]) if metres(p, q) <= 700}
    got = [(r.a, r.b) for r in found.collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_comparable_homes(spark):
    def home(sale, date, price, lat=48.85, kind="Maison", lon=2.35):
        return (sale, date, "1", "Vente", price * 100.0, 1, "road", "75001", "75101", "Town", "75", "p", kind, 100.0, 3, None, lon, lat)

    day = dt.date(2023, 6, 1)
    sales = [
        home("sold", day, 3000), home("same day", day, 9000), home("day before", day - dt.timedelta(1), 2000),
        home("year before", day - dt.timedelta(365), 2500, lat=48.8585), home("too long ago", day - dt.timedelta(366), 9000),
        home("too far", day - dt.timedelta(9), 9000, lat=48.8591), home("flat", day - dt.timedelta(9), 9000, kind="Appartement"),
        home("nowhere", day - dt.timedelta(9), 9000, lat=None),
    ]
    found = {r.id_mutation: r for r in comparable_home_sales(spark.createDataFrame(sales + sales[:3], PROPERTY_SALES)).collect()}
    assert found.keys() == {s[0] for s in sales} - {"nowhere"}
    assert tuple(found["sold"])[3:] == (3000.0, 2, 2250.0, 100 * 750 / 2250)
    assert tuple(found["too long ago"])[3:] == (9000.0, 0, None, None)


def test_pairs_of_homes_are_not_shuffled(spark):
    """Medians are taken where near homes meet; no join makes a row for each pair."""
    found = comparable_home_sales(spark.createDataFrame([], PROPERTY_SALES))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
