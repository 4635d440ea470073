"""Trip jobs on hand-built trips with boundary values."""

from __future__ import annotations

import datetime as dt

import numpy as np

from strata.plans import trips as t
from strata.plans.tables import TRIPS, ZONES


def _trip(pick, drop, dist, fare, total, pu=1, do=2, tip=0.0, pay=1, passengers=1):
    return (1, pick, drop, passengers, dist, 1, "N", pu, do, pay, fare, 0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0)


T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_enrich_and_clean_boundaries(spark):
    km2 = 2 / 1.60934
    rows = [
        _trip(T0, _at(2), 1.0, 5.0, 6.0),              # 2 seconds -> 0.0 minutes: removed
        _trip(T0, _at(180 * 60), 1.0, 5.0, 6.0),       # exactly 180 minutes: removed
        _trip(T0, _at(179 * 60), km2, 5.0, 6.0),       # exactly 2 km: medium
        _trip(T0, _at(600), 0.0, 5.0, 6.0),            # zero distance: null fare per km, removed
        _trip(T0, _at(600), 10.0, -5.0, -6.0),         # refund: removed
        _trip(T0, _at(-60), 1.0, 5.0, 6.0),            # drop-off before pickup: removed
    ]
    enriched = t.enrich_trips(spark.createDataFrame(rows, TRIPS)).collect()
    assert [e.duration_min for e in enriched] == [0.0, 180.0, 179.0, 10.0, 10.0, -1.0]
    assert [e.distance_class for e in enriched] == ["short", "short", "medium", "short", "long", "short"]
    assert enriched[3].fare_per_km is None
    kept = t.clean_trips(t.enrich_trips(spark.createDataFrame(rows, TRIPS))).collect()
    assert [k.duration_min for k in kept] == [179.0]


def test_daily_trend_with_a_missing_day(spark):
    days = [1, 2, 4, 5, 6, 7, 8, 9, 10]
    rows = [_trip(dt.datetime(2024, 1, d, 12), dt.datetime(2024, 1, d, 12, 20), 1.0, 10.0, 10.0 * d) for d in days]
    rows.append(_trip(dt.datetime(2024, 2, 1, 0), dt.datetime(2024, 2, 1, 0, 5), 1.0, 10.0, 99.0))  # outside
    raw = spark.createDataFrame(rows, TRIPS)
    trend = t.daily_revenue_trend(raw).collect()
    assert [x.revenue for x in trend] == [10.0 * d for d in days]
    assert trend[0].prev_revenue is None and trend[0].change_pct is None
    assert trend[2].change == 20.0 and trend[2].change_pct == 100.0
    assert trend[7].avg7 == round(sum(10.0 * d for d in days[1:8]) / 7, 2)
    calendar = t.daily_revenue_range_average(raw).collect()
    # on 2024-01-08 the calendar window 01-02 .. 01-08 holds 6 days (01-03 is missing)
    assert calendar[6].day == dt.date(2024, 1, 8) and calendar[6].days_in_window == 6
    assert calendar[6].avg7_calendar == round(sum(10.0 * d for d in [2, 4, 5, 6, 7, 8]) / 6, 2)


def test_top_trips_share_uses_the_whole_zone(spark):
    rows = [_trip(_at(i), _at(i + 600), 1.0, 1.0, float(v), pu=7) for i, v in enumerate([50, 40, 30, 20, 10])]
    rows.append(_trip(_at(99), _at(700), 1.0, 1.0, 50.0, pu=7))  # a genuine tie on total
    zones = spark.createDataFrame([(7, "B", "Z", "Core")], ZONES)
    got = t.top_trips_per_zone(spark.createDataFrame(rows, TRIPS), zones).orderBy("rank").collect()
    assert [(g.rank, g.total_amount, g.share_pct) for g in got] == [(1, 50.0, 25.0), (2, 50.0, 25.0), (3, 40.0, 20.0)]
    assert got[0].tpep_pickup_datetime < got[1].tpep_pickup_datetime


def test_fare_anomalies_match_numpy_percentiles(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        miles = float(rng.choice([0.5, 3.0, 9.0]))
        fare = float(np.round(rng.lognormal(2.0, 0.6), 2))
        rows.append(_trip(_at(i), _at(i + 900), miles, fare, fare + 1))
    clean = t.clean_trips(t.enrich_trips(spark.createDataFrame(rows, TRIPS)))
    pdf = clean.select("distance_class", "fare_per_km").toPandas()
    expected = 0
    for _, g in pdf.groupby("distance_class"):
        q1, q3 = np.percentile(g.fare_per_km, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected += int(((g.fare_per_km < lo - 1e-9) | (g.fare_per_km > hi + 1e-9)).sum())
    got = t.fare_anomalies(clean).collect()
    assert len(got) == expected
    assert {g.side for g in got} <= {"low", "high"}


def test_longest_trip_row_keeps_its_own_total(spark):
    rows = [_trip(_at(0), _at(60), 30.0, 5.0, 7.0), _trip(_at(0), _at(60), 30.0, 5.0, 7.0),
            _trip(_at(5), _at(60), 3.0, 500.0, 900.0), _trip(_at(9), _at(60), 40.0, 5.0, 8.0, passengers=0)]
    got = [tuple(x) for x in t.longest_trip_row(spark.createDataFrame(rows, TRIPS)).collect()]
    assert got == [(30.0, _at(0), 7.0)]


def test_fill_defaults_only_touches_nulls(spark):
    row = list(_trip(_at(0), _at(60), 1.0, 5.0, 6.0))
    row[3] = None
    row[5] = None
    row[6] = None
    row[17] = None
    row[18] = None
    got = t.fill_unmetered_defaults(spark.createDataFrame([tuple(row), _trip(_at(0), _at(60), 1.0, 5.0, 6.0, passengers=3)], TRIPS)).collect()
    assert (got[0].passenger_count, got[0].RatecodeID, got[0].store_and_fwd_flag, got[0].congestion_surcharge,
            got[0].Airport_fee) == (1, 99, "N", 0.0, 0.0)
    assert got[1].passenger_count == 3 and got[1].congestion_surcharge == 2.5


def test_summary_quartiles_are_actual_values_within_rank_tolerance(spark, tables_small):
    raw = t.read_trips(spark, tables_small)
    summary = {r.summary: r for r in t.trip_summary_quartiles(raw).collect()}
    assert list(summary) == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    pdf = raw.select("trip_distance", "fare_amount", "total_amount").toPandas()
    for col in pdf.columns:
        values = np.sort(pdf[col].dropna().to_numpy())
        n = len(values)
        for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            v = getattr(summary[label], col)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            target = int(np.ceil(q * n))
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1
