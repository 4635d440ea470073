"""Corrected trip months, the daily zone report that follows them, and trips on the road."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from strata.plans import trip_ingest as ingest
from strata.plans.tables import TRIPS, ZONES
from strata.sources.files import replace_partition

T = dt.datetime


def trip(start: dt.datetime, minutes: float = 10, zone: int = 1, total: float = 12.0, distance: float = 3.0):
    """A made-up card trip."""
    end = start + dt.timedelta(minutes=minutes)
    return (1, start, end, 1, distance, 1, "N", zone, 2, 1, 9.0, 0.0, 0.5, 1.5, 0.0, 1.0, total, 0.0, 0.0)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIPS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(folder, part):
    """Data files of a partition with the time and size of each."""
    return {p: (os.stat(p).st_mtime_ns, os.stat(p).st_size) for p in glob.glob(f"{folder}/{part}/*.parquet")}


@pytest.fixture
def silver(spark, scratch):
    """Three months of trips, each from its own file."""
    paths = []
    for month in (1, 2, 3):
        paths.append(f"{scratch}/{month}.parquet")
        frame(spark, [trip(T(2024, month, 5, 8)), trip(T(2024, month, 6, 8), zone=2)]).write.parquet(paths[-1])
    ingest.ingest_trip_months(spark, paths, f"{scratch}/silver")
    return f"{scratch}/silver"


def test_a_corrected_month_replaces_its_own_rows_only(spark, silver, scratch):
    others = ["pickup_year=2024/pickup_month=1", "pickup_year=2024/pickup_month=3"]
    before = [files(silver, part) for part in others]
    assert all(before)
    kept, stray = trip(T(2024, 2, 7, 9), total=20.0), trip(T(2024, 3, 1, 0), minutes=0)
    long, still = trip(T(2024, 2, 8, 9), minutes=500), trip(T(2024, 2, 9, 9), distance=0.0)
    delivered = frame(spark, [kept, kept, stray, long, long, still])
    results = []
    for _ in range(2):  # the same file twice
        table = ingest.redeliver_trip_month(spark, delivered, silver, f"{scratch}/refused", 2024, 2)
        refused = spark.read.parquet(f"{scratch}/refused")
        results.append((rows(table), rows(refused)))
        assert delivered.count() == 2 + refused.count()  # the accepted trip came twice
    assert results[0] == results[1]
    table, refused = results[0]
    assert sorted((r[-1], r[1].day, r[16]) for r in table) == [(1, 5, 12.0), (1, 6, 12.0), (2, 7, 20.0), (3, 5, 12.0), (3, 6, 12.0)]
    assert sorted((r[1], r[19]) for r in refused) == [
        (T(2024, 2, 8, 9), "unclean"), (T(2024, 2, 8, 9), "unclean"), (T(2024, 2, 9, 9), "unclean"), (T(2024, 3, 1, 0), "other_month"),
    ]
    assert [files(silver, part) for part in others] == before


def test_a_month_can_lose_all_its_trips(spark, silver, scratch):
    nothing = frame(spark, [])
    table = ingest.redeliver_trip_month(spark, nothing, silver, f"{scratch}/refused", 2024, 2)
    assert {r.pickup_month for r in table.collect()} == {1, 3}
    assert ingest.redeliver_trip_month(spark, frame(spark, [trip(T(2024, 2, 1))]), silver, f"{scratch}/refused", 2024, 2).count() == 5


def test_daily_report_follows_the_corrected_month(spark, silver, scratch):
    zones = spark.createDataFrame([(1, "North", "One", "x")], ZONES)
    gold = f"{scratch}/gold"
    assert rows(ingest.build_zone_days(spark, silver, zones, gold))[0] == (dt.date(2024, 1, 5), 1, "North", "One", 1, 12.0, 1.5)
    january = files(gold, "year=2024/month=1")
    delivered = frame(spark, [trip(T(2024, 2, 5, 8), zone=2, total=0.1), trip(T(2024, 2, 5, 9), zone=2, total=0.2)])
    ingest.redeliver_trip_month(spark, delivered, silver, f"{scratch}/refused", 2024, 2)
    for _ in range(2):
        fresh = ingest.refresh_zone_days(spark, silver, zones, gold, 2024, 2)
        assert rows(fresh) == rows(ingest.zone_days(ingest.read_silver_trips(spark, silver), zones))
        assert [tuple(r) for r in fresh.where("month(day) = 2").collect()] == [(dt.date(2024, 2, 5), 2, None, None, 2, 0.3, 3.0)]
    assert january and files(gold, "year=2024/month=1") == january


def test_a_partition_begins_a_table(spark, scratch):
    replace_partition(spark.range(3), f"{scratch}/t", {"part": 7})
    assert rows(spark.read.parquet(f"{scratch}/t")) == [(0, 7), (1, 7), (2, 7)]


def test_trips_on_the_road(spark):
    at = lambda hour, minute, day=1: T(2024, 1, day, hour, minute)
    found = ingest.hourly_trips_in_progress(
        frame(
            spark,
            [
                trip(at(8, 10), 20), trip(at(8, 30), 10),  # the second begins as the first ends
                trip(at(9, 50), 30), trip(at(9, 55), 5), trip(at(10, 5), 5),
                trip(at(23, 30), 170), trip(at(23, 40), 20),  # one runs past midnight, through a quiet hour
            ],
        )
    )
    assert sorted(map(tuple, found.collect())) == [
        (at(8, 0), 2, 1, at(8, 10)),
        (at(9, 0), 2, 2, at(9, 55)),
        (at(10, 0), 1, 2, at(10, 5)),
        (at(23, 0), 2, 2, at(23, 40)),
        (at(0, 0, 2), 0, 1, at(0, 0, 2)),
        (at(1, 0, 2), 0, 1, at(1, 0, 2)),
        (at(2, 0, 2), 0, 1, at(2, 0, 2)),
    ]


def test_forecast_uses_the_past_only(spark):
    """A zone with a trip every Monday at 8, and another that begins in the week of the forecast."""
    mondays = [trip(T(2024, 3, day, 8, 15)) for day in (4, 11, 18)]
    week = [trip(T(2024, 3, 25, 8, 5)), trip(T(2024, 3, 25, 8, 6)), trip(T(2024, 3, 26, 9), zone=2)]
    known = ingest.zone_demand_forecast(ingest.silver_rows(frame(spark, mondays + week))).collect()
    assert len(known) == 168 and {r.PULocationID for r in known} == {1}
    busy = [r for r in known if r.n_trips or r.predicted_trips]
    assert [(r.hour_start, r.n_trips) for r in busy] == [(T(2024, 3, 25, 8), 2)]
    assert abs(busy[0].predicted_trips - 3 / (496 / 168)) < 1e-9  # three trips since the first one, 496 hours earlier
    without = ingest.zone_demand_forecast(ingest.silver_rows(frame(spark, mondays))).collect()
    assert {r.hour_start: r.predicted_trips for r in without} == {r.hour_start: r.predicted_trips for r in known}
