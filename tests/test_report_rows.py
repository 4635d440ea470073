"""Reports on a few rows, against results worked out by hand; several means are exact ties."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import ratings, sales, trip_sql, trips
from strata.plans.tables import  PROPERTY_SALES, TRIPS, ZONES

WEDNESDAY, SATURDAY = dt.datetime(2024, 1, 10, 8), dt.datetime(2024, 2, 3, 23)


def rows(df):
    return [tuple(r) for r in df.collect()]


def trip(pick, seconds, pickup, dropoff, total, tip, payment=1):
    drop = pick + dt.timedelta(seconds=seconds)
    return (1, pick, drop, 1, 5.0, 1, "N", pickup, dropoff, payment, 9.0, 0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0)


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(
        [
            trip(WEDNESDAY, 600, 1, 2, 20.0, 1.0),
            trip(WEDNESDAY, 618, 1, 2, 30.0, 2.01),  # mean tip 1.505, mean duration 10.15
            trip(SATURDAY, 1800, 2, 1, 100.0, 1.51),
            trip(WEDNESDAY, 300, 3, 1, 7.0, 0.0, payment=2),  # a zone that is not in the lookup
        ],
        TRIPS,
    )


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(1, "North", "One", "x"), (2, "North", "Two", "x")], ZONES)


def test_zone_reports(raw, zones):
    stats = trips.zone_stats(trips.clean_trips(trips.enrich_trips(raw)), zones)
    one, two = (1, "North", "One", 2, 50.0, 1.51, 10.2), (2, "North", "Two", 1, 100.0, 1.51, 30.0)
    other = (3, None, None, 1, 7.0, 0.0, 5.0)
    assert sorted(rows(stats)) == [one, two, other]
    assert rows(trips.top_zones_by_revenue(stats)) == [two, one, other]
    assert rows(trips.top_zones_by_tip(stats, min_trips=2)) == [one]
    assert rows(trips.rank_zones_by_tip(stats)) == [(1, "One", 2, 1.51, 1), (2, "Two", 1, 1.51, 1), (3, None, 1, 0.0, 3)]
    assert sorted(rows(trips.zone_revenue_share(raw, zones))) == [
        (1, "North", "One", 2, 50.0, 33.333), (2, "North", "Two", 1, 100.0, 66.667),
    ]


def test_route_and_time_reports(raw, zones):
    clean = trips.clean_trips(trips.enrich_trips(raw))
    assert rows(trips.top_routes(clean, zones)) == [
        (1, 2, "North", "One", "North", "Two", 2, 50.0),
        (2, 1, "North", "Two", "North", "One", 1, 100.0),
        (3, 1, None, None, "North", "One", 1, 7.0),
    ]
    assert rows(trips.monthly_revenue_trend(clean)) == [
        (dt.date(2024, 1, 1), 3, 57.0, None, None), (dt.date(2024, 2, 1), 1, 100.0, 57.0, 75.4),
    ]
    assert sorted(rows(trips.trips_by_hour_weekday(clean))) == [(4, 8, 3, 57.0, 8.4), (7, 23, 1, 100.0, 30.0)]


def test_sql_queries_and_their_frame_forms(spark, raw, zones):
    trip_sql.register_views(spark, raw, zones)
    cards = rows(spark.sql(trip_sql.CARD_TRIPS_QUERY))
    assert sorted(cards) == [(WEDNESDAY, 5.0, 20.0), (WEDNESDAY, 5.0, 30.0), (SATURDAY, 5.0, 100.0)]
    assert sorted(rows(trip_sql.card_trips_frame(raw))) == sorted(cards)
    revenue = rows(spark.sql(trip_sql.ZONE_REVENUE_QUERY))
    assert revenue == [(2, 1, 100.0), (1, 2, 50.0), (3, 1, 7.0)]
    assert rows(trip_sql.zone_revenue_frame(raw)) == revenue
    assert rows(spark.sql(trip_sql.HOURLY_TIPS_QUERY)) == [(8, 2, 1.51), (23, 1, 1.51)]


def test_property_price_reports(spark):
    clean = spark.createDataFrame(
        [
            ("Maison", 2000.0, "01", "A", dt.date(2023, 3, 1)),
            ("Maison", 2001.0, "01", "A", dt.date(2023, 3, 31)),
            ("Appartement", 3000.0, "02", "B", dt.date(2023, 4, 1)),
            ("Appartement", 3000.0, "03", "C", dt.date(2022, 4, 1)),
        ],
        "type_local string, price_m2 double, code_commune string, nom_commune string, date_mutation date",
    )
    assert rows(sales.price_by_property_type(clean)) == [("Appartement", 2, 3000.0), ("Maison", 2, 2001.0)]
    assert rows(sales.rank_towns_by_price(clean)) == [
        ("02", "B", 1, 3000.0, 1), ("03", "C", 1, 3000.0, 1), ("01", "A", 2, 2001.0, 3),
    ]
    assert rows(sales.monthly_price_trend(clean)) == [
        (dt.date(2022, 4, 1), 1, 3000.0, None, None),
        (dt.date(2023, 3, 1), 2, 2001.0, 3000.0, -33.3),
        (dt.date(2023, 4, 1), 1, 3000.0, 2001.0, 49.9),
    ]


def test_whole_property_sales(spark):
    """Each sale is kept or refused with all its lots."""
    day, next_day = dt.date(2023, 5, 1), dt.date(2023, 5, 2)

    def lot(sale, kind, area, price=300_000.0, date=day, parcel="a"):
        return (sale, date, "1", "Vente", price, 1, "road", "75001", "75101", "Town", "75", parcel, kind, area, 3, None, 2.3, 48.8)

    lots = [
        lot("two homes", "Appartement", 60.0), lot("two homes", "Appartement", 60.0), lot("two homes", "Maison", 40.0),  # one copy
        lot("two homes", "Dépendance", None), lot("two homes", None, None, price=None),
        lot("shop too", "Appartement", 60.0), lot("shop too", "Local commercial", 50.0),
        lot("no area", "Maison", 100.0), lot("no area", "Maison", 0.0),
        lot("NaN area", "Maison", 100.0), lot("NaN area", "Maison", float("nan")),
        lot("two prices", "Maison", 100.0), lot("two prices", "Maison", 50.0, price=310_000.0),
        lot("two days", "Maison", 100.0), lot("two days", "Maison", 50.0, date=next_day),
        lot("land", None, None), lot("too cheap", "Maison", 400.0), lot("tie", "Maison", 80.0, price=200_040.0),
    ]
    found = sales.property_sale_totals(spark.createDataFrame(lots, PROPERTY_SALES))
    assert sorted(rows(found)) == [("tie", day, 1, 1, 80.0, 200_040.0, 2501.0), ("two homes", day, 4, 2, 100.0, 300_000.0, 3000.0)]


def test_user_retention(spark):
    month = 2_592_000
    ratings_table = spark.createDataFrame(
        [(1, 0), (1, 5), (1, month), (1, 3 * month), (2, 10), (2, 2 * month + 10), (3, 3 * month - 1)], "userId long, timestamp long"
    )
    # the third user's first period has not ended by the latest rating, nor has the last one of the others
    assert sorted(rows(ratings.user_retention(ratings_table))) == [(1970, 0, 2, 2, 1.0), (1970, 1, 2, 1, 0.5)]


def test_duration_outliers(spark):
    usual = [trip(WEDNESDAY, seconds, 1, 2, 20.0, 1.0) for seconds in (600, 620, 640, 660)]
    odd = [trip(WEDNESDAY, seconds, 1, 2, 20.0, 1.0) for seconds in (-60, 9000, 9000)]
    found = trips.trip_duration_outliers(trips.enrich_trips(spark.createDataFrame(usual + odd + [trip(SATURDAY, 0, 3, 1, 7.0, 0.0)], TRIPS)))
    # durations -60, 600, 620, 640, 660, 9000, 9000: quartiles 610 and 4830
    assert sorted((r.duration_s, r.low_fence_s, r.high_fence_s, r.side) for r in found.collect()) == []
    # with the usual trips three times they are 610 and 660
    found = trips.trip_duration_outliers(trips.enrich_trips(spark.createDataFrame(usual * 3 + odd, TRIPS)))
    assert sorted((r.duration_s, r.low_fence_s, r.high_fence_s, r.side) for r in found.collect()) == [
        (-60, 535.0, 735.0, "low"), (9000, 535.0, 735.0, "high"), (9000, 535.0, 735.0, "high"),
    ]
