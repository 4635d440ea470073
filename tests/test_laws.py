"""Totals that must reconcile with the raw tables, checked on the odd table set."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import ratings, trips


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_trip_counts_add_up_to_the_raw_rows(spark, tables_odd):
    raw = trips.read_trips(spark, tables_odd).count()
    assert _total(trips.borough_revenue_from_tables(spark, tables_odd), "n_trips") == raw
    assert _total(trips.trips_zone_full_outer_from_tables(spark, tables_odd), "n_trips") == raw
    assert _total(trips.trip_payment_counts_from_tables(spark, tables_odd), "n_trips") == raw


def test_rating_reports_add_up_to_the_clean_ratings(spark, tables_odd):
    clean = ratings.clean_ratings_from_tables(spark, tables_odd).count()
    assert _total(ratings.user_activity_from_tables(spark, tables_odd), "n_ratings") == clean
    assert _total(ratings.ratings_by_year_from_tables(spark, tables_odd), "n_ratings") == clean
    funnel = ratings.ratings_cleaning_funnel_from_tables(spark, tables_odd).collect()
    assert funnel[-1].rows_out == clean
