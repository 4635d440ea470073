"""Column helpers on hand-built rows, including awkward values."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from strata.functions import (
    age_band,
    bucketize,
    duration_minutes,
    epoch_utc_year,
    exact_mean,
    half_away_ratio,
    round_half_away,
    scaled_long,
    space_words,
    split_list,
)


def test_half_away_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(845, 200), (-845, 200), (1, 3), (2, 3), (5, 0), (None, 4), (7, -2)], "n long, d long")
    got = [r.q for r in df.select(half_away_ratio("n", "d", 2).alias("q")).collect()]
    assert got == [4.23, -4.23, 0.33, 0.67, None, None, -3.5]


def test_half_away_ratio_narrow_and_column_forms_agree(spark):
    df = spark.createDataFrame([(n, 60) for n in range(-400, 400, 7)], "n long, d long")
    rows = df.select(
        half_away_ratio("n", "d", 1, wide=False).alias("a"),
        half_away_ratio(F.col("n"), F.col("d"), 1).alias("b"),
    ).collect()
    assert all(r.a == r.b for r in rows)


def test_exact_mean_of_4_225_is_4_23(spark):
    # three ratings 4.0, 4.5, 4.175 would not be half stars; use units directly: mean 4.225
    df = spark.createDataFrame([(845, 2)], "units long, n long")
    assert df.select(exact_mean("units", "n", 2, 2).alias("m")).first().m == 4.23


def test_round_half_away_per_row(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,), (float("nan"),), (None,)], "x double")
    got = [r.y for r in df.select(round_half_away("x", 0).alias("y")).collect()]
    assert got[:2] == [3.0, -3.0]
    assert got[4] != got[4]  # NaN passes through
    assert got[5] is None
    assert [r.y for r in df.select(round_half_away(F.col("x"), 2).alias("y")).collect()][2] == 0.13


def test_scaled_long_recovers_cents(spark):
    df = spark.createDataFrame([(12.35,), (-0.07,), (1234567.89,), (0.1 + 0.2,)], "x double")
    assert [r.c for r in df.select(scaled_long("x", 2).alias("c")).collect()] == [1235, -7, 123456789, 30]


def test_epoch_year_is_utc_at_new_year(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1609459199,), (1609459200,), (-1,)], "ts long")
        got = [r.y for r in df.select(epoch_utc_year("ts").alias("y")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [2020, 2021, 1969]


def test_duration_is_wall_clock_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30)),
             (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 2)),
             (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2023, 12, 31, 23, 59, 57))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [r.m for r in df.select(duration_minutes("a", "b").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [120.0, 0.0, -0.1]


def test_bucketize_boundaries_and_null(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (7.99,), (8.0,), (None,)], "km double")
    got = [r.c for r in df.select(bucketize("km", [2.0, 8.0], ["short", "medium", "long"]).alias("c")).collect()]
    assert got == ["short", "medium", "medium", "long", "long"]


def test_split_list_keeps_pieces_as_given(spark):
    df = spark.createDataFrame([("A|B||a b|A",), (None,), ("(no genres listed)",)], "g string")
    got = [r.l for r in df.select(split_list("g", "|").alias("l")).collect()]
    assert got == [["A", "B", "", "a b", "A"], None, ["(no genres listed)"]]


def test_space_words_only_splits_on_spaces(spark):
    df = spark.createDataFrame([("  Night, night\tNight  ",)], "t string")
    assert df.select(space_words("t").alias("w")).first().w == ["Night,", "night\tNight"]


def test_age_band(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (17,), (18,), (64,), (65,)], "a long")
    got = [r.b for r in df.select(age_band("a").alias("b")).collect()]
    assert got == ["unknown", "unknown", "0-17", "0-17", "18-24", "55-64", "65+"]


def test_cleaning_funnel_counts_first_failing_step(spark):
    from strata.operators.cleaning import cleaning_funnel

    df = spark.createDataFrame([(1.0, 5.0), (None, 5.0), (-1.0, 5.0), (2.0, None), (3.0, 0.0)], "fare double, km double")
    got = [tuple(r) for r in cleaning_funnel(df, [("has_fare", "fare IS NOT NULL"), ("fare_ok", F.col("fare") >= 0),
                                                 ("km_ok", "km > 0")]).collect()]
    assert got == [(1, "has_fare", 5, 4, 1), (2, "fare_ok", 4, 3, 1), (3, "km_ok", 3, 1, 2)]


def test_half_away_ratio_matches_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6).filter(lambda d: d != 0)),
        min_size=1, max_size=300,
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n long, d long")
        got = [r.q for r in df.select(half_away_ratio("n", "d", 2).alias("q")).collect()]
        for (n, d), q in zip(rows, got):
            scaled = Fraction(n, d) * 100
            magnitude = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
            expected = (magnitude if scaled >= 0 else -magnitude) / 100
            assert q == expected, (n, d, q, expected)
            exact = Fraction(n, d)
            as_decimal = (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP
            )
            assert q == float(as_decimal), (n, d, q, as_decimal)

    check()


def test_apply_udf_runs_a_user_function_batch_wise(spark):
    from pyspark.sql.types import StringType

    from strata.functions.udf import apply_udf, split_release_year

    def initials(first: pd.Series, last: pd.Series) -> pd.Series:
        return first.str[0] + last.str[0]

    df = spark.createDataFrame([("Ada", "Lovelace"), ("Alan", "Turing")], "first string, last string")
    out = apply_udf(df, initials, ["first", "last"], StringType(), "initials")
    assert [r.initials for r in out.collect()] == ["AL", "AT"]
    assert split_release_year("War (1914) (2001) ") == (2001, "War (1914)")
    assert split_release_year("  No year  ") == (None, "No year")
    assert split_release_year(None) == (None, None)
