"""Least squares against numpy, and the recommender by its properties and held-out error."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.ml import fit_als, held_out_flag
from strata.plans import models
from strata.plans.ratings import clean_ratings_from_tables
from strata.plans.trips import read_trips, tip_training_rows


def test_exact_linear_relation_is_recovered(spark):
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(400):
        d, f, p, pay = rng.uniform(0.5, 20), rng.uniform(3, 150), int(rng.integers(1, 5)), int(rng.integers(1, 3))
        rows.append((float(d), float(f), p, pay, 0.5 + 0.1 * d + 0.15 * f + 0.05 * p - 1.0 * pay))
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double, passenger_count long, payment_type long, tip_amount double")
    out = models.tip_regression(df)[0].first()
    assert out.intercept == pytest.approx(0.5, abs=1e-6)
    assert (out.coef_distance, out.coef_fare, out.coef_passengers, out.coef_payment) == pytest.approx(
        (0.1, 0.15, 0.05, -1.0), abs=1e-6)
    assert out.rmse == pytest.approx(0.0, abs=1e-6) and out.r2 == pytest.approx(1.0, abs=1e-9)


def test_tip_model_solves_least_squares_on_training_rows(spark, tables_small):
    rows = tip_training_rows(read_trips(spark, tables_small))
    summary, held_out = models.tip_regression(rows)
    out = summary.first()
    data = rows.select(*[F.col(c).cast("double") for c in rows.columns])
    flagged = data.withColumn("h", held_out_flag(data)).toPandas()
    train, test = flagged[~flagged.h], flagged[flagged.h]
    cols = models.TIP_FEATURES
    x = np.column_stack([np.ones(len(train)), train[cols].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, train["tip_amount"].to_numpy(), rcond=None)
    got = np.array([out.intercept, out.coef_distance, out.coef_fare, out.coef_passengers, out.coef_payment])
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)
    pred = np.column_stack([np.ones(len(test)), test[cols].to_numpy()]) @ beta
    resid = test["tip_amount"].to_numpy() - pred
    assert out.rmse == pytest.approx(float(np.sqrt(np.mean(resid ** 2))), rel=1e-6)
    ss_tot = float(np.sum((test["tip_amount"] - test["tip_amount"].mean()) ** 2))
    assert out.r2 == pytest.approx(1 - float(np.sum(resid ** 2)) / ss_tot, rel=1e-6)
    assert out.n_train + out.n_test == len(flagged)
    assert 0.15 <= out.n_test / len(flagged) <= 0.25
    sample = held_out.select("actual", "predicted").first()
    assert round(sample.actual, 2) == sample.actual and round(sample.predicted, 2) == sample.predicted


def test_recommendations_properties_and_beat_film_means(spark, tables_medium):
    ratings = clean_ratings_from_tables(spark, tables_medium)
    recs = models.movie_recommendations(ratings, k=10)
    users = {r.userId for r in ratings.select("userId").distinct().collect()}
    films = {r.movieId for r in ratings.select("movieId").distinct().collect()}
    rows = recs.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.userId, []).append(r)
    assert set(per_user) == users
    for recs_of_user in per_user.values():
        ranked = sorted(recs_of_user, key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) == min(10, len(films))
        assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))
        assert {r.movieId for r in ranked} <= films
    flag = held_out_flag(ratings.select("userId", "movieId", "timestamp"))
    split = ratings.withColumn("h", flag)
    train, test = split.where(~F.col("h")), split.where(F.col("h"))
    mean = train.agg(F.avg("rating")).first()[0]
    model = fit_als(train.withColumn("rating", F.col("rating") - mean), "userId", "movieId", "rating", 5, 0.2, 15)
    scored = model.transform(test.select(F.col("userId").cast("int"), F.col("movieId").cast("int"), "rating")).dropna()
    als_rmse = scored.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction") - mean) ** 2))).first()[0]
    means = train.groupBy("movieId").agg(F.avg("rating").alias("m"))
    base = test.join(means, "movieId").select(F.sqrt(F.avg((F.col("rating") - F.col("m")) ** 2))).first()[0]
    assert als_rmse < base
