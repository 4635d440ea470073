"""Models over the cleaned tables: the tip regression and film recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ml import fit_als, fit_least_squares, held_out_flag, predict, regression_metrics, top_items_per_user
from strata.operators.similarity import item_correlations
from strata.operators.windows import top_n_per_group
from strata.plans.ratings import CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL, clean_movies_from_tables, clean_ratings_from_tables, clean_ratings_once
from strata.plans.trips import read_trips, tip_training_rows
from strata.runtime import new_folder

#: Model inputs of the tip regression; payment type is used as a plain number.
TIP_FEATURES = ["trip_distance", "fare_amount", "passenger_count", "payment_type"]
TIP_LABEL = "tip_amount"


def tip_regression(rows: DataFrame, test_percent: int = 20, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit least squares of the tip on the training share of ``rows`` and score the
    held-out share.  Returns (one-row summary, held-out predictions with actual and
    predicted tip rounded to 2 dp)."""
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in TIP_FEATURES], F.col(TIP_LABEL).cast("double"))
    flagged = data.withColumn("held_out", held_out_flag(data, test_percent, seed))
    model = fit_least_squares(flagged.where(~F.col("held_out")), TIP_FEATURES, TIP_LABEL)
    lr = model.stages[-1]
    coef = [float(x) for x in lr.coefficients]
    scored = predict(model, flagged, TIP_LABEL)
    metrics = regression_metrics(scored, TIP_LABEL, held_out=F.col("held_out"))
    summary = metrics.select(
        "n_train",
        "n_test",
        F.lit(float(lr.intercept)).alias("intercept"),
        F.lit(coef[0]).alias("coef_distance"),
        F.lit(coef[1]).alias("coef_fare"),
        F.lit(coef[2]).alias("coef_passengers"),
        F.lit(coef[3]).alias("coef_payment"),
        "rmse",
        "r2",
    )
    return summary, scored.where(F.col("held_out")).drop("held_out")


def tip_regression_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary, _ = tip_regression(tip_training_rows(read_trips(spark, tables_dir)))
    return summary


def tip_heldout_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs, actual tip and predicted tip of every trip held out from the regression."""
    _, held_out = tip_regression(tip_training_rows(read_trips(spark, tables_dir)))
    return held_out.select(
        "trip_distance", "fare_amount", F.col("passenger_count").cast("long"), F.col("payment_type").cast("long"),
        F.col("actual").alias("actual_tip"), F.col("predicted").alias("predicted_tip"),
    )


def movie_recommendations(
    ratings: DataFrame, k: int = 10, rank: int = 5, reg: float = 0.2, iterations: int = 15, seed: int = 42
) -> DataFrame:
    """Fit a low-rank factorisation of the user-by-film ratings (alternating least
    squares) and return the ``k`` films with the highest predicted rating per user.

    Ratings are centred on their overall mean before fitting, so regularisation pulls
    predictions toward the mean rating rather than toward zero; adding the mean back does
    not change any user's ranking.  The defaults beat predicting each film's mean rating
    on held-out ratings.
    """
    mean = float(ratings.agg(F.avg("rating")).first()[0])
    centred = ratings.select("userId", "movieId", (F.col("rating") - mean).alias("rating"))
    model = fit_als(centred, "userId", "movieId", "rating", rank, reg, iterations, seed)
    recs = top_items_per_user(model, k, "userId", "movieId")
    return recs.withColumn("score", F.col("score") + mean)


def movie_recommendations_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return movie_recommendations(clean_ratings_once(spark, tables_dir), k)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each film."""
    return ratings.groupBy("userId", "movieId").agg(F.max_by("rating", "timestamp").alias("rating"))


def similar_movies(latest: DataFrame, movies: DataFrame, k: int = 10, min_common: int = 50) -> DataFrame:
    """For each film, the ``k`` films whose ratings agree best with its own, for "if you liked this"
    lists that need no model.

    ``latest`` holds one rating per user and film; see :func:`item_correlations` for how two
    films are compared.  Only films that agree are listed (a similarity above 0), best first, then
    by the users who rated both, then by id; a film may have fewer than ``k``, or none.
    """
    pairs = item_correlations(latest, "userId", "movieId", "rating", min_common).where("similarity > 0")
    ends = F.array(
        F.struct(F.col("item_a").alias("movieId"), F.col("item_b").alias("similar_movieId")),
        F.struct(F.col("item_b").alias("movieId"), F.col("item_a").alias("similar_movieId")),
    )
    both = pairs.select(F.inline(ends), "n_common", "similarity")
    best = top_n_per_group(both, ["movieId"], [F.col("similarity").desc(), F.col("n_common").desc(), F.col("similar_movieId")], k)
    titles = movies.select("movieId", "title")
    others = titles.select(F.col("movieId").alias("similar_movieId"), F.col("title").alias("similar_title"))
    return best.join(titles, "movieId", "left").join(others, "similar_movieId", "left").select(
        "movieId", "rank", "title", "similar_movieId", "similar_title", "n_common", "similarity"
    )


def similar_movies_from_tables(spark: SparkSession, tables_dir: str, min_common: int = 50) -> DataFrame:
    path = new_folder(spark, "latest-ratings")
    latest_ratings(clean_ratings_from_tables(spark, tables_dir)).write.parquet(path)
    return similar_movies(spark.read.parquet(path), clean_movies_from_tables(spark, tables_dir), min_common=min_common)


SIMILAR_MOVIES_SQL = f"""
WITH r AS (SELECT userId, movieId, arg_max(rating, "timestamp") AS rating FROM ({CLEAN_RATINGS_SQL}) GROUP BY 1, 2),
often AS (SELECT * FROM r WHERE movieId IN (SELECT movieId FROM r GROUP BY 1 HAVING count(*) >= 50)),
p AS (SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS n_common, corr(a.rating, b.rating) AS c
      FROM often a JOIN often b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY 1, 2
      HAVING count(*) >= 50 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)),
s AS (SELECT *, floor(c * 1000000 + 0.5) / 1000000 AS similarity FROM p WHERE c > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, n_common DESC, similar_movieId) AS rank
      FROM s WHERE similarity > 0),
m AS ({CLEAN_MOVIES_SQL})
SELECT k.movieId, CAST(rank AS INTEGER) AS rank, m.title, similar_movieId, o.title AS similar_title, n_common, similarity
FROM k LEFT JOIN m ON m.movieId = k.movieId LEFT JOIN m o ON o.movieId = similar_movieId WHERE rank <= 10
"""
