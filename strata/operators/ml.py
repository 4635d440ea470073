"""Machine learning on Spark MLlib: a repeatable split, least-squares regression and
collaborative filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_away


def held_out_flag(df: DataFrame, test_percent: int = 20, seed: int = 42) -> Column:
    """True for the held-out share of rows, chosen by a hash of their content, so the split
    is the same on every run and every partitioning; identical rows land on the same side."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(100))
    return bucket < test_percent


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept and no regularisation (normal equations)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", solver="normal", regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, standardization=False,
    )
    return Pipeline(stages=[assembler, lr]).fit(train)


def predict(model: PipelineModel, df: DataFrame, label: str, dp: int = 2) -> DataFrame:
    """Actual and predicted label, both rounded to ``dp`` decimals, plus the raw prediction."""
    scored = model.transform(df)
    return scored.select(
        "*", round_half_away(F.col(label), dp).alias("actual"), round_half_away(F.col("prediction"), dp).alias("predicted")
    ).drop("features")


def regression_metrics(predictions: DataFrame, label: str, prediction: str = "prediction",
                       held_out: Column | None = None) -> DataFrame:
    """One row from a single aggregation: n_train and n_test (rows outside and inside
    ``held_out``; all rows are held out when it is None), and the RMSE and R² (1 - residual
    / total sum of squares) of the held-out rows."""
    test = F.lit(True) if held_out is None else held_out
    err = F.col(label) - F.col(prediction)
    agg = predictions.agg(
        F.count(F.when(~test, 1)).alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.sum(F.when(test, err * err)).alias("ss_res"),
        F.var_pop(F.when(test, F.col(label))).alias("var_y"),
    )
    ss_tot = F.col("var_y") * F.col("n_test")
    return agg.select(
        "n_train",
        "n_test",
        F.sqrt(F.col("ss_res") / F.col("n_test")).alias("rmse"),
        (F.lit(1.0) - F.col("ss_res") / ss_tot).alias("r2"),
    )


def fit_als(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 10,
    reg: float = 0.1,
    iterations: int = 10,
    seed: int = 42,
):
    """Explicit-feedback alternating least squares (ids must fit in 32-bit integers)."""
    als = ALS(
        userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg, maxIter=iterations, seed=seed,
        coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
    )
    data = ratings.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item), rating)
    return als.fit(data)


def top_items_per_user(model, k: int, user: str, item: str) -> DataFrame:
    """The ``k`` items with the highest predicted score for every user, ranked 1..k."""
    recs = model.recommendForAllUsers(k)
    flat = recs.select(F.col(user).cast("long").alias(user), F.posexplode("recommendations").alias("pos", "r"))
    return flat.select(
        user,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"r.{item}").cast("long").alias(item),
        F.col("r.rating").cast("double").alias("score"),
    )
