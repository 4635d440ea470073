"""Steps over rows that last from one moment to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(c: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{c}`)")


def _moment(micros: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def peak_overlap(df: DataFrame, start: str, end: str, width_seconds: int) -> DataFrame:
    """For each time slice, how many rows are open at once, at most.

    A row is open in [start, end), two ``timestamp_ntz`` columns, so one that ends when another
    begins does not overlap it; rows with a null or with end <= start are never open.
    Slices are ``width_seconds`` long and counted from midnight.  Returns, for every slice with
    an open row, ``slice_start``, ``n_started`` (rows that start in it), ``peak`` and ``peak_at``
    (the first moment of the slice with that many, its beginning if they were open by then).

    Starts and ends are added up per moment before anything is ordered, and each slice is then
    swept on its own, beginning with the rows that the earlier slices left open.  Only one row
    per slice passes through a single task.
    """
    width = width_seconds * 1_000_000
    rows = df.select(_micros(start).alias("a"), _micros(end).alias("b")).where("a < b")
    moments = (
        rows.select(F.expr("inline(array(struct(a AS at, 1L AS step, 1L AS started), struct(b AS at, -1L AS step, 0L AS started)))"))
        .groupBy("at")
        .agg(F.sum("step").alias("step"), F.sum("started").alias("started"))
        .withColumn("slice", F.expr(f"at - pmod(at, {width}L)"))
    )
    in_order = Window.orderBy("slice")
    slices = (
        moments.groupBy("slice").agg(F.sum("step").alias("step"))
        .withColumn("left_open", F.sum("step").over(in_order))
        .withColumn("next", F.lead("slice").over(in_order))
        .withColumn("opening", F.col("left_open") - F.col("step"))
    )
    # slices in which nothing starts or ends, while rows stay open
    quiet = slices.where(f"left_open > 0 AND next > slice + {width}L").select(
        F.explode(F.expr(f"sequence(slice + {width}L, next - {width}L, {width}L)")).alias("slice"), F.col("left_open").alias("opening")
    )
    beginnings = slices.select("slice", "opening").unionByName(quiet)
    swept = moments.unionByName(
        beginnings.select(F.col("slice").alias("at"), F.col("opening").alias("step"), F.lit(0).cast("long").alias("started"), "slice")
    ).groupBy("slice", "at").agg(F.sum("step").alias("step"), F.sum("started").alias("started"))
    open_now = F.sum("step").over(Window.partitionBy("slice").orderBy("at"))
    peaks = swept.withColumn("open", open_now).groupBy("slice").agg(
        F.sum("started").alias("n_started"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top")
    )
    return peaks.where("top.open > 0").select(
        _moment("slice").alias("slice_start"), "n_started", F.col("top.open").alias("peak"), _moment("-top.before").alias("peak_at")
    )
