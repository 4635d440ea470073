"""Row cleaning steps: null handling, periods and a funnel of filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or a NaN, for floating columns) in ``subset`` or any column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns by constants; other columns are untouched."""
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
         for name, value in defaults.items()}
    )


def filter_period(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Keep the half-open period start <= ts < end, compared on the stored wall-clock values."""
    c = F.col(ts)
    return df.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))


def cleaning_funnel(df: DataFrame, steps: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Rows entering, leaving and removed at each of an ordered list of row filters, from
    one aggregation pass (no filter is run separately).

    ``steps`` holds (name, predicate) pairs applied in order; a row leaves at the first
    predicate that is false or null.  Returns one row per step: step (1-based), step_name,
    rows_in, rows_out, removed.
    """
    passed = F.lit(True)
    measures = [F.count(F.lit(1)).alias("s0")]
    for i, (_, pred) in enumerate(steps, start=1):
        cond = F.expr(pred) if isinstance(pred, str) else pred
        passed = passed & F.coalesce(cond, F.lit(False))
        measures.append(F.count(F.when(passed, 1)).alias(f"s{i}"))
    totals = df.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("step_name"),
                F.col(f"s{i - 1}").alias("rows_in"),
                F.col(f"s{i}").alias("rows_out"),
            )
            for i, (name, _) in enumerate(steps, start=1)
        ]
    )
    return totals.select(F.inline(rows)).withColumn("removed", F.col("rows_in") - F.col("rows_out"))
