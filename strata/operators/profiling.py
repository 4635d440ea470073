"""Column profiles and write/read reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _profile(df: DataFrame, columns: Sequence[str], quartile_accuracy: int | None) -> DataFrame:
    stats: list[tuple[str, callable]] = [
        ("count", lambda c: F.count(c).cast("double")),
        ("mean", lambda c: F.avg(c).cast("double")),
        ("stddev", lambda c: F.stddev_samp(c).cast("double")),
        ("min", lambda c: F.min(c).cast("double")),
    ]
    if quartile_accuracy is not None:
        for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            stats.append((label, lambda c, p=p: F.percentile_approx(c, p, quartile_accuracy).cast("double")))
    stats.append(("max", lambda c: F.max(c).cast("double")))
    measures = [fn(F.col(c)).alias(f"{label}|{c}") for label, fn in stats for c in columns]
    wide = df.agg(*measures)
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("summary"), *[F.col(f"`{label}|{c}`").alias(c) for c in columns])
            for label, _ in stats
        ]
    )
    return wide.select(F.inline(rows))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count (non-null values), mean, sample stddev (null below two values), min and max of
    each column, one row per statistic, all as doubles, from a single aggregation."""
    return _profile(df, columns, None)


def summarize_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """:func:`describe_columns` plus approximate quartiles.  Each quartile is an actual
    value whose rank is within ``1 / accuracy`` of the exact rank; the sketch is merged
    across partitions, so no column is collected in one place."""
    return _profile(df, columns, accuracy)


def quartile_fences(df: DataFrame, keys: Sequence[str], value: str, factor: float = 1.5) -> DataFrame:
    """``low_fence`` and ``high_fence`` of each group: ``factor`` interquartile ranges beyond the quartiles.

    Quartiles are exact, with linear interpolation between the closest ranks.  They are read off
    the running counts of each group's distinct values, which are counted before the shuffle, so a
    group's size does not matter, only how many values it has.  Null values are ignored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy(*keys).orderBy(value)
    ranked = counts.withColumns({"upto": F.sum("n").over(by_value), "last": F.sum("n").over(Window.partitionBy(*keys)) - 1})
    ends = [(q, end) for q in (0.25, 0.75) for end in ("floor", "ceil")]
    marks = [
        F.max(F.expr(f"CASE WHEN {end}(last * {q!r}D) BETWEEN upto - n AND upto - 1 THEN CAST(`{value}` AS DOUBLE) END")).alias(f"{end}{i // 2}")
        for i, (q, end) in enumerate(ends)
    ]
    quartiles = ranked.groupBy(*keys).agg(F.first("last").alias("last"), *marks).selectExpr(
        *[f"`{k}`" for k in keys], *[f"floor{i} + (last * {q!r}D) % 1 * (ceil{i} - floor{i}) AS q{i}" for i, q in enumerate((0.25, 0.75))]
    )
    return quartiles.selectExpr(
        *[f"`{k}`" for k in keys], f"q0 - {factor!r}D * (q1 - q0) AS low_fence", f"q1 + {factor!r}D * (q1 - q0) AS high_fence"
    )


class ReconciliationError(RuntimeError):
    """Raised when row counts differ between a table and its written copy."""


def reconcile_counts(before: DataFrame, after: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row counts per ``by`` group before and after a write, full-outer-joined.  Raises
    :class:`ReconciliationError` listing some differing groups if any count differs."""
    left = before.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_before"))
    right = after.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_after"))
    right = right.select(*[F.col(c).alias(f"{c}__after") for c in by], "rows_after")
    same = [F.col(c).eqNullSafe(F.col(f"{c}__after")) for c in by]  # a null group is a group too
    both = left.join(right, on=same, how="full").select(
        *[F.coalesce(c, f"{c}__after").alias(c) for c in by],
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    )
    bad = both.where(F.col("rows_before") != F.col("rows_after")).limit(10).collect()
    if bad:
        raise ReconciliationError(f"row counts differ after the write: {[r.asDict() for r in bad]}")
    return both
