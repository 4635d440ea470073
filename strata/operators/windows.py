"""Window steps: top-n per group, running statistics and next rows.

Running totals and next-row values over a key that may hold a large share of all rows are
computed per (key, order bucket) and stitched together with a small per-bucket table, so
no single task has to sort every row of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean, scaled_long


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """Number the rows of each group in ``order`` and keep the first ``n``.

    Spark plans the filter on ``row_number`` as a group limit applied before and after the
    shuffle, so a large group only sends its local top ``n`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def bucketed_running_stats(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: str,
    value_digits: int = 2,
    mean_dp: int = 2,
) -> DataFrame:
    """Running count and running mean of ``value`` per ``key`` in ``order``.

    ``bucket`` must be monotone in ``order`` (for instance the day of a timestamp).  Rows are
    windowed per (key, bucket); each bucket then adds the totals of the earlier buckets of
    its key, taken from a per-bucket table.  The mean is exact (sums of scaled integers)
    and rounded half away from zero.
    """
    part = df.withColumn("__bucket", bucket).withColumn("__v", scaled_long(value, value_digits))
    inner = Window.partitionBy(key, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = part.withColumns(
        {"__cnt": F.count(F.lit(1)).over(inner), "__sum": F.sum("__v").over(inner)}
    )
    per_bucket = part.groupBy(key, "__bucket").agg(
        F.count(F.lit(1)).alias("__bcnt"), F.sum("__v").alias("__bsum")
    )
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key,
        "__bucket",
        F.coalesce(F.sum("__bcnt").over(before), F.lit(0)).alias("__ocnt"),
        F.coalesce(F.sum("__bsum").over(before), F.lit(0)).alias("__osum"),
    )
    joined = within.join(offsets, on=[key, "__bucket"], how="inner")
    running_count = (F.col("__cnt") + F.col("__ocnt")).cast("long")
    return joined.withColumn("running_count", running_count).withColumn(
        "running_mean", exact_mean("__sum + __osum", "running_count", value_digits, mean_dp)
    ).drop("__bucket", "__v", "__cnt", "__sum", "__ocnt", "__osum")


def bucketed_next_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """For each row, the ``carry`` columns of the next row of the same ``key`` in ``order``
    (as ``next_<col>``; null for the key's last row).

    ``bucket`` must be monotone in ``order``.  The next row is looked up inside the row's
    (key, bucket) window; the last row of a bucket takes the first row of the key's next
    non-empty bucket from a small per-bucket table.
    """
    part = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(*order)
    within = part.withColumns({f"__in_{c}": F.lead(c).over(inner) for c in carry}).withColumn(
        "__is_last", F.lead(F.lit(1)).over(inner).isNull()
    )
    firsts = part.groupBy(key, "__bucket").agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__c_{c}") for c in carry])).alias("__first")
    )
    by_bucket = Window.partitionBy(key).orderBy("__bucket")
    following = firsts.select(key, "__bucket", F.lead("__first").over(by_bucket).alias("__next_first"))
    joined = within.join(following, on=[key, "__bucket"], how="inner")
    out = joined.withColumns(
        {
            f"next_{c}": F.when(F.col("__is_last"), F.col(f"__next_first.__c_{c}")).otherwise(F.col(f"__in_{c}"))
            for c in carry
        }
    )
    return out.drop("__bucket", "__is_last", "__next_first", *[f"__in_{c}" for c in carry])


def bucketed_count_before(df: DataFrame, key: str, order: Sequence[str], bucket: Column, condition: Column, name: str) -> DataFrame:
    """Add ``name``: how many earlier rows of the same ``key`` meet ``condition``, in ``order``.

    ``bucket`` must be monotone in ``order``.  Rows are counted per (key, bucket), and each
    bucket adds the counts of the key's earlier buckets from a per-bucket table.
    """
    part = df.withColumn("__bucket", bucket).withColumn("__met", F.when(condition, 1).otherwise(0))
    earlier = Window.partitionBy(key, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = part.groupBy(key, "__bucket").agg(F.sum("__met").alias("__sum"))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    within = part.withColumn("__within", F.coalesce(F.sum("__met").over(earlier), F.lit(0)))
    joined = within.join(offsets, on=[key, "__bucket"], how="inner")
    return joined.withColumn(name, F.col("__within") + F.col("__before")).drop("__bucket", "__met", "__within", "__before")
