"""Joins, top-k, rows at a maximum, and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import space_words


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension on one key; ``how`` is ``left`` (unmatched facts
    keep null labels) or ``inner``.  When the key names differ, both columns are kept.

    The physical join is left to Spark's size checks: the dimension is broadcast when its
    estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
    re-checks the real size at run time), otherwise both sides are shuffled.
    """
    if dim_key is None or dim_key == fact_key:
        return fact.join(dim, on=fact_key, how=how)
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)


def join_sort_merge(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key and merge them; for two large inputs."""
    return left.join(right.hint("merge"), on=on, how=how)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total sort (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` of the rows whose ``by`` equals the column's maximum.

    The one-row maximum is joined back on equality, so only the matching rows move.
    """
    top = df.agg(F.max(by).alias("__max"))
    return df.join(F.broadcast(top), df[by] == top["__max"]).select(*cols).distinct()


def word_count(df: DataFrame, text: str, k: int | None = 10) -> DataFrame:
    """Count words split on single spaces (case and punctuation kept); top ``k`` by count
    descending then word ascending, or every word when ``k`` is None."""
    words = df.select(F.explode(space_words(text)).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.orderBy(F.col("n").desc(), F.col("word").asc())
    return ordered if k is None else ordered.limit(k)


def vocabulary_size(df: DataFrame, text: str) -> DataFrame:
    """Number of distinct words, with the same splitting as :func:`word_count`."""
    words = df.select(F.explode(space_words(text)).alias("word"))
    return words.agg(F.count_distinct("word").alias("n_distinct_words"))
