"""Parallel reads from a database table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    n_ranges: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``n_ranges`` parallel range queries on ``split_column``.

    The bounds only decide the stride: rows below ``lower`` go to the first range and rows
    above ``upper`` to the last, so every row is read exactly once.
    """
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=n_ranges,
        properties=dict(properties or {}),
    )
