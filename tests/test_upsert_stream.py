"""Changes that arrive as a stream, merged into a versioned table."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from strata.sources.upsert import current_version, publish_version, read_versioned
from strata.streaming.upserts import latest_change, upsert_each_batch

ROW = "id long, price double, at long"


@pytest.fixture
def table(spark, scratch):
    publish_version(spark, spark.createDataFrame([(1, 10.0, 0), (2, 20.0, 0)], ROW), f"{scratch}/table")
    return f"{scratch}/table"


def arrive(spark, scratch, rows):
    spark.createDataFrame(rows, ROW).coalesce(1).write.mode("append").parquet(f"{scratch}/in")


def run(spark, scratch, table, checkpoint="ck", source="prices", order=()):
    stream = spark.readStream.schema(ROW).parquet(f"{scratch}/in")
    upsert_each_batch(stream, table, ["id"], f"{scratch}/{checkpoint}", source, order).awaitTermination()
    return sorted(map(tuple, read_versioned(spark, table).collect()))


def test_each_batch_is_one_version(spark, scratch, table):
    arrive(spark, scratch, [(2, 21.0, 1), (3, 30.0, 1)])
    assert run(spark, scratch, table) == [(1, 10.0, 0), (2, 21.0, 1), (3, 30.0, 1)]
    arrive(spark, scratch, [(3, 31.0, 2)])
    assert run(spark, scratch, table)[-1] == (3, 31.0, 2)
    assert current_version(spark, table) == 3
    run(spark, scratch, table)  # nothing new
    assert current_version(spark, table) == 3


def test_a_repeated_batch_adds_no_version(spark, scratch, table):
    """The job fails after a version is committed and before Spark notes the batch as done."""
    arrive(spark, scratch, [(4, 40.0, 1)])
    run(spark, scratch, table)
    shutil.copytree(f"{scratch}/ck", f"{scratch}/earlier", ignore=shutil.ignore_patterns("commits"))
    publish_version(spark, read_versioned(spark, table).where("id <> 4"), table)  # a later correction
    assert [r[0] for r in run(spark, scratch, table, "earlier")] == [1, 2]
    assert current_version(spark, table) == 3
    assert [r[0] for r in run(spark, scratch, table, "other", "another stream")] == [1, 2, 4]


def test_newest_change_of_a_key_counts(spark, scratch, table):
    arrive(spark, scratch, [(1, 11.0, 1), (1, 12.0, 3), (1, 13.0, 2)])
    assert run(spark, scratch, table, order=[F.col("at").desc()]) == [(1, 12.0, 3), (2, 20.0, 0)]
    changes = spark.createDataFrame([(1, 11.0, 1), (1, 12.0, 3), (None, 1.0, 1), (None, 1.0, 1)], ROW)
    last = latest_change(changes, ["id"], [F.col("at").desc()])
    assert sorted(map(tuple, last.collect()), key=str) == [(1, 12.0, 3), (None, 1.0, 1), (None, 1.0, 1)]
