"""The trip analyses written as Spark SQL over session views, each with its DataFrame twin.

Views are registered under the names ``trips`` and ``zones``; both routes give Catalyst the
same logical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean, scaled_long, scaled_to_double
from strata.plans import oracle_sql as q
from strata.plans.trips import read_trips, read_zones

#: Exact revenue in Spark SQL: a sum of whole cents turned back into dollars.
_REVENUE = "CAST(SUM(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100"

CARD_TRIPS_QUERY = """
SELECT tpep_pickup_datetime, trip_distance, total_amount
FROM trips WHERE payment_type = 1 AND total_amount > 0
"""

ZONE_REVENUE_QUERY = f"""
SELECT PULocationID, count(*) AS n_trips, {_REVENUE} AS revenue
FROM trips GROUP BY PULocationID ORDER BY revenue DESC, PULocationID
"""

ZONE_REVENUE_NAMED_QUERY = f"""
SELECT r.PULocationID, z.Borough, z.Zone, r.n_trips, r.revenue
FROM (SELECT PULocationID, count(*) AS n_trips, {_REVENUE} AS revenue FROM trips GROUP BY PULocationID) r
LEFT JOIN zones z ON r.PULocationID = z.LocationID
ORDER BY r.revenue DESC, r.PULocationID
"""

HOURLY_TIPS_QUERY = """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS n_trips,
       CAST(CASE WHEN SUM(CAST(round(tip_amount * 100) AS BIGINT)) < 0
                 THEN -((2 * abs(SUM(CAST(round(tip_amount * 100) AS BIGINT))) + count(*)) div (2 * count(*)))
                 ELSE ((2 * SUM(CAST(round(tip_amount * 100) AS BIGINT))) + count(*)) div (2 * count(*))
            END AS DOUBLE) / 100 AS mean_tip
FROM trips WHERE payment_type = 1
GROUP BY hour(tpep_pickup_datetime) ORDER BY hour
"""


def register_views(spark: SparkSession, trips: DataFrame, zones: DataFrame | None = None) -> list[str]:
    """Register ``trips`` (and ``zones``) as session views; returns the session's view names."""
    trips.createOrReplaceTempView("trips")
    if zones is not None:
        zones.createOrReplaceTempView("zones")
    return sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)


def card_trips_frame(trips: DataFrame) -> DataFrame:
    """DataFrame twin of :data:`CARD_TRIPS_QUERY`."""
    return trips.where((F.col("payment_type") == 1) & (F.col("total_amount") > 0)).select(
        "tpep_pickup_datetime", "trip_distance", "total_amount"
    )


def zone_revenue_frame(trips: DataFrame) -> DataFrame:
    """DataFrame twin of :data:`ZONE_REVENUE_QUERY`."""
    agg = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(scaled_long("total_amount", 2)).alias("c")
    )
    return agg.select("PULocationID", "n_trips", scaled_to_double("c", 2).alias("revenue")).orderBy(
        F.col("revenue").desc(), "PULocationID"
    )


def sql_card_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_views(spark, read_trips(spark, tables_dir))
    return spark.sql(CARD_TRIPS_QUERY)


def sql_zone_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_views(spark, read_trips(spark, tables_dir))
    return spark.sql(ZONE_REVENUE_QUERY)


def sql_zone_revenue_named_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_views(spark, read_trips(spark, tables_dir), read_zones(spark, tables_dir))
    return spark.sql(ZONE_REVENUE_NAMED_QUERY)


def sql_hourly_tips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_views(spark, read_trips(spark, tables_dir))
    return spark.sql(HOURLY_TIPS_QUERY)


def views_then_frames(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Register both views, run the named zone revenue as SQL text, then continue with
    frame operations: revenue per trip (2 dp), ordered by revenue then zone id."""
    names = register_views(spark, trips, zones)
    missing = {"trips", "zones"} - set(names)
    if missing:
        raise RuntimeError(f"views not registered: {sorted(missing)}")
    named = spark.sql(ZONE_REVENUE_NAMED_QUERY)
    return named.withColumn("revenue_per_trip", exact_mean("CAST(round(revenue * 100) AS BIGINT)", "n_trips", 2, 2)).orderBy(
        F.col("revenue").desc(), F.col("PULocationID").asc()
    )


def sql_views_then_frames_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_then_frames(spark, read_trips(spark, tables_dir), read_zones(spark, tables_dir))


SQL_CARD_TRIPS_SQL = CARD_TRIPS_QUERY
SQL_ZONE_REVENUE_SQL = f"""
SELECT PULocationID, count(*) AS n_trips, {q.units_to_double(q.cents_sum('total_amount'))} AS revenue
FROM trips GROUP BY PULocationID ORDER BY revenue DESC, PULocationID
"""
SQL_ZONE_REVENUE_NAMED_SQL = f"""
WITH r AS ({SQL_ZONE_REVENUE_SQL})
SELECT r.PULocationID, z.Borough, z.Zone, r.n_trips, r.revenue
FROM r LEFT JOIN zones z ON r.PULocationID = z.LocationID ORDER BY r.revenue DESC, r.PULocationID
"""
SQL_HOURLY_TIPS_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips,
       {q.exact_mean(q.cents_sum('tip_amount'), 'count(*)', 2, 2)} AS mean_tip
FROM trips WHERE payment_type = 1 GROUP BY 1 ORDER BY 1
"""
SQL_VIEWS_THEN_FRAMES_SQL = f"""
WITH n AS ({SQL_ZONE_REVENUE_NAMED_SQL})
SELECT *, {q.exact_mean('round(revenue * 100)', 'n_trips', 2, 2)} AS revenue_per_trip FROM n ORDER BY revenue DESC, PULocationID
"""
