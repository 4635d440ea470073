"""Monthly trip files to a silver table partitioned by pickup year and month, corrected files that
replace their month, and the daily zone report kept in step with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import scaled_long, scaled_to_double
from strata.functions.temporal import wallclock_date
from strata.operators.intervals import peak_overlap
from strata.operators.cleaning import filter_period
from strata.plans import oracle_sql as q
from strata.plans.trips import (
    CLEAN_TRIPS_SQL, ENRICHED_COLUMNS, TRIP_COLUMNS, clean_trips, enrich_trips, is_clean_trip, read_trips,
)
from strata.sources.files import replace_partition, scan_monthly, scan_partitioned, sink_partitioned

PARTITION_COLUMNS = ["pickup_year", "pickup_month"]
#: Why a delivered trip is refused: it belongs to another month, or clean trips would not keep it.
OTHER_MONTH, UNCLEAN = "other_month", "unclean"


def _raw_trips(raw: DataFrame) -> DataFrame:
    """The trip columns in file order; one that the files lack is null."""
    missing = [c for c in TRIP_COLUMNS if c not in raw.columns]
    return raw.withColumns({c: F.lit(None).cast("double") for c in missing}).select(*TRIP_COLUMNS)


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "pickup_year": F.year("tpep_pickup_datetime").cast("int"),
            "pickup_month": F.month("tpep_pickup_datetime").cast("int"),
        }
    )


def ingest_trip_months(
    spark: SparkSession, paths: Sequence[str], out_dir: str, start: str = "2024-01-01", end: str = "2024-04-01"
) -> DataFrame:
    """Read monthly files as one table (a column missing from older files is null there),
    keep pickups in [start, end), drop exact duplicate rows, enrich and clean, add the
    pickup year and month, write partitioned by them, and return the table read back."""
    sink_partitioned(silver_rows(_raw_trips(scan_monthly(spark, paths)), start, end), out_dir, PARTITION_COLUMNS)
    return read_silver_trips(spark, out_dir)


def silver_rows(raw: DataFrame, start: str = "2024-01-01", end: str = "2024-04-01") -> DataFrame:
    """Raw trips picked up in [start, end), without exact duplicates, enriched, cleaned and with
    their pickup year and month: the rows of the silver table."""
    unique = filter_period(raw, "tpep_pickup_datetime", start, end).dropDuplicates()
    return _with_month(clean_trips(enrich_trips(unique)))


def _silver(back: DataFrame) -> DataFrame:
    return back.select(*TRIP_COLUMNS, *ENRICHED_COLUMNS, *[F.col(c).cast("int").alias(c) for c in PARTITION_COLUMNS])


def read_silver_trips(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The whole silver table as it now stands."""
    return _silver(spark.read.parquet(silver_dir))


def read_trip_month(spark: SparkSession, silver_dir: str, year: int, month: int) -> DataFrame:
    """One month of the silver trips; only that month's folder is listed and read."""
    return _silver(scan_partitioned(spark, silver_dir, (F.col("pickup_year") == year) & (F.col("pickup_month") == month)))


TRIP_MONTHS_SQL = f"""
WITH trips AS (
  SELECT DISTINCT * FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01')
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM ({CLEAN_TRIPS_SQL})
"""


# ------------------------------------------------------------------ corrected months


def judge_delivery(delivered: DataFrame, year: int, month: int) -> DataFrame:
    """Enriched trips of a delivered file with ``reason``: why a trip is refused, null if it is not.
    A trip of another month is refused as such, whether clean or not."""
    judged = _with_month(enrich_trips(_raw_trips(delivered)))
    in_month = F.coalesce((F.col("pickup_year") == year) & (F.col("pickup_month") == month), F.lit(False))
    clean = F.coalesce(F.expr(is_clean_trip()), F.lit(False))
    return judged.withColumn("reason", F.when(~in_month, OTHER_MONTH).when(~clean, UNCLEAN))


def redeliver_trip_month(
    spark: SparkSession, delivered: DataFrame, silver_dir: str, quarantine_dir: str, year: int, month: int
) -> DataFrame:
    """Let a corrected file replace its month in the silver trips, and return the silver table.

    Refused trips, copies included, go to the quarantine table with their reason, in a
    partition for the delivered month; accepted ones, without exact duplicates, become all
    that the silver table holds for it, so trips that were withdrawn disappear.  Files of
    other months are not touched.  Each table is replaced by month, so delivering a file again
    (after a failure, say) gives the same tables.  The quarantine is written first: a
    month never changes without the record of what was left out.
    """
    judged = judge_delivery(delivered, year, month)
    refused = judged.where(F.col("reason").isNotNull()).select(*TRIP_COLUMNS, "reason")
    replace_partition(refused, quarantine_dir, {"delivered_year": year, "delivered_month": month})
    accepted = judged.where(F.col("reason").isNull()).select(*TRIP_COLUMNS, *ENRICHED_COLUMNS).dropDuplicates()
    replace_partition(accepted, silver_dir, {"pickup_year": year, "pickup_month": month})
    return read_silver_trips(spark, silver_dir)


# ------------------------------------------------------------------ daily zone report


def zone_days(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and tips (exact to the cent) per pickup day and zone, with the zone's names
    (null for ids that the lookup lacks)."""
    totals = silver.groupBy(wallclock_date("tpep_pickup_datetime").alias("day"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(scaled_long("total_amount", 2)).alias("revenue"),
        F.sum(scaled_long("tip_amount", 2)).alias("tips"),
    )
    names = zones.select(F.col("LocationID").alias("PULocationID"), "Borough", "Zone")
    return totals.join(names, "PULocationID", "left").select(
        "day", "PULocationID", "Borough", "Zone", "n_trips", *[scaled_to_double(c, 2).alias(c) for c in ("revenue", "tips")]
    )


ZONE_DAYS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone,
       count(*) AS n_trips, {q.units_to_double(q.cents_sum('total_amount'))} AS revenue,
       {q.units_to_double(q.cents_sum('tip_amount'))} AS tips
FROM silver LEFT JOIN zones ON LocationID = PULocationID GROUP BY 1, 2
"""
_GOLD_PARTITION = ["year", "month"]


def build_zone_days(spark: SparkSession, silver_dir: str, zones: DataFrame, gold_dir: str) -> DataFrame:
    """Write the daily zone report of the whole silver table, partitioned by year and month."""
    rows = zone_days(read_silver_trips(spark, silver_dir), zones)
    dated = rows.withColumns({"year": F.year("day"), "month": F.month("day")})
    sink_partitioned(dated, gold_dir, _GOLD_PARTITION)
    return read_zone_days(spark, gold_dir)


def refresh_zone_days(spark: SparkSession, silver_dir: str, zones: DataFrame, gold_dir: str, year: int, month: int) -> DataFrame:
    """Bring one month of the report up to date with the silver trips; only that month is read
    and written.  A day and zone left without trips disappears."""
    rows = zone_days(read_trip_month(spark, silver_dir, year, month), zones)
    replace_partition(rows, gold_dir, {"year": year, "month": month})
    return read_zone_days(spark, gold_dir)


def read_zone_days(spark: SparkSession, gold_dir: str) -> DataFrame:
    return spark.read.parquet(gold_dir).drop(*_GOLD_PARTITION)


# ------------------------------------------------------------------ demand forecast


#: Trips at one hour of the week from which a zone's own habit counts as much as the common one.
PRIOR_TRIPS = 100.0


def zone_demand_forecast(silver: DataFrame, week: str = "2024-03-25") -> DataFrame:
    """How many trips each zone will see in each hour of a week, beside those that came.

    Only trips picked up before the week (a date) count.  A zone's forecast for an hour of the week is
    its usual number of trips an hour, shaped like the week of all zones together, and drawn
    towards what the zone itself saw at that hour as far as it has trips to show a habit of its own:
    with a rate of r trips over w weeks, by w r / (w r + PRIOR_TRIPS).  All counts are sums
    by zone and hour of the week, of which there are 168.
    """
    hours, start = 168, f"unix_timestamp(timestamp_ntz '{week}')"
    hour = F.expr(f"CAST(floor((unix_timestamp(tpep_pickup_datetime) - {start}) / 3600) AS BIGINT)")
    counted = silver.groupBy("PULocationID", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).where(f"hour < {hours}")
    past = counted.where("hour < 0").withColumn("slot", F.expr(f"pmod(hour, {hours})"))
    every = Window.partitionBy()
    shape = past.groupBy("slot").agg(F.sum("n").alias("slot_trips"), F.min("hour").alias("first")).select(  # at most 168 rows
        "slot", "slot_trips", F.sum("slot_trips").over(every).alias("all_trips"), (-F.min("first").over(every) / hours).alias("weeks")
    )
    own = past.groupBy("PULocationID", "slot").agg(F.sum("n").alias("own_trips"))
    zones = own.groupBy("PULocationID").agg(F.sum("own_trips").alias("zone_trips"))
    grid = zones.withColumn("slot", F.expr(f"explode(sequence(0L, {hours - 1}L))")).join(shape, "slot", "left")
    came = counted.where("hour >= 0").select("PULocationID", F.col("hour").alias("slot"), F.col("n").alias("n_trips"))
    rows = grid.join(own, ["PULocationID", "slot"], "left").join(came, ["PULocationID", "slot"], "left").fillna(0)
    return rows.withColumn("shaped", F.expr("coalesce(try_divide(zone_trips * slot_trips, all_trips), 0)")).select(
        "PULocationID",
        F.expr(f"timestampadd(HOUR, CAST(slot AS INT), timestamp_ntz '{week}')").alias("hour_start"),
        "n_trips",
        F.expr(f"coalesce(try_divide(shaped + (own_trips - shaped) * shaped / (shaped + {PRIOR_TRIPS}), weeks), 0)").alias("predicted_trips"),
    )


def zone_demand_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_forecast(silver_rows(read_trips(spark, tables_dir)))


# ------------------------------------------------------------------ trips on the road


def hourly_trips_in_progress(silver: DataFrame) -> DataFrame:
    """Per clock hour with a trip on the road: trips begun, the most that ran at one moment, and when
    that was first so.  A trip runs from its pickup up to, not including, its drop-off."""
    return peak_overlap(silver, "tpep_pickup_datetime", "tpep_dropoff_datetime", 3600).select(
        F.col("slice_start").alias("hour_start"), F.col("n_started"), F.col("peak").alias("peak_trips"), "peak_at"
    )


def hourly_trips_in_progress_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_trips_in_progress(silver_rows(read_trips(spark, tables_dir)))


HOURLY_TRIPS_IN_PROGRESS_SQL = f"""
WITH s AS ({TRIP_MONTHS_SQL}),
hours AS (SELECT unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h
          FROM (SELECT min(tpep_pickup_datetime) AS a, max(tpep_dropoff_datetime) AS b FROM s)),
marks AS (SELECT h AS moment, 0 AS step, 0 AS started FROM hours
          UNION ALL SELECT tpep_pickup_datetime, 1, 1 FROM s UNION ALL SELECT tpep_dropoff_datetime, -1, 0 FROM s),
moments AS (SELECT moment, sum(step) AS step, sum(started) AS started FROM marks GROUP BY moment),
running AS (SELECT moment, started, sum(step) OVER (ORDER BY moment) AS open FROM moments)
SELECT date_trunc('hour', moment)::TIMESTAMP AS hour_start, CAST(sum(started) AS BIGINT) AS n_started,
       CAST(max(open) AS BIGINT) AS peak_trips, arg_max(moment, (open, -epoch_us(moment))) AS peak_at
FROM running GROUP BY 1 HAVING max(open) > 0
"""
