"""Taxi trips: enrichment, cleaning and the zone, route and time analyses.

Raw ``trips`` carry wall-clock pickup and drop-off timestamps without a zone, distances in
miles and money in dollars; ``zones`` is the 265-row zone lookup.  Sums of money are exact
sums of cents; means are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import (
    KM_PER_MILE,
    exact_mean,
    half_away_ratio,
    half_away_sql,
    round_half_away,
    round_half_away_sql,
    scaled_long,
    scaled_to_double,
)
from strata.functions.temporal import duration_seconds, month_start, wallclock_date
from strata.operators.cleaning import fill_nulls, filter_period
from strata.operators.profiling import quartile_fences
from strata.operators.relational import join_lookup, join_sort_merge, rows_at_max, top_k
from strata.operators.windows import top_n_per_group
from strata.plans import oracle_sql as q
from strata.plans.tables import read_table
from strata.runtime import new_folder

#: Raw trip columns, in file order.
TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]
#: Columns added by :func:`enrich_trips`.
ENRICHED_COLUMNS = ["duration_min", "distance_km", "fare_per_km", "distance_class"]
#: Distance classes by kilometres: short below 2, medium below 8, long otherwise.
CLASS_BOUNDS_KM = [2.0, 8.0]
CLASS_LABELS = ["short", "medium", "long"]
#: Defaults for the columns an unmetered trip leaves empty.
UNMETERED_DEFAULTS = {
    "passenger_count": 1,
    "RatecodeID": 99,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
}
CARD = 1


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def _cents(c: str) -> Column:
    return scaled_long(c, 2)


def _revenue(total: str = "revenue_cents") -> Column:
    return scaled_to_double(total, 2)


# ------------------------------------------------------------------ row-level steps


_KM = f"(trip_distance * {KM_PER_MILE!r})"
_SECONDS = "(unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime))"


def enrich_trips(raw: DataFrame) -> DataFrame:
    """Add duration in minutes (1 dp, exact from whole wall-clock seconds), distance in km,
    fare per km (2 dp, null unless the distance is positive) and the distance class
    (short below 2 km, medium below 8 km, long otherwise, including a null distance)."""
    short, medium = CLASS_BOUNDS_KM
    return raw.withColumns(
        {
            "duration_min": F.expr(half_away_sql(_SECONDS, "60", 1, wide=False)),
            "distance_km": F.expr(_KM),
            "fare_per_km": F.expr(
                f"CASE WHEN {_KM} > 0 THEN {round_half_away_sql(f'try_divide(fare_amount, {_KM})', 2)} END"
            ),
            "distance_class": F.expr(
                f"CASE WHEN {_KM} < {short!r} THEN '{CLASS_LABELS[0]}' WHEN {_KM} < {medium!r} THEN '{CLASS_LABELS[1]}'"
                f" ELSE '{CLASS_LABELS[2]}' END"
            ),
        }
    )


def clean_trips(enriched: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """Keep 0 < rounded duration < ``max_minutes``, positive distance and non-negative fare."""
    return enriched.where(is_clean_trip(max_minutes))


def is_clean_trip(max_minutes: float = 180.0) -> str:
    """The condition of :func:`clean_trips` on an enriched trip, as SQL text."""
    return f"duration_min > 0 AND duration_min < {max_minutes!r} AND distance_km > 0 AND fare_amount >= 0"


def _secs_sql(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> str:
    return f"(epoch_us({end}) // 1000000 - epoch_us({start}) // 1000000)"


_ENRICHED_SELECT = f"""
SELECT *, {q.half_away(_secs_sql(), '60', 1)} AS duration_min,
       trip_distance * 1.60934 AS distance_km,
       CASE WHEN trip_distance * 1.60934 > 0 THEN {q.round_double('fare_amount / (trip_distance * 1.60934)', 2)} END
         AS fare_per_km,
       CASE WHEN trip_distance * 1.60934 < 2 THEN 'short' WHEN trip_distance * 1.60934 < 8 THEN 'medium'
            ELSE 'long' END AS distance_class
FROM trips
"""
ENRICH_TRIPS_SQL = _ENRICHED_SELECT
_CLEAN_WHERE = "duration_min > 0 AND duration_min < 180 AND distance_km > 0 AND fare_amount >= 0"
CLEAN_TRIPS_SQL = f"SELECT * FROM ({_ENRICHED_SELECT}) WHERE {_CLEAN_WHERE}"
_CLEAN_CTE = f"WITH clean AS ({CLEAN_TRIPS_SQL})"


def fill_unmetered_defaults(raw: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls of the columns unmetered trips leave empty by constants."""
    return fill_nulls(raw, defaults or UNMETERED_DEFAULTS)


TRIP_FILL_DEFAULTS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,
       trip_distance, coalesce(RatecodeID, 99) AS RatecodeID, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, coalesce(congestion_surcharge, 0.0) AS congestion_surcharge,
       coalesce(Airport_fee, 0.0) AS Airport_fee
FROM trips
"""


def tip_training_rows(raw: DataFrame) -> DataFrame:
    """Trips usable for tip modelling: 0 < fare < 200, 0 < distance < 100, 0 <= tip < 100,
    at least one passenger, and no null among the five model columns."""
    cols = ["trip_distance", "fare_amount", "passenger_count", "payment_type", "tip_amount"]
    return raw.select(*cols).na.drop(subset=cols).where(
        (F.col("fare_amount") > 0) & (F.col("fare_amount") < 200)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") < 100)
        & (F.col("tip_amount") >= 0) & (F.col("tip_amount") < 100)
        & (F.col("passenger_count") >= 1)
    )


TIP_TRAINING_ROWS_SQL = """
SELECT trip_distance, fare_amount, passenger_count, payment_type, tip_amount FROM trips
WHERE fare_amount > 0 AND fare_amount < 200 AND trip_distance > 0 AND trip_distance < 100
  AND tip_amount >= 0 AND tip_amount < 100 AND passenger_count >= 1 AND payment_type IS NOT NULL
  AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(tip_amount)
"""


# ------------------------------------------------------------------ whole-table summaries


def trip_overview(raw: DataFrame) -> DataFrame:
    """Trips with at least one passenger and a positive distance: count, mean and maximum
    distance, and the maximum total (possibly of another trip)."""
    kept = raw.where((F.col("passenger_count") > 0) & (F.col("trip_distance") > 0))
    agg = kept.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("trip_distance").alias("mean_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.max("total_amount").alias("max_total"),
    )
    return agg


TRIP_OVERVIEW_SQL = """
SELECT count(*) AS n_trips, avg(trip_distance) AS mean_distance, max(trip_distance) AS max_distance,
       max(total_amount) AS max_total
FROM trips WHERE passenger_count > 0 AND trip_distance > 0
"""


def longest_trip_row(raw: DataFrame) -> DataFrame:
    """The longest trip with at least one passenger and that same trip's total; copies of
    one trip give one row, genuine ties several."""
    kept = raw.where((F.col("passenger_count") > 0) & (F.col("trip_distance") > 0))
    return rows_at_max(kept, "trip_distance", ["trip_distance", "tpep_pickup_datetime", "total_amount"])


LONGEST_TRIP_ROW_SQL = """
WITH kept AS (SELECT * FROM trips WHERE passenger_count > 0 AND trip_distance > 0)
SELECT DISTINCT trip_distance, tpep_pickup_datetime, total_amount FROM kept
WHERE trip_distance = (SELECT max(trip_distance) FROM kept)
"""


def trip_metrics(raw: DataFrame) -> DataFrame:
    """For positive distance and total, in one pass: count, mean unrounded duration in
    minutes and mean of the per-trip fare per km (each rounded to 2 dp first).  Both means
    come from exact integer sums."""
    kept = raw.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0))
    per_km = round_half_away("try_divide(fare_amount, trip_distance * 1.60934)", 2)
    agg = kept.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime").cast("decimal(38,0)")).alias("secs"),
        F.sum(scaled_long(per_km, 2).cast("decimal(38,0)")).alias("per_km_units"),
    )
    return agg.select(
        "n_trips",
        (F.col("secs").cast("double") / (F.col("n_trips") * 60.0)).alias("mean_duration_min"),
        (F.col("per_km_units").cast("double") / (F.col("n_trips") * 100.0)).alias("mean_fare_per_km"),
    )


TRIP_METRICS_SQL = f"""
SELECT count(*) AS n_trips,
       CAST(sum({_secs_sql()}) AS DOUBLE) / (count(*) * 60.0) AS mean_duration_min,
       CAST({q.cents_sum(q.round_double('fare_amount / (trip_distance * 1.60934)', 2))} AS DOUBLE)
         / (count(*) * 100.0) AS mean_fare_per_km
FROM trips WHERE trip_distance > 0 AND total_amount > 0
"""

_STAT_COLUMNS = ["trip_distance", "fare_amount", "total_amount"]


def trip_describe(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, one row per statistic."""
    from strata.operators.profiling import describe_columns

    return describe_columns(raw, columns or _STAT_COLUMNS)


TRIP_DESCRIBE_SQL = " UNION ALL ".join(
    [
        "SELECT 'count' AS summary, " + ", ".join(f"CAST(count({c}) AS DOUBLE) AS {c}" for c in _STAT_COLUMNS) + " FROM trips",
        "SELECT 'mean', " + ", ".join(f"avg({c})" for c in _STAT_COLUMNS) + " FROM trips",
        "SELECT 'stddev', " + ", ".join(f"stddev_samp({c})" for c in _STAT_COLUMNS) + " FROM trips",
        "SELECT 'min', " + ", ".join(f"CAST(min({c}) AS DOUBLE)" for c in _STAT_COLUMNS) + " FROM trips",
        "SELECT 'max', " + ", ".join(f"CAST(max({c}) AS DOUBLE)" for c in _STAT_COLUMNS) + " FROM trips",
    ]
)


def trip_summary_quartiles(raw: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """The describe statistics plus approximate quartiles (each an actual column value
    whose rank is within 1/accuracy of the exact one)."""
    from strata.operators.profiling import summarize_columns

    return summarize_columns(raw, columns or _STAT_COLUMNS, accuracy)


def trip_payment_counts(raw: DataFrame) -> DataFrame:
    """Trips per payment type, ascending (a null type first)."""
    return (
        raw.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .orderBy(F.col("payment_type").asc_nulls_first())
    )


TRIP_PAYMENT_COUNTS_SQL = """
SELECT payment_type, count(*) AS n_trips FROM trips GROUP BY payment_type ORDER BY payment_type NULLS FIRST
"""


# ------------------------------------------------------------------ zones


def zone_totals(trips: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Per pickup zone id: trips and exact revenue in cents (plus any extra measures)."""
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(_cents("total_amount")).alias("revenue_cents"), *(extra or [])
    )


def zone_stats(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone of clean trips: trips, revenue, mean tip (2 dp) and mean rounded
    duration (1 dp), with Borough and Zone (null for unknown ids).  Trips are reduced to
    one row per zone before the lookup join."""
    totals = zone_totals(
        clean,
        [F.sum(_cents("tip_amount")).alias("tip_cents"), F.sum(scaled_long("duration_min", 1)).alias("duration_tenths")],
    )
    named = join_lookup(totals, zones.select("LocationID", "Borough", "Zone"), "PULocationID", "LocationID")
    return named.select(
        "PULocationID", "Borough", "Zone", "n_trips",
        _revenue().alias("revenue"),
        exact_mean("tip_cents", "n_trips", 2, 2).alias("mean_tip"),
        exact_mean("duration_tenths", "n_trips", 1, 1).alias("mean_duration"),
    )


_ZONE_STATS_SELECT = f"""
SELECT c.PULocationID, z.Borough, z.Zone, count(*) AS n_trips,
       {q.units_to_double(q.cents_sum('c.total_amount'))} AS revenue,
       {q.exact_mean(q.cents_sum('c.tip_amount'), 'count(*)', 2, 2)} AS mean_tip,
       {q.exact_mean(q.cents_sum('c.duration_min', 1), 'count(*)', 1, 1)} AS mean_duration
FROM clean c LEFT JOIN zones z ON c.PULocationID = z.LocationID
GROUP BY c.PULocationID, z.Borough, z.Zone
"""
ZONE_STATS_SQL = _CLEAN_CTE + _ZONE_STATS_SELECT


def top_zones_by_revenue(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest revenue (ties by zone id)."""
    return top_k(stats, [F.col("revenue").desc(), F.col("PULocationID").asc()], k)


TOP_ZONES_BY_REVENUE_SQL = (
    _CLEAN_CTE + f", stats AS ({_ZONE_STATS_SELECT}) SELECT * FROM stats ORDER BY revenue DESC, PULocationID LIMIT 10"
)


def top_zones_by_tip(stats: DataFrame, k: int = 10, min_trips: int = 1000) -> DataFrame:
    """The ``k`` zones with the highest rounded mean tip among zones with at least
    ``min_trips`` clean trips."""
    return top_k(
        stats.where(F.col("n_trips") >= min_trips),
        [F.col("mean_tip").desc(), F.col("n_trips").desc(), F.col("PULocationID").asc()],
        k,
    )


TOP_ZONES_BY_TIP_SQL = (
    _CLEAN_CTE
    + f", stats AS ({_ZONE_STATS_SELECT}) SELECT * FROM stats WHERE n_trips >= 1000"
    + " ORDER BY mean_tip DESC, n_trips DESC, PULocationID LIMIT 10"
)


def rank_zones_by_tip(stats: DataFrame) -> DataFrame:
    """Every zone ranked by rounded mean tip (ties share a rank, the next skips)."""
    ranked = stats.withColumn("tip_rank", F.rank().over(Window.orderBy(F.col("mean_tip").desc())))
    return ranked.select("PULocationID", "Zone", "n_trips", "mean_tip", "tip_rank").orderBy("tip_rank", "PULocationID")


RANK_ZONES_BY_TIP_SQL = (
    _CLEAN_CTE
    + f", stats AS ({_ZONE_STATS_SELECT})"
    + " SELECT PULocationID, Zone, n_trips, mean_tip, CAST(rank() OVER (ORDER BY mean_tip DESC) AS INTEGER) AS tip_rank"
    + " FROM stats ORDER BY tip_rank, PULocationID"
)


def zone_revenue_inner(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per known pickup zone on uncleaned trips (inner join)."""
    totals = zone_totals(raw)
    named = join_lookup(totals, zones.select("LocationID", "Borough", "Zone"), "PULocationID", "LocationID", how="inner")
    return named.select("LocationID", "Borough", "Zone", "n_trips", _revenue().alias("revenue")).orderBy(
        F.col("revenue").desc(), F.col("LocationID").asc()
    )


ZONE_REVENUE_INNER_SQL = f"""
SELECT z.LocationID, z.Borough, z.Zone, count(*) AS n_trips, {q.units_to_double(q.cents_sum('t.total_amount'))} AS revenue
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY z.LocationID, z.Borough, z.Zone ORDER BY revenue DESC, z.LocationID
"""


def borough_revenue(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough; trips of unknown zone ids form the null group."""
    totals = zone_totals(raw)
    named = join_lookup(totals, zones.select("LocationID", "Borough"), "PULocationID", "LocationID")
    per_borough = named.groupBy("Borough").agg(
        F.sum("n_trips").cast("long").alias("n_trips"), F.sum("revenue_cents").alias("revenue_cents")
    )
    return per_borough.select("Borough", "n_trips", _revenue().alias("revenue"))


BOROUGH_REVENUE_SQL = f"""
SELECT z.Borough, count(*) AS n_trips, {q.units_to_double(q.cents_sum('t.total_amount'))} AS revenue
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID GROUP BY z.Borough
"""


def borough_revenue_shuffle_join(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`borough_revenue` through a sort-merge join of the per-zone totals with the
    lookup: the path for a lookup too large to broadcast.  Same rows as the broadcast plan."""
    totals = zone_totals(raw)
    z = zones.select(F.col("LocationID").alias("PULocationID"), "Borough")
    named = join_sort_merge(totals, z, "PULocationID", "left")
    per_borough = named.groupBy("Borough").agg(
        F.sum("n_trips").cast("long").alias("n_trips"), F.sum("revenue_cents").alias("revenue_cents")
    )
    return per_borough.select("Borough", "n_trips", _revenue().alias("revenue"))


BOROUGH_REVENUE_SHUFFLE_JOIN_SQL = BOROUGH_REVENUE_SQL


def zone_revenue_share(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Each known pickup zone's trips and revenue with its percent share of its borough's
    revenue (3 dp, exact on cents).  Borough totals are taken over the per-zone rows, so the trips
    are read once."""
    totals = zone_totals(raw)
    named = join_lookup(totals, zones.select("LocationID", "Borough", "Zone"), "PULocationID", "LocationID", how="inner")
    shared = named.where("Borough IS NOT NULL").withColumn("borough_cents", F.sum("revenue_cents").over(Window.partitionBy("Borough")))
    return shared.select(
        F.col("LocationID").alias("PULocationID"), "Borough", "Zone", "n_trips", _revenue().alias("revenue"),
        half_away_ratio("revenue_cents * 100", "borough_cents", 3).alias("share_pct"),
    )


ZONE_REVENUE_SHARE_SQL = f"""
WITH z AS (SELECT t.PULocationID, z.Borough, z.Zone, count(*) AS n_trips, {q.cents_sum('t.total_amount')} AS cents
           FROM trips t JOIN zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2, 3),
b AS (SELECT Borough, sum(cents) AS bc FROM z GROUP BY Borough)
SELECT z.PULocationID, z.Borough, z.Zone, z.n_trips, {q.units_to_double('z.cents')} AS revenue,
       {q.half_away('z.cents * 100', 'b.bc', 3)} AS share_pct
FROM z JOIN b USING (Borough)
"""


def trips_zone_full_outer(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone and every pickup id seen in trips, with trip counts (null for zones
    without trips), keeping unmatched ids from both sides."""
    counts = raw.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n_trips"))
    z = zones.select("LocationID", "Borough", "Zone")
    joined = counts.join(z, counts["PULocationID"] == z["LocationID"], "full")
    return joined.select(
        F.coalesce(F.col("LocationID"), F.col("PULocationID")).alias("zone_id"), "Borough", "Zone", "n_trips"
    )


TRIPS_ZONE_FULL_OUTER_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS n_trips FROM trips GROUP BY PULocationID)
SELECT coalesce(z.LocationID, c.PULocationID) AS zone_id, z.Borough, z.Zone, c.n_trips
FROM c FULL OUTER JOIN zones z ON c.PULocationID = z.LocationID
"""


def top_routes(clean: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup, drop-off) zone pairs with both ends named.  Only the
    ``k`` winning pairs are joined to the lookup."""
    pairs = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(_cents("total_amount")).alias("revenue_cents")
    )
    best = top_k(
        pairs,
        [F.col("n_trips").desc(), F.col("revenue_cents").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()],
        k,
    )
    pu = zones.selectExpr("LocationID AS PULocationID", "Borough AS pickup_borough", "Zone AS pickup_zone")
    do = zones.selectExpr("LocationID AS DOLocationID", "Borough AS dropoff_borough", "Zone AS dropoff_zone")
    named = best.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    return named.select(
        "PULocationID", "DOLocationID", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "n_trips", _revenue().alias("revenue"),
    ).orderBy(F.col("n_trips").desc(), F.col("revenue").desc(), "PULocationID", "DOLocationID")


TOP_ROUTES_SQL = (
    _CLEAN_CTE
    + f"""
, pairs AS (SELECT PULocationID, DOLocationID, count(*) AS n_trips, {q.cents_sum('total_amount')} AS cents
            FROM clean GROUP BY PULocationID, DOLocationID
            ORDER BY n_trips DESC, cents DESC, PULocationID, DOLocationID LIMIT 10)
SELECT p.PULocationID, p.DOLocationID, a.Borough AS pickup_borough, a.Zone AS pickup_zone,
       b.Borough AS dropoff_borough, b.Zone AS dropoff_zone, p.n_trips, {q.units_to_double('p.cents')} AS revenue
FROM pairs p LEFT JOIN zones a ON p.PULocationID = a.LocationID LEFT JOIN zones b ON p.DOLocationID = b.LocationID
ORDER BY p.n_trips DESC, revenue DESC, p.PULocationID, p.DOLocationID
"""
)


# ------------------------------------------------------------------ time series


def _kept_in_period(raw: DataFrame, start: str, end: str) -> DataFrame:
    return filter_period(raw, "tpep_pickup_datetime", start, end).where(
        (F.col("total_amount") > 0) & (F.col("trip_distance") > 0)
    )


def _daily(raw: DataFrame, start: str, end: str) -> DataFrame:
    kept = _kept_in_period(raw, start, end)
    return kept.groupBy(wallclock_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(_cents("total_amount")).alias("revenue_cents")
    )


def daily_revenue_trend(raw: DataFrame, start: str = "2024-01-01", end: str = "2024-02-01") -> DataFrame:
    """Daily trips and revenue in [start, end) for positive totals and distances, with the
    previous day's revenue, the change, the percent change (1 dp) and the mean of this and
    up to six previous rows (2 dp).  All arithmetic is on exact cents.  The series has one
    row per day, so its ordered window is small."""
    w = Window.orderBy("day")
    w7 = w.rowsBetween(-6, 0)
    daily = _daily(raw, start, end).withColumns(
        {
            "prev_cents": F.lag("revenue_cents").over(w),
            "sum7": F.sum("revenue_cents").over(w7),
            "n7": F.count(F.lit(1)).over(w7),
        }
    )
    return daily.select(
        "day", "n_trips", _revenue().alias("revenue"),
        _revenue("prev_cents").alias("prev_revenue"),
        _revenue("revenue_cents - prev_cents").alias("change"),
        half_away_ratio("(revenue_cents - prev_cents) * 100", "prev_cents", 1).alias("change_pct"),
        exact_mean("sum7", "n7", 2, 2).alias("avg7"),
    ).orderBy("day")


_DAILY_CTE = f"""
WITH daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n_trips, {q.cents_sum('total_amount')} AS cents
  FROM trips
  WHERE total_amount > 0 AND trip_distance > 0
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
  GROUP BY 1)
"""
DAILY_REVENUE_TREND_SQL = (
    _DAILY_CTE
    + f"""
, w AS (SELECT day, n_trips, cents, lag(cents) OVER (ORDER BY day) AS prev_cents,
               sum(cents) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum7,
               count(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7 FROM daily)
SELECT day, n_trips, {q.units_to_double('cents')} AS revenue, {q.units_to_double('prev_cents')} AS prev_revenue,
       {q.units_to_double('cents - prev_cents')} AS change,
       {q.half_away('(cents - prev_cents) * 100', 'prev_cents', 1)} AS change_pct,
       {q.exact_mean('sum7', 'n7', 2, 2)} AS avg7
FROM w ORDER BY day
"""
)


def daily_revenue_range_average(raw: DataFrame, start: str = "2024-01-01", end: str = "2024-02-01") -> DataFrame:
    """Daily revenue with the mean over the calendar days [d - 6, d] that have trips; a
    missing day shortens the window.  Also the number of days in the window."""
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    daily = _daily(raw, start, end).withColumns(
        {"sum7": F.sum("revenue_cents").over(w), "days_in_window": F.count(F.lit(1)).over(w)}
    )
    return daily.select(
        "day", _revenue().alias("revenue"), exact_mean("sum7", "days_in_window", 2, 2).alias("avg7_calendar"),
        "days_in_window",
    ).orderBy("day")


DAILY_REVENUE_RANGE_AVERAGE_SQL = (
    _DAILY_CTE
    + f"""
, w AS (SELECT day, cents,
               sum(cents) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS sum7,
               count(*) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS days_in_window
        FROM daily)
SELECT day, {q.units_to_double('cents')} AS revenue, {q.exact_mean('sum7', 'days_in_window', 2, 2)} AS avg7_calendar,
       days_in_window
FROM w ORDER BY day
"""
)


def monthly_revenue_trend(clean: DataFrame) -> DataFrame:
    """Monthly trips and revenue of clean trips with the previous month's revenue and the
    percent change (1 dp, exact on cents)."""
    monthly = clean.groupBy(month_start("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(_cents("total_amount")).alias("revenue_cents")
    )
    w = Window.orderBy("month")
    with_prev = monthly.withColumn("prev_cents", F.lag("revenue_cents").over(w))
    return with_prev.select(
        "month", "n_trips", _revenue().alias("revenue"), _revenue("prev_cents").alias("prev_revenue"),
        half_away_ratio("(revenue_cents - prev_cents) * 100", "prev_cents", 1).alias("change_pct"),
    ).orderBy("month")


MONTHLY_REVENUE_TREND_SQL = (
    _CLEAN_CTE
    + f"""
, m AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS n_trips,
               {q.cents_sum('total_amount')} AS cents FROM clean GROUP BY 1),
w AS (SELECT *, lag(cents) OVER (ORDER BY month) AS prev_cents FROM m)
SELECT month, n_trips, {q.units_to_double('cents')} AS revenue, {q.units_to_double('prev_cents')} AS prev_revenue,
       {q.half_away('(cents - prev_cents) * 100', 'prev_cents', 1)} AS change_pct
FROM w ORDER BY month
"""
)


def trips_by_hour_weekday(clean: DataFrame) -> DataFrame:
    """Clean trips by pickup weekday (1 = Sunday) and hour: trips, revenue and the mean
    rounded duration (1 dp)."""
    return (
        clean.groupBy(
            F.dayofweek("tpep_pickup_datetime").alias("weekday"), F.hour("tpep_pickup_datetime").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum(_cents("total_amount")).alias("revenue_cents"),
            F.sum(scaled_long("duration_min", 1)).alias("tenths"),
        )
        .select(
            "weekday", "hour", "n_trips", _revenue().alias("revenue"),
            exact_mean("tenths", "n_trips", 1, 1).alias("mean_duration"),
        )
    )


TRIPS_BY_HOUR_WEEKDAY_SQL = (
    _CLEAN_CTE
    + f"""
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS n_trips, {q.units_to_double(q.cents_sum('total_amount'))} AS revenue,
       {q.exact_mean(q.cents_sum('duration_min', 1), 'count(*)', 1, 1)} AS mean_duration
FROM clean GROUP BY 1, 2
"""
)


def top_trips_per_zone(
    raw: DataFrame, zones: DataFrame, n: int = 3, start: str = "2024-01-01", end: str = "2024-02-01"
) -> DataFrame:
    """The ``n`` dearest trips of each pickup zone in [start, end), with each trip's share
    of the zone's whole revenue (3 dp, exact on cents).

    The zone totals are a separate grouped aggregate over all kept trips, so the ranking
    keeps its per-group limit (only each task's local top ``n`` rows are shuffled)."""
    kept = _kept_in_period(raw, start, end)
    totals = kept.groupBy("PULocationID").agg(F.sum(_cents("total_amount")).alias("zone_cents"))
    order = [F.col("total_amount").desc(), F.col("tpep_pickup_datetime").asc(), F.col("trip_distance").asc()]
    best = top_n_per_group(
        kept.select("PULocationID", "tpep_pickup_datetime", "trip_distance", "total_amount"), ["PULocationID"], order, n
    )
    with_share = best.join(totals, "PULocationID", "inner").withColumn(
        "share_pct", half_away_ratio("CAST(round(total_amount * 100) AS BIGINT) * 100", "zone_cents", 3)
    )
    named = join_lookup(with_share, zones.select("LocationID", "Borough", "Zone"), "PULocationID", "LocationID")
    return named.select(
        "PULocationID", F.col("rank").cast("int").alias("rank"), "Borough", "Zone", "tpep_pickup_datetime",
        "trip_distance", "total_amount", "share_pct",
    )


TOP_TRIPS_PER_ZONE_SQL = f"""
WITH kept AS (SELECT * FROM trips WHERE total_amount > 0 AND trip_distance > 0
                AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'),
tot AS (SELECT PULocationID, {q.cents_sum('total_amount')} AS zone_cents FROM kept GROUP BY 1),
ranked AS (SELECT PULocationID, tpep_pickup_datetime, trip_distance, total_amount,
                  row_number() OVER (PARTITION BY PULocationID
                                     ORDER BY total_amount DESC, tpep_pickup_datetime, trip_distance) AS rank
           FROM kept)
SELECT r.PULocationID, CAST(r.rank AS INTEGER) AS rank, z.Borough, z.Zone, r.tpep_pickup_datetime, r.trip_distance,
       r.total_amount, {q.half_away('CAST(round(r.total_amount * 100) AS HUGEINT) * 100', 't.zone_cents', 3)} AS share_pct
FROM ranked r JOIN tot t USING (PULocationID) LEFT JOIN zones z ON r.PULocationID = z.LocationID
WHERE r.rank <= 3
"""


def fare_anomalies(clean: DataFrame, f: float = 1.5) -> DataFrame:
    """Clean trips whose fare per km lies strictly outside the ``f`` interquartile fences of
    their distance class.

    Quartiles are exact continuous percentiles (linear interpolation at position
    p * (n - 1)).  They are found from a histogram of distinct fare-per-km values per class
    with running counts, so no group of trips is ever collected into one task: the
    histogram is aggregated partially before its shuffle, and because fare per km is
    rounded to cents a class holds far fewer distinct values than trips.  The three fence
    rows are then broadcast back to the trips.
    """
    hist = clean.groupBy("distance_class", "fare_per_km").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("distance_class").orderBy("fare_per_km")
    cum = hist.withColumns(
        {
            "upto": F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "n": F.sum("c").over(Window.partitionBy("distance_class")),
        }
    )
    # 0-based positions p * (n - 1) of the two quartiles, their floor and ceiling, and the
    # value found at each position (a histogram row covers positions [upto - c, upto))
    marks = cum.selectExpr(
        "distance_class", "fare_per_km", "upto - c AS from_rank", "upto",
        "(n - 1) * 0.25D AS p25", "(n - 1) * 0.75D AS p75",
    ).selectExpr(
        "*", "floor(p25) AS lo25", "ceil(p25) AS hi25", "floor(p75) AS lo75", "ceil(p75) AS hi75",
    )
    at = "max(CASE WHEN from_rank <= {0} AND {0} < upto THEN fare_per_km END)"
    quart = marks.groupBy("distance_class").agg(
        *[F.expr(at.format(c)).alias(f"v{c}") for c in ("lo25", "hi25", "lo75", "hi75")],
        F.expr("first(p25 - floor(p25))").alias("fr25"),
        F.expr("first(p75 - floor(p75))").alias("fr75"),
    )
    fences = quart.selectExpr(
        "distance_class", "vlo25 + fr25 * (vhi25 - vlo25) AS q1", "vlo75 + fr75 * (vhi75 - vlo75) AS q3"
    ).selectExpr(
        "distance_class", f"q1 - {f!r} * (q3 - q1) AS low_fence", f"q3 + {f!r} * (q3 - q1) AS high_fence"
    )
    flagged = clean.join(F.broadcast(fences), "distance_class", "inner").withColumn(
        "side",
        F.expr("CASE WHEN fare_per_km < low_fence THEN 'low' WHEN fare_per_km > high_fence THEN 'high' END"),
    )
    return flagged.where("side IS NOT NULL").select(
        "distance_class", "tpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount", "fare_per_km",
        "low_fence", "high_fence", "side",
    )


FARE_ANOMALIES_SQL = (
    _CLEAN_CTE
    + """
, ranked AS (SELECT distance_class, fare_per_km,
                    row_number() OVER (PARTITION BY distance_class ORDER BY fare_per_km) - 1 AS r,
                    count(*) OVER (PARTITION BY distance_class) AS n FROM clean),
pos AS (SELECT distance_class, n, (n - 1) * 0.25 AS p1, (n - 1) * 0.75 AS p3 FROM ranked GROUP BY distance_class, n),
qv AS (SELECT p.distance_class,
         max(CASE WHEN r.r = floor(p.p1) THEN r.fare_per_km END) AS lo1, max(CASE WHEN r.r = ceil(p.p1) THEN r.fare_per_km END) AS hi1,
         max(CASE WHEN r.r = floor(p.p3) THEN r.fare_per_km END) AS lo3, max(CASE WHEN r.r = ceil(p.p3) THEN r.fare_per_km END) AS hi3,
         any_value(p.p1 - floor(p.p1)) AS f1, any_value(p.p3 - floor(p.p3)) AS f3
       FROM pos p JOIN ranked r USING (distance_class) GROUP BY p.distance_class),
qs AS (SELECT distance_class, lo1 + f1 * (hi1 - lo1) AS q1, lo3 + f3 * (hi3 - lo3) AS q3 FROM qv),
fences AS (SELECT distance_class, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM qs)
SELECT c.distance_class, c.tpep_pickup_datetime, c.PULocationID, c.trip_distance, c.fare_amount, c.fare_per_km,
       f.low_fence, f.high_fence,
       CASE WHEN c.fare_per_km < f.low_fence THEN 'low' ELSE 'high' END AS side
FROM clean c JOIN fences f USING (distance_class)
WHERE c.fare_per_km < f.low_fence OR c.fare_per_km > f.high_fence
"""
)


# ------------------------------------------------------------------ table-level entry points


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir)


def clean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(enrich_trips(_raw(spark, tables_dir)))


def zone_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_stats(clean_from_tables(spark, tables_dir), read_zones(spark, tables_dir))


def enrich_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_trips(_raw(spark, tables_dir))


def clean_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_from_tables(spark, tables_dir)


def trip_fill_defaults_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_unmetered_defaults(_raw(spark, tables_dir))


def tip_training_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_training_rows(_raw(spark, tables_dir))


def trip_overview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_overview(_raw(spark, tables_dir))


def longest_trip_row_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_trip_row(_raw(spark, tables_dir))


def trip_metrics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_metrics(_raw(spark, tables_dir))


def trip_describe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_describe(_raw(spark, tables_dir))


def trip_summary_quartiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_summary_quartiles(_raw(spark, tables_dir))


def trip_payment_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_payment_counts(_raw(spark, tables_dir))


def top_zones_by_revenue_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_zones_by_revenue(zone_stats_from_tables(spark, tables_dir), k)


def top_zones_by_tip_from_tables(spark: SparkSession, tables_dir: str, k: int = 10, min_trips: int = 1000) -> DataFrame:
    return top_zones_by_tip(zone_stats_from_tables(spark, tables_dir), k, min_trips)


def rank_zones_by_tip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_zones_by_tip(zone_stats_from_tables(spark, tables_dir))


def zone_revenue_inner_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_revenue_inner(_raw(spark, tables_dir), read_zones(spark, tables_dir))


def borough_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_revenue(_raw(spark, tables_dir), read_zones(spark, tables_dir))


def borough_revenue_shuffle_join_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_revenue_shuffle_join(_raw(spark, tables_dir), read_zones(spark, tables_dir))


def zone_revenue_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_revenue_share(_raw(spark, tables_dir), read_zones(spark, tables_dir))


def trips_zone_full_outer_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_zone_full_outer(_raw(spark, tables_dir), read_zones(spark, tables_dir))


def top_routes_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_routes(clean_from_tables(spark, tables_dir), read_zones(spark, tables_dir), k)


def daily_revenue_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_trend(_raw(spark, tables_dir))


def daily_revenue_range_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_range_average(_raw(spark, tables_dir))


def monthly_revenue_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_trend(clean_from_tables(spark, tables_dir))


def trips_by_hour_weekday_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_by_hour_weekday(clean_from_tables(spark, tables_dir))


def top_trips_per_zone_from_tables(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return top_trips_per_zone(_raw(spark, tables_dir), read_zones(spark, tables_dir), n)


def fare_anomalies_from_tables(spark: SparkSession, tables_dir: str, f: float = 1.5) -> DataFrame:
    return fare_anomalies(clean_from_tables(spark, tables_dir), f)


# ------------------------------------------------------------------ duration outliers


def trip_duration_outliers(enriched: DataFrame, f: float = 1.5) -> DataFrame:
    """Trips that took far longer or shorter than others of their pickup zone and distance class.

    Durations are whole seconds and not cleaned first: impossible ones are meter errors, which the
    fares may not show.  A trip is an outlier strictly outside the ``f`` interquartile fences of
    its group; copies of a trip are judged, and returned, as often as they occur.
    """
    timed = enriched.where("distance_km > 0 AND NOT isnan(distance_km)").withColumn(
        "duration_s", duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    group = ["PULocationID", "distance_class"]
    fences = quartile_fences(timed, group, "duration_s", f)
    side = F.when(F.col("duration_s") < F.col("low_fence"), "low").when(F.col("duration_s") > F.col("high_fence"), "high")
    return timed.join(fences, group).withColumn("side", side).where("side IS NOT NULL").select(
        *group, "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "duration_s",
        F.col("low_fence").alias("low_fence_s"), F.col("high_fence").alias("high_fence_s"), "side",
    )


def trip_duration_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_outliers(enrich_trips(_raw(spark, tables_dir)))


TRIP_DURATION_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, CAST({_secs_sql()} AS BIGINT) AS duration_s FROM ({ENRICH_TRIPS_SQL}) WHERE distance_km > 0 AND NOT isnan(distance_km)),
g AS (SELECT PULocationID, distance_class, quantile_cont(CAST(duration_s AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(duration_s AS DOUBLE), 0.75) AS q3 FROM t GROUP BY 1, 2),
f AS (SELECT PULocationID, distance_class, q1 - 1.5 * (q3 - q1) AS low_fence_s, q3 + 1.5 * (q3 - q1) AS high_fence_s FROM g)
SELECT PULocationID, distance_class, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_s, low_fence_s, high_fence_s,
       CASE WHEN duration_s < low_fence_s THEN 'low' ELSE 'high' END AS side
FROM t JOIN f USING (PULocationID, distance_class) WHERE duration_s < low_fence_s OR duration_s > high_fence_s
"""


# ------------------------------------------------------------------ file round trips


def rewrite_as_files(spark: SparkSession, trips: DataFrame, path: str, n_files: int = 6) -> DataFrame:
    """Rewrite trips as exactly ``n_files`` Parquet files and read the folder back."""
    from strata.sources.files import sink_resized

    sink_resized(trips, path, n_files)
    return spark.read.parquet(path)


def orc_round_trip(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Write trips as ORC and read them back (wall-clock timestamps keep their values)."""
    from strata.sources.files import scan_orc, sink_orc

    sink_orc(trips, path)
    return scan_orc(spark, path)


def trip_files_rewrite_from_tables(spark: SparkSession, tables_dir: str, n_files: int = 6) -> DataFrame:
    return rewrite_as_files(spark, _raw(spark, tables_dir), new_folder(spark, "trips-rewrite"), n_files)


def trips_orc_roundtrip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orc_round_trip(spark, _raw(spark, tables_dir), new_folder(spark, "trips-orc"))


RAW_TRIPS_SQL = "SELECT * FROM trips"
TRIP_FILES_REWRITE_SQL = RAW_TRIPS_SQL
TRIPS_ORC_ROUNDTRIP_SQL = RAW_TRIPS_SQL
