"""Property sales: cleaning for price per square metre, type, town and monthly reports,
the raw-CSV-to-partitioned-Parquet ingest, and applying batches of changed rows.

A sale (``id_mutation``) spans one row per lot, each repeating the whole sale price.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from strata.functions.numeric import half_away_ratio, round_half_away, scaled_long, scaled_long_sql, scaled_to_double
from strata.functions.temporal import month_start
from strata.operators.nearby import great_circle_between, summarise_nearby
from strata.operators.profiling import reconcile_counts
from strata.plans import oracle_sql as q
from strata.plans.tables import read_table
from strata.runtime import new_folder
from strata.sources.files import scan_csv_by_header, scan_partitioned, sink_partitioned

#: The two property types analysed: flats and houses.
HOUSING_TYPES = ["Appartement", "Maison"]
#: Plausible price per square metre, inclusive bounds on the rounded value.
PRICE_M2_BOUNDS = (1000, 50000)
#: Key of one lot in the upsert of changed rows.
SALE_KEY = ["id_mutation", "id_parcelle", "type_local"]

#: Declared schema of the raw sales file (the land-registry extract's columns).
SALES_SCHEMA = StructType(
    [
        StructField("id_mutation", StringType()),
        StructField("date_mutation", DateType()),
        StructField("numero_disposition", StringType()),
        StructField("nature_mutation", StringType()),
        StructField("valeur_fonciere", DoubleType()),
        StructField("adresse_numero", LongType()),
        StructField("adresse_nom_voie", StringType()),
        StructField("code_postal", StringType()),
        StructField("code_commune", StringType()),
        StructField("nom_commune", StringType()),
        StructField("code_departement", StringType()),
        StructField("id_parcelle", StringType()),
        StructField("type_local", StringType()),
        StructField("surface_reelle_bati", DoubleType()),
        StructField("nombre_pieces_principales", LongType()),
        StructField("surface_terrain", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
    ]
)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "property_sales")


def clean_property_sales(raw: DataFrame) -> DataFrame:
    """In order: drop rows with a null or NaN price, built surface or type; drop exact
    duplicate rows; keep positive price and surface, flats and houses; add the price per
    m² (0 dp); keep 1000 to 50000 inclusive; add the month number.  Catalyst moves the
    row filters below the deduplication, which only changes how much is shuffled."""
    present = raw.na.drop(subset=["valeur_fonciere", "surface_reelle_bati", "type_local"])
    unique = present.dropDuplicates()
    kept = unique.where(
        (F.col("valeur_fonciere") > 0) & (F.col("surface_reelle_bati") > 0) & F.col("type_local").isin(HOUSING_TYPES)
    )
    priced = kept.withColumn("price_m2", round_half_away("valeur_fonciere / surface_reelle_bati", 0))
    low, high = PRICE_M2_BOUNDS
    return priced.where(F.col("price_m2").between(low, high)).withColumn(
        "sale_month", F.month("date_mutation").cast("int")
    )


CLEAN_PROPERTY_SALES_SQL = f"""
SELECT *, CAST(month(date_mutation) AS INTEGER) AS sale_month FROM (
  SELECT *, {q.round_double('valeur_fonciere / surface_reelle_bati', 0)} AS price_m2 FROM (
    SELECT DISTINCT * FROM property_sales
    WHERE valeur_fonciere IS NOT NULL AND NOT isnan(valeur_fonciere) AND surface_reelle_bati IS NOT NULL
      AND NOT isnan(surface_reelle_bati) AND type_local IS NOT NULL)
  WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0 AND type_local IN ('Appartement', 'Maison'))
WHERE price_m2 BETWEEN 1000 AND 50000
"""
_CLEAN_CTE = f"WITH clean AS ({CLEAN_PROPERTY_SALES_SQL})"


def _price_units() -> Column:
    return F.sum(F.col("price_m2").cast("long"))


def _mean_price(total: str = "price_units", count: str = "n_sales") -> Column:
    return half_away_ratio(total, count, 0)


def price_by_property_type(clean: DataFrame) -> DataFrame:
    """Sales and mean price per m² (0 dp) per property type, by type name."""
    agg = clean.groupBy("type_local").agg(F.count(F.lit(1)).alias("n_sales"), _price_units().alias("price_units"))
    return agg.select("type_local", "n_sales", _mean_price().alias("mean_price_m2")).orderBy("type_local")


PRICE_BY_PROPERTY_TYPE_SQL = (
    _CLEAN_CTE
    + f"""
SELECT type_local, count(*) AS n_sales, {q.half_away('sum(CAST(price_m2 AS BIGINT))', 'count(*)', 0)} AS mean_price_m2
FROM clean GROUP BY type_local ORDER BY type_local
"""
)


def rank_towns_by_price(clean: DataFrame) -> DataFrame:
    """Towns (by code) ranked by mean price per m²; ties share a rank.  The ranking window
    runs over one row per town."""
    agg = clean.groupBy("code_commune").agg(
        F.min("nom_commune").alias("nom_commune"), F.count(F.lit(1)).alias("n_sales"), _price_units().alias("price_units")
    )
    towns = agg.select("code_commune", "nom_commune", "n_sales", _mean_price().alias("mean_price_m2"))
    ranked = towns.withColumn("town_rank", F.rank().over(Window.orderBy(F.col("mean_price_m2").desc())))
    return ranked.orderBy("town_rank", "code_commune")


RANK_TOWNS_BY_PRICE_SQL = (
    _CLEAN_CTE
    + f"""
, towns AS (SELECT code_commune, min(nom_commune) AS nom_commune, count(*) AS n_sales,
                   {q.half_away('sum(CAST(price_m2 AS BIGINT))', 'count(*)', 0)} AS mean_price_m2
            FROM clean GROUP BY code_commune)
SELECT *, CAST(rank() OVER (ORDER BY mean_price_m2 DESC) AS INTEGER) AS town_rank FROM towns
ORDER BY town_rank, code_commune
"""
)


def monthly_price_trend(clean: DataFrame) -> DataFrame:
    """Sales and mean price per m² per calendar month (years apart), with the previous
    month's mean and the percent change (1 dp, exact on the whole-euro means)."""
    agg = clean.groupBy(month_start("date_mutation").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), _price_units().alias("price_units")
    )
    monthly = agg.select("month", "n_sales", _mean_price().alias("mean_price_m2"))
    with_prev = monthly.withColumn("prev_mean_price_m2", F.lag("mean_price_m2").over(Window.orderBy("month")))
    change = "(CAST(mean_price_m2 AS BIGINT) - CAST(prev_mean_price_m2 AS BIGINT)) * 100"
    return with_prev.withColumn(
        "change_pct", half_away_ratio(change, "CAST(prev_mean_price_m2 AS BIGINT)", 1)
    ).orderBy("month")


MONTHLY_PRICE_TREND_SQL = (
    _CLEAN_CTE
    + f"""
, m AS (SELECT CAST(date_trunc('month', date_mutation) AS DATE) AS month, count(*) AS n_sales,
               {q.half_away('sum(CAST(price_m2 AS BIGINT))', 'count(*)', 0)} AS mean_price_m2 FROM clean GROUP BY 1),
w AS (SELECT *, lag(mean_price_m2) OVER (ORDER BY month) AS prev_mean_price_m2 FROM m)
SELECT month, n_sales, mean_price_m2, prev_mean_price_m2,
       {q.half_away('(CAST(mean_price_m2 AS BIGINT) - CAST(prev_mean_price_m2 AS BIGINT)) * 100', 'CAST(prev_mean_price_m2 AS BIGINT)', 1)}
         AS change_pct
FROM w ORDER BY month
"""
)


# ------------------------------------------------------------------ whole sales


_HOME = ["type_local", "longitude", "latitude"]
#: What may be sold along with a home without spoiling its price: outbuildings, and land (no type).
OUTBUILDING = "Dépendance"


_SALE_TOTALS = ["id_mutation", "date_mutation", "n_lots", "n_homes", "home_area", "price", "price_m2"]


def property_sale_totals(raw: DataFrame) -> DataFrame:
    """Whole sales of homes: the lots of each ``id_mutation`` together, their price counted once.

    A sale is kept or refused as a whole.  It is kept when its lots agree on one date and one
    positive price (lots may lack it), at least one is a home, every home has a built surface, and
    all others are outbuildings or land.  The price per square metre (0 dp, exact) is over the
    homes' surface and must lie within the plausible bounds.  Exact copies of a lot count
    once, and NaN counts as null.  A sale is judged by sums over its lots, never by listing them.
    """
    return _whole_sales(raw).select(*_SALE_TOTALS)


def _whole_sales(raw: DataFrame) -> DataFrame:
    """The kept sales, with the type and place of their home where there is just one."""
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, DoubleType)]
    lots = raw.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles}).dropDuplicates()
    is_home = F.col("type_local").isin(HOUSING_TYPES)
    fits = is_home & (F.col("surface_reelle_bati") > 0) | F.col("type_local").isNull() | (F.col("type_local") == OUTBUILDING)
    sales = lots.groupBy("id_mutation").agg(
        F.min("date_mutation").alias("date_mutation"),
        F.max("date_mutation").alias("last_date"),
        F.count(F.lit(1)).alias("n_lots"),
        F.count(F.when(is_home, 1)).alias("n_homes"),
        F.count(F.when(fits, 1)).alias("n_fitting"),
        F.sum(F.when(is_home, scaled_long("surface_reelle_bati", 2))).alias("area_units"),
        F.min("valeur_fonciere").alias("price"),
        F.max("valeur_fonciere").alias("highest_price"),
        *[F.max(F.when(is_home, F.col(c))).alias(c) for c in _HOME],
    )
    whole = sales.where("date_mutation = last_date AND price = highest_price AND price > 0 AND n_homes > 0 AND n_fitting = n_lots")
    low, high = PRICE_M2_BOUNDS
    price_units = f"({scaled_long_sql('price', 2)})"
    return whole.select(
        "id_mutation", "date_mutation", "n_lots", "n_homes", scaled_to_double("area_units", 2).alias("home_area"), "price",
        half_away_ratio(price_units, "area_units", 0).alias("price_m2"), *_HOME,
    ).where(F.col("price_m2").between(low, high))


PROPERTY_SALE_TOTALS_SQL = f"""
WITH lots AS (SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(valeur_fonciere) THEN valeur_fonciere END AS valeur_fonciere,
                CASE WHEN NOT isnan(surface_reelle_bati) THEN surface_reelle_bati END AS surface_reelle_bati) FROM property_sales),
marked AS (SELECT *, coalesce(type_local IN ('Appartement', 'Maison'), false) AS home FROM lots),
refused AS (SELECT id_mutation FROM marked
            WHERE home AND NOT coalesce(surface_reelle_bati > 0, false) OR NOT home AND type_local <> 'Dépendance'),
sales AS (SELECT id_mutation, any_value(date_mutation) AS date_mutation, count(*) AS n_lots, count(*) FILTER (WHERE home) AS n_homes,
                 sum(surface_reelle_bati) FILTER (WHERE home) AS home_area, max(valeur_fonciere) AS price
          FROM marked WHERE id_mutation NOT IN (SELECT id_mutation FROM refused)
          GROUP BY id_mutation
          HAVING count(DISTINCT date_mutation) = 1 AND count(DISTINCT valeur_fonciere) = 1 AND max(valeur_fonciere) > 0 AND n_homes > 0)
SELECT *, {q.half_away('round(price * 100)', 'round(home_area * 100)', 0)} AS price_m2 FROM sales
WHERE price_m2 BETWEEN 1000 AND 50000
"""


def comparable_home_sales(raw: DataFrame, metres: float = 1000, days: int = 365) -> DataFrame:
    """The price of each home sold, beside the median of similar homes sold nearby in the year before.

    Homes are whole sales of a single home whose place is known.  Comparables are of the same type,
    at most ``metres`` away, and sold 1 to ``days`` days earlier; a home without any stays, with nulls.
    Medians are exact, and taken where near homes meet, so that pairs of homes are never shuffled.
    """
    homes = _whole_sales(raw).where("n_homes = 1 AND longitude IS NOT NULL AND latitude IS NOT NULL").select(
        "id_mutation", "date_mutation", "price_m2", *_HOME, F.unix_date("date_mutation").alias("day")
    )

    def expected(some: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("day")
        lat, lon, price, days_sold = (others[c].to_numpy() for c in ("latitude", "longitude", "price_m2", "day"))
        sold = some["day"].to_numpy()
        first, last = np.searchsorted(days_sold, sold - days), np.searchsorted(days_sold, sold)
        n, median = np.zeros(len(sold), np.int64), np.full(len(sold), np.nan)
        for i, (y, x) in enumerate(zip(some["latitude"].to_numpy(), some["longitude"].to_numpy())):
            then = slice(first[i], last[i])
            near = price[then][great_circle_between(y, x, lat[then], lon[then]) <= metres]
            n[i] = len(near)
            if len(near):
                median[i] = np.median(near)
        found = some.select(["id_mutation", "date_mutation", "type_local", "price_m2"])
        return found.append_column("n_comparables", pa.array(n)).append_column("expected_price_m2", pa.array(median, mask=n == 0))

    compared = summarise_nearby(
        homes, homes.select("type_local", "latitude", "longitude", "price_m2", "day"), ["latitude", "longitude"] * 2, metres, ["type_local"],
        expected, "id_mutation string, date_mutation date, type_local string, price_m2 double, n_comparables bigint, expected_price_m2 double",
    )
    return compared.withColumn("difference_pct", F.expr("100 * (price_m2 - expected_price_m2) / expected_price_m2"))


COMPARABLE_HOME_SALES_SQL = f"""
WITH h AS (SELECT s.*, type_local, radians(latitude) AS y, radians(longitude) AS x
           FROM ({PROPERTY_SALE_TOTALS_SQL}) s
           JOIN (SELECT DISTINCT id_mutation, type_local, latitude, longitude FROM property_sales
                 WHERE type_local IN ('Appartement', 'Maison')) USING (id_mutation)
           WHERE n_homes = 1 AND NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT a.id_mutation, b.price_m2 FROM h a JOIN h b ON a.type_local = b.type_local
      AND a.date_mutation - b.date_mutation BETWEEN 1 AND 365
      AND 2 * 6371000 * asin(sqrt(power(sin((a.y - b.y) / 2), 2) + cos(a.y) * cos(b.y) * power(sin((a.x - b.x) / 2), 2))) <= 1000),
m AS (SELECT id_mutation, count(*) AS n, median(price_m2) AS e FROM p GROUP BY 1)
SELECT id_mutation, date_mutation, type_local, price_m2, coalesce(n, 0) AS n_comparables, e AS expected_price_m2,
       100 * (price_m2 - e) / e AS difference_pct
FROM h LEFT JOIN m USING (id_mutation)
"""


def comparable_home_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparable_home_sales(read_sales(spark, tables_dir))


def property_sale_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_sale_totals(read_sales(spark, tables_dir))


# ------------------------------------------------------------------ ingest


def ingest_sales_csv(
    spark: SparkSession, csv_path: str, out_dir: str, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Raw sales CSV (gzip or plain, columns taken by header name, unparsable values null)
    -> cleaned rows -> Parquet partitioned by sale year and month -> re-read with the
    partition columns restored -> sales per month.  Fails if any month's count differs
    between the rows written and the rows read back."""
    raw = scan_csv_by_header(spark, csv_path, SALES_SCHEMA, sep=sep, encoding=encoding)
    cleaned = clean_property_sales(raw).withColumn("sale_year", F.year("date_mutation").cast("int"))
    staged = new_folder(spark, "clean-sales")  # written and counted from here, so the CSV is parsed once
    cleaned.write.parquet(staged)
    clean = spark.read.schema(cleaned.schema).parquet(staged)
    sink_partitioned(clean, out_dir, ["sale_year", "sale_month"])
    reread = scan_partitioned(spark, out_dir)
    reconcile_counts(clean, reread, ["sale_year", "sale_month"])
    return (
        reread.groupBy(F.col("sale_year").cast("int").alias("sale_year"), F.col("sale_month").cast("int").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("n_sales"))
        .orderBy("sale_year", "sale_month")
    )


PROPERTY_SALES_MONTHLY_INGEST_SQL = (
    _CLEAN_CTE
    + """
SELECT CAST(year(date_mutation) AS INTEGER) AS sale_year, sale_month, count(*) AS n_sales
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""
)


# ------------------------------------------------------------------ table-level entry points


def clean_property_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_property_sales(read_sales(spark, tables_dir))


def price_by_property_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_property_type(clean_property_sales_from_tables(spark, tables_dir))


def rank_towns_by_price_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_towns_by_price(clean_property_sales_from_tables(spark, tables_dir))


def monthly_price_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_price_trend(clean_property_sales_from_tables(spark, tables_dir))
