"""The ratings pipeline from raw files to reports, and the jobs around its silver layer.

bronze: raw headed CSV files of ratings and films, read with declared schemas
silver: cleaned Parquet; ratings partitioned by UTC year, films with their tag list
gold:   the five rating reports, each one small headed CSV file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.functions.udf import release_year_column
from strata.operators.profiling import ReconciliationError
from strata.plans import ratings as r
from strata.runtime import new_folder
from strata.sources.files import (
    scan_csv_typed,
    scan_partitioned,
    scan_text,
    sink_csv_report,
    sink_partitioned,
    sink_text,
)

#: Declared schemas of the raw files; every column nullable.
RAW_RATINGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)
RAW_MOVIES_SCHEMA = StructType(
    [StructField("movieId", LongType()), StructField("title", StringType()), StructField("genres", StringType())]
)

#: Gold report names and their sort orders as (column, descending) pairs.
REPORT_ORDER = {
    "top_movies": [("mean_rating", True), ("n_ratings", True), ("movieId", False)],
    "genre_popularity": [("n_ratings", True), ("genre", False)],
    "top_movies_per_genre": [("genre", False), ("rank", False)],
    "user_activity": [("n_ratings", True), ("userId", False)],
    "ratings_by_year": [("rating_year", False)],
}


def _order(name: str) -> list:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in REPORT_ORDER[name]]


def write_silver_ratings(clean: DataFrame, path: str) -> int:
    """Write clean ratings partitioned by ``rating_year``; returns the rows written,
    counted while writing (no second pass)."""
    seen = Observation("silver_ratings")
    observed = clean.observe(seen, F.count(F.lit(1)).alias("rows"))
    sink_partitioned(observed, path, ["rating_year"])
    return int(seen.get["rows"])


def write_silver_movies(clean: DataFrame, path: str) -> int:
    """Write clean films (with ``genres_array``); returns the rows written."""
    seen = Observation("silver_movies")
    clean.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def read_silver_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Silver ratings with ``rating_year`` restored from the folder names."""
    df = spark.read.parquet(path)
    return df.select("userId", "movieId", "rating", "timestamp", F.col("rating_year").cast("int").alias("rating_year"))


def ratings_for_year(spark: SparkSession, silver_path: str, year: int = 2018) -> DataFrame:
    """Clean ratings of one year, reading only that year's folder (a partition filter on
    the scan, not a row filter after it).  A year without a folder gives no rows."""
    return scan_partitioned(spark, silver_path, F.col("rating_year") == year).select(
        "userId", "movieId", "rating", "timestamp", F.col("rating_year").cast("int").alias("rating_year")
    )


def ratings_year_pruned_read_from_tables(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    silver = new_folder(spark, "silver-ratings")
    write_silver_ratings(r.clean_ratings_from_tables(spark, tables_dir), silver)
    return ratings_for_year(spark, silver, year)


RATINGS_YEAR_PRUNED_READ_SQL = f"SELECT * FROM ({r.CLEAN_RATINGS_SQL}) WHERE rating_year = 2018"


def _check(name: str, written: int, reread: int) -> None:
    if written != reread:
        raise ReconciliationError(f"{name}: {written} rows written but {reread} read back")


def ratings_pipeline(
    spark: SparkSession,
    ratings_csv: str,
    movies_csv: str,
    out_dir: str,
    min_votes: int = 50,
    top_per_tag: int = 3,
) -> DataFrame:
    """Run bronze -> silver -> gold and return the re-read silver ratings.

    Every output is overwritten, so a rerun on the same inputs gives the same files.
    Fails if a silver table reads back a different number of rows than were written.
    """
    base = out_dir.rstrip("/")
    raw_ratings = scan_csv_typed(spark, ratings_csv, RAW_RATINGS_SCHEMA)
    raw_movies = scan_csv_typed(spark, movies_csv, RAW_MOVIES_SCHEMA)
    n_ratings = write_silver_ratings(r.clean_ratings(raw_ratings), f"{base}/silver/ratings")
    n_movies = write_silver_movies(r.clean_movies(raw_movies), f"{base}/silver/movies")
    ratings = read_silver_ratings(spark, f"{base}/silver/ratings")
    movies = spark.read.parquet(f"{base}/silver/movies")
    _check("silver ratings", n_ratings, ratings.count())
    _check("silver movies", n_movies, movies.count())
    reports = {
        "top_movies": r.top_movies(ratings, movies, min_votes),
        "genre_popularity": r.genre_popularity(ratings, movies),
        "top_movies_per_genre": r.top_movies_per_genre(ratings, movies, top_per_tag, min_votes),
        "user_activity": r.user_activity(ratings),
        "ratings_by_year": r.ratings_by_year(ratings),
    }
    for name, report in reports.items():
        sink_csv_report(report, f"{base}/gold/{name}", _order(name))
    return ratings


RATINGS_BRONZE_SILVER_GOLD_SQL = r.CLEAN_RATINGS_SQL


def movie_release_years(movies: DataFrame) -> DataFrame:
    """Each clean film with the year parsed from its title's trailing '(YYYY)' and the bare
    title, computed by a user-supplied function run as a pandas UDF."""
    parsed = movies.select("movieId", "title", release_year_column(F.col("title")).alias("p"))
    return parsed.select("movieId", "title", "p.release_year", "p.clean_title")


def movie_release_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_release_years(r.clean_movies_from_tables(spark, tables_dir))


_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12)"
MOVIE_RELEASE_YEAR_SQL = (
    r._CLEAN_CTES
    + f"""
, t AS (SELECT movieId, title, rtrim(title, {_WS}) AS body FROM clean_movies)
SELECT movieId, title,
       CASE WHEN regexp_matches(body, '\\(([0-9]{{4}})\\)$') THEN CAST(regexp_extract(body, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) END
         AS release_year,
       CASE WHEN regexp_matches(body, '\\(([0-9]{{4}})\\)$') THEN trim(left(body, length(body) - 6), {_WS})
            ELSE trim(title, {_WS}) END AS clean_title
FROM t
"""
)


def title_lines(movies: DataFrame) -> DataFrame:
    """One text line per film: id, a tab, then the title with line breaks and tabs turned
    into single spaces."""
    title = F.regexp_replace(F.col("title"), "\r\n|[\r\n\t]", " ")
    return movies.select(F.concat(F.col("movieId").cast("string"), F.lit("\t"), title).alias("value"))


def write_title_lines(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Write :func:`title_lines` as a UTF-8 text folder and read the lines back."""
    sink_text(title_lines(movies), path)
    return scan_text(spark, path)


def movie_titles_text_sink_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_title_lines(spark, r.clean_movies_from_tables(spark, tables_dir), new_folder(spark, "titles-text"))


MOVIE_TITLES_TEXT_SINK_SQL = (
    r._CLEAN_CTES
    + """
SELECT CAST(movieId AS VARCHAR) || chr(9) || regexp_replace(title, '\\r\\n|[\\r\\n\\t]', ' ', 'g') AS value FROM clean_movies
"""
)
