"""Film ratings: cleaning, the five rating reports and related analyses.

Raw inputs are ``ratings`` (userId, movieId, rating, timestamp in epoch seconds) and
``movies`` (movieId, title, pipe-separated genres).  A film's genres are called tags.
Means are exact (sums of hundredths of a star) and rounded half away from zero.

Every ``*_from_tables(spark, tables_dir)`` function reads the raw Parquet tables from a
folder and runs one job end to end; the other functions take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean, half_away_sql, scaled_long
from strata.operators.relational import vocabulary_size, word_count
from strata.operators.windows import bucketed_next_row, bucketed_running_stats, top_n_per_group
from strata.plans import oracle_sql as q
from strata.plans.tables import read_table
from strata.runtime import new_folder

#: The tag a film carries when it has none.
NO_TAG = "(no genres listed)"
#: Ratings are held in hundredths of a star for exact sums.
RATING_DIGITS = 2
#: Seconds per ordering bucket for per-user and per-film windows (one UTC day).
DAY_SECONDS = 86400


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


# ------------------------------------------------------------------ cleaning


#: A rating row is complete when its four fields are set and the rating is a number.
COMPLETE_RATING = (
    "userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND `timestamp` IS NOT NULL"
    " AND NOT isnan(rating)"
)
#: A complete row is valid when its rating lies within half a star and five stars.
VALID_RATING = f"{COMPLETE_RATING} AND rating BETWEEN 0.5 AND 5.0"
#: UTC calendar year of the epoch-seconds timestamp (independent of the session zone).
RATING_YEAR = "CAST(year(date_from_unix_date(CAST(floor(`timestamp` / 86400) AS INT))) AS INT)"


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One row per (userId, movieId, timestamp) with a valid rating (0.5 to 5, not null or
    NaN); the lowest valid rating survives duplicates.  Adds the UTC ``rating_year``.

    Invalid rows are removed before deduplication, so a key whose first copy is invalid
    still keeps its valid copy.  The ``min`` is aggregated partially before the shuffle.
    """
    return (
        raw.where(VALID_RATING)
        .groupBy("userId", "movieId", "timestamp")
        .agg(F.min("rating").alias("rating"))
        .selectExpr("userId", "movieId", "rating", "`timestamp`", f"{RATING_YEAR} AS rating_year")
    )


CLEAN_RATINGS_SQL = """
SELECT userId, movieId, min(rating) AS rating, "timestamp",
       CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS rating_year
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
  AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
GROUP BY userId, movieId, "timestamp"
"""


def clean_movies(raw: DataFrame) -> DataFrame:
    """One row per movieId with a non-null, non-empty title (kept exactly as given).

    Among several candidates the smallest title in code-point order survives, then the
    smallest genres with null last.  ``genres_array`` splits genres on '|' keeping every
    piece as given; null genres give a null list.
    """
    best = (
        raw.where("movieId IS NOT NULL AND title IS NOT NULL AND title <> ''")
        .groupBy("movieId")
        .agg(F.expr("min(struct(title, genres IS NULL AS g_null, genres))").alias("b"))
    )
    return best.selectExpr(
        "movieId", "b.title AS title", "b.genres AS genres", "split(b.genres, '\\\\|', -1) AS genres_array"
    )


CLEAN_MOVIES_SQL = """
SELECT movieId, arg_min(title, sort_key) AS title, arg_min(genres, sort_key) AS genres,
       string_split(arg_min(genres, sort_key), '|') AS genres_array
FROM (SELECT movieId, title, genres, struct_pack(t := title, n := genres IS NULL, g := genres) AS sort_key
      FROM movies WHERE movieId IS NOT NULL AND title IS NOT NULL AND title <> '')
GROUP BY movieId
"""

_CLEAN_CTES = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL}),
clean_movies AS ({CLEAN_MOVIES_SQL})
"""


def ratings_cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each cleaning step, in order: key deduplication, null
    removal, rating range.  One shuffle: every key is reduced to two flags first."""
    per_key = raw.groupBy("userId", "movieId", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"max(CAST({COMPLETE_RATING} AS INT))").alias("complete"),
        F.expr(f"max(CAST({VALID_RATING} AS INT))").alias("in_range"),
    )
    totals = per_key.agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("complete").cast("long").alias("complete_keys"),
        F.sum("in_range").cast("long").alias("clean_keys"),
    )
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("dedup_key").alias("step_name"),
                 F.col("raw_rows").alias("rows_in"), F.col("keys").alias("rows_out")),
        F.struct(F.lit(2).alias("step"), F.lit("drop_nulls").alias("step_name"),
                 F.col("keys").alias("rows_in"), F.col("complete_keys").alias("rows_out")),
        F.struct(F.lit(3).alias("step"), F.lit("rating_range").alias("step_name"),
                 F.col("complete_keys").alias("rows_in"), F.col("clean_keys").alias("rows_out")),
    )
    return (
        totals.select(F.inline(steps))
        .select(
            F.col("step").cast("int"),
            "step_name",
            F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
        )
        .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
        .orderBy("step")
    )


RATINGS_CLEANING_FUNNEL_SQL = """
WITH per_key AS (
  SELECT count(*) AS rows_,
         max(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
                   AND "timestamp" IS NOT NULL AND NOT isnan(rating) THEN 1 ELSE 0 END) AS complete,
         max(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
                   AND "timestamp" IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
                  THEN 1 ELSE 0 END) AS in_range
  FROM ratings GROUP BY userId, movieId, "timestamp"),
t AS (SELECT CAST(sum(rows_) AS BIGINT) AS raw_rows, count(*) AS keys,
             CAST(sum(complete) AS BIGINT) AS complete_keys, CAST(sum(in_range) AS BIGINT) AS clean_keys
      FROM per_key)
SELECT 1 AS step, 'dedup_key' AS step_name, raw_rows AS rows_in, keys AS rows_out, raw_rows - keys AS removed FROM t
UNION ALL
SELECT 2, 'drop_nulls', keys, complete_keys, keys - complete_keys FROM t
UNION ALL
SELECT 3, 'rating_range', complete_keys, clean_keys, complete_keys - clean_keys FROM t
ORDER BY step
"""


# ------------------------------------------------------------------ reports


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per film: number of ratings and the exact sum of hundredths of a star."""
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(scaled_long("rating", RATING_DIGITS)).alias("rating_units")
    )


def _mean(total: str = "rating_units", count: str = "n_ratings") -> Column:
    return exact_mean(total, count, RATING_DIGITS, 2)


def top_movies(ratings: DataFrame, movies: DataFrame, min_votes: int = 50) -> DataFrame:
    """Films with at least ``min_votes`` clean ratings, with title, count and rounded mean;
    ordered by rounded mean, then count, both descending, then movieId.

    Ratings are reduced to one row per film before the join with the catalogue.
    """
    totals = movie_rating_totals(ratings).where(F.col("n_ratings") >= min_votes)
    joined = totals.join(movies.select("movieId", "title"), on="movieId", how="inner")
    return joined.select("movieId", "title", "n_ratings", _mean().alias("mean_rating")).orderBy(
        F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()
    )


def _mean_sql(total: str = "units", count: str = "n_ratings") -> str:
    return q.exact_mean(total, count, RATING_DIGITS, 2)


TOP_MOVIES_SQL = (
    _CLEAN_CTES
    + f"""
, totals AS (SELECT movieId, count(*) AS n_ratings, {q.cents_sum('rating')} AS units
             FROM clean_ratings GROUP BY movieId)
SELECT t.movieId, m.title, t.n_ratings, {_mean_sql('t.units', 't.n_ratings')} AS mean_rating
FROM totals t JOIN clean_movies m USING (movieId)
WHERE t.n_ratings >= 50
ORDER BY mean_rating DESC, n_ratings DESC, movieId
"""
)


def _film_tags(movies: DataFrame) -> DataFrame:
    """One row per (film, distinct tag), the no-tag sentinel left out."""
    tags = F.array_distinct(F.col("genres_array"))
    return movies.select("movieId", F.explode(tags).alias("genre")).where(F.col("genre") != NO_TAG)


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per tag: ratings counted, distinct rated films and rounded mean rating; most rated
    tag first.  Ratings are summed per film first, so the tag explosion touches one row
    per film instead of one row per rating."""
    totals = movie_rating_totals(ratings)
    per_tag = (
        totals.join(_film_tags(movies), on="movieId", how="inner")
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").cast("long").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("rating_units").alias("rating_units"),
        )
    )
    return per_tag.select("genre", "n_ratings", "n_movies", _mean().alias("mean_rating")).orderBy(
        F.col("n_ratings").desc(), F.col("genre").asc()
    )


GENRE_POPULARITY_SQL = (
    _CLEAN_CTES
    + f"""
, tags AS (SELECT DISTINCT movieId, unnest(genres_array) AS genre FROM clean_movies),
r AS (SELECT g.genre, c.movieId, c.rating FROM clean_ratings c JOIN tags g USING (movieId)
      WHERE g.genre <> '{NO_TAG}')
SELECT genre, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
       {q.exact_mean(q.cents_sum('rating'), 'count(*)', RATING_DIGITS, 2)} AS mean_rating
FROM r GROUP BY genre ORDER BY n_ratings DESC, genre
"""
)


def _qualifying_with_tags(ratings: DataFrame, movies: DataFrame, min_votes: int) -> DataFrame:
    totals = movie_rating_totals(ratings).where(F.col("n_ratings") >= min_votes)
    films = totals.join(movies.select("movieId", "title", "genres_array"), on="movieId", how="inner")
    return films.select(
        "movieId", "title", "n_ratings", _mean().alias("mean_rating"),
        F.explode(F.array_distinct("genres_array")).alias("genre"),
    ).where(F.col("genre") != NO_TAG)


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, n: int = 3, min_votes: int = 50) -> DataFrame:
    """For each tag, its ``n`` best qualifying films by rounded mean, count, then movieId."""
    tagged = _qualifying_with_tags(ratings, movies, min_votes)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()]
    ranked = top_n_per_group(tagged, ["genre"], order, n)
    return ranked.select("genre", "rank", "movieId", "title", "n_ratings", "mean_rating").orderBy("genre", "rank")


_QUALIFYING_SQL = (
    _CLEAN_CTES
    + f"""
, totals AS (SELECT movieId, count(*) AS n_ratings, {q.cents_sum('rating')} AS units
             FROM clean_ratings GROUP BY movieId HAVING count(*) >= 50),
films AS (SELECT t.movieId, m.title, t.n_ratings, {_mean_sql('t.units', 't.n_ratings')} AS mean_rating,
                 m.genres_array FROM totals t JOIN clean_movies m USING (movieId)),
tagged AS (SELECT DISTINCT movieId, title, n_ratings, mean_rating, unnest(genres_array) AS genre FROM films)
"""
)

TOP_MOVIES_PER_GENRE_SQL = (
    _QUALIFYING_SQL
    + f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, n_ratings, mean_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movieId) AS rank
  FROM tagged WHERE genre <> '{NO_TAG}')
WHERE rank <= 3 ORDER BY genre, rank
"""
)


def movie_rank_variants(ratings: DataFrame, movies: DataFrame, min_votes: int = 50) -> DataFrame:
    """Every qualifying film of every tag numbered three ways by rounded mean: row number
    (ties broken by count descending, then movieId), rank (1, 1, 3) and dense rank (1, 1, 2).

    A rounded mean takes at most 451 values, so rank and dense rank come from a small table
    of films per (tag, mean) with running counts, and the row number only needs a window
    per (tag, mean): no window ever holds a whole tag.
    """
    tagged = _qualifying_with_tags(ratings, movies, min_votes)
    per_mean = tagged.groupBy("genre", "mean_rating").agg(F.count(F.lit(1)).alias("films"))
    by_mean = Window.partitionBy("genre").orderBy(F.col("mean_rating").desc())
    offsets = per_mean.select(
        "genre",
        "mean_rating",
        (F.coalesce(F.sum("films").over(by_mean.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("rank"),
        F.row_number().over(by_mean).alias("dense_rank"),
    )
    within = Window.partitionBy("genre", "mean_rating").orderBy(F.col("n_ratings").desc(), F.col("movieId").asc())
    numbered = tagged.withColumn("tie_pos", F.row_number().over(within))
    joined = numbered.join(offsets, ["genre", "mean_rating"], "inner")
    return joined.select(
        "genre", "movieId", "mean_rating", "n_ratings",
        (F.col("rank") + F.col("tie_pos") - 1).cast("int").alias("row_number"),
        "rank", "dense_rank",
    )


MOVIE_RANK_VARIANTS_SQL = (
    _QUALIFYING_SQL
    + f"""
SELECT genre, movieId, mean_rating, n_ratings,
  CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_ratings DESC, movieId) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY genre ORDER BY mean_rating DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY genre ORDER BY mean_rating DESC) AS INTEGER) AS dense_rank
FROM tagged WHERE genre <> '{NO_TAG}'
"""
)


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: clean ratings and rounded mean; most active first, then userId."""
    per_user = ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(scaled_long("rating", RATING_DIGITS)).alias("rating_units")
    )
    return per_user.select("userId", "n_ratings", _mean().alias("mean_rating")).orderBy(
        F.col("n_ratings").desc(), F.col("userId").asc()
    )


USER_ACTIVITY_SQL = (
    _CLEAN_CTES
    + f"""
SELECT userId, count(*) AS n_ratings, {q.exact_mean(q.cents_sum('rating'), 'count(*)', RATING_DIGITS, 2)} AS mean_rating
FROM clean_ratings GROUP BY userId ORDER BY n_ratings DESC, userId
"""
)


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC year: ratings, rounded mean, distinct users and distinct films, ascending.

    One aggregation over the clean ratings: Spark expands each row once per distinct count
    and removes repeated (year, user) and (year, film) pairs before the shuffle, so the
    input is read and de-duplicated once.
    """
    per_year = ratings.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(scaled_long("rating", RATING_DIGITS)).alias("rating_units"),
        F.count_distinct("userId").alias("n_users"),
        F.count_distinct("movieId").alias("n_movies"),
    )
    return per_year.select("rating_year", "n_ratings", _mean().alias("mean_rating"), "n_users", "n_movies").orderBy(
        "rating_year"
    )


RATINGS_BY_YEAR_SQL = (
    _CLEAN_CTES
    + f"""
SELECT rating_year, count(*) AS n_ratings,
       {q.exact_mean(q.cents_sum('rating'), 'count(*)', RATING_DIGITS, 2)} AS mean_rating,
       count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies
FROM clean_ratings GROUP BY rating_year ORDER BY rating_year
"""
)


def user_genre_affinity(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Per user and tag: the user's ratings of films with that tag, the share of the user's
    ratings it is, the tag's share of all ratings, and the lift (user share / overall share),
    for users with at least ``min_ratings`` ratings of catalogued films.  Shares are 3 dp and
    the lift 2 dp, all exact from integer counts.

    Ratings are reduced to counts per (user, film) pair before meeting the tag table, the
    overall tag totals are a separate small aggregate joined back, and no window is used.
    """
    tags = _film_tags(movies)
    known = ratings.join(movies.select("movieId"), "movieId", "left_semi")
    per_user = known.groupBy("userId").agg(F.count(F.lit(1)).alias("user_total")).where(
        F.col("user_total") >= min_ratings
    )
    per_pair = known.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("c"))
    per_user_tag = per_pair.join(tags, "movieId", "inner").groupBy("userId", "genre").agg(
        F.sum("c").cast("long").alias("n_ratings")
    )
    # one row per tag plus one row for all ratings; a window over this tiny table hands the
    # overall total to every tag row
    tag_rows = per_user_tag.groupBy("genre").agg(F.sum("n_ratings").cast("long").alias("total"))
    all_row = known.agg(F.count(F.lit(1)).alias("total")).select(F.lit(None).cast("string").alias("genre"), "total")
    totals = tag_rows.withColumn("is_all", F.lit(False)).unionByName(all_row.withColumn("is_all", F.lit(True)))
    per_tag = (
        totals.withColumn("all_total", F.max(F.when(F.col("is_all"), F.col("total"))).over(Window.partitionBy()))
        .where(~F.col("is_all"))
        .select("genre", F.col("total").alias("tag_total"), "all_total")
    )
    joined = per_user_tag.join(per_user, "userId", "inner").join(per_tag, "genre", "inner")
    return joined.select(
        "userId", "genre", "n_ratings",
        F.expr(half_away_sql("n_ratings", "user_total", 3)).alias("user_share"),
        F.expr(half_away_sql("tag_total", "all_total", 3)).alias("overall_share"),
        F.expr(half_away_sql("n_ratings * all_total", "user_total * tag_total", 2)).alias("lift"),
    )


USER_GENRE_AFFINITY_SQL = (
    _CLEAN_CTES
    + f"""
, known AS (SELECT r.* FROM clean_ratings r WHERE r.movieId IN (SELECT movieId FROM clean_movies)),
tags AS (SELECT DISTINCT movieId, unnest(genres_array) AS genre FROM clean_movies),
ut AS (SELECT k.userId, t.genre, count(*) AS n_ratings FROM known k JOIN tags t USING (movieId)
       WHERE t.genre <> '{NO_TAG}' GROUP BY 1, 2),
u AS (SELECT userId, count(*) AS user_total FROM known GROUP BY 1 HAVING count(*) >= 5),
g AS (SELECT genre, sum(n_ratings) AS tag_total FROM ut GROUP BY 1),
a AS (SELECT count(*) AS all_total FROM known)
SELECT ut.userId, ut.genre, ut.n_ratings, {q.half_away('ut.n_ratings', 'u.user_total', 3)} AS user_share,
       {q.half_away('g.tag_total', 'a.all_total', 3)} AS overall_share,
       {q.half_away('ut.n_ratings * a.all_total', 'u.user_total * g.tag_total', 2)} AS lift
FROM ut JOIN u USING (userId) JOIN g USING (genre), a
"""
)


# ------------------------------------------------------------------ per-row windows


def user_next_rating_gap(ratings: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each clean rating with the same user's next rating (by timestamp, then movieId) and
    the seconds until it.  Windows run per (user, day) so a very active user is spread
    over many tasks; day boundaries are bridged with a per-day table."""
    bucket = F.floor(F.col("timestamp") / bucket_seconds)
    out = bucketed_next_row(ratings.select("userId", "movieId", "timestamp"), "userId", ["timestamp", "movieId"], bucket,
                            ["movieId", "timestamp"])
    return out.select(
        "userId", "movieId", "timestamp",
        F.col("next_movieId"), F.col("next_timestamp"),
        (F.col("next_timestamp") - F.col("timestamp")).alias("gap_seconds"),
    )


USER_NEXT_RATING_GAP_SQL = (
    _CLEAN_CTES
    + """
SELECT userId, movieId, "timestamp",
       lead(movieId) OVER w AS next_movieId, lead("timestamp") OVER w AS next_timestamp,
       lead("timestamp") OVER w - "timestamp" AS gap_seconds
FROM clean_ratings WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", movieId)
"""
)


def movie_running_rating_count(ratings: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Running count and running rounded mean of each film's ratings over time (by
    timestamp, then userId).  A blockbuster is spread over per-day windows whose offsets
    come from a per-day table."""
    bucket = F.floor(F.col("timestamp") / bucket_seconds)
    out = bucketed_running_stats(
        ratings.select("movieId", "userId", "timestamp", "rating"), "movieId", ["timestamp", "userId"], bucket,
        "rating", RATING_DIGITS, 2,
    )
    return out.select("movieId", "userId", "timestamp", "rating", "running_count", "running_mean")


MOVIE_RUNNING_RATING_COUNT_SQL = (
    _CLEAN_CTES
    + f"""
SELECT movieId, userId, "timestamp", rating, running_count,
       {q.exact_mean('running_units', 'running_count', RATING_DIGITS, 2)} AS running_mean
FROM (SELECT movieId, userId, "timestamp", rating,
             count(*) OVER w AS running_count,
             sum(CAST(round(rating * 100) AS HUGEINT)) OVER w AS running_units
      FROM clean_ratings
      WINDOW w AS (PARTITION BY movieId ORDER BY "timestamp", userId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""
)


# ------------------------------------------------------------------ titles


def title_word_count(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of the clean titles (split on single spaces)."""
    return word_count(movies, "title", k)


TITLE_WORD_COUNT_SQL = (
    _CLEAN_CTES
    + """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(title, ' ')) AS word FROM clean_movies)
WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 10
"""
)


def title_vocabulary_size(movies: DataFrame) -> DataFrame:
    """Distinct words over all clean titles."""
    return vocabulary_size(movies, "title")


TITLE_VOCABULARY_SIZE_SQL = (
    _CLEAN_CTES
    + """
SELECT count(DISTINCT word) AS n_distinct_words
FROM (SELECT unnest(string_split(title, ' ')) AS word FROM clean_movies) WHERE word <> ''
"""
)


# ------------------------------------------------------------------ table-level entry points


def clean_ratings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ratings(read_ratings(spark, tables_dir))


def clean_movies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_movies(read_movies(spark, tables_dir))


#: Length of a retention period: 30 days.
PERIOD_SECONDS = 30 * DAY_SECONDS


def user_retention(ratings: DataFrame) -> DataFrame:
    """How many users still rate films in each 30-day period after their first rating, by the year
    they joined (``cohort_year``).

    Only periods that had ended by the latest rating count, so recent users are not taken for lost:
    ``n_users`` are those who could have rated in the whole period and ``n_active`` those who did.
    ``ratings`` are clean and read more than once.
    """
    latest = ratings.agg(F.max("timestamp")).scalar()
    users = ratings.groupBy("userId").agg(F.min("timestamp").alias("first")).withColumn("latest", latest).select(
        "userId", "first", F.expr(f"{RATING_YEAR.replace('`timestamp`', 'first')}").alias("cohort_year"),
        F.expr(f"(latest - first) div {PERIOD_SECONDS}").alias("observed"),
    )
    period = F.expr(f"(`timestamp` - first) div {PERIOD_SECONDS}").alias("period")
    active = ratings.select("userId", "timestamp").join(users, "userId").select("cohort_year", "userId", "observed", period).where("period < observed")
    active = active.distinct().groupBy("cohort_year", "period").agg(F.count(F.lit(1)).alias("n_active"), F.lit(0).cast("long").alias("n"))
    # a user is observed in every period up to their last whole one
    last = users.where("observed > 0").groupBy("cohort_year", (F.col("observed") - 1).alias("period")).agg(
        F.lit(None).cast("long").alias("n_active"), F.count(F.lit(1)).alias("n")
    )
    from_last = Window.partitionBy("cohort_year").orderBy(F.col("period").desc())
    counted = active.unionByName(last).withColumn("n_users", F.sum("n").over(from_last)).where("n_active IS NOT NULL")
    return counted.select("cohort_year", "period", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention"))


USER_RETENTION_SQL = f"""
WITH r AS ({CLEAN_RATINGS_SQL}),
u AS (SELECT userId, min("timestamp") AS first, arg_min(rating_year, "timestamp") AS cohort_year,
             (max(latest) - min("timestamp")) // 2592000 AS observed
      FROM r, (SELECT max("timestamp") AS latest FROM r) GROUP BY userId),
a AS (SELECT DISTINCT cohort_year, userId, ("timestamp" - first) // 2592000 AS period FROM r JOIN u USING (userId)
      WHERE ("timestamp" - first) // 2592000 < observed),
n AS (SELECT cohort_year, period, count(*) AS n_active FROM a GROUP BY 1, 2)
SELECT n.cohort_year, n.period, count(*) AS n_users, n.n_active, n.n_active / count(*) AS retention
FROM n JOIN u ON u.cohort_year = n.cohort_year AND u.observed > n.period
GROUP BY n.cohort_year, n.period, n.n_active
"""


def user_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(clean_ratings_once(spark, tables_dir))


def clean_ratings_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings written once as Parquet to the session's shared folder, for jobs that read
    their input more than once (rows and per-bucket totals, several aggregates, a model
    fit): without this cut Spark would scan and de-duplicate the raw ratings per branch."""
    path = new_folder(spark, "clean-ratings")
    clean_ratings_from_tables(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_ratings_from_tables(spark, tables_dir), clean_movies_from_tables(spark, tables_dir)


def top_movies_from_tables(spark: SparkSession, tables_dir: str, min_votes: int = 50) -> DataFrame:
    return top_movies(*_both(spark, tables_dir), min_votes=min_votes)


def genre_popularity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_popularity(*_both(spark, tables_dir))


def top_movies_per_genre_from_tables(spark: SparkSession, tables_dir: str, n: int = 3, min_votes: int = 50) -> DataFrame:
    return top_movies_per_genre(*_both(spark, tables_dir), n=n, min_votes=min_votes)


def movie_rank_variants_from_tables(spark: SparkSession, tables_dir: str, min_votes: int = 50) -> DataFrame:
    return movie_rank_variants(*_both(spark, tables_dir), min_votes=min_votes)


def user_genre_affinity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_affinity(clean_ratings_once(spark, tables_dir), clean_movies_from_tables(spark, tables_dir))


def user_activity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(clean_ratings_from_tables(spark, tables_dir))


def ratings_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_by_year(clean_ratings_from_tables(spark, tables_dir))


def ratings_cleaning_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_cleaning_funnel(read_ratings(spark, tables_dir))


def user_next_rating_gap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_next_rating_gap(clean_ratings_once(spark, tables_dir))


def movie_running_rating_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_running_rating_count(clean_ratings_once(spark, tables_dir))


def title_word_count_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return title_word_count(clean_movies_from_tables(spark, tables_dir), k)


def title_vocabulary_size_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_vocabulary_size(clean_movies_from_tables(spark, tables_dir))
