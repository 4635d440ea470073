"""Rating jobs on hand-built rows with duplicates, invalid values and ties."""

from __future__ import annotations

import random

import pandas as pd

from strata.plans import ratings as r

RAW = "userId long, movieId long, rating double, timestamp long"
MOVIES = "movieId long, title string, genres string"


def test_clean_ratings_keeps_valid_survivor(spark):
    rows = [
        (1, 10, 6.0, 100), (1, 10, 3.5, 100),          # invalid copy then valid copy: valid survives
        (1, 11, 4.0, 100), (1, 11, 2.0, 100),          # two valid ratings: the lowest survives
        (1, 12, float("nan"), 100),                    # NaN only: key vanishes
        (1, 13, None, 100), (1, 14, 0.0, 5),           # null and out of range
        (1, 15, 0.5, 1609459199), (1, 15, 5.0, 1609459200),  # bounds; New Year in UTC
        (None, 16, 3.0, 7), (2, None, 3.0, 7), (2, 17, 3.0, None),
        (2, 18, 3.0, 9), (2, 18, 3.0, 9),              # exact copies collapse
    ]
    got = sorted(tuple(x) for x in r.clean_ratings(spark.createDataFrame(rows, RAW)).collect())
    assert got == [
        (1, 10, 3.5, 100, 1970), (1, 11, 2.0, 100, 1970),
        (1, 15, 0.5, 1609459199, 2020), (1, 15, 5.0, 1609459200, 2021), (2, 18, 3.0, 9, 1970),
    ]


def test_cleaning_funnel_counts_each_step(spark):
    rows = [(1, 10, 6.0, 100), (1, 10, 3.5, 100), (1, 12, float("nan"), 100), (1, 14, 0.0, 5), (None, 1, 1.0, 1)]
    got = [tuple(x) for x in r.ratings_cleaning_funnel(spark.createDataFrame(rows, RAW)).collect()]
    assert got == [(1, "dedup_key", 5, 4, 1), (2, "drop_nulls", 4, 2, 2), (3, "rating_range", 2, 1, 1)]


def test_clean_movies_survivor_and_tags(spark):
    rows = [
        (1, "Zeta", "A|B"), (1, "Alpha", None), (1, "Alpha", "C"),   # smallest title, then non-null genres
        (2, "", "A"), (2, None, "A"),                                 # no candidate
        (3, "  Padded, \"quoted\" Élan  ", None),                     # kept exactly, null tags
        (None, "Orphan", "A"),
    ]
    got = sorted((x.movieId, x.title, x.genres, x.genres_array) for x in r.clean_movies(spark.createDataFrame(rows, MOVIES)).collect())
    assert got == [(1, "Alpha", "C", ["C"]), (3, '  Padded, "quoted" Élan  ', None, None)]


def _votes(movie, ratings, start_user=0):
    return [(start_user + i, movie, v, 1000 + i) for i, v in enumerate(ratings)]


def test_top_movies_threshold_ties_and_order(spark):
    rows = (
        _votes(1, [4.0] * 49)                          # 49 votes: out
        + _votes(2, [4.0] * 25 + [4.5] * 25)           # mean 4.25
        + _votes(3, [4.0] * 55 + [4.5] * 45)           # mean 4.225 -> 4.23
        + _votes(4, [4.0] * 50 + [4.5] * 50)           # mean 4.25, more votes than film 2
        + _votes(5, [4.0] * 50 + [4.5] * 50)           # same as film 4: movieId decides
        + _votes(99, [5.0] * 60)                       # not in the catalogue: ignored
    )
    movies = [(i, f"Film {i}", "Drama|Comedy") for i in range(1, 6)]
    clean = r.clean_ratings(spark.createDataFrame(rows, RAW))
    out = r.top_movies(clean, r.clean_movies(spark.createDataFrame(movies, MOVIES)), 50).collect()
    assert [(x.movieId, x.n_ratings, x.mean_rating) for x in out] == [
        (4, 100, 4.25), (5, 100, 4.25), (2, 50, 4.25), (3, 100, 4.23)
    ]


def test_top_per_genre_cuts_at_three_and_rank_variants(spark):
    rows = _votes(1, [5.0] * 50) + _votes(2, [4.0] * 50) + _votes(3, [4.0] * 60) + _votes(4, [4.0] * 50) + _votes(5, [3.0] * 50)
    movies = [(1, "a", "X|Y"), (2, "b", "X"), (3, "c", "X|X"), (4, "d", "X"), (5, "e", "Y|(no genres listed)")]
    clean = r.clean_ratings(spark.createDataFrame(rows, RAW))
    mv = r.clean_movies(spark.createDataFrame(movies, MOVIES))
    top = [(x.genre, x.rank, x.movieId) for x in r.top_movies_per_genre(clean, mv, 3, 50).collect()]
    assert top == [("X", 1, 1), ("X", 2, 3), ("X", 3, 2), ("Y", 1, 1), ("Y", 2, 5)]
    variants = sorted((x.genre, x.movieId, x.row_number, x.rank, x.dense_rank)
                      for x in r.movie_rank_variants(clean, mv, 50).collect())
    assert variants == [
        ("X", 1, 1, 1, 1), ("X", 2, 3, 2, 2), ("X", 3, 2, 2, 2), ("X", 4, 4, 2, 2),
        ("Y", 1, 1, 1, 1), ("Y", 5, 2, 2, 2),
    ]


def test_genre_popularity_counts_each_distinct_tag_once(spark):
    rows = [(1, 1, 4.0, 1), (2, 1, 5.0, 2), (1, 2, 3.0, 3), (1, 3, 2.0, 4)]
    movies = [(1, "a", "X|X|Y"), (2, "b", "(no genres listed)"), (3, "c", None)]
    clean = r.clean_ratings(spark.createDataFrame(rows, RAW))
    got = [tuple(x) for x in r.genre_popularity(clean, r.clean_movies(spark.createDataFrame(movies, MOVIES))).collect()]
    assert got == [("X", 2, 1, 4.5), ("Y", 2, 1, 4.5)]


def _brute_force(rows):
    pdf = pd.DataFrame(rows, columns=["userId", "movieId", "rating", "timestamp"])
    gap = pdf.sort_values(["userId", "timestamp", "movieId"]).copy()
    gap["next_movieId"] = gap.groupby("userId")["movieId"].shift(-1)
    gap["next_timestamp"] = gap.groupby("userId")["timestamp"].shift(-1)
    run = pdf.sort_values(["movieId", "timestamp", "userId"]).copy()
    run["running_count"] = run.groupby("movieId").cumcount() + 1
    run["units"] = (run["rating"] * 100).round().astype(int)
    run["cum"] = run.groupby("movieId")["units"].cumsum()
    return gap, run


def test_bucketed_windows_match_brute_force_across_days(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 else rnd.randint(2, 30)          # one very active user
        movie = 1 if i % 4 == 0 else rnd.randint(2, 40)    # one blockbuster
        ts = rnd.randint(0, 20) * 86400 + rnd.choice([0, 1, 86399, rnd.randint(0, 86399)])
        rows.append((user, movie, rnd.choice([0.5, 1.0, 3.5, 4.5, 5.0]), ts))
    df = r.clean_ratings(spark.createDataFrame(rows, RAW))
    clean_rows = [(x.userId, x.movieId, x.rating, x.timestamp) for x in df.collect()]
    gap, run = _brute_force(clean_rows)
    got_gap = {(x.userId, x.movieId, x.timestamp): (x.next_movieId, x.next_timestamp, x.gap_seconds)
               for x in r.user_next_rating_gap(df).collect()}
    for row in gap.itertuples():
        nm = None if pd.isna(row.next_movieId) else int(row.next_movieId)
        nt = None if pd.isna(row.next_timestamp) else int(row.next_timestamp)
        assert got_gap[(row.userId, row.movieId, row.timestamp)] == (nm, nt, None if nt is None else nt - row.timestamp)
    got_run = {(x.movieId, x.userId, x.timestamp): (x.running_count, x.running_mean)
               for x in r.movie_running_rating_count(df).collect()}
    for row in run.itertuples():
        mean = int((2 * row.cum + row.running_count) // (2 * row.running_count)) / 100
        assert got_run[(row.movieId, row.userId, row.timestamp)] == (row.running_count, mean)


def test_title_word_count_and_vocabulary(spark):
    # made-up titles for the test
    movies = [(1, "Night  Night, night", None), (2, " The Night ", None), (3, "The\tEnd", None)]
    mv = r.clean_movies(spark.createDataFrame(movies, MOVIES))
    assert [tuple(x) for x in r.title_word_count(mv, 2).collect()] == [("Night", 2), ("Night,", 1)]
    assert r.title_vocabulary_size(mv).first().n_distinct_words == 5
