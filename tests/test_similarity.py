"""Films compared by their common users, against plain Python over every pair."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from strata.operators import similarity
from strata.plans.models import latest_ratings, similar_movies

RATINGS = "userId long, movieId long, rating double, timestamp long"


def brute(votes: dict[tuple[int, int], float], k: int, least: int) -> list[tuple]:
    by_film = defaultdict(dict)
    for (user, film), value in votes.items():
        by_film[film][user] = value
    found = []
    for a in by_film:
        near = []
        for b in by_film.keys() - {a}:
            users = sorted(by_film[a].keys() & by_film[b].keys())
            x, y = [by_film[a][u] for u in users], [by_film[b][u] for u in users]
            if len(users) < least or len(set(x)) < 2 or len(set(y)) < 2:
                continue
            mx, my = sum(x) / len(x), sum(y) / len(y)
            r = sum((p - mx) * (q - my) for p, q in zip(x, y)) / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))
            r = math.floor(r * 1e6 + 0.5) / 1e6
            if r > 0:
                near.append((-r, -len(users), b))
        found += [(a, i, b, -n, -r) for i, (r, n, b) in enumerate(sorted(near)[:k], 1)]
    return sorted(found)


def test_similar_movies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_TOGETHER", 4)  # most users are split over parts
    pick = random.Random(4)
    votes = {(u, f): pick.choice([0.5, 2.0, 3.5, 5.0]) for u in range(25) for f in range(15) if pick.random() < 0.7 or u == 0}
    votes |= {(u, 99): 3.0 for u in range(25)}  # no variation
    ratings = [(u, f, v, 10) for (u, f), v in votes.items()] + [(u, f, 1.0, 5) for u, f in list(votes)[::3]]  # earlier votes
    movies = spark.createDataFrame([(f, f"Film {f}", None) for f in range(14)], "movieId long, title string, genres string")
    table = latest_ratings(spark.createDataFrame(ratings, RATINGS))
    found = similar_movies(table, movies, k=5, min_common=8).collect()
    assert sorted((r.movieId, r.rank, r.similar_movieId, r.n_common, r.similarity) for r in found) == brute(votes, 5, 8)
    assert {r.movieId: r.title for r in found} == {r.movieId: None if r.movieId == 14 else f"Film {r.movieId}" for r in found}
    assert len(found) > 20


def test_similarity_is_the_same_both_ways(spark):
    ratings = spark.createDataFrame([(u, f, float(1 + (u * f) % 5), 1) for u in range(9) for f in (1, 2, 3)], RATINGS)
    movies = spark.createDataFrame([], "movieId long, title string, genres string")
    found = {(r.movieId, r.similar_movieId): (r.n_common, r.similarity) for r in similar_movies(ratings, movies, min_common=2).collect()}
    assert found and all(found[b, a] == v for (a, b), v in found.items())


def test_pairs_are_not_shuffled(spark, monkeypatch):
    """Only blocks of items travel, whose size follows the table and not the pairs of each user's items."""
    monkeypatch.setattr(similarity, "ROWS_TOGETHER", 4)  # many small blocks
    rows = [(u, f"item {i}", float((u * i) % 4)) for u in range(6) for i in range(12)]
    found = similarity.item_correlations(spark.createDataFrame(rows, "u long, i string, v double"), "u", "i", "v", 6)
    assert "hashpartitioning(item_a" not in found._jdf.queryExecution().executedPlan().toString()
    pairs = [(r.item_a, r.item_b) for r in found.collect()]
    varied = sorted({i for u, i, v in rows if int(i[5:]) % 4})
    assert sorted(pairs) == [(a, b) for a in varied for b in varied if a < b]
