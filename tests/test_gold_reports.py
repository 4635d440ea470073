"""The ratings pipeline from raw CSV to its five reports, opened after a rerun."""

from __future__ import annotations

import csv
import glob

from strata.plans.ratings_pipeline import ratings_pipeline

YEAR_2020, YEAR_2021 = 1_577_836_800, 1_609_459_200  # the first seconds of these years, UTC

RATINGS = f"""userId,movieId,rating,timestamp
1,1,4.0,{YEAR_2020}
2,1,4.5,{YEAR_2020 + 5}
1,2,3.0,{YEAR_2021 - 1}
2,2,3.0,{YEAR_2021}
2,2,3.0,{YEAR_2021}
3,2,0.0,{YEAR_2021}
3,3,5.0,{YEAR_2021}
"""
MOVIES = '''movieId,title,genres
1,"Heat, ""Director's"" Cut (1995)",Action|Crime
2,Été (2002),Crime
3,Rare,(no genres listed)
3,Rare,(no genres listed)
'''


def report(folder: str, name: str) -> list[tuple[str, ...]]:
    (path,) = glob.glob(f"{folder}/gold/{name}/*.csv")
    with open(path, newline="", encoding="utf-8") as lines:
        return list(map(tuple, csv.reader(lines)))


def test_five_reports_after_a_rerun(spark, scratch):
    for name, text in (("ratings", RATINGS), ("movies", MOVIES)):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    for _ in range(2):
        silver = ratings_pipeline(spark, f"{scratch}/ratings.csv", f"{scratch}/movies.csv", f"{scratch}/out", min_votes=2)
        assert silver.count() == 5
    heat = 'Heat, "Director\'s" Cut (1995)'
    assert report(f"{scratch}/out", "top_movies")[1:] == [("1", heat, "2", "4.25"), ("2", "Été (2002)", "2", "3.0")]
    assert report(f"{scratch}/out", "genre_popularity")[1:] == [("Crime", "4", "2", "3.63"), ("Action", "2", "1", "4.25")]
    assert report(f"{scratch}/out", "top_movies_per_genre")[1:] == [
        ("Action", "1", "1", heat, "2", "4.25"), ("Crime", "1", "1", heat, "2", "4.25"), ("Crime", "2", "2", "Été (2002)", "2", "3.0"),
    ]
    assert report(f"{scratch}/out", "user_activity")[1:] == [("1", "2", "3.5"), ("2", "2", "3.75"), ("3", "1", "5.0")]
    assert report(f"{scratch}/out", "ratings_by_year")[1:] == [("2020", "3", "3.83", "2", "2"), ("2021", "2", "4.0", "2", "2")]
