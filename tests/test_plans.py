"""Physical plan shapes: pushed filters, pruned columns, broadcast lookups, group limits."""

from __future__ import annotations

from strata.plans import ratings, trips


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, tables_small):
    plan = _plan(trips.trip_metrics_from_tables(spark, tables_small))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(total_amount), GreaterThan(trip_distance,0.0), GreaterThan(total_amount,0.0)]" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,trip_distance:double,fare_amount:double,total_amount:double>" in plan


def test_zone_lookup_is_broadcast(spark, tables_small):
    plan = _plan(trips.zone_stats_from_tables(spark, tables_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_n_uses_a_group_limit(spark, tables_small):
    df = ratings.top_movies_per_genre_from_tables(spark, tables_small, min_votes=1)
    df.write.format("noop").mode("overwrite").save()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_ratings_are_reduced_per_film_before_the_tag_explosion(spark, tables_small):
    df = ratings.genre_popularity_from_tables(spark, tables_small)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    generate = optimized.index("Generate explode")
    assert "Aggregate [movieId" in optimized[generate:]


def test_shuffle_join_variant_keeps_the_sort_merge_join(spark, tables_small):
    df = trips.borough_revenue_shuffle_join_from_tables(spark, tables_small)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
