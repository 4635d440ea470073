"""strata: layered (raw -> silver -> gold) analytics jobs on Apache Spark.

Sub-packages:

* ``functions``  -- column expressions (exact rounding, calendar parts, ratios, buckets, UDFs)
* ``sources``    -- readers and writers (Parquet, CSV dialects, JSON, ORC, text, JDBC, upserts)
* ``operators``  -- reusable DataFrame -> DataFrame steps (cleaning, profiling, joins,
  aggregations, windows, machine learning)
* ``plans``      -- the finished analyses over ratings, trips, property sales, road
  accidents and bike-share stations
* ``streaming``  -- Structured Streaming jobs over arriving files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
