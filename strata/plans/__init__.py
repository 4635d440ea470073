"""The finished jobs, one module per domain.

* ``ratings``, ``ratings_pipeline``: film ratings, their reports and the raw -> silver -> gold run
* ``trips``, ``trip_sql``, ``trip_ingest``: taxi trips, the same analyses as SQL, monthly ingest
* ``sales``: property sales; ``accidents``: road accidents; ``stations``: bike-share stations
* ``models``: the tip regression and film recommendations
* ``tables``: declared schemas of the raw tables; ``oracle_sql``: helpers for reference SQL

Each job has a ``*_from_tables(spark, tables_dir)`` form that reads the raw Parquet tables of a
folder, and, where its result can be stated in SQL, a ``*_SQL`` constant beside it.
"""
