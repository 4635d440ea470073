"""Readers, writers and versioned upserts by round trip in fresh folders."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from strata.operators.profiling import ReconciliationError, reconcile_counts
from strata.plans import sales
from strata.plans.ratings_pipeline import ratings_for_year, write_silver_ratings
from strata.plans.tables import PROPERTY_SALES
from strata.sources import files
from strata.sources.upsert import WriteConflict, UpsertConflict, current_version, publish_version, read_versioned, upsert


def test_csv_by_header_takes_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "sales.csv.gz")
    text = (
        "extra;surface_reelle_bati;code_postal;valeur_fonciere;id_mutation;date_mutation;type_local\n"
        "x;80;01000;200000;m1;2023-05-02;Maison\n"
        "y;bad;01000;150000;m2;2023-05-03;Appartement\n"
        "z;50;;99,5;m3;not-a-date;Maison\n"
    )
    with gzip.open(path, "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    df = files.scan_csv_by_header(spark, path, sales.SALES_SCHEMA, sep=";", encoding="ISO-8859-1")
    rows = {r.id_mutation: r for r in df.collect()}
    assert df.columns == [f.name for f in sales.SALES_SCHEMA.fields]
    assert rows["m1"].surface_reelle_bati == 80.0 and rows["m1"].code_postal == "01000"
    assert rows["m2"].surface_reelle_bati is None
    assert rows["m3"].valeur_fonciere is None and rows["m3"].date_mutation is None
    assert rows["m1"].nom_commune is None


def test_latin1_accents_survive(spark, scratch):
    path = os.path.join(scratch, "towns.csv")
    with open(path, "wb") as fh:
        fh.write("id_mutation;nom_commune\nm1;Saint-Étienne-lès-Orgues\n".encode("iso-8859-1"))
    df = files.scan_csv_by_header(spark, path, sales.SALES_SCHEMA, sep=";", encoding="ISO-8859-1")
    assert df.first().nom_commune == "Saint-Étienne-lès-Orgues"


def test_report_csv_round_trips_awkward_titles(spark, scratch):
    # made-up titles for the test
    titles = [(1, 'Heat, "the" Movie', 4.5), (2, "Amélie", 4.0), (3, "東京物語", 3.5), (4, "  padded  ", 3.0)]
    df = spark.createDataFrame(titles, "movieId long, title string, mean double")
    out = os.path.join(scratch, "report")
    files.sink_csv_report(df, out, [F.col("mean").desc()])
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    back = spark.read.options(header=True, **files.CSV_QUOTING, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).schema("movieId long, title string, mean double").csv(out)
    assert [tuple(r) for r in back.collect()] == titles


def test_resized_sink_writes_exact_file_count(spark, scratch):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    out = os.path.join(scratch, "six")
    files.sink_resized(df, out, 6)
    assert len(glob.glob(os.path.join(out, "part-*.parquet"))) == 6
    assert spark.read.parquet(out).count() == 1000
    few = os.path.join(scratch, "few")
    files.sink_resized(spark.range(6).repartition(6), few, 6)
    assert sorted(spark.read.parquet(f).count() for f in glob.glob(os.path.join(few, "part-*.parquet"))) == [1] * 6


def test_csv_files_with_other_column_orders(spark, scratch):
    out = os.path.join(scratch, "orders")
    spark.createDataFrame([("1", "x")], "price string, name string").write.option("header", True).csv(out)
    spark.createDataFrame([("y", "2", "?")], "name string, price string, more string").write.mode("append").option("header", True).csv(out)
    schema = files.schema_of({"name": StringType(), "price": DoubleType()})
    assert sorted(map(tuple, files.scan_csv_by_header(spark, out, schema).collect())) == [("x", 1.0), ("y", 2.0)]


def test_json_orc_and_text_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "Ä", None, []), (2, "b", 3, ["x"])], "id long, name string, cap long, tags array<string>")
    files.sink_json(df, os.path.join(scratch, "j"))
    back = files.scan_json(spark, os.path.join(scratch, "j"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    files.sink_orc(df, os.path.join(scratch, "o"))
    assert sorted(map(tuple, files.scan_orc(spark, os.path.join(scratch, "o")).collect())) == sorted(map(tuple, df.collect()))
    files.sink_text(df.select(F.concat_ws("\t", "id", "name").alias("value")), os.path.join(scratch, "t"))
    assert sorted(r.value for r in files.scan_text(spark, os.path.join(scratch, "t")).collect()) == ["1\tÄ", "2\tb"]


def test_year_read_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, 1, 4.0, 0, 1970), (1, 2, 3.0, 1609459200, 2021)],
                               "userId long, movieId long, rating double, timestamp long, rating_year int")
    path = os.path.join(scratch, "silver")
    assert write_silver_ratings(df, path) == 2
    one = ratings_for_year(spark, path, 2021)
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(rating_year" in plan and "= 2021)" in plan
    assert [tuple(r) for r in one.collect()] == [(1, 2, 3.0, 1609459200, 2021)]
    assert ratings_for_year(spark, path, 1999).count() == 0


def test_reconcile_fails_on_a_lost_row(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (2,)], "k int")
    with pytest.raises(ReconciliationError):
        reconcile_counts(a, b, ["k"])
    assert reconcile_counts(a, a, ["k"]).count() == 2
    with_null = a.unionByName(a.limit(1).withColumn("k", F.lit(None).cast(a.schema["k"].dataType)))
    assert reconcile_counts(with_null, with_null, ["k"]).count() == 3


def _sale(i, parcel, price, kind="Maison"):
    return (i, None, "1", "Vente", price, 1, "R", "1", "1", "V", "1", parcel, kind, 50.0, 2, None, None, None)


def test_upsert_updates_inserts_and_keeps(spark, scratch):
    target = spark.createDataFrame([_sale("a", "p1", 1.0), _sale("a", "p1", 1.0), _sale("b", "p2", 2.0),
                                    _sale("c", None, 3.0)], PROPERTY_SALES)
    root = os.path.join(scratch, "versions")
    publish_version(spark, target, root)
    changes = spark.createDataFrame([_sale("a", "p1", 10.0), _sale("d", "p4", 4.0), _sale("c", None, 30.0)], PROPERTY_SALES)
    out = upsert(spark, root, changes, sales.SALE_KEY)
    got = sorted((r.id_mutation, r.valeur_fonciere) for r in out.collect())
    assert got == [("a", 10.0), ("a", 10.0), ("b", 2.0), ("c", 3.0), ("c", 30.0), ("d", 4.0)]
    assert current_version(spark, root) == 2


def test_publishing_from_an_old_version_fails(spark, scratch):
    root = os.path.join(scratch, "versions")
    rows = spark.range(3)
    base = publish_version(spark, rows, root)
    publish_version(spark, rows.limit(2), root)
    with pytest.raises(WriteConflict):
        publish_version(spark, rows, root, base)
    assert read_versioned(spark, root).count() == 2


def test_upsert_conflict_leaves_table_unchanged(spark, scratch):
    target = spark.createDataFrame([_sale("a", "p1", 1.0)], PROPERTY_SALES)
    root = os.path.join(scratch, "versions")
    publish_version(spark, target, root)
    changes = spark.createDataFrame([_sale("a", "p1", 10.0), _sale("a", "p1", 11.0)], PROPERTY_SALES)
    with pytest.raises(UpsertConflict):
        upsert(spark, root, changes, sales.SALE_KEY)
    assert current_version(spark, root) == 1
    assert [r.valeur_fonciere for r in read_versioned(spark, root).collect()] == [1.0]


def test_orc_keeps_wall_clock_values_in_any_session_zone(spark, scratch):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (None,)], "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        files.sink_orc(df, os.path.join(scratch, "o"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        back = files.scan_orc(spark, os.path.join(scratch, "o"))
        assert back.schema == df.schema
        assert sorted(back.collect(), key=lambda r: r.ts is None) == sorted(df.collect(), key=lambda r: r.ts is None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_partitioned_sink_spreads_a_hot_value_over_several_files(spark, scratch):
    # the size that a task should get is lowered, so that these few rows count as many
    year = F.when(F.col("id") % 10 < 8, 2020).otherwise(2021 + F.col("id") % 2).alias("year")
    df = spark.range(40000).repartition(8).select(year, F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    out = os.path.join(scratch, "hot")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    try:
        files.sink_partitioned(df, out, ["year"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = glob.glob(os.path.join(out, "year=2020", "part-*.parquet"))
    assert len(written) >= 3
    assert len(glob.glob(os.path.join(out, "year=2021", "part-*.parquet"))) <= 2
    assert spark.read.parquet(out).count() == 40000


def test_resized_files_take_whole_partitions(spark, scratch):
    files.sink_resized(spark.range(0, 1200, 1, 12), f"{scratch}/whole", 6)
    found = spark.read.parquet(f"{scratch}/whole").groupBy(F.input_file_name()).agg(F.count("*"), F.countDistinct(F.expr("id div 100"))).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(200, 2)] * 6
