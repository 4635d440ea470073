"""Readers and writers for file tables: Parquet, CSV dialects, JSON lines, ORC and text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: CSV options shared by readers and writers: a doubled quote inside a quoted field stands
#: for one quote, so titles with commas and quotes survive a round trip.
CSV_QUOTING = {"quote": '"', "escape": '"'}
#: Writer options that keep text exactly as stored (Spark trims by default when writing).
CSV_EXACT_WRITE = {**CSV_QUOTING, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# ---------------------------------------------------------------- scans


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV with a declared schema (columns bound by position, as Spark does)."""
    return (
        spark.read.options(header=True, sep=sep, encoding=encoding, mode="PERMISSIVE", **CSV_QUOTING)
        .schema(schema)
        .csv(path)
    )


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV and infer column types from the data (for small lookups only)."""
    return spark.read.options(header=True, inferSchema=True, **CSV_QUOTING).csv(path)


def scan_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headed CSV (plain or compressed, any column order, extra columns allowed) and
    take the declared columns **by header name**, converting each to its declared type.
    A value that does not convert becomes null; a declared column missing from a file
    is null throughout.  Files whose headers differ are read apart, so each value is bound
    by its own file's header; this takes one look at the first line of every file."""
    reader = spark.read.options(header=True, sep=sep, encoding=encoding, inferSchema=False, **CSV_QUOTING)
    whole = reader.csv(path)
    files = whole.inputFiles()
    if len(files) > 1:
        same_header: dict[tuple[str, ...], list[str]] = {}
        for file in files:
            same_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
        if len(same_header) > 1:
            parts = [_declared_columns(reader.csv(some), schema) for some in same_header.values()]
            return reduce(DataFrame.unionByName, parts)
    return _declared_columns(whole, schema)


def _declared_columns(raw: DataFrame, schema: StructType) -> DataFrame:
    present = set(raw.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            cols.append((src if isinstance(field.dataType, StringType) else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def scan_partitioned(spark: SparkSession, path: str, predicate: Column | None = None) -> DataFrame:
    """Read a folder-partitioned Parquet table; partition columns come back from the folder
    names, and a predicate on them prunes folders before any file is opened."""
    df = spark.read.parquet(path)
    return df if predicate is None else df.where(predicate)


def scan_monthly(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several Parquet files as one table; columns that only later files carry are
    null in the rows of earlier ones."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC folder."""
    return spark.read.orc(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder, one row (column ``value``) per line."""
    return spark.read.text(path)


# ---------------------------------------------------------------- sinks


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet; mode is overwrite, append, error or ignore."""
    df.write.mode(mode).parquet(path)


def sink_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write Parquet with one folder per value of the ``by`` columns.

    Rows are rebalanced by the partition values: adaptive execution splits a busy value (a
    year holding a third of the rows) over several tasks and puts small ones together, so
    each value gets as many files as its size asks for.  Files are capped at
    ``max_records_per_file`` rows.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in by])
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partition(rows: DataFrame, path: str, partition: Mapping[str, object]) -> None:
    """Make ``rows`` the whole content of one partition of a folder-partitioned table.

    ``partition`` gives the value of each partition column, outermost first; ``rows`` may lack
    these columns.  Only the files of that partition are replaced, once the new ones are
    written, so writing the same rows again changes nothing.  Without rows the partition
    is left empty.  A table that does not exist yet is begun.
    """
    whole = rows.withColumns({name: F.lit(value) for name, value in partition.items()})
    if rows.isEmpty():  # a dynamic overwrite only replaces partitions that it has rows for
        folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in partition.items())])
        rows.drop(*partition).limit(0).write.mode("overwrite").parquet(folder)
        return
    (
        whole.hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def sink_csv_report(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> None:
    """Overwrite a small, sorted report as one headed CSV file.

    Meant for aggregated reports only: every row passes through one writer task.
    """
    out = df.orderBy(*order) if order else df
    out.coalesce(1).write.mode("overwrite").options(header=True, **CSV_EXACT_WRITE).csv(path)


def sink_resized(df: DataFrame, path: str, n_files: int, mode: str = "overwrite") -> None:
    """Rewrite a table as exactly ``n_files`` Parquet files (none empty when there are at
    least ``n_files`` rows); the rows are unchanged.

    Partitions are counted first.  If all have rows, and whole partitions make files of at most
    twice the mean size, each file takes some of them and no row is shuffled.  Otherwise rows are numbered
    across partitions and dealt in turn; a plain ``repartition`` starts anywhere in each
    partition and can leave gaps."""
    numbered = df.withColumn("__part", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id())
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    filled, largest, rows = counts.agg(F.count("*"), F.max("__n"), F.sum("__n")).first()
    if filled >= n_files and filled == df.rdd.getNumPartitions() and largest * -(-filled // n_files) * n_files <= 2 * rows:
        df.coalesce(n_files).write.mode(mode).parquet(path)
        return
    first = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__first"))
    turn = (F.col("__first") + F.col("__row").bitwiseAND((1 << 33) - 1)) % n_files
    dealt = numbered.join(F.broadcast(first), "__part").repartitionById(n_files, turn.cast("int"))  # one row per partition
    dealt.select(*df.columns).write.mode(mode).parquet(path)


def sink_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one line per row from a single string column, in UTF-8."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def sink_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines, one object per row (null fields are left out of the objects)."""
    df.write.mode(mode).json(path)


def sink_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an ORC folder."""
    df.write.mode(mode).orc(path)


def schema_of(columns: Mapping[str, object]) -> StructType:
    """A nullable schema from an ordered name -> Spark type mapping."""
    return StructType([StructField(name, t, True) for name, t in columns.items()])
