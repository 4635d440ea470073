"""Connected components of a graph whose links are rows, without moving them to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.runtime import new_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, which cuts its lineage."""
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``) with the smallest node they can reach.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. The number of steps grows with the logarithm of the
    longest path. Minima are combined before each shuffle, and the joins leave a node with very
    many neighbours to Spark's skew handling. Returns (node, component); nodes without a link to
    another node are absent. Links with a null end are ignored.
    """
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links, state = materialize(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(links.distinct(), "links")
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (
            links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.withColumnRenamed("m", "b"))
            .distinct()
        )
        links = materialize(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
