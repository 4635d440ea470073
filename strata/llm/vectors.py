"""Near-duplicate embeddings, found with small-world graphs and joined into components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, materialize
from strata.llm.smallworld import SmallWorld

QUERY_SHARDS = 8
#: An audit compares queries with all rows until it has seen so many links, or has tried so many queries.
AUDIT_LINKS, AUDIT_QUERIES = 200, 2048


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the same nodes: each node and the smallest it can reach."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            nodes = np.flatnonzero(label != np.arange(size))
            return nodes, label[nodes]
        label = new


def _search(vectors: np.ndarray, ids: np.ndarray, members: np.ndarray, queries: np.ndarray, copies: np.ndarray, cosine: float, recall: float):
    """Links between query and member rows of different ids: linked copies of each query, and connecting links."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index, width = SmallWorld(unit[members]), 32
    order, tried, truth = queries[np.random.default_rng(3).permutation(len(queries))[:AUDIT_QUERIES]], 0, 0
    while tried < len(order) and truth < AUDIT_LINKS:
        some = order[tried : tried + 64]
        truth += ((unit[some] @ unit[members].T >= cosine) & (ids[some][:, None] != ids[members])).sum()
        tried += 64
    audited = order[:tried]
    while truth and width < len(members):
        found = sum((ids[audited[q]] != ids[members[m]]).sum() for q, m in index.within(unit[audited], cosine - 1e-5, width))
        if found >= recall * truth:
            break
        width *= 2
    linked, a, b = np.zeros(len(vectors), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for q, m in index.within(unit[queries], cosine - 1e-5, width):
        q, m = queries[q], members[m]
        for i in range(0, len(q), 1 << 16):
            left, right = q[i : i + (1 << 16)], m[i : i + (1 << 16)]
            exact = (np.einsum("nd,nd->n", unit[left], unit[right]) >= cosine) & (ids[left] != ids[right])
            left, right = left[exact], right[exact]
            np.add.at(linked, left, copies[right])
            a, b = _forest(np.append(a, left), np.append(b, right), len(vectors))
    return linked, a, b


def link_vectors(vectors: DataFrame, cosine: float = 0.98, shard_rows: int = 8192, recall: float = 0.99) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is ``cosine`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``. Equal vectors are searched once. Each label is
    dealt into shards of about ``shard_rows`` vectors, each with a graph of its own, and every
    vector of the label queries all of them. Beams widen until a sample of queries, compared
    with all rows of the shard, reaches ``recall``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id in reach) and ``kept`` for
    every row. Null labels and vectors that are null, empty, zero, or hold a null or non-finite
    component link with nothing; nor do vectors of different lengths. Repeated rows count as
    vectors of their own.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("embedding")))
    same = ["label", "embedding"]
    distinct = materialize(
        rows.where("key is not null").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("key").alias("key")), "vectors"
    )
    group = ["label", "size"]
    sized = distinct.withColumn("size", F.size("embedding"))
    shards = sized.groupBy(*group).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = sized.join(shards, group).withColumn("own", F.pmod(F.xxhash64("key"), F.col("shards")).cast("int"))
    last = F.floor((F.col("shards") - 1) / QUERY_SHARDS).cast("int")
    kept = ["id", "copies", "embedding", *group]
    members = dealt.select(*kept, F.lit(True).alias("member"), F.col("own").alias("shard"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
    queries = dealt.select(
        *kept, F.lit(False).alias("member"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.floor(F.col("own") / QUERY_SHARDS).cast("int").alias("part"),
    )

    def search(table: pa.Table) -> pa.Table:
        ids, member = np.asarray(table["id"]), np.asarray(table["member"])
        values = np.asarray(table["embedding"].combine_chunks().flatten()).reshape(len(ids), -1)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        if not member.any() or member.all():
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "linked": pa.array([], pa.int64())})
        queries = np.flatnonzero(~member)
        linked, a, b = _search(values, ids, np.flatnonzero(member), queries, np.asarray(table["copies"]), cosine, recall)
        # ids name both rows of a vector that is query and member
        return pa.table(
            {
                "a": np.concatenate([ids[queries], ids[a]]),
                "b": np.concatenate([ids[queries], ids[b]]),
                "linked": np.concatenate([linked[queries], np.zeros(len(a), np.int64)]),
            }
        )

    found = materialize(
        members.unionByName(queries).groupBy(*group, "shard", "part").applyInArrow(search, "a bigint, b bigint, linked bigint"), "links"
    )
    components = connected_components(found.select("a", "b"))
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    answers = (
        distinct.join(linked, "id").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(*same, (F.col("linked") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.join(answers, same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_vectors(spark, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings: links at a cosine of 0.98 within each label."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
