"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits share a value within r bits of both. So every
fingerprint emits all values within r bits of itself, and fingerprints whose values collide are
close. All values that begin with the same bits meet in one task: the shuffle carries the
fingerprint once for each such beginning, and the task spells out the values.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, materialize


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no word."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip((ends - lengths).tolist(), last.tolist())], np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a signed bigint."""

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def close_links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``distinct`` holds one row per fingerprint. Fingerprints that share a value are chained, not
    paired: each link joins two fingerprints within the distance, and any two within it are
    joined by a path of links.
    """
    radius = (distance + 1) // 2
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    head = min(20, max(1, math.ceil(math.log2(max(distinct.count() / 1500, 4 * parts)))))
    tail = 64 - head
    heads = F.array(*[F.lit(int(m)) for m in _flips(head, radius)])
    groups = distinct.select(
        F.explode(heads).alias("flip"), F.shiftrightunsigned("fingerprint", tail).alias("own"), "fingerprint"
    ).select(F.expr("own ^ flip").alias("head"), "fingerprint")
    lows = [_flips(tail, r) for r in range(radius + 1)]

    def meet(group: pa.Table) -> pa.Table:
        own = np.asarray(group["fingerprint"]).view(np.uint64)
        start = np.uint64(group["head"][0].as_py())
        used = np.bitwise_count((own >> np.uint64(tail)) ^ start)
        values, owners = [], []
        for flips in range(radius + 1):
            some = np.flatnonzero(used == flips)
            masks = lows[radius - flips]
            low = own[some] & np.uint64((1 << tail) - 1)
            values.append((low[:, None] ^ masks).ravel())
            owners.append(np.repeat(some, len(masks)))
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], own[owners[order]]
        same = values[1:] == values[:-1]
        a, b = owners[:-1][same], owners[1:][same]
        near = np.bitwise_count(a ^ b) <= distance
        pairs = np.unique(np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0].copy().view(np.int64), "b": pairs[:, 1].copy().view(np.int64)})

    return groups.groupBy("head").applyInArrow(meet, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group near-duplicate documents: rows whose fingerprints are linked, directly or by others.

    Takes ``doc_id`` and ``text``; returns (doc_id, fingerprint, component_id) for every row.
    ``component_id`` is the smallest doc_id of the group. Texts without words have fingerprint
    zero and are grouped like all others. Rows with equal texts, or equal doc_id, share a group
    only through their fingerprints.
    """
    marked = materialize(fingerprints(docs, words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    found = connected_components(close_links(distinct.select("fingerprint"), distance))
    labelled = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group (4-word shingles, at most 4 bits apart)."""
    groups = simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
