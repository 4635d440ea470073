"""Apply a batch of changed rows to a table and publish the result as a new version.

A versioned table is a folder holding one data folder per version and a ``_versions``
folder of small commit records.  A new version's data is written completely, into a folder
name no other attempt uses, before its commit record is written; a commit record is written
in ``error`` mode, so a version is committed at most once, and a crashed attempt leaves only
an unreferenced folder.  Readers take the highest committed version, so they see the
old rows or the new rows, never a mix.  This gives the update-or-insert behaviour of a
``MERGE`` without a transaction log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

_COMMITS = "_versions"


class UpsertConflict(RuntimeError):
    """Raised when one target row matches more than one change row."""


class WriteConflict(RuntimeError):
    """Raised when the table has moved on since the version that a writer started from."""


def _commit_root(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/{_COMMITS}"


_COMMIT = "version long, folder string, source string, batch long"


def _commits(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The commit records of a table, or None if it was never written."""
    try:
        return spark.read.schema(_COMMIT).option("recursiveFileLookup", True).json(_commit_root(table_root))
    except AnalysisException:
        return None


def _latest_commit(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """(version, data folder) of the highest committed version, or None."""
    commits = _commits(spark, table_root)
    latest = [] if commits is None else commits.orderBy(F.col("version").desc()).limit(1).collect()
    return (int(latest[0].version), latest[0].folder) if latest else None


def merged_batch(spark: SparkSession, table_root: str, source: str) -> int:
    """The last micro-batch of the stream ``source`` that a version holds, or -1."""
    commits = _commits(spark, table_root)
    last = None if commits is None else commits.where(F.col("source") == source).agg(F.max("batch")).first()[0]
    return -1 if last is None else last


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """Number of the published version, or None for a table never written."""
    latest = _latest_commit(spark, table_root)
    return None if latest is None else latest[0]


def read_versioned(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the published version of a versioned table."""
    latest = _latest_commit(spark, table_root)
    if latest is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/{latest[1]}")


def publish_version(
    spark: SparkSession, df: DataFrame, table_root: str, base: int | None = None, source: str | None = None, batch: int | None = None
) -> int:
    """Write ``df`` as the version after ``base`` (default: the current one), then commit it.  The
    commit record may name the stream (``source``) and micro-batch that the version adds.

    Raises :class:`WriteConflict` if another version was committed since ``base``, so a
    change made from an old version never replaces a newer one.  The check and the commit
    are two steps; writers that commit within the same moment still need a lock outside."""
    root = table_root.rstrip("/")
    base = (current_version(spark, root) or 0) if base is None else base
    v = base + 1
    folder = f"v={v}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(f"{root}/{folder}")
    if (current_version(spark, root) or 0) != base:
        raise WriteConflict(f"version {v} was committed by another writer")
    commit = spark.createDataFrame([(v, folder, source, batch)], _COMMIT)
    commit.coalesce(1).write.mode("error").json(f"{_commit_root(root)}/{v:010d}")
    return v


def merge_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after applying ``changes`` to ``target`` on equality of ``keys``.

    Each target row whose key equals a change row's key takes that change row's values;
    change rows matching no target row are added; other target rows stay.  A key holding
    a null never matches.  Raises :class:`UpsertConflict` when a target row matches two
    change rows (the check is one aggregate over the keyed changes).
    """
    keys = list(keys)
    cols = target.columns
    changes = changes.select(*cols)
    keyed = changes.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))) if keys else changes
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    some = repeated.limit(1).collect()  # the target is read for this check only if a key repeats
    clash = some and repeated.join(target.select(*keys), on=keys, how="left_semi").limit(1).collect()
    if clash:
        raise UpsertConflict(f"a target row matches several change rows, for example key {clash[0].asDict()}")
    new = keyed.select(*keys, F.struct(*cols).alias("__new"))
    merged = target.join(new, on=keys, how="left").select(
        *[F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    inserted = changes.join(target.select(*keys), on=keys, how="left_anti").select(*cols)
    return merged.unionByName(inserted)


def upsert(spark: SparkSession, table_root: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into the published version of a versioned table and publish the
    result as a new version.  On a key conflict nothing is written.  Returns the new
    version as read back."""
    base = current_version(spark, table_root)
    target = read_versioned(spark, table_root)
    merged = merge_changes(target, changes, keys)
    publish_version(spark, merged, table_root, base)
    return read_versioned(spark, table_root)
