"""A stream of changed rows merged into a versioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources.upsert import merge_changes, merged_batch, publish_version, read_versioned, current_version


def latest_change(changes: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last change of each key in ``order``.  Changes whose key holds a null all stay, since they
    match nothing."""
    complete = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    newest = Window.partitionBy(*keys).orderBy(*order)
    last = changes.where(complete).withColumn("__n", F.row_number().over(newest)).where("__n = 1").drop("__n")
    return last.unionByName(changes.where(~complete))


def upsert_each_batch(
    changes: DataFrame, table_root: str, keys: Sequence[str], checkpoint_dir: str, source: str, newest_first: Sequence[Column] = ()
) -> StreamingQuery:
    """Merge every micro-batch of ``changes`` into the versioned table at ``table_root``, exactly once.

    Each micro-batch becomes one version, whose commit record also names the ``source`` and the
    batch.  When Spark repeats a batch after a failure, that record shows that it is already in
    the table, and no version is added.  ``source`` must stay the same for a checkpoint
    and differ between streams into one table.  With ``newest_first`` several changes of a key in one
    batch count as its newest one; without it they are a conflict, as in a batch upsert.
    Takes everything available now, then stops.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= merged_batch(spark, table_root, source):
            return
        base = current_version(spark, table_root)
        change = latest_change(batch, keys, newest_first) if newest_first else batch
        merged = merge_changes(read_versioned(spark, table_root), change, keys)
        publish_version(spark, merged, table_root, base, source, batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(merge).trigger(availableNow=True).start()
