"""Items that the same users judge alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_away, scaled_long

#: Items of a block that are compared at once with all items of another.
ITEMS_TOGETHER = 100
#: Rows that a block of items holds, about; small tables are dealt into ``LEAST_BLOCKS``.
ROWS_TOGETHER = 4_000_000
LEAST_BLOCKS = 8
SUMS = ("n_common", "sx", "sy", "sxx", "syy", "sxy")


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _numbered(*columns: pa.ChunkedArray) -> tuple[pa.Array, ...]:
    """All distinct values in order, and the number of each column's values among them."""
    distinct = pc.unique(pa.chunked_array([chunk for column in columns for chunk in column.chunks]))
    distinct = distinct.take(pc.sort_indices(distinct))
    return distinct, *[pc.index_in(column, distinct).to_numpy().astype(np.int64) for column in columns]


def _common_sums(left: pa.Table, right: pa.Table, min_common: int, together: int, most: int = 1 << 19):
    """Sums of the values of each item of ``left`` and each of ``right`` over the users who have both.

    Both tables hold ``u``, ``i`` and ``v``; if they are the same, each pair comes once.  The work is
    done for ``together`` items at a time, and for about ``most`` pairs of values.
    """
    _, users, others = _numbered(left["u"], right["u"])
    items, mine = _numbered(left["i"])
    theirs, facing = _numbered(right["i"])
    order = np.argsort(others, kind="stable")
    others, facing, y = others[order], facing[order], right["v"].to_numpy()[order]
    order = np.argsort(mine, kind="stable")
    users, mine, x = users[order], mine[order], left["v"].to_numpy()[order]
    begin = np.searchsorted(others, users)
    met = np.searchsorted(others, users, "right") - begin  # values that each value of the left meets
    before = np.concatenate([[0], np.cumsum(met)])
    for first in range(0, len(items), together):
        low, high = np.searchsorted(mine, [first, first + together])
        sums = np.zeros((len(SUMS), min(together, len(items) - first) * len(theirs)), np.int64)
        while low < high:
            end = min(high, max(low + 1, int(np.searchsorted(before, before[low] + most, "right")) - 1))
            times = met[low:end]
            at = np.arange(before[end] - before[low]) + np.repeat(begin[low:end] - before[low:end] + before[low], times)
            cells = np.repeat((mine[low:end] - first) * len(theirs), times) + facing[at]
            a, b = np.repeat(x[low:end], times), y[at]
            for total, value in zip(sums, (1, a, b, a * a, b * b, a * b)):
                np.add.at(total, cells, value)
            low = end
        often = np.flatnonzero(sums[0] >= min_common)
        a, b = often // len(theirs) + first, often % len(theirs)
        if left is right:
            often, a, b = often[a < b], a[a < b], b[a < b]
        yield pa.RecordBatch.from_arrays([items.take(pa.array(a)), theirs.take(pa.array(b)), *map(pa.array, sums[:, often])], ["item_a", "item_b", *SUMS])


def item_correlations(ratings: DataFrame, user: str, item: str, value: str, min_common: int) -> DataFrame:
    """Pearson correlation of the values of every two items over the users who have both.

    ``ratings`` has one row per user and item, and is read several times, so it should be a table or
    cached.  Returns each pair once (``item_a`` < ``item_b``) with ``n_common`` users and
    ``similarity`` (6 dp); pairs with fewer than ``min_common`` users, or with one item always
    valued the same by them, are left out.  Rows with a null are ignored.

    Items with fewer than ``min_common`` users are dropped first, since no pair can hold them.
    The others are dealt into blocks, and each task compares two blocks.  So only the packed
    blocks are shuffled, once for each other block, and never the pairs of one user's items, of
    which there are many more.  Sums are whole numbers (values count in hundredths).
    """
    rows = ratings.select(F.col(user).alias("u"), F.col(item).alias("i"), scaled_long(value, 2).alias("v")).na.drop()
    common = rows.groupBy("i").count().where(F.col("count") >= min_common)
    blocks = max(LEAST_BLOCKS, 1 + (common.agg(F.sum("count")).first()[0] or 0) // ROWS_TOGETHER)
    together, least = ITEMS_TOGETHER, max(min_common, 1)

    def pack(rows: pa.Table) -> pa.Table:
        sorted_rows = rows.select(["u", "i", "v"]).sort_by([("u", "ascending"), ("i", "ascending")])
        return pa.table({"block": rows["block"][:1], "packed": pa.array([_packed(sorted_rows)], pa.binary())})

    def compare(batches):
        found, own = [], False
        for batch in batches:
            found += batch["packed"].to_pylist()
            own |= any(batch["own"].to_pylist())
        if len(found) == 2 or own:  # else the other block is empty
            opened = [pa.ipc.open_stream(data).read_all() for data in found]
            yield from _common_sums(opened[0], opened[-1], least, together)

    dealt = rows.join(common.select("i"), "i", "left_semi").withColumn("block", F.pmod(F.xxhash64("i"), F.lit(blocks)).cast("int"))
    packed = dealt.groupBy("block").applyInArrow(pack, "block int, packed binary")
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    task = F.expr("CAST(greatest(block, other) * (greatest(block, other) + 1) / 2 + least(block, other) AS INT)")  # one for every two blocks
    kind = rows.schema["i"].dataType.simpleString()
    sums = met.select("packed", F.expr("block = other").alias("own"), task.alias("task")).repartitionById(blocks * (blocks + 1) // 2, "task").mapInArrow(
        compare, f"item_a {kind}, item_b {kind}, " + ", ".join(f"{name} bigint" for name in SUMS)
    )
    turned = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx", "sxy": "sxy"}
    sums = sums.select(
        F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "n_common",
        *[F.expr(f"CAST(IF(item_a < item_b, {name}, {other}) AS DECIMAL(38,0))").alias(name) for name, other in turned.items()],
    )
    n = "CAST(n_common AS DECIMAL(19,0))"
    spread = sums.selectExpr(
        "item_a", "item_b", "n_common",
        *[f"CAST({n} * {product} - {a} * {b} AS DOUBLE) AS {name}"
          for name, product, a, b in (("xy", "sxy", "sx", "sy"), ("xx", "sxx", "sx", "sx"), ("yy", "syy", "sy", "sy"))],
    )
    return spread.where("xx > 0 AND yy > 0").select(
        "item_a", "item_b", "n_common", round_half_away("(xy / sqrt(xx * yy))", 6).alias("similarity")
    )
