"""The tree of prefixes that conversations share, with totals for each subtree.

Serving or training on many conversations repeats the work for every opening that they share. A node
of the tree is a distinct sequence of first turns; its totals say how much is shared below it.

Subtrees are summed by contracting the tree: chains of nodes with a single child are closed up, then
all leaves are added to their parents, until no node is left. Closed and removed nodes are then put
back in the opposite order, each taking its total from the node that stood for it. A round at least
halves the leaves, and a chain of n nodes closes in log n joins, so long conversations cost little.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import materialize

#: Turn numbers (and conversation ids of one node) that are worked on together.
SLICE = 1024
NODE = ["conv_id", "depth"]
TOTALS = ["n_leaves", "saved_tokens"]
#: The same totals over the closed nodes between a node and its present parent.
BETWEEN = [f"between_{c}" for c in TOTALS]


def _running(rows: DataFrame, order: list, value, total, name: str) -> DataFrame:
    """Add ``name``: ``value`` combined by the aggregate ``total`` over the turns up to each one.

    Slices of a conversation are run through apart, and each then takes in what the slices before it
    come to, so that no task sorts a whole conversation.
    """
    inner = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv_id", "slice").agg(total(value).alias("v"))
    before = slices.select("conv_id", "slice", F.coalesce(total("v").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn(name, total(value).over(inner)).join(before, ["conv_id", "slice"])


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row for each turn: its ``depth`` (from 1), the key (``p``, ``q``) of the sequence of turns
    that it completes, the key of the sequence before it (``up_p``, ``up_q``), and its text's ``bytes``.

    A key is the exclusive or of 128-bit hashes of (position, role, text).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(1 << 62))).alias("slice"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = [F.asc_nulls_first("turn"), F.col("a"), F.col("b")]
    rows = _running(rows, order, F.lit(1), F.sum, "depth").withColumn("depth", F.col("depth") + F.col("before")).drop("before")
    for name, code in (("p", F.xxhash64("depth", "a")), ("q", F.xxhash64("b", "depth"))):
        rows = rows.withColumn("code", code)
        rows = _running(rows, ["depth"], F.col("code"), F.bit_xor, name)
        rows = rows.withColumn(name, F.col(name).bitwiseXOR(F.col("before"))).withColumn(f"up_{name}", F.col(name).bitwiseXOR(F.col("code")))
        rows = rows.drop("before", "code")
    return rows.select("conv_id", "depth", "p", "q", "up_p", "up_q", "bytes")


def _digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, in order.

    Ids are first joined in bounded pieces; a task then reads the pieces of a node one by one.
    """

    def run(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for *now, ids in zip(*(batch[c].to_pylist() for c in ("depth", "p", "q", "ids"))):
                if now != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, state.hexdigest())))], schema)

    names = ["depth", "p", "q", "ends_sha256"]
    schema = pa.schema([*((c, pa.int64()) for c in names[:3]), (names[3], pa.string())])
    pieces = ends.groupBy("depth", "p", "q", F.floor(F.col("conv_id") / SLICE).alias("piece")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")
    )
    ordered = pieces.repartition("depth", "p", "q").sortWithinPartitions("depth", "p", "q", "piece")
    return ordered.select("depth", "p", "q", "ids").mapInArrow(run, "depth bigint, p bigint, q bigint, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree, without totals; see :func:`prefix_tree`."""
    rows = prefix_rows(turns)
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.select("conv_id"))
    every = every.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "p", "q")]
    roots = every.select("conv_id", *nothing, *[F.lit(None).cast("long").alias(c) for c in ("up_p", "up_q")], F.lit(0).cast("long").alias("bytes"))
    rows = materialize(rows.unionByName(roots), "prefixes")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "p", "q")).alias("end")).select("conv_id", "end.*")
    nodes = rows.groupBy("depth", "p", "q").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.max("up_p").alias("up_p"), F.max("up_q").alias("up_q"),
    )
    nodes = materialize(nodes.join(_digests(ends), ["depth", "p", "q"], "left"), "nodes")
    parents = nodes.select(
        F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q")
    )
    return nodes.join(parents, ["depth", "up_p", "up_q"], "left").select(
        *NODE, "parent_conv_id", "n_convs", "bytes", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )


def _close_chains(chain: DataFrame) -> DataFrame:
    """Point each node of a chain at the first node below the chain, with the sum of what lies between.

    ``chain`` has nodes with one child each, at (``to_conv``, ``to_depth``). Every join doubles the
    way that a node looks ahead; only nodes that have not arrived take part, and no two of them look
    at the same node.
    """
    inside = chain.select(F.col("conv_id").alias("to_conv"), F.col("depth").alias("to_depth"), F.lit(True).alias("open"))
    chain = materialize(chain.join(inside, ["to_conv", "to_depth"], "left").withColumn("open", F.col("open").isNotNull()), "chains")
    while not chain.where("open").isEmpty():
        ahead = chain.select(
            F.col("conv_id").alias("to_conv"), F.col("depth").alias("to_depth"), F.struct("to_conv", "to_depth", "open", *TOTALS).alias("next")
        )
        moved = chain.where("open").join(ahead, ["to_conv", "to_depth"]).select(
            *NODE, "up_conv", "up_depth", *BETWEEN, "next.to_conv", "next.to_depth", "next.open", *[(F.col(c) + F.col(f"next.{c}")).alias(c) for c in TOTALS]
        )
        chain = materialize(chain.where("not open").unionByName(moved), "chains")
    return chain


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum TOTALS over the subtree of every node, by tree contraction.

    ``nodes`` has NODE, the parent as (``up_conv``, ``up_depth``; null for the root), and the node's
    own share of each total. Returns NODE and the totals.
    """
    nodes = nodes.withColumns({c: F.lit(0).cast("long") for c in BETWEEN})
    left, steps = materialize(nodes, "tree"), []
    while not left.isEmpty():
        children = left.where("up_conv is not null").groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(
            F.count("*").alias("n"), F.max(left["conv_id"]).alias("to_conv"), F.max(left["depth"]).alias("to_depth"),
            *[F.max(c).alias(f"next_{c}") for c in BETWEEN],
        )
        left = materialize(left.join(children, NODE, "left").fillna(0, ["n"]), "tree")
        first = left.where("n = 1").select(
            *NODE, "up_conv", "up_depth", *BETWEEN, "to_conv", "to_depth", *[(F.col(c) + F.col(f"next_{b}")).alias(c) for c, b in zip(TOTALS, BETWEEN)]
        )
        chain = _close_chains(first)
        # the node below a chain moves up to where the chain began
        heads = chain.join(first.select(F.col("to_conv").alias("conv_id"), F.col("to_depth").alias("depth")), NODE, "left_anti")
        moves = heads.select(
            F.col("to_conv").alias("conv_id"), F.col("to_depth").alias("depth"), F.struct("up_conv", "up_depth", *[(F.col(c) + F.col(b)).alias(b) for c, b in zip(TOTALS, BETWEEN)]).alias("up"),
        )
        rest = left.where("n <> 1").join(moves, NODE, "left")
        rest = materialize(
            rest.select(
                *NODE, "n", *TOTALS,
                *[F.when(F.col("up").isNotNull(), F.col(f"up.{c}")).otherwise(F.col(c)).alias(c) for c in ("up_conv", "up_depth", *BETWEEN)],
            ),
            "tree",
        )
        leaves = rest.where("n = 0")
        steps.append((chain, leaves.select(*NODE, *TOTALS)))
        sums = leaves.where("up_conv is not null").groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(
            *[F.sum(F.col(c) + F.col(b)).alias(f"more_{c}") for c, b in zip(TOTALS, BETWEEN)]
        )
        left = materialize(
            rest.where("n > 1").join(sums, NODE, "left").select(
                *NODE, "up_conv", "up_depth", *BETWEEN, *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in TOTALS]
            ),
            "tree",
        )
    known = None
    for chain, leaves in reversed(steps):
        known = leaves if known is None else known.unionByName(leaves)
        below = known.select(F.col("conv_id").alias("to_conv"), F.col("depth").alias("to_depth"), *[F.col(c).alias(f"more_{c}") for c in TOTALS])
        closed = chain.join(below, ["to_conv", "to_depth"]).select(*NODE, *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in TOTALS])
        known = materialize(known.unionByName(closed), "totals")
    return nodes.select(*NODE, *TOTALS).limit(0) if known is None else known


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of first turns of all conversations, one row for each node.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; ``conversations`` may list
    further ids, which have no turns. Turns are ordered by ``turn``, null first; those with the same
    number are ordered by a hash of role and text. Null roles and texts count as empty, rows without a
    conv_id are left out, other columns are not read, and no conversations give no nodes.

    A node is a distinct sequence of the first ``depth`` turns (role and text); the root has depth 0.
    ``conv_id`` is the smallest conversation that begins with it, ``n_convs`` their number,
    ``n_children`` the number of ways they go on, ``n_leaves`` the ends of the tree below it, itself
    included, ``saved_tokens`` the bytes of text that need no second pass in its subtree when shared
    turns are computed once, and ``ends_sha256`` a digest of the conversations that end there.
    """
    nodes = materialize(prefix_nodes(turns, conversations), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")
    totals = subtree_totals(
        nodes.select(
            *NODE,
            F.col("parent_conv_id").alias("up_conv"),
            F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_depth"),
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        )
    )
    return nodes.join(totals, NODE).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
