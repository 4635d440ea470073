"""Packing documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right, insort
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize
from strata.llm.tokens import TOKENIZER, count_tokens

LENGTHS = (1024, 2048, 4096, 8192)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed part."""
    return length * (1 + length / 65_536) + 16


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> tuple[list[tuple[int, int]], list[int]]:
    """Put items, largest first, into the open bin that they fill best.

    An item that fits no open bin opens one. For each permitted length that holds it, the bin is
    filled on trial with the largest items still to come, and the length that then costs least for
    each token is opened. At the end every bin shrinks to the shortest permitted length that holds
    its contents. Returns (bin, position) of each item and the length of each bin.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    falling = [-sizes[i] for i in order]  # ascending, for bisection
    before = [0, *accumulate(sizes[i] for i in order)]

    def filled(length: int, at: int) -> int:
        """Tokens in a bin of ``length`` after item ``at`` and the largest later ones that still fit."""
        free = length
        while at < len(order):
            end = bisect_right(before, before[at] + free) - 1
            free -= before[end] - before[at]
            at = bisect_left(falling, -free, end)
        return length - free

    def shrunk(used: int) -> int:
        return lengths[bisect_left(lengths, used)]

    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    room: list[tuple[int, int]] = []  # (free tokens, bin), ascending
    used: list[int] = []
    for k, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            trials = ((filled(length, k), length) for length in lengths if length >= size)
            free, number = min(trials, key=lambda t: sequence_cost(shrunk(t[0])) / t[0])[1], len(used)
            used.append(0)
        places[i] = number, used[number]
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return places, [shrunk(u) for u in used]


def pack_sequences(counts: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_tokens: int = 2_000_000) -> DataFrame:
    """Pack documents with ``n_tokens`` tokens into sequences of the permitted ``lengths``.

    A document longer than the longest sequence is cut into pieces that fill whole sequences and
    one rest. Documents are dealt by id into groups of about ``group_tokens``, and each group is
    packed on its own, so the sequences depend on the documents alone and not on the session.
    Returns one row for each piece: ``doc_id``, ``piece``, ``begin`` (in the document),
    ``n_tokens``, ``sequence_id``, ``position`` (in the sequence) and ``sequence_length``. Rows
    whose count is null or below one have no piece.
    """
    lengths, longest = tuple(sorted(lengths)), max(lengths)
    groups = max(1, math.ceil((counts.agg(F.sum("n_tokens")).first()[0] or 0) / group_tokens))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        pieces = [
            (doc, k, k * longest, min(longest, n - k * longest))
            for doc, n in zip(rows["doc_id"].to_pylist(), rows["n_tokens"].to_pylist())
            for k in range(math.ceil(n / longest))
        ]
        places, bins = best_fit([p[3] for p in pieces], lengths)
        first = rows["group"][0].as_py() << 32
        columns = list(zip(*((*p, first + b, at, bins[b]) for p, (b, at) in zip(pieces, places))))
        types = [rows.schema.field("doc_id").type, *[pa.int64()] * 6]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "piece", "begin", "n_tokens", "sequence_id", "position", "sequence_length"]
    id_type = counts.schema["doc_id"].dataType.simpleString()
    dealt = counts.select("doc_id", "n_tokens", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    return dealt.where("n_tokens > 0").groupBy("group").applyInArrow(
        pack, ", ".join([f"doc_id {id_type}", *(f"{n} bigint" for n in names[1:])])
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-count documents and pack them into training sequences."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_sequences(materialize(count_tokens(docs, tokenizer), "token-counts"))


def training_sequences(spark, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 to 8,192 tokens."""
    return packed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
