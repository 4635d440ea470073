"""Words of whole texts, as integer codes that numpy can work on.

A word is a run of characters other than ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Words(NamedTuple):
    """All words of a batch of texts: ``vocabulary[codes[starts[i]:starts[i + 1]]]`` is text i."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts into words; null texts have none. ``lower`` maps A-Z to a-z only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    filled = np.asarray(pc.binary_length(flat)) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    bounds = np.asarray(split.offsets).astype(np.int64)
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(encoded.indices), before[bounds - bounds[0]], encoded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """One 64-bit hash per distinct word."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))


def rolling_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words that lies in one text.

    Returns the position of each run's first word and its 64-bit hash, a polynomial of the word
    hashes, which are themselves well mixed.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 0x9E3779B97F4A7C15
    # runs of doubling length are put together, so the cost grows with log(width)
    run, length, done, left = hashes, 1, 0, width
    while left:
        power = np.uint64(pow(factor, length, 1 << 64))
        if left & 1:
            total = total * power + run[done : done + n]
            done += length
        left >>= 1
        if left:
            run = run[:-length] * power + run[length:]
            length *= 2
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    first = np.flatnonzero(np.arange(n) + width <= ends)
    return first, total[first]


def with_blocks(docs: DataFrame, text: str = "text", key: str = "doc_id", target_bytes: int = 16 << 20, per_task: int = 2) -> tuple[DataFrame, int]:
    """Add ``block``: a number that deals documents by key into groups of about ``target_bytes`` of text.

    The number of blocks grows with the text, so a block always fits in one task.
    """
    size = docs.select(F.sum(F.octet_length(text) + F.lit(32))).first()[0] or 0
    at_least = per_task * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(at_least, math.ceil(size / target_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks
