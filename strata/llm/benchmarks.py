"""Documents that contain benchmark items, by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so MinHash alone misses
it. Items are therefore partitioned by size, and each document is cut into overlapping windows of
twice the partition's size: an item lies whole in one of them and makes up a quarter of it or
more. Any shared minimum makes a candidate, and the exact share of the item's shingles that the
whole document contains decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, rolling_hashes, split_words, word_hashes

HASHES = 64
BLOCKS_AT_ONCE = 1 << 17


def _plain_words(texts: pa.Array) -> Words:
    """Lower-case words without punctuation."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    return split_words(pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}]+", " "))


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin; a shorter text is one shingle."""
    words = _plain_words(texts)
    hashes = word_hashes(words.vocabulary)[words.codes]
    first, runs = rolling_hashes(hashes, words.starts, width)
    lengths = np.diff(words.starts)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    if len(short):
        own = [int(rolling_hashes(hashes[words.starts[i] : words.starts[i + 1]], np.array([0, lengths[i]]), int(lengths[i]))[1][0]) for i in short]
        first, runs = np.concatenate([first, words.starts[short]]), np.concatenate([runs, np.array(own, np.uint64)])
        order = np.argsort(first, kind="stable")
        first, runs = first[order], runs[order]
    return runs, np.searchsorted(first, words.starts)


class ItemIndex:
    """Shingles and MinHash minima of one bounded block of items, partitioned by size."""

    def __init__(self, ids: pa.Array, texts: pa.Array, width: int, containment: float) -> None:
        self.width, self.containment = width, containment
        rng = np.random.default_rng(7)
        self.multiply = rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.add = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
        runs, starts = _shingles(texts, width)
        filled, self.sets = [], []
        by_size = defaultdict(list)
        for i in range(len(ids)):
            own = np.unique(runs[starts[i] : starts[i + 1]])
            if len(own):
                by_size[1 << math.ceil(math.log2(starts[i + 1] - starts[i]))].append(len(filled))
                filled.append(i)
                self.sets.append(own)
        self.ids = ids.take(pa.array(filled, pa.int64()))
        self.minima = {}
        for size, members in by_size.items():
            owners = np.array(members)
            table = np.array([[self._hash(self.sets[i], k).min() for i in members] for k in range(HASHES)], np.uint32)
            order = np.argsort(table, axis=1, kind="stable")
            self.minima[size] = np.take_along_axis(table, order, axis=1), owners[order]

    def _hash(self, runs: np.ndarray, k: int) -> np.ndarray:
        return (runs >> np.uint64(32)).astype(np.uint32) * self.multiply[k] + self.add[k]

    def candidates(self, runs: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs in which a window of the text shares a minimum with the item."""
        found: set[tuple[int, int]] = set()
        counts = np.diff(starts)
        texts = np.flatnonzero(counts)
        if not len(texts):
            return found
        size = min(self.minima)
        blocks = -(-counts[texts] // size)
        owner = np.repeat(texts, blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        edges = starts[owner] + within * size
        high = (runs >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat(high * a + b, edges) for a, b in zip(self.multiply, self.add)])
        while True:
            if size in self.minima:
                windows = minima.copy()
                joined = owner[1:] == owner[:-1]
                np.minimum(minima[:, :-1], minima[:, 1:], out=windows[:, :-1], where=joined)
                values, items = self.minima[size]
                for k in range(HASHES):
                    low = np.searchsorted(values[k], windows[k])
                    hit = np.flatnonzero(values[k][np.minimum(low, values.shape[1] - 1)] == windows[k])
                    for w, at in zip(hit.tolist(), low[hit].tolist()):
                        while at < values.shape[1] and values[k][at] == windows[k][w]:
                            found.add((int(owner[w]), int(items[k][at])))
                            at += 1
            if size >= max(self.minima):
                return found
            even = np.flatnonzero(within % 2 == 0)
            minima = np.minimum.reduceat(minima, even, axis=1)
            owner, within, size = owner[even], within[even] // 2, 2 * size

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, containment) of every candidate that holds enough of the item's shingles."""
        if not self.minima:
            return []
        runs, starts = _shingles(texts, self.width)
        found: set[tuple[int, int]] = set()
        begin = 0
        while begin < len(texts):  # some texts at a time, which bounds the table of minima
            most = starts[begin] + BLOCKS_AT_ONCE * min(self.minima)
            end = max(begin + 1, int(np.searchsorted(starts, most, side="right")) - 1)
            own = starts[begin : end + 1]
            found |= {(begin + t, i) for t, i in self.candidates(runs[own[0] : own[-1]], own - own[0])}
            begin = end
        out, text, own = [], -1, None
        for t, i in sorted(found):
            if t != text:
                text, own = t, np.unique(runs[starts[t] : starts[t + 1]])
            share = np.isin(self.sets[i], own, assume_unique=True).mean()
            if share >= self.containment:
                out.append((t, i, float(share)))
        return out


def _indexes(items: DataFrame, width: int, containment: float, block_items: int):
    """Broadcast indexes of the items, about ``block_items`` in each, one after the other."""
    items = items.select("item_id", "text").dropna(subset=["text"]).distinct()
    blocks = math.ceil(items.count() / block_items)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        index = ItemIndex(part["item_id"].combine_chunks(), part["text"].combine_chunks(), width, containment)
        yield items.sparkSession.sparkContext.broadcast(index)


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8, block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, containment) for each item whose shingles a document holds to that share.

    ``items`` has ``item_id`` and ``text``. Words are compared in lower case without punctuation.
    The documents are read once for each ``block_items`` items, so no broadcast grows with the
    item table. Null and empty texts on either side match nothing. Items of fewer than ``width``
    words are one shingle and match only documents that consist of the same words.
    """
    id_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _indexes(items, width, containment, block_items):

        def run(batches, shared=shared):
            for batch in batches:
                hits = shared.value.search(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array([t for t, _, _ in hits], pa.int64())),
                        shared.value.ids.take(pa.array([i for _, i, _ in hits], pa.int64())),
                        pa.array([c for _, _, c in hits], pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8, block_items: int = 20_000) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item to that share."""
    for shared in _indexes(items, width, containment, block_items):

        def run(batches, shared=shared):
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[t for t, _, _ in shared.value.search(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its 5-word shingles found there."""
    return find_benchmark_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
