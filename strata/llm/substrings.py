"""Removal of passages that repeat anywhere in the corpus, by relative Lempel-Ziv parsing.

The corpus is dealt into reference blocks. Each block is indexed by the hashes of all its runs of
``window`` words, and the index travels as sorted lists, one for each range of hashes. Where the
lists of all blocks for one range meet, every run that the corpus holds twice shows up, and each
block learns which of its runs those are. Documents are then parsed greedily from left to right:
a factor starts where a run is found in the index and is extended word by word while the run that
ends at the new boundary is found too. Factors are at least ``window`` words long and are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import rolling_hashes, split_words, with_blocks, word_hashes


def _ordered(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _runs(block: pa.Table, window: int):
    words = split_words(block["text"])
    return words, *rolling_hashes(word_hashes(words.vocabulary)[words.codes], words.starts, window)


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins in sorted ``hashes``."""
    edges = [min((i << 64) // ranges, (1 << 64) - 1) for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(hashes, np.array(edges, np.uint64)), [len(hashes)]]).astype(np.int64)


def _pack(hashes: np.ndarray) -> bytes:
    """Bytes by rank: the high bytes of sorted hashes change slowly and compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts somewhere else.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, for each row, ``doc_id``,
    ``text`` (the words that are kept, joined by one space), ``n_words`` (before removal) and
    ``spans`` (removed ranges of word positions, end exclusive). Null and empty texts have no
    words. Repeated rows count as documents of their own, so their common passages go.
    """
    docs, ranges = with_blocks(docs.select("doc_id", "text"))

    def index(block: pa.Table) -> pa.Table:
        _, _, hashes = _runs(block, window)
        hashes = np.unique(hashes)
        cuts = _cuts(hashes, ranges)
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "range": pa.array(filled, pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(filled), pa.int32()),
                "hashes": pa.array([_pack(hashes[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
            }
        )

    def meet(lists: pa.Table) -> pa.Table:
        each = [_unpack(x) for x in lists["hashes"].to_pylist()]
        together = np.sort(np.concatenate(each))
        again = np.unique(together[1:][together[1:] == together[:-1]])
        found = []
        for x in each:
            at = np.minimum(np.searchsorted(again, x), max(len(again) - 1, 0))
            found.append(np.packbits(again[at] == x if len(again) else np.zeros(len(x), bool)).tobytes())
        return pa.table({"block": lists["block"], "range": lists["range"], "found": pa.array(found, pa.binary())})

    def parse(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = _ordered(block)
        words, first, hashes = _runs(block, window)
        distinct, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = times > 1
        cuts = _cuts(distinct, ranges)
        for r, found in zip(answers["range"].to_pylist(), answers["found"].to_pylist()):
            a, b = cuts[r], cuts[r + 1]
            repeated[a:b] |= np.unpackbits(np.frombuffer(found, np.uint8), count=b - a).astype(bool)
        hits = first[repeated[which]]
        depth = np.zeros(len(words.codes) + 1, np.int32)
        depth[hits] += 1
        depth[hits + window] -= 1
        covered = np.cumsum(depth)[:-1] > 0
        texts, spans = [], []
        for i, text in enumerate(block["text"].to_pylist()):
            a, b = words.starts[i], words.starts[i + 1]
            mask = covered[a:b]
            own = (text or "").encode().split()
            if mask.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
                spans.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
                own = compress(own, (~mask).tolist())
            else:
                spans.append([])
            texts.append(b" ".join(own))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(words.starts), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
        )

    lists = docs.groupBy("block").applyInArrow(index, "range int, block int, hashes binary")
    answers = lists.groupBy("range").applyInArrow(meet, "block int, range int, found binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        parse, f"doc_id {id_type}, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>"
    )


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """How much of each document is repeated passages of 35 words or more, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
