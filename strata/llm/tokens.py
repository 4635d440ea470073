"""Token ids of whole texts, and training files that hold them.

Files are Parquet with one row per document in ascending id order. Ids lie in a list column that
is dictionary-encoded where that is smaller; row groups and pages are sized so that a reader
fetches the tokens of a few documents, or the small metadata columns alone, by the page index.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import split_words
from strata.runtime import new_folder

END = 1
TOKENIZER = "word_bpe_49k.json"
MOST_CACHED = 500_000
#: ASCII punctuation, without the apostrophe of contractions and the bar of special tokens.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
_loaded: dict[str, tuple] = {}


def _tokenizer(path: str) -> tuple:
    """The tokenizer of this process, which ids end a word, and the ids of the parts it has met."""
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        ends = np.zeros(tokenizer.get_vocab_size(), bool)
        ends[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        _loaded[path] = tokenizer, ends, {}
    return _loaded[path]


def _encode_parts(parts: list[str], tokenizer, ends: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """Each part with its ids. Parts of letters alone go in one text, cut where a word ends."""
    kind = "H" if len(ends) <= 1 << 16 else "I"
    letters, others = [], []
    for part in parts:  # in lower case, since some capitals then gain a mark that is no letter
        (letters if part.lower().isalpha() else others).append(part)
    ids = np.array(tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, kind)
    cuts = ((np.flatnonzero(ends[ids]) + 1) * ids.itemsize).tolist()
    if len(cuts) == len(letters):
        data = ids.tobytes()
        yield from zip(letters, [data[a:b] for a, b in zip([0, *cuts], cuts)])
    else:  # a tokenizer that does not mark ends, or sees no letter where Python does
        others = parts
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    yield from zip(others, [array(kind, e.ids).tobytes() for e in encoded])


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's begin; nulls have none.

    For tokenizers that drop white space and never join words across it, nor letters with the
    punctuation after them: each distinct part is encoded once and its ids are copied to where it
    stands.
    """
    tokenizer, ends, known = _tokenizer(path)
    words = split_words(texts)
    vocabulary = words.vocabulary.to_pylist()
    stems = [s if (s := w.rstrip(MARKS)).lower().isalpha() else w for w in vocabulary]
    marks = [w[len(s) :] for w, s in zip(vocabulary, stems)]
    parts = {*stems, *marks}
    new = [p for p in parts if p not in known]
    if len(known) + len(new) > MOST_CACHED:
        known.clear()
        new = list(parts)
    for i in range(0, len(new), 5000):
        known.update(_encode_parts(new[i : i + 5000], tokenizer, ends))
    each = [known[s] + known[m] if m else known[s] for s, m in zip(stems, marks)]
    table = np.frombuffer(b"".join(each), "H" if len(ends) <= 1 << 16 else "I")
    lengths = np.fromiter(map(len, each), np.int32, len(each)) // table.itemsize
    begin = np.cumsum(lengths) - lengths
    counts = lengths[words.codes]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat((begin[words.codes] - bounds[:-1]).astype(np.int32), counts)
    at += np.arange(len(at), dtype=np.int32)
    return table[at], bounds[words.starts]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens) of each row, with one end token each."""

    def run(batches):
        for batch in batches:
            starts = encode_texts(batch["text"], tokenizer)[1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(starts) + 1)], ["doc_id", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens bigint")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, row_group_bytes: int = 32 << 20, page_rows: int = 200) -> None:
    """Encode ``text`` with ``tokenizer``, append the end id, and write token files under ``path``.

    Columns: ``part`` and ``doc_id`` (both ascending through the files), ``part_start`` (ids before
    the document in its part), ``n_tokens`` and ``tokens``. Parts are ranges of doc_id, so equal
    ids share a part, and null ids come first. A document without words has just the end id.
    """

    def run(batches):
        total = 0
        for batch in batches:
            for a in range(0, len(batch), 2000):
                some = batch.slice(a, 2000)
                ids, starts = encode_texts(some["text"], tokenizer)
                ids = np.insert(ids.astype(np.int32), starts[1:], END)
                bounds = starts + np.arange(len(starts))
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [some["part"], some["doc_id"], pa.array(total + bounds[:-1]), pa.array(np.diff(bounds)), tokens],
                    ["part", "doc_id", "part_start", "n_tokens", "tokens"],
                )
                total += int(bounds[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(run, f"part int, doc_id {id_type}, part_start bigint, n_tokens bigint, tokens array<int>")
        .write.option("compression", "zstd")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.writer.version", "v2")
        .parquet(path)
    )


def read_token_files(spark, path: str) -> DataFrame:
    """Rows of token files with ``start``, the number of ids in all documents before each one.

    Only the metadata columns are read to place the parts. Their starts are broadcast: there is
    one row for each partition of the write.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            lists = batch["tokens"]
            data = memoryview(np.asarray(lists.flatten()).astype("<u4")).cast("B")
            bounds = (np.asarray(lists.offsets).astype(np.int64) - lists.offsets[0].as_py()) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_round_trip(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe what each document holds."""
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer)
    return with_checksums(read_token_files(spark, path))
