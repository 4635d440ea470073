"""Log probability of whole texts under a language model that is learned from the corpus.

The model reads a text byte by byte and mixes predictors for contexts of several lengths, which
reach over word borders (see ``mixing``). Their counts come from all training texts. A text's
probability depends on the order of its words, and the mixture adapts to the text as it goes on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize
from strata.llm.mixing import GATES, PREDICTORS, SLOT_BITS, STEPS, Code, Model, count_halves, joined_model, learned, shortest_code, states_of, text_costs
from strata.llm.words import split_words, with_blocks

PART = 1 << 18
PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))  # lower case, any white space as a blank
END = ""  # stands for the end of a text; words are never empty


def count_words(docs: DataFrame) -> DataFrame:
    """Count ``n`` of every lower-case word of ``text``. The end of each text counts as one more word."""

    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), 3000):  # fewer texts at a time take less memory
                some = batch.slice(a, 3000)
                words = split_words(some["text"], lower=True)
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                listed = pa.concat_arrays([words.vocabulary, pa.array([END], pa.string())])
                yield pa.RecordBatch.from_arrays([listed, pa.array([*counts, len(some)], pa.int64())], ["word", "n"])
            pa.default_memory_pool().release_unused()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _read(text: str | None) -> bytes:
    """What the model reads of a text: its lower-case words in order, with one blank between them."""
    data = (text or "").encode().translate(PLAIN).strip()
    return b" ".join(data.split()) if b"  " in data else data


def _read_all(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[bytes]]:
    """All texts as the model reads them, about ``size`` bytes at a time, so that no batch is held as a whole."""
    for batch in batches:
        for a in range(0, len(batch), 1000):
            texts = sorted(map(_read, batch["text"].slice(a, 1000).to_pylist()))
            yield from (texts[some] for some in _portions(map(len, texts), size))


def _portions(lengths: Iterable[int], size: int, most: int = 1000) -> Iterator[slice]:
    """Slices of texts of these ``lengths``: of about ``size`` bytes, and of ``most`` texts at most."""
    begin, end, held = 0, 0, 0
    for length in lengths:
        if held and (held + length > size or end - begin == most):
            yield slice(begin, end)
            begin, held = end, 0
        held += length + 1
        end += 1
    if held:
        yield slice(begin, end)


def _pack(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, PART * 8, "zstd", asbytes=True), np.int64)


class Sparse:
    """An array of bytes, mostly zero, that travels compressed and is opened once in each process."""

    def __init__(self, array: np.ndarray) -> None:
        self.array = array

    def __reduce__(self):
        return _opened, (pa.compress(pa.py_buffer(self.array), "zstd", asbytes=True), self.array.shape, self.array.dtype.str)


def _opened(packed: bytes, shape: tuple[int, ...], kind: str) -> Sparse:
    array = np.empty(shape, kind)  # numpy asks for large memory pages, which makes scattered reads faster
    with pa.CompressedInputStream(pa.BufferReader(packed), "zstd") as stream:
        stream.readinto(array.reshape(-1).view(np.uint8))
    return Sparse(array)


def _count_parts(docs: DataFrame, slots: int, code: Code) -> DataFrame:
    """Counts of all texts, added up, in parts of fixed size. A task for each core holds one table.

    The table has two bytes for a count. What does not fit is kept in a short list beside it.
    """

    def run(batches):
        counts, full = np.zeros((PREDICTORS, slots), np.uint16), [(np.empty(0, np.int64),) * 2]
        for texts in _read_all(batches, 1 << 18):
            full.append(count_halves(texts, counts, code))
        cells, more = map(np.concatenate, zip(*full))
        parts = counts.reshape(-1, PART)
        for i in range(len(parts)):
            own, total = cells // PART == i, parts[i].astype(np.int64)
            np.add.at(total, cells[own] % PART, more[own])
            if total.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([_pack(total)], pa.binary())], ["part", "counts"])

    few = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    return _add_up(few.mapInArrow(run, "part bigint, counts binary"))


def _add_up(parts: DataFrame) -> DataFrame:
    """The sum of each part's ``counts``, and the ``states`` that follow from it."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(PART, np.int64)
        for packed in rows["counts"]:
            total += _unpack(packed.as_py())
        both = {"counts": _pack(total), "states": states_of(total).tobytes()}
        return pa.table({"part": rows["part"][:1]} | {name: pa.array([data], pa.binary()) for name, data in both.items()})

    return parts.select("part", "counts").groupBy("part").applyInArrow(add, "part bigint, counts binary, states binary")


def _states(parts: DataFrame, slots: int) -> np.ndarray:
    """States of all slots, one byte for each."""
    found = parts.select("part", "states").toArrow()
    states = np.zeros((PREDICTORS, slots), np.uint8)
    for part, data in zip(found["part"].to_pylist(), found["states"]):
        states.reshape(-1, PART)[part] = np.frombuffer(data.as_buffer(), np.uint8)
    return states


def _taught(docs: DataFrame, states: np.ndarray, code: Code) -> list[np.ndarray]:
    """What all texts teach about the ``states`` of others: the sums of ``learned``, joined, for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(Sparse(states))

    def teach(batches):
        total = 0
        for texts in _read_all(batches, 1 << 20):
            total = total + np.concatenate([x.ravel() for x in learned(texts, shared.value.array, code)])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    few = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    sums = [np.frombuffer(r.sums) for r in few.mapInArrow(teach, "sums binary").collect()]
    shared.destroy()
    return sums


def _count_bytes(words: DataFrame) -> np.ndarray:
    """Counts of all 256 bytes in texts of these ``words``, each with its number ``n``."""

    def run(batches):
        total = np.zeros(256)
        for batch in batches:
            listed = [w.encode() for w in batch["word"].to_pylist()]
            n = np.repeat(np.asarray(batch["n"]), [len(w) for w in listed])
            total += np.bincount(np.frombuffer(b"".join(listed), np.uint8), n, 256)
            total[32] += np.asarray(batch["n"]).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(total.astype(np.int64))], ["byte", "n"])

    counts = np.zeros(256, np.int64)
    for byte, n in words.mapInArrow(run, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n")).collect():
        counts[byte] = n
    return counts


def train_model(docs: DataFrame, words: DataFrame | None = None) -> Model:
    """Count all texts, and learn the first weights from all of them.

    Weights have to be learned from texts that are not yet counted. So each half of the texts
    teaches them with the counts of the other half. Every text that is scored then adapts them to
    itself. The table of counts grows with the corpus up to 2^24 slots a predictor. ``words`` are those
    of ``count_words``, if they are known already.
    """
    sizes = _count_bytes(words or count_words(docs))
    code = shortest_code(sizes)
    slots = 1 << min(max(int(sizes.sum()).bit_length() + 3, 18), SLOT_BITS)
    half = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2))
    halves = [docs.where(half == k).select("text") for k in (0, 1)]
    counts = [materialize(_count_parts(some, slots, code), "text-counts") for some in halves]
    shapes = [(PREDICTORS, 2, 256), (PREDICTORS, GATES), (2, 256 * STEPS), (1,)]
    sums = [s for some, others in zip(halves, reversed(counts)) for s in _taught(some, _states(others, slots), code)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    total = np.sum(sorted(sums, key=bytes), axis=0) if sums else np.zeros(ends[-1])
    followed, weights, refine, texts = (x.reshape(shape) for x, shape in zip(np.split(total, ends[:-1]), shapes))
    if not sums:
        weights, texts = weights + 0.2, texts + 1
    every = _add_up(counts[0].unionByName(counts[1]))
    return joined_model(_states(every, slots), followed, weights, refine, texts)._replace(code=code)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every whole text after learning from the rows where ``train`` holds.

    Takes ``doc_id`` and ``text``. Texts are lower-cased (A-Z), any white space between words
    counts as one blank, and null texts are empty. Returns ``doc_id``, ``train``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one word counts), ``score`` (under the model) and
    ``bits_per_byte``. Training texts are part of the counts that score them. Without training
    rows every word is new.

    Documents are dealt into blocks, and only each block's distinct words travel to the word
    table and back.
    """
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    words = materialize(count_words(docs.where("train")), "words")
    distinct, all_tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    base = all_tokens + distinct + 1
    odds, *rest = train_model(docs.where("train"), words)
    shared = docs.sparkSession.sparkContext.broadcast((Sparse(odds), rest))
    docs, _ = with_blocks(docs, target_bytes=8 << 20, per_task=1)

    def ordered(block: pa.Table):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return block, split_words(block["text"], lower=True)

    def vocabulary(block: pa.Table) -> pa.Table:
        listed = [*ordered(block)[1].vocabulary.to_pylist(), END]
        number = block["block"][0].as_py()
        return pa.table({"block": pa.array([number] * len(listed), pa.int32()), "code": pa.array(range(len(listed)), pa.int32()), "word": pa.array(listed)})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        block, words = ordered(block)
        n = np.asarray(known["n"])[np.argsort(np.asarray(known["code"]))]

        def summed(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values[words.codes], dtype=values.dtype)])
            return total[words.starts[1:]] - total[words.starts[:-1]] + values[-1]

        columns = {
            "doc_id": block["doc_id"],
            "train": block["train"],
            "n_tokens": np.diff(words.starts) + 1,
            "n_known": summed((n > 0).astype(np.int64)),
            "train_tokens": np.full(len(block), all_tokens, np.int64),
            "base_score": summed(np.log10((n + 1) / base)),
        }
        del words, n  # large, and not needed while the model reads
        odds, rest = shared.value
        model = Model(odds.array, *rest)
        size = np.asarray(pc.fill_null(pc.binary_length(block["text"]), 0)).astype(np.int64)
        order = np.argsort(size, kind="stable")  # texts of like length are read together
        bits = np.empty(len(block))
        for some in _portions(size[order], 1 << 19, 64):
            bits[order[some]] = text_costs([_read(t) for t in block["text"].take(order[some]).to_pylist()], model)
        return pa.table(columns | {"score": bits * np.log10(2), "bits_per_byte": -bits / (size + 1)})

    known = docs.groupBy("block").applyInArrow(vocabulary, "block int, code int, word string")
    known = known.join(words, "word", "left").select("block", "code", F.coalesce("n", F.lit(0)).alias("n"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score,
        f"doc_id {id_type}, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double, bits_per_byte double",
    )


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
