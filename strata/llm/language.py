"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

ORDERS = (1, 2, 3)
BITS = 16
UNKNOWN = "und"
#: Letters, and other characters of words (such as fractions) that have to be told from them.
WORD_CHARACTER = re.compile(r"[^\W\d_]")


class LanguageModel(NamedTuple):
    """Language names, their log priors, and a (language, bucket) matrix of log probabilities."""

    names: list[str]
    priors: np.ndarray
    weights: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in WORD_CHARACTER.finditer(text or ""))


def _slices(texts: list[str | None], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``most`` characters, at least one text each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _ngrams(texts: list[str | None], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the bucket of the n-gram at every character, and whether it stays in its text.

    Texts are lower-cased and laid end to end; every text is followed by one space.
    """
    joined = " ".join([*((t or "").lower() for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len((t or "").lower()) + 1 for t in texts])
    state = np.zeros(len(points), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        shifted = points[order - 1 :]
        state = (state[: len(shifted)] ^ shifted) * np.uint32(0x9E3779B1) + np.uint32(order)
        if order in ORDERS:
            buckets = (state ^ (state >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits)
            inside = np.ones(len(buckets), bool)
            for back in range(1, order):
                at = ends - back
                inside[at[(at >= 0) & (at < len(buckets))]] = False
            yield buckets, inside


def train_language_model(labelled: DataFrame, bits: int = BITS, smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows with a ``text`` and a ``lang``, summed by Spark.

    The driver receives at most ``2 ** bits`` counts for each language. Rows whose text or lang
    is null are left out. Without any such row the model knows no language.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            texts = np.array(batch["text"].to_pylist(), object)
            for lang in set(langs):
                own = texts[langs == lang].tolist()
                total = totals.setdefault(lang, np.zeros((1 << bits) + 1, np.int64))
                total[-1] += len(own)
                for a, b in _slices(own):
                    for buckets, inside in _ngrams(own[a:b], bits):
                        total[:-1] += np.bincount(buckets[inside], minlength=1 << bits)
        for lang, total in totals.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()), pa.array(total[filled])],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bucket int, n bigint")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    names = sorted(set(langs))
    counts = np.zeros((len(names), (1 << bits) + 1))
    counts[np.searchsorted(names, langs) if names else [], np.asarray(table["bucket"])] = np.asarray(table["n"])
    rows_each, counts = counts[:, -1], counts[:, :-1] + smoothing
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(names, np.log(rows_each / max(rows_each.sum(), 1)), weights)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most probable language of each text and its posterior probability."""
    if not model.names:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    bits = int(np.log2(model.weights.shape[1]))
    names, scores = [], []
    for a, b in _slices(texts):
        part = texts[a:b]
        ends = np.cumsum([len((t or "").lower()) + 1 for t in part])
        starts = np.concatenate([[0], ends[:-1]])
        logs = np.tile(model.priors, (len(part), 1))
        for buckets, inside in _ngrams(part, bits):
            known = starts < len(buckets)
            for k, weights in enumerate(model.weights):
                each = weights[buckets] * inside
                logs[known, k] += np.add.reduceat(each, starts[known], dtype=np.float64)
        best = logs.argmax(axis=1)
        posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        written = np.array([has_letter(t) for t in part])
        names += [model.names[i] if w else UNKNOWN for i, w in zip(best, written)]
        scores.append(np.where(written, posterior, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def identify_language(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the predicted language of each whole ``text`` and its posterior; all columns stay.

    Texts that are null or hold no letter get ``und`` and score 0. Columns that already have the
    names of the new ones are replaced. The model is broadcast.
    """
    docs = docs.drop(language, score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, scores = classify(batch["text"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, language, score],
            )

    schema = StructType([*docs.schema, StructField(language, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model, score="score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
