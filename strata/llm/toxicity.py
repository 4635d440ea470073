"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as a word vector plus the mean of its character trigrams' vectors, so unseen
spellings still mean something. A document is read in overlapping windows, and its score is that
of its worst window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.words import Words, split_words, word_hashes

WINDOW, STEP = 32, 16
MOST_WORDS, LEAST_TEXTS, CHARACTER_ROWS, WIDTH, HIDDEN = 1 << 14, 8, 1 << 12, 12, 10
Model = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text number of all overlapping windows; the last one ends with its text."""
    counts = np.diff(starts)
    texts = np.flatnonzero(counts)
    each = np.maximum(-(-(counts[texts] - WINDOW) // STEP), 0) + 1
    owner = np.repeat(texts, each)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    return starts[owner] + np.minimum(k * STEP, np.maximum(counts[owner] - WINDOW, 0)), owner


def _plain(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(vocabulary, ".,;:!?\"'()[]")


def _common_words(words: Words) -> np.ndarray:
    """Sorted hashes of the words that stand in enough texts, the most frequent if there are many."""
    texts = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    hashes = word_hashes(_plain(words.vocabulary))[words.codes]
    if not len(hashes):
        return hashes
    order = np.lexsort((texts, hashes))
    hashes, texts = hashes[order], texts[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]))
    values, counts = np.unique(hashes[new], return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[:MOST_WORDS]
    return np.sort(values[frequent[counts[frequent] >= LEAST_TEXTS]])


def _features(common: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word a row of the word table; rows of the trigram table, and where each word's begin.

    Words that are not common share row 0 and differ by their characters only.
    """
    plain = _plain(vocabulary)
    hashes = word_hashes(plain)
    rows = np.searchsorted(common, hashes)
    rows = np.where(np.append(common, 0)[rows] == hashes, rows + 1, 0)
    spelled = pc.binary_join_element_wise("  ", plain, "  ", "")
    data = np.frombuffer(b"".join(spelled.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint32)
    ends = np.cumsum(np.asarray(pc.binary_length(spelled)), dtype=np.int64)
    grams = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:] if len(data) > 2 else data[:0]
    inside = np.ones(len(grams), bool)
    for back in (1, 2):
        at = ends - back
        inside[at[at < len(grams)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    begins = before[np.concatenate([[0], ends[:-1]]).astype(np.int64)] if len(ends) else np.empty(0, np.int64)
    return rows, ((grams[inside] * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64), begins


def _inputs(model: Model, vocabulary: pa.Array) -> np.ndarray:
    """The vector of every distinct word, and last that of a missing word."""
    out = np.zeros((len(vocabulary) + 1, WIDTH), np.float32)
    if len(vocabulary):
        rows, grams, begins = _features(model["common"], vocabulary)
        counts = np.diff(np.append(begins, len(grams)))[:, None]
        out[:-1] = model["words"][rows] + np.add.reduceat(model["characters"][grams], begins, axis=0) / counts
    return out


def _codes(words: Words, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Word codes of windows, one row for each place; places after a text's end have the last code."""
    at = first + np.arange(WINDOW)[:, None]
    inside = at < words.starts[owner + 1]
    return np.where(inside, words.codes[np.minimum(at, len(words.codes) - 1)], len(words.vocabulary))


def _read(model: Model, way: str, gates: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction: (place, window, unit)."""
    places = range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1)
    recurrent, h = model["u" + way], np.zeros((codes.shape[1], HIDDEN), np.float32)
    out = np.empty((WINDOW, codes.shape[1], HIDDEN), np.float32)
    for t in places:
        x, own = gates[codes[t]], h @ recurrent
        zr = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        z, r, inner = zr[:, :HIDDEN], zr[:, HIDDEN:], own[:, 2 * HIDDEN :]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * inner)
        if keep is not None:
            keep.append((t, h, z, r, inner, new))
        h = new + z * (h - new)
        out[t] = h
    return out


def _pool(model: Model, states: np.ndarray, missing: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights over places, the pooled states, and each window's probability."""
    energy = np.where(missing, -30, states @ model["attention"])
    weights = np.exp(energy - energy.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weights, states)
    return weights, pooled, _sigmoid(pooled @ model["out"] + model["bias"][0])


def score_texts(model: Model, texts: pa.Array, chunk: int = 2048) -> np.ndarray:
    """The highest window probability of each whole text; texts without words get 0."""
    words = split_words(texts, lower=True)
    scores = np.zeros(len(texts))
    first, owner = _windows(words.starts)
    inputs = _inputs(model, words.vocabulary)
    gates = {way: inputs @ model["w" + way] + model["b" + way] for way in "fb"}
    for a in range(0, len(first), chunk):
        codes = _codes(words, first[a : a + chunk], owner[a : a + chunk])
        states = np.concatenate([_read(model, way, gates[way], codes) for way in "fb"], axis=2)
        chance = _pool(model, states, codes == len(words.vocabulary))[2]
        np.maximum.at(scores, owner[a : a + chunk], chance)
    return scores


def _gradients(model: Model, words: Words, codes: np.ndarray, labels: np.ndarray) -> tuple[Model, np.ndarray, np.ndarray]:
    """Gradients of the mean log loss; those of word vectors come with the words' codes."""
    distinct, codes = np.unique(codes, return_inverse=True)
    missing = distinct[codes] == len(words.vocabulary)
    inputs = _inputs(model, words.vocabulary.take(pa.array(distinct[distinct < len(words.vocabulary)])))
    inputs = inputs[: len(distinct)]
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate(
        [_read(model, way, inputs @ model["w" + way] + model["b" + way], codes, kept[way]) for way in "fb"], axis=2
    )
    weights, pooled, chance = _pool(model, states, missing)
    error = ((chance - labels) / len(labels)).astype(np.float32)
    d_pooled = error[:, None] * model["out"]
    d_weights = np.einsum("nh,tnh->tn", d_pooled, states)
    d_energy = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_energy[missing] = 0
    d_states = weights[:, :, None] * d_pooled + d_energy[:, :, None] * model["attention"]
    out = {
        "attention": np.einsum("tn,tnh->h", d_energy, states),
        "out": error @ pooled,
        "bias": np.array([error.sum()], np.float32),
    }
    d_inputs = np.zeros_like(inputs)
    order = np.argsort(codes, axis=None, kind="stable")
    begins = np.searchsorted(codes.ravel()[order], np.arange(len(distinct)))
    for way, half in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        recurrent = model["u" + way]
        d_recurrent, d_places = np.zeros_like(recurrent), np.empty((*codes.shape, 3 * HIDDEN), np.float32)
        carried = np.zeros((codes.shape[1], HIDDEN), np.float32)
        for t, h, z, r, inner, new in reversed(kept[way]):
            d = carried + d_states[t][:, half]
            d_new = d * (1 - z) * (1 - new * new)
            step = np.concatenate([d * (h - new) * z * (1 - z), d_new * inner * r * (1 - r), d_new * r], axis=1)
            d_recurrent += h.T @ step
            carried = d * z + step @ recurrent.T
            step[:, 2 * HIDDEN :] = d_new
            d_places[t] = step
        d_gates = np.add.reduceat(d_places.reshape(-1, 3 * HIDDEN)[order], begins, axis=0)
        out["u" + way], out["b" + way], out["w" + way] = d_recurrent, d_gates.sum(axis=0), inputs.T @ d_gates
        d_inputs += d_gates @ model["w" + way].T
    return out, distinct, d_inputs


def fit(texts: pa.Array, labels: np.ndarray, most_windows: int = 20_000, epochs: int = 2, batch: int = 256) -> Model:
    """Train on windows that carry their text's label, with Adagrad steps.

    At most ``most_windows`` windows are used, drawn evenly. Without both labels, the model
    gives every text the share of label 1.
    """
    rng = np.random.default_rng(11)
    words = split_words(texts, lower=True)
    common = _common_words(words)
    shapes = {"words": (len(common) + 1, WIDTH), "characters": (CHARACTER_ROWS, WIDTH), "attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    shapes |= {n + way: s for way in "fb" for n, s in (("w", (WIDTH, 3 * HIDDEN)), ("u", (HIDDEN, 3 * HIDDEN)), ("b", (3 * HIDDEN,)))}
    model = {n: (rng.normal(size=s) * (0.1 if n in ("words", "characters") else 0.3)).astype(np.float32) for n, s in shapes.items()}
    squares = {n: np.full(s, 1e-6, np.float32) for n, s in shapes.items()}
    model["common"] = common
    model["bias"][:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(set(labels.tolist())) < 2:
        model["out"][:] = 0
        return model
    first, owner = _windows(words.starts)
    chosen = rng.permutation(len(first))[:most_windows]

    def step(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += gradient * gradient
        model[name][rows] -= 0.05 * gradient / np.sqrt(squares[name][rows])

    for _ in range(epochs):
        rng.shuffle(chosen)
        for a in range(0, len(chosen), batch):
            some = chosen[a : a + batch]
            codes = _codes(words, first[some], owner[some])
            dense, distinct, d_inputs = _gradients(model, words, codes, labels[owner[some]])
            for name, gradient in dense.items():
                step(name, gradient)
            real = distinct < len(words.vocabulary)
            rows, grams, begins = _features(model["common"], words.vocabulary.take(pa.array(distinct[real])))
            counts = np.diff(np.append(begins, len(grams)))
            d_grams = np.repeat(d_inputs[real] / counts[:, None], counts, axis=0)
            for name, at, gradient in (("words", rows, d_inputs[real]), ("characters", grams, d_grams)):
                touched, where = np.unique(at, return_inverse=True)
                total = np.zeros((len(touched), WIDTH), np.float32)
                np.add.at(total, where, gradient)
                step(name, total, touched)
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> Model:
    """Fit on a sample of about ``most_rows`` documents that have a label, chosen by id hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; null labels and
    texts are left out.
    """
    marked = labels.select("doc_id", "toxic").dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, most_rows / max(marked.count(), 1))
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").dropna().join(sample, "doc_id").select("text", "toxic").toArrow()
    return fit(rows["text"].combine_chunks(), np.asarray(rows["toxic"]).astype(np.float32))


def score_toxicity(docs: DataFrame, model: Model, score: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity, 0 to 1, to the documents; a column of that name is replaced.

    Null and empty texts, and those of white space alone, get 0. The model is broadcast.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = [score_texts(shared.value, batch["text"].slice(a, 500)) for a in range(0, len(batch), 500)]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score, DoubleType())]))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity_model(docs.where(~held_out), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
