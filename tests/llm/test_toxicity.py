"""The recurrent network: exact gradients, and held-out accuracy on invented texts."""

import random

import numpy as np
import pyarrow as pa

from strata.llm.toxicity import _codes, _gradients, _pool, _read, _inputs, _windows, fit, score_texts, score_toxicity
from strata.llm.words import split_words


def texts_with_labels(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Texts over 300 made-up words; those with label 1 hold a made-up insult somewhere."""
    rng = random.Random(0)
    known = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 7))) for _ in range(300)]
    rng = random.Random(seed)
    word = lambda: rng.choice(known)
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 120))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["zorgbrain", "Quxhead!", "zorgface"]))
        texts.append(" ".join(words))
        labels.append(i % 3 == 0)
    return texts, np.array(labels, np.float32)


def test_gradients_equal_differences():
    texts, labels = texts_with_labels(30, 1)
    model = {k: v.astype(np.float64) if v.dtype == np.float32 else v for k, v in fit(pa.array(texts), labels, epochs=1).items()}
    words = split_words(pa.array(texts), lower=True)
    first, owner = _windows(words.starts)
    codes, target = _codes(words, first, owner), labels[owner]

    def loss() -> float:
        inputs = _inputs(model, words.vocabulary)
        states = np.concatenate([_read(model, w, inputs @ model["w" + w] + model["b" + w], codes) for w in "fb"], axis=2)
        chance = _pool(model, states, codes == len(words.vocabulary))[2]
        return -np.mean(np.where(target == 1, np.log(chance), np.log(1 - chance)))

    dense, _, _ = _gradients(model, words, codes, target)
    for name, gradient in dense.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, step = model[name][at], 1e-2
        model[name][at] = value + step
        high = loss()
        model[name][at] = value - step
        low = loss()
        model[name][at] = value
        assert abs((high - low) / (2 * step) - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-4, name


def test_held_out_texts_are_told_apart(spark):
    model = fit(pa.array(texts_with_labels(900, 2)[0]), texts_with_labels(900, 2)[1], epochs=6)
    texts, labels = texts_with_labels(300, 3)
    scores = score_texts(model, pa.array(texts))
    right = ((scores >= 0.7) == labels).mean()
    assert right > 0.95, right
    odd = spark.createDataFrame([(None, "x"), ("", "x"), (" \n", "x"), (" ".join(texts[1:3]) + " zorgbrain", "x")], "text string, toxicity string")
    got = [r.toxicity for r in score_toxicity(odd.coalesce(1), model).collect()]
    assert got[:3] == [0, 0, 0] and got[3] >= 0.7


def test_one_label_gives_its_share():
    model = fit(pa.array(["a b", "c"]), np.zeros(2, np.float32))
    assert (score_texts(model, pa.array(["a", "zz"])) < 0.5).all()


def test_texts_without_words_train_a_model():
    model = fit(pa.array(["", " \n", ""]), np.array([1, 0, 0], np.float32))
    assert np.isfinite(score_texts(model, pa.array(["some words", None]))).all()
