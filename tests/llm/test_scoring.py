"""Text scores: exact counts, a proper distribution, and held-out gain over plain word counts."""

import math
import pickle
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import scoring
from strata.llm.mixing import HALVES, PREDICTORS, PRIOR, _spelt, count_halves, joined_model, learned, shortest_code, states_of, text_costs
from strata.llm.scoring import document_scores, score_texts


def test_counts_and_base_score(spark):
    rows = [(i, t, "x") for i, t in enumerate(["The cat the", "a dog", None, "", "THE\x0bÉ é", "a cat a cat", " new words ", "dog"])]
    train = [i for i, *_ in rows if i % 3]
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t, _ in rows if i in train for w in tokens(t))
    total = sum(counts.values())
    got = score_texts(spark.createDataFrame(rows, "doc_id int, text string, n string"), F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens(rows[r.doc_id][1])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.train, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in train, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    nothing = score_texts(spark.createDataFrame(rows, "doc_id int, text string, n string"), F.lit(False)).collect()
    assert {r.n_known for r in nothing} == {0} and all(math.isfinite(r.score) for r in nothing)


def test_model_is_a_distribution():
    words = [b"aa", b"ab", b"", b"abba"]
    counts = np.zeros((PREDICTORS, 1 << 18), np.int64)
    count_halves(words, counts)
    states = np.stack([states_of(c) for c in counts])
    model = joined_model(states, *learned(words, states))
    one = [bytes([a]) for a in range(255)]
    chances = np.exp2(text_costs([b"", *one], model))
    assert 0 < chances.sum() < 1
    longer = np.exp2(text_costs([bytes(p) for p in product(b"ab", repeat=2)], model))
    assert chances.sum() + longer.sum() < 1 and longer[0] > chances[1 + one.index(b"z")]


def test_states_follow_from_bits():
    halves = np.random.default_rng(2).integers(0, 16, 9)
    seen = {}
    for half in map(int, halves):
        for left in (3, 2, 1, 0):
            seen.setdefault((half | 16) >> (left + 1), []).append(half >> left & 1)
    states = states_of(np.bincount(halves, minlength=16))
    for node in range(16):
        bits = seen.get(node, [])
        if max(bits.count(0), bits.count(1)) <= 5:
            assert states[node] == sum(bits) * 6 + bits.count(0)
        else:
            assert abs((int(states[node]) - 146) / 10 - math.log((sum(bits) + PRIOR) / (bits.count(0) + PRIOR))) <= 0.051


def test_word_order_counts(spark):
    # made-up sentences; the last text is deliberately scrambled
    text = "the small boat left the old harbour before the storm came"
    scrambled = "storm the before old boat the came the left small harbour"
    rows = [*((i, f"{text} {i}") for i in range(40)), (100, text), (101, scrambled)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > got[101].score + 5


def test_weights_adapt_within_a_text():
    states = np.zeros((PREDICTORS, 1 << 18), np.uint8)
    counts = np.zeros((PREDICTORS, 1 << 18), np.int64)
    count_halves([b"one two three four " * 9], counts)
    states[:] = [states_of(c) for c in counts]
    model = joined_model(states, *learned([b"one two three four"], states))
    text = b"one two three four " * 40
    assert text_costs([text], model)[0] > text_costs([text], model, rate=0)[0]


def test_model_beats_word_counts_on_held_out_texts(spark, tables_medium):
    scores = document_scores(spark, tables_medium)
    held = scores.where("held_out").agg(F.sum("base_score"), F.sum("score"), F.count("*")).first()
    ids = [r.doc_id for r in spark.read.parquet(f"{tables_medium}/documents.parquet").select("doc_id").collect()]
    assert held[2] == sum(zlib.crc32(str(i).encode()) % 7 == 2 for i in ids)
    assert held[1] > held[0]


def test_every_text_teaches_the_weights(spark, monkeypatch):
    taught = []
    joined = scoring.joined_model
    monkeypatch.setattr(scoring, "joined_model", lambda *sums: taught.append(int(sums[-1][0])) or joined(*sums))
    scoring.train_model(spark.createDataFrame([(i, f"text number {i}") for i in range(60)], "doc_id int, text string"))
    assert taught == [60]


def test_frequent_bytes_take_fewer_steps():
    text = b"the small boat left the old harbour"
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    code = shortest_code(counts)
    paths = {tuple(zip(n[:k], d[:k])) for n, d, k in zip(code.nodes.tolist(), code.digits.tolist(), code.lengths)}
    assert len(paths) == 256 and sum(16.0 ** -len(p) for p in paths) == 1  # every string of digits spells something
    assert (counts * code.lengths).sum() < 0.6 * (counts * HALVES.lengths).sum()


def test_small_tables_lose_no_counts():
    texts = [b"a" * 70_000, b"a" * 140_000 + b" boat", b"a boat"]
    small, large = (np.zeros((PREDICTORS, 1 << 18), kind) for kind in (np.uint16, np.int64))
    for text in texts:
        cells, more = count_halves([text], small)
        assert len(count_halves([text], large)[0]) == 0
        large.ravel()[cells] -= more  # what the small table gave back
    assert large.max() > 0 and (small == large).all()


def test_counts_of_long_runs_are_added_up(spark):
    docs = spark.createDataFrame([(i, "a" * 100_000) for i in range(3)], "doc_id int, text string")
    rows = scoring._count_parts(docs, 1 << 18, HALVES).collect()
    assert sum(int(scoring._unpack(bytes(r["counts"])).sum()) for r in rows) == 3 * 100_001 * 2 * PREDICTORS
    assert all(bytes(r["states"]) == states_of(scoring._unpack(bytes(r["counts"]))).tobytes() for r in rows)


def test_texts_are_spelt_alike_in_any_company():
    texts = [b"the small boat", b"", b"a", b"left\x01 the \x02old", b"harbour " * 40, b"the small boat"]
    code = shortest_code(np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256))
    together = _spelt(texts, 1 << 18, code, stretch=64, at_once=16)
    assert not (together.starts % 64).any() and len(together.values) % 64 == 0
    for text, start, length in zip(texts, together.starts, together.lengths):
        alone = _spelt([text], 1 << 18, code)
        assert length == len(alone.values) == code.lengths[[*text, 255]].sum()
        for one, all_of_them in zip(alone[:4], together[:4]):
            assert (one == all_of_them[..., start : start + length]).all()


def test_texts_are_read_as_lower_case_words():
    for text in ("Two  Words", " a\tB\r\n", "", "\x1c É\x0bé\u00a0", "one two", None):
        assert scoring._read(text) == b" ".join((text or "").encode().lower().split())
    table = np.random.default_rng(1).integers(-3, 3, (4, 1 << 18)).astype(np.int8)
    opened = pickle.loads(pickle.dumps(scoring.Sparse(table)))
    assert (opened.array == table).all()
