"""Repeated passages and near-duplicates against brute force on small, odd rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.simhash import close_links, fingerprint, simhash_groups
from strata.llm.substrings import remove_repeats
from strata.llm.words import split_words

SCHEMA = "doc_id bigint, text string, spans string, block string"


def rows_with_repeats() -> list[tuple]:
    """Random words with a shared passage, an exact copy, a self-repeat, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    passage = [word() for _ in range(60)]
    texts = [" ".join(word() for _ in range(rng.randrange(0, 150))) for _ in range(20)]
    texts += [" ".join([word(), word(), *passage[a:b], word()]) for a, b in ((0, 60), (5, 45), (20, 60), (0, 34))]
    texts += [texts[0], " \t\n", "", None, "one", "\x0b".join(passage[:36]), "x " * 40, texts[3] + " " + texts[3]]
    return [(i, t, "a", None) for i, t in enumerate(texts)] + [(5, texts[5], "again", "b")]


@pytest.mark.parametrize("window", [1, 8, 35])
def test_repeats_equal_brute_force(spark, window):
    rows = rows_with_repeats()
    words = [(t or "").encode().split() for _, t, *_ in rows]
    seen: dict[tuple, int] = {}
    for w in words:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])] = seen.get(tuple(w[i : i + window]), 0) + 1
    expected = []
    for (doc_id, *_), w in zip(rows, words):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    digest = lambda r: (r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), hashlib.sha256(r.text.encode()).hexdigest())
    assert sorted(map(digest, got)) == sorted(expected)


def test_words_split_like_bytes():
    texts = ["a\x1cb\x85c d", " \x0b\x0cx  y\r\n", None, "", "É A B"]
    import pyarrow as pa

    words = split_words(pa.array(texts), lower=True)
    values = words.vocabulary.to_pylist()
    got = [[values[c].encode() for c in words.codes[a:b]] for a, b in zip(words.starts, words.starts[1:])]
    assert got == [(t or "").encode().lower().split() for t in texts]


def test_fingerprint_majority_of_shingle_bits():
    text = "The  quick brown\nfox jumps over THE lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == bits
    assert fingerprint("Two Words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def components(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_close_fingerprints_are_connected_like_all_pairs(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):  # chains of small changes, some just too far
        for _ in range(5):
            v ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 8))})
            values.add(v)
    values = [int(np.uint64(v).astype(np.int64)) for v in values]
    distance = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    expected = components(values, [(a, b) for a in values for b in values if a < b and distance(a, b) <= 4])
    links = close_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all(distance(a, b) <= 4 for a, b in pairs)
    assert components(values, pairs) == expected


def test_components_of_paths_stars_and_nulls(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (205, 203), (204, 203)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {203: 203, 204: 203, 205: 203}
    assert got == expected


def test_groups_of_odd_rows(spark):
    rows = [(9, "a b c d e"), (4, "A  b c d e"), (7, None), (3, ""), (8, "other words stand here now"), (8, "other words stand here now")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("component", F.lit(1)))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(3, 3), (4, 4), (7, 3), (8, 8), (8, 8), (9, 4)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(empty).count() == 0
    assert simhash_groups(empty).count() == 0
