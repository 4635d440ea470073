"""Byte-level token ids against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from strata.llm.bytepairs import RANKS, decode_documents, encode_documents, load_vocabulary, merge_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=load_vocabulary(ranks_path).ranks, special_tokens={})


def test_ids_and_texts_match_the_library(spark, ranks_path, library):
    """Random strings of the parts that decide where a piece begins (made up for the test)."""
    parts = ["'", "s", "t", "re", "ve", "ll", "m", " ", "  ", "\n", "\t", "　", "\x1c", "B", "é", "́", "1", "²", "!", "漢", "😀"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(4000)]
    texts += [None, "", "'", "it's", "we'll've", " 's", "x" * 30_000, "word " * 20_000, " \n ", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    coded = encode_documents(docs, ranks_path)
    found = {r.doc_id: r.tokens for r in coded.collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = {r.doc_id: r.text for r in decode_documents(coded, ranks_path).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_offsets_are_byte_positions(spark, ranks_path):
    text = "Où est l'été ? 漢字"
    row = encode_documents(spark.createDataFrame([(1, text)], "doc_id int, text string"), ranks_path).first()
    words, data = load_vocabulary(ranks_path), text.encode()
    for token, a, b in zip(row.tokens, row.offsets, [*row.offsets[1:], len(data)]):
        assert words.ranks[data[a:b]] == token


def test_repeated_ids_and_empty_tables(spark, ranks_path):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "none")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in encode_documents(docs, ranks_path).collect()) == ["7", "7", "None"]
    assert encode_documents(docs.limit(0), ranks_path).collect() == []


def test_merging_takes_the_lowest_rank_then_the_leftmost_pair():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert merge_pairs(b"aaab", ranks) == [2, 3]
    assert merge_pairs(b"aab", ranks) == [4]
    assert merge_pairs(b"b", ranks) == [1]
