"""Every stage from documents to training sequences, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " found_language string, found_score double, kept_id long, entities string"
)
WORDS = "river stone garden winter market letter summer bridge window paper music forest silver morning engine".split()


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) * (pick.random() < 0.1) for _ in range(words))


def documents(spark, texts: dict[int, str | None]):
    """Documents with columns of the names that the stages use for their own."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 0.5, -i, "mine") for i, t in texts.items()], COLUMNS)


def others(row):
    return row.found_language, row.found_score, row.kept_id, row.entities


def kept(spark, stage, texts, tables="") -> dict[int, str | None]:
    docs = documents(spark, texts)
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(others(r) == ("x", 0.5, -r.doc_id, "mine") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_documents_without_language_go(spark):
    assert kept(spark, pipeline.keep_languages, {1: prose(1), 2: None, 3: "", 4: "12 ½ ²", 5: "é"}).keys() == {1, 5}


def test_one_of_each_group_stays(spark):
    text = prose(2, 400)
    texts = {1: prose(1, 400), 2: text, 3: text, 4: text.upper(), 5: None, 6: ""}
    assert kept(spark, pipeline.keep_one_of_each_group, texts).keys() == {1, 2, 5}


def test_benchmark_items_go(spark, scratch):
    item = prose(7, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: prose(1), 2: f"{prose(3)} {item} {prose(4)}", 3: None, 4: ""}
    assert kept(spark, pipeline.keep_uncontaminated, texts, scratch).keys() == {1, 3, 4}


def test_personal_data_goes_and_cannot_be_guessed(spark):
    """An invented address and number."""
    texts = {1: "Write to jane.roe@example.org or call 555-867-5309 today.", 2: prose(1), 3: None, 4: ""}
    runs = [kept(spark, pipeline.hide_personal_data, texts) for _ in range(2)]
    for found in runs:
        assert "jane.roe@example.org" not in found[1] and "867-5309" not in found[1]
        assert {i: found[i] for i in (2, 3, 4)} == {i: texts[i] for i in (2, 3, 4)}
    assert runs[0][1] != runs[1][1]


def test_all_stages_in_a_row(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    text = prose(2, 300)
    documents(spark, {1: prose(1, 300), 2: text, 3: text, 4: None}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(9, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert pipeline.run(spark, scratch).count() > 0
