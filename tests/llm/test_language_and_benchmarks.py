"""Language identification by held-out accuracy; benchmark search against exact containment."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.benchmarks import drop_contaminated, find_benchmark_items
from strata.llm.language import document_languages, identify_language, train_language_model


def test_held_out_accuracy(spark, tables_medium):
    docs = spark.read.parquet(f"{tables_medium}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, tables_medium).where("held_out").join(docs, "doc_id")
    right, total = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_odd_texts_have_no_language(spark):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None), ("", "en")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.names == ["en", "fr"]
    odd = spark.createDataFrame([("12 %",), (None,), ("",), ("the dog",), ("LE CHIEN " * 20000,)], "text string")
    got = [tuple(r)[1:] for r in identify_language(odd.coalesce(1), model).collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= g[1] <= 1 for g in got)
    nothing = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_language(odd, nothing).collect()} == {"und"}


def test_items_found_by_exact_containment(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [[word() for _ in range(n)] for n in (3, 5, 12, 21, 40, 64, 90, 300)]
    docs = []
    for item in items:
        for _ in range(4):
            copy = list(item)
            if len(copy) > 30:
                copy[rng.randrange(len(copy))] = word()
            before, after = ([word() for _ in range(rng.randrange(3000))] for _ in range(2))
            docs.append(" ".join(before + copy + after).replace("a", "A", 3))
        docs.append(" ".join(item[: len(item) // 2]))
    docs += [None, "", "...", items[4][0]]
    split = lambda t: (t or "").lower().replace(".", " ").split()
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    expected = {
        (d, i) for d, t in enumerate(docs) for i, item in enumerate(items)
        if len(shingles(item) & shingles(split(t))) >= 0.8 * len(shingles(item))
    }
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").withColumn("item_id", F.lit("x"))
    rows = [*enumerate(" ".join(i) + "!" for i in items), (90, None), (91, " "), (0, " ".join(items[0]) + "!")]
    bench = spark.createDataFrame(rows, "item_id bigint, text string")
    assert len(expected) >= 28
    for block in (3, 20_000):
        got = find_benchmark_items(table, bench, block_items=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == sorted(expected)
    kept = drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {d for d, _ in expected}
    assert find_benchmark_items(table, bench.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_item_ids_keep_their_type(spark, kind):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, f"so {text} then"), (2, None)], "doc_id int, text string")
    items = spark.createDataFrame([(7, text), (8, "")], "item_id int, text string").withColumn("item_id", F.col("item_id").cast(kind))
    found = find_benchmark_items(docs, items)
    assert [(r.doc_id, str(r.item_id)) for r in found.collect()] == [(1, "7")] and dict(found.dtypes)["item_id"] == kind
