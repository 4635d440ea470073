"""Token files against the tokenizer itself; packing by its rules; surrogates by their properties."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.packing import LENGTHS, best_fit, pack_sequences, sequence_cost
from strata.llm.personal import _shift, find_entities, replace_personal_data, surrogate
from strata.llm.tokens import TOKENIZER, count_tokens, read_token_files, with_checksums, write_token_files
from strata.runtime import new_folder

TEXTS = [
    "It's a Test, isn't it?", None, "", " \n", "É́ÀÏ ß ＡＢ 12 34", "x" * 300, "café café\x0btab no-break", "It's a Test, isn't it?", "<|endoftext|> end",
    "İ_ aİ, Σ. it's!'s ab12,3 (one), a|b! <|ENDOFTEXT|>. \u65e5\u672c, e\u0301, a\u0338= ,\u0301",
]


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER)


def test_token_files_hold_what_the_tokenizer_gives(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    ids = [(i * 7) % 10 for i in range(len(TEXTS))]
    docs = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id bigint, text string").withColumn("part", F.lit("x"))
    path = new_folder(spark, "tokens")
    write_token_files(docs, path, tokenizer)
    rows = sorted(read_token_files(spark, path).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(zip(ids, TEXTS)), strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (doc_id, start, len(expected), expected)
        start += len(expected)
    sums = {r.doc_id: r.ids_crc32 for r in with_checksums(read_token_files(spark, path)).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer).collect()} == {r.doc_id: r.n_tokens for r in rows}


def test_packed_pieces_cover_documents_without_overlap(spark):
    rng = np.random.default_rng(4)
    counts = [(i, int(n)) for i, n in enumerate(rng.lognormal(6, 1.5, 800))] + [(900, None), (901, 0), (902, 8192), (903, 20_000), (5, 77)]
    packed = pack_sequences(spark.createDataFrame(counts, "doc_id bigint, n_tokens bigint"), group_tokens=300_000).toPandas()
    assert packed.n_tokens.sum() == sum(n or 0 for _, n in counts)
    for _, rows in packed.sort_values("position").groupby("sequence_id"):
        assert (rows.position.to_numpy() == np.concatenate([[0], rows.n_tokens.cumsum()[:-1]])).all()
        assert rows.sequence_length.iloc[0] == min(x for x in LENGTHS if x >= rows.n_tokens.sum())
    assert packed.drop_duplicates("sequence_id").sequence_length.sum() < 1.2 * packed.n_tokens.sum()


def test_best_fit_takes_the_fullest_bin():
    places, bins = best_fit([6, 5, 4, 3], (4, 10))
    assert [b for b, _ in places] == [0, 1, 0, 1] and bins == [10, 10]


def cheapest(sizes: list[int], bins: tuple[int, ...] = ()) -> float:
    """Cost of the best packing, by trying every bin for every item."""
    if not sizes:
        return sum(sequence_cost(min(x for x in LENGTHS if x >= used)) for used in bins)
    first, *rest = sizes
    tries = [(*bins[:i], used + first, *bins[i + 1 :]) for i, used in enumerate(bins) if used + first <= max(LENGTHS)]
    return min(cheapest(rest, some) for some in [*tries, (*bins, first)])


def test_best_fit_is_close_to_the_best_packing():
    rng = np.random.default_rng(8)
    ratios = []
    for _ in range(60):
        sizes = [int(n) for n in rng.integers(1, rng.choice([1500, 4000, 8193]), 7)]
        ratios.append(sum(map(sequence_cost, best_fit(sizes, LENGTHS)[1])) / cheapest(sizes))
    assert min(ratios) > 1 - 1e-9 and np.median(ratios) < 1.001 and max(ratios) < 1.35


def test_sequences_do_not_depend_on_the_session(spark):
    rng = np.random.default_rng(5)
    counts = spark.createDataFrame([(i, int(n)) for i, n in enumerate(rng.lognormal(6, 1, 500))], "doc_id bigint, n_tokens bigint")
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (4, 50):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(pack_sequences(counts.repartition(partitions), group_tokens=100_000).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and len(results[0]) == 500


def test_shift_is_a_permutation_without_fixed_points():
    for size in (2, 7, 100, 1009):
        image = [_shift(v, size, b"k") for v in range(size)]
        assert sorted(image) == list(range(size)) and all(v != w for v, w in enumerate(image))


def test_personal_data_gets_consistent_surrogates(spark):
    # invented people, addresses and numbers
    text = "Mrs. Anna Petrova, anna.p7@mail.example.com, +1 (404) 555-0199, 10.20.30.40, 4111 1111 1111 1111; Иван Сидоров wrote."
    clean = "Version 1.2.3 of 2024-03-04 has 12345 lines. Anna said so at 10:30."
    docs = spark.createDataFrame([(1, text, "a"), (2, f"{clean} anna.p7@mail.example.com", "b"), (3, None, "c"), (4, clean, "d"), (5, "", "e")], "doc_id int, text string, entities string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert got[3].text is None and got[4].text == clean and got[5].text == "" and not got[4].entities
    assert [e.kind for e in got[1].entities] == ["name", "email", "phone", "ip", "card", "name"]
    for e in got[1].entities:
        assert got[1].text[e.begin : e.end] == e.surrogate and e.surrogate not in text
    assert got[1].entities[1].surrogate == got[2].entities[0].surrogate
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[1].entities[2].surrogate)
    assert re.search("[А-Я]", got[1].entities[5].surrogate)


def test_surrogates_stay_distinct():
    numbers = [f"+1 (404) 555-{i:04}" for i in range(3000)]
    assert len({surrogate("phone", n, b"k") for n in numbers}) == len(numbers)
    assert find_entities(None) == []


def test_surrogates_of_other_scripts(spark):
    # invented people and addresses; the last two texts hold nothing that could be replaced
    texts = ["Mr 王小明 wrote", "Mr 王小红 wrote", "日本@例え.com", "г-н Ёж", "call ١٢٣-٤٥-٦٧٨٩", "_@-.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert all(new != old and len(new) == len(old) for new, old in zip(got[:4], texts)) and got[4:] == texts[4:]
    assert len(set(got)) == len(texts) and re.fullmatch("Mr [\u4e00-\u9fff]{3} wrote", got[0])


def test_all_names_are_found():
    # invented people
    found = lambda text: [text[a:b] for a, b, _ in find_entities(text)]
    assert found("Anna Smith Maria Garcia") == ["Anna Smith", "Maria Garcia"]
    assert found("Anna Smith Mr Jones") == ["Anna Smith", "Jones"]
    assert found("Maria Garcia Lopez wrote.") == ["Maria Garcia Lopez"]
    assert found("Herr Müller kam. Dann ging Müller, und Müllers Hund blieb.") == ["Müller"] * 3
    assert found("Prof. Dr. Hans von Berg-Stein, John F. Miller") == ["Hans von Berg-Stein", "John F. Miller"]
    assert found("Marie était là. Anna said so.") == []


@pytest.mark.parametrize("number", [
    "+33 1 23 45 67 89", "06 12 34 56 78", "01.23.45.67.89", "+49 30 1234567", "030 1234567", "(030) 1234567", "0171/1234567",
    "+49 (0)30 1234567", "912 34 56 78", "91 234 56 78", "+34 912 34 56 78", "612 345 678", "020 7946 0958", "+44 20 7946 0958", "(404) 555-0199",
])
def test_phone_formats(number):
    # invented numbers
    text = f"Call {number}, or write."
    assert [(text[a:b], kind) for a, b, kind in find_entities(text)] == [(number, "phone")]
    text = f"{number} 10.20.30.40"
    assert [kind for *_, kind in find_entities(text)] == ["phone", "ip"]


@pytest.mark.parametrize("number", ["4222222222222", "378282246310005", "3782 822463 10005", "4111 1111 1111 1111", "6304 0000 0000 0000 000"])
def test_card_lengths(number):
    # well-known test numbers, not real cards
    text = f"Card {number}."
    assert [(text[a:b], kind) for a, b, kind in find_entities(text)] == [(number, "card")]
    assert find_entities("Part 378282246310006.") == []


def test_long_names_go_as_a_whole():
    # invented people
    text = "Yesterday Linda Carter Lopez Moreno Vidal met Rahul Sharma."
    assert [text[a:b] for a, b, _ in find_entities(text)] == ["Linda Carter Lopez Moreno Vidal", "Rahul Sharma"]
