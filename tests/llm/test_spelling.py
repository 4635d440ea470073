"""Near words and forms against a brute-force search over all edits."""

from __future__ import annotations

import random
import re
from collections import Counter

from strata.llm import spelling
from strata.llm.spelling import spelling_variants


def variants(texts: list[str | None], shortest: int = 7, least: int = 2, ratio: int = 10) -> set[tuple]:
    """The result worked out word by word, trying every edit."""
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    letters = {c for w in counts for c in w}
    forms, near = {}, {}
    for w in counts:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = sorted((edits & counts.keys()) - {w}, key=lambda x: (-counts[x], x))
        forms[w] = near[w][0] if near[w] and counts[near[w][0]] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def made_texts() -> list[str | None]:
    """Invented words and misspellings of them, with very frequent and very long ones."""
    pick = random.Random(3)
    stems = ["".join(pick.choice("aeinorstéÀb") for _ in range(pick.randrange(6, 10))) for _ in range(60)] + ["x" * 90]
    texts: list[str | None] = [None, "", "short 123", "Strasse STRASSE Straße ÉTÉÉTÉÉ étéétéé"]
    for stem in stems:
        for _ in range(6):
            i, c = pick.randrange(len(stem)), pick.choice("aeinoé")
            word = pick.choice([stem[:i] + stem[i + 1 :], stem[:i] + c + stem[i:], stem[:i] + c + stem[i + 1 :], stem])
            texts.append(" ".join([word] * pick.choice([1, 2, 3, 30, 400])))
    return texts


def test_variants_match_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {tuple(r) for r in spelling_variants(docs).collect()} == variants(texts)


def test_small_cells_give_the_same_words(spark, monkeypatch):
    texts = made_texts()
    monkeypatch.setattr(spelling, "CELL_WORDS", 5)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in spelling_variants(docs).collect()} == variants(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
