"""The tree of shared openings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from strata.llm import prefixes
from strata.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node with its totals, from the whole sequences of turns."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
            if depth:
                below[tuple(talk[: depth - 1])].add(tuple(talk[:depth]))
    totals: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = leaves, own + sum(totals[c][1] for c in below[node])
    return {
        (
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(below[n]), *totals[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(talks[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    }


def rows(talks):
    """The turns out of order, numbered with gaps, beside a column that clashes with a result's."""
    found = [(c, 3 * i - 5, role, text, 9) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(found)
    return found


def check(spark, talks):
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert {tuple(r) for r in prefix_tree(spark.createDataFrame(rows(talks), SCHEMA), every).collect()} == tree(talks)


def test_random_talks(spark):
    """Made-up talks of few different turns, so that openings are shared; some have no turns."""
    pick = random.Random(2)
    talks = {i: [(pick.choice(["user", ""]), pick.choice(["a", "é", ""])) for _ in range(pick.randrange(6))] for i in range(-5, 80)}
    check(spark, talks)


def test_long_talk_with_a_branch_at_each_turn(spark, monkeypatch):
    """A chain that only appears once leaves are gone, over several slices of turns."""
    monkeypatch.setattr(prefixes, "SLICE", 16)
    long = [("user", f"turn {i}") for i in range(50)]
    check(spark, {100: long} | {i: [*long[:i], ("user", "aside")] for i in range(40)} | {i: long[:20] for i in range(200, 240)})


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, rows without a conversation are left out."""
    turns = [(1, None, None, "x", 0), (1, 0, "user", None, 0), (None, 0, "user", "y", 0), (2, 5, "", "x", 0), (2, 6, "user", "", 0)]
    found = prefix_tree(spark.createDataFrame(turns, SCHEMA))
    assert {tuple(r) for r in found.collect()} == tree({1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", "")]})
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
