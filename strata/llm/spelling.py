"""Words that differ by one letter, and the common spelling behind a rare one.

Words are arranged in a trie by how often they hold each group of letters, one group a level. One
letter more, less or other changes these counts by a surplus of at most one and a deficit of at most
one, so a depth-first search with that budget reaches every near word and few others, which are then
compared letter by letter. The first levels are dealt to tasks: a word lies in one cell of the trie
and visits the few cells that its budget reaches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize

#: Latin letters without and with marks; the second range is that of the Latin-1 letters.
WORD = "[A-Za-zÀ-ÿ]"
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))
#: Common letters of European languages, most frequent first. Each has its own level of the trie, and
#: all other letters are dealt to the same levels in turn.
COMMON = "entaiohrsulcdfgb"
LEVELS = len(COMMON)
GROUP = np.zeros(256, np.int64)
GROUP[[ord(c) for c in COMMON + "".join(c for c in LETTERS if c not in COMMON)]] = np.arange(len(LETTERS)) % LEVELS
#: Words of a cell above which cells are cut at a further level.
CELL_WORDS = 40_000
#: Rows of a task that are searched together, and steps of the search held at a time.
BATCH_BYTES, MOST_STEPS = 2 << 20, 1 << 16
#: Nodes with so few words are not searched further: their words are compared at once.
FEW = 4


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, A-Z in lower case, with at least ``shortest``
    letters. Null texts have none."""
    pattern = re.compile(WORD + "{%d,}" % shortest)

    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in pc.ascii_lower(batch["text"]):
                if text.is_valid:
                    counts.update(pattern.findall(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _level(i: int) -> Column:
    """How many letters of group ``i`` a word has."""
    letters = "".join(c for c in LETTERS if GROUP[ord(c)] == i)
    return F.char_length("word") - F.char_length(F.translate("word", letters, ""))


def _cells(words: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the columns that name a word's cell: its length and its first counts, as many as it takes
    for no cell to hold more than CELL_WORDS (or all of them)."""
    names = ["length"]
    words = words.withColumn("length", F.char_length("word"))
    for i in range(LEVELS):
        if (words.groupBy(*names).count().agg(F.max("count")).first()[0] or 0) <= CELL_WORDS:
            break
        names.append(f"level_{i}")
        words = words.withColumn(names[-1], _level(i))
    return words, names


def _visits(names: list[str]) -> Column:
    """The cells a word visits, as changes to its own: a surplus in one level, then perhaps a deficit
    in a later one. (A pair whose deficit comes first is found from its other word.)"""
    k = len(names) - 1
    changes = [(longer, None, None) for longer in (0, 1)] + [(longer, i, None) for longer in (0, 1) for i in range(k)]
    changes += [(0, i, j) for i in range(k) for j in range(i + 1, k)]
    cells = []
    for longer, more, less in changes:
        step = [longer, *((i == more) - (i == less) for i in range(k))]
        cells.append(F.struct(*[(F.col(c) + s).alias(c) for c, s in zip(names, step)], F.lit(not any(step)).alias("own")))
    return F.array(*cells)


class _Trie:
    """The words of some cells, sorted by cell and counts, with the first word of every node."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((*counts.T[::-1], cells))
        cells, self.counts = cells[self.order], counts[self.order]
        new = np.append(True, cells[1:] != cells[:-1])
        self.cells, self.nodes = cells[new], [np.flatnonzero(new)]
        for level in self.counts.T:
            new = new | np.append(True, level[1:] != level[:-1])
            self.nodes.append(np.flatnonzero(new))
        # of each node: its first child, and how many there are; of the last ones, their words
        n = len(cells)
        self.children = [np.searchsorted(b, np.append(a, n)) for a, b in zip(self.nodes, self.nodes[1:])]
        self.ends = [np.append(a, n) for a in self.nodes]

    def search(self, cells: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, word) candidates for queries with these cells and counts."""
        node = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        query = np.flatnonzero(self.cells[node] == cells)
        stack = [(0, query, node[query], np.zeros(len(query), np.int8))]
        while stack:
            level, query, node, spent = stack.pop()
            if len(query) > MOST_STEPS:
                half = len(query) // 2
                stack += [(level, query[half:], node[half:], spent[half:]), (level, query[:half], node[:half], spent[:half])]
                continue
            ends = self.ends[level]
            few = ends[node + 1] - ends[node] <= (FEW if level < LEVELS else len(self.order))
            if few.any():
                yield _spread(query[few], ends, node[few])
                query, node, spent = query[~few], node[~few], spent[~few]
            if len(query):
                first = self.children[level]
                times = first[node + 1] - first[node]
                spent = np.repeat(spent, times)
                query, node = _spread(query, first, node)
                change = self.counts[self.nodes[level + 1][node], level] - counts[query, level]
                # nothing spent: a surplus may follow; a surplus spent: a deficit may
                keep = (change == 0) | (change == 1) & (spent == 0) | (change == -1) & (spent == 1)
                stack.append((level + 1, query[keep], node[keep], spent[keep] + (change[keep] != 0)))


def _spread(query: np.ndarray, first: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query with every position from ``first[node]`` up to ``first[node + 1]``."""
    times = first[node + 1] - first[node]
    shift = np.repeat(first[node] - np.cumsum(times) + times, times)
    return np.repeat(query, times), shift + np.arange(len(shift))


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters (padded with 0) differ by one letter; those of ``b`` are as long or longer by one."""
    differs = a != b
    other = differs.sum(1) == 1
    after = np.logical_or.accumulate(differs, axis=1)[:, :-1]
    more = ~(after & (a[:, :-1] != b[:, 1:])).any(axis=1)
    return other | more & differs.any(axis=1)


def _near_in_batch(cells: np.ndarray, own: np.ndarray, words: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """For every word of complete cells that has near words in them: how many, and the most frequent."""
    bounds = np.asarray(words.buffers()[1]).view(np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.asarray(words.buffers()[2])[bounds[0] : bounds[-1]]
    length = np.diff(bounds)
    letters = np.zeros((len(words), length.max() + 1), np.uint8)
    letters[np.arange(letters.shape[1]) < length[:, None]] = data
    rows = np.repeat(np.arange(len(words)), length)
    counts = np.bincount(rows * LEVELS + GROUP[data], minlength=len(words) * LEVELS).reshape(-1, LEVELS)
    inside = np.flatnonzero(own)
    found = [np.empty((0, 2), np.int64)]
    if len(inside):
        trie = _Trie(cells[inside], counts[inside])
        for query, word in trie.search(cells, counts):
            word = inside[trie.order[word]]
            for i in range(0, len(query), MOST_STEPS):
                q, w = query[i : i + MOST_STEPS], word[i : i + MOST_STEPS]
                near = _one_apart(letters[q], letters[w])
                q, w = q[near], w[near]
                change = counts[w] - counts[q]
                first = change[np.arange(len(q)), (change != 0).argmax(axis=1)]
                found += [np.stack([q, w], 1)[first >= 0], np.stack([w, q], 1)[first > 0]]
    pairs = np.concatenate(found)
    # the most frequent near word comes first, then the smallest
    rank = np.lexsort((*letters.T[::-1], -n))
    place = np.empty(len(rank), np.int64)
    place[rank] = np.arange(len(rank))
    pairs = pairs[np.lexsort((place[pairs[:, 1]], pairs[:, 0]))]
    word, at, times = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    best = pairs[at, 1]
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word)), pa.array(times), words.take(pa.array(best)), pa.array(n[best])], ["word", "n_near", "form", "form_n"]
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for words that have near words among the distinct ``words`` (word, n).

    Near words differ by exactly one inserted, deleted or replaced letter; ``form`` is the one of
    largest n, the smallest of these in code-point order.
    """
    words, names = _cells(words)
    visits = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n", F.explode(_visits(names)).alias("cell")).select("cell.*", "word", "n")

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > BATCH_BYTES:
                rows, last = joined(held)
                cut = int(np.searchsorted(last, last[-1]))  # the last cell may go on
                if cut:
                    yield _near_in_batch(last[:cut], *columns(rows.slice(0, cut)))
                held, size = [rows.slice(cut)], 0
        if held:
            rows, cells = joined(held)
            if len(rows):
                yield _near_in_batch(cells, *columns(rows))

    def joined(held):
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()
        rows = rows[0] if rows else held[0]
        change = np.zeros(len(rows), bool)
        for name in names:
            level = np.asarray(rows[name])
            change[1:] |= level[1:] != level[:-1]
        return rows, np.cumsum(change)

    def columns(rows):
        return np.asarray(rows["own"].cast(pa.int8())).astype(bool), rows["word"], np.asarray(rows["n"])

    found = visits.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, "word binary, n_near bigint, form binary, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    text = [F.decode(c, "ISO-8859-1") for c in ("word", "best.form")]
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        text[0].alias("word"), "n_near", text[1].alias("form"), (-F.col("best.n")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead in the end.

    Each round doubles the steps taken. A form is more frequent than its word, so there are no rings.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = step.drop("moved")
        if step.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of ``text``: one row for each distinct word of at least ``shortest`` letters
    that occurs ``least`` times or more.

    ``n`` counts a word and ``n_near`` its near words (see :func:`near_words`). ``form`` is its most
    frequent near word if that is at least ``ratio`` times as frequent, else null, with its count
    ``form_n``; ``root`` is where forms lead in the end, the word itself if it has none. Null and empty
    texts have no words, repeated rows count again, and other columns are not read.
    """
    words = materialize(count_words(docs, shortest).where(F.col("n") >= least), "words")
    near = materialize(words.join(near_words(words), "word", "left"), "near")
    rare = F.col("form_n") >= F.col("n") * ratio
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(rare, F.col(c)).alias(c) for c in ("form", "form_n")])
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
