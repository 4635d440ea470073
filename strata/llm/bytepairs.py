"""Byte-level token ids of whole texts, and the texts that ids stand for.

Texts are cut into pieces (words with the blank before them, numbers, punctuation, white space,
endings such as 's) and each piece is merged, pair by pair, into tokens. Where pieces begin is found
for all characters of a batch at once: every character is a function from the state before it to
the state after it, and such functions can be put together block by block in any order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
MOST_CACHED = 500_000
#: Bytes of text worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 2 << 20
#: Characters of a block. Blocks are independent until their functions are put together.
BLOCK = 256

# What a character is. White space is told apart by what follows it: more white space or the end of
# the text (INNER), or something visible, which only a blank joins (BLANK, GAP). An apostrophe may
# begin an ending of one or two letters.
LETTER, NUMBER, MARK, SHORT, LONG, INNER, BLANK, GAP = range(8)
# What the next character may continue: nothing, letters, numbers, marks, a blank, white space, or
# an ending that still lacks one or two letters.
NOTHING, LETTERS, NUMBERS, MARKS, JOINS, SPACES, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The state after each (character, state), and whether a piece begins there.

    Characters 8 to 15 are 0 to 7 at the beginning of a text, where the state does not matter.
    """
    after = np.empty((16, 8), np.intp)
    begins = np.ones((16, 8), bool)
    for kind, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (MARK, MARKS), (SHORT, ONE_MORE), (LONG, TWO_MORE),
                        (INNER, SPACES), (BLANK, JOINS), (GAP, NOTHING)):
        after[[kind, kind + 8]] = state
    after[LETTER, TWO_MORE], after[LETTER, ONE_MORE] = ONE_MORE, NOTHING
    begins[LETTER, [LETTERS, JOINS, ONE_MORE, TWO_MORE]] = False
    begins[NUMBER, [NUMBERS, JOINS]] = False
    begins[INNER, SPACES] = False
    for kind in (MARK, SHORT, LONG):
        begins[kind, [MARKS, JOINS]] = False
        after[kind, [MARKS, JOINS]] = MARKS
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _automaton()


class Vocabulary(NamedTuple):
    """Tokens by their bytes, the bytes of all tokens end to end, and what is known of pieces."""

    ranks: dict[bytes, int]
    data: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    kinds: np.ndarray
    known: dict[bytes, bytes]


_loaded: dict[str, Vocabulary] = {}


def _character_kinds() -> np.ndarray:
    """LETTER, NUMBER, INNER (white space) or MARK for every code point, as tiktoken classes them."""
    from tiktoken import Encoding

    single = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (INNER, r"\s+")):
        found = bytes(Encoding("kinds", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        kinds[[ord(c) for c in found.decode()]] = kind
    return kinds


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of ranks (a token in base 64 and its id on each line) once per process."""
    if path not in _loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        data = np.frombuffer(b"".join(tokens), np.uint8)
        _loaded[path] = Vocabulary(ranks, data, np.cumsum(length) - length, length, _character_kinds(), {})
    return _loaded[path]


def piece_starts(characters: np.ndarray, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Positions in ``characters`` (code points) where a piece begins; ``texts`` are the positions
    where the non-empty texts begin."""
    n = len(characters)
    if not n:
        return np.empty(0, np.int64)
    symbols = kinds[characters]
    last = np.append(texts[1:], n) - 1
    space = symbols == INNER
    visible_next = np.append(~space[1:], False)
    visible_next[last] = False
    symbols[space & visible_next] = GAP
    symbols[(characters == ord(" ")) & visible_next] = BLANK
    quotes = np.flatnonzero(characters == ord("'"))
    quotes = quotes[~np.isin(quotes, last)]
    one = characters[quotes + 1]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    inside = ~np.isin(quotes + 1, last)
    quotes, one = quotes[inside], one[inside]
    two = characters[quotes + 2]
    ending = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[ending]] = LONG
    symbols[texts] += 8

    blocks = -(-n // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.intp)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T) * 8
    leads = np.tile(np.arange(8), (blocks, 1))  # from each state before a block to the one after it
    for row in grid:
        leads = AFTER.take(row[:, None] + leads)
    states = np.empty(blocks, np.intp)
    state = NOTHING
    for i, lead in enumerate(leads.tolist()):
        states[i] = state
        state = lead[state]
    begins = np.empty(grid.shape, bool)
    for i, row in enumerate(grid):
        cell = row + states
        begins[i] = BEGINS.take(cell)
        states = AFTER.take(cell)
    return np.flatnonzero(begins.T.ravel()[:n])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of a piece: the neighbours whose union has the lowest rank are joined, the leftmost
    first, until no two can be. Takes n log n steps, so a piece may be as long as a text."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)

    def offer(a: int) -> None:
        b = ends[a]
        if b < n and (rank := ranks.get(piece[a : ends[b]])) is not None:
            heapq.heappush(heap, (rank, a, ends[b]))

    while heap:
        _, a, end = heapq.heappop(heap)
        middle = ends[a]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two has been joined since
        ends[a], ends[middle] = end, 0
        if end < n:
            before[end] = a
        offer(a)
        if a:
            offer(before[a])
    tokens, a = [], 0
    while a < n:
        tokens.append(ranks[piece[a : ends[a]]])
        a = ends[a]
    return tokens


def _encode_slice(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts end to end, and where each text's begin."""
    data = b"".join(t.encode() for t in texts.to_pylist())
    bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts)).astype(np.int64))])
    if not data:
        return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
    at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # the first byte of each character
    characters = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    starts = piece_starts(characters, np.searchsorted(at, np.unique(bounds[:-1][np.diff(bounds) > 0])), words.kinds)
    cuts = np.append(at[starts], len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    encoded = pieces.dictionary_encode()
    distinct, known = encoded.dictionary.to_pylist(), words.known
    if len(known) + len(distinct) > MOST_CACHED:
        known.clear()
    ranks, each = words.ranks, []
    for piece in distinct:
        ids = known.get(piece)
        if ids is None:
            whole = ranks.get(piece)
            ids = np.array(merge_pairs(piece, ranks) if whole is None else [whole], np.uint32).tobytes()
            known[piece] = ids
        each.append(ids)
    table = np.frombuffer(b"".join(each), np.uint32)
    lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
    codes = np.asarray(encoded.indices)
    counts = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], counts)
    place += np.arange(len(place))
    return table[place], ends[np.searchsorted(cuts, bounds)]


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about SLICE_BYTES each."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and total + size > SLICE_BYTES:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, tokens, offsets); see :func:`encode_documents`."""
    words = load_vocabulary(path)
    for batch in batches:
        texts = pc.fill_null(batch["text"].cast(pa.string()), "")
        for a, b in _slices(np.asarray(pc.binary_length(texts))):
            ids, starts = _encode_slice(texts.slice(a, b - a), words)
            length = words.length[ids]
            offsets = np.cumsum(length) - length
            filled = np.diff(starts) > 0
            first = np.zeros(b - a, np.int64)
            first[filled] = offsets[starts[:-1][filled]]
            offsets -= np.repeat(first, np.diff(starts))
            bounds = pa.array(starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(a, b - a),
                    pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(offsets.astype(np.int32))),
                ],
                ["doc_id", "tokens", "offsets"],
            )


def decode_tokens(tokens: pa.ListArray, offsets: pa.ListArray, words: Vocabulary) -> list[bytes]:
    """The bytes of each row's tokens, every token laid at its offset."""
    ids = np.asarray(tokens.flatten())
    rows = np.asarray(tokens.offsets).astype(np.int64)
    rows -= rows[0]
    length = words.length[ids]
    ends = np.concatenate([[0], np.cumsum(length)])[rows]
    place = np.asarray(offsets.flatten()) + np.repeat(ends[:-1], np.diff(rows))
    source = np.repeat(words.begin[ids] - place, length)
    source += np.arange(len(source))
    data = memoryview(words.data[source])
    return [bytes(data[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode ``text`` by the file of ranks ``path``: (doc_id, tokens, offsets) per row.

    ``offsets`` are the positions of the tokens in the UTF-8 bytes of the text, by which any run of
    tokens can be decoded and found again. Null and empty texts have no tokens; rows with the same
    doc_id stay apart; bytes that are no UTF-8 become U+FFFD; other columns are not read. A task
    holds about 60 bytes for each character of the text it works on.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _readable(docs).mapInArrow(
        lambda batches: encode_batches(batches, path), f"doc_id {id_type}, tokens array<int>, offsets array<int>"
    )


def decode_documents(rows: DataFrame, path: str) -> DataFrame:
    """(doc_id, text) from the tokens and offsets of :func:`encode_documents`. Nulls become empty texts."""

    def run(batches):
        words = load_vocabulary(path)
        for batch in batches:
            texts = decode_tokens(batch["tokens"], batch["offsets"], words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([t.decode() for t in texts], pa.string())], ["doc_id", "text"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "tokens", "offsets").mapInArrow(run, f"doc_id {id_type}, text string")


def _readable(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text"))


def digest_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, tokens, offsets) to the number of tokens, and digests of the ids and of the decoded bytes."""
    words, sha = load_vocabulary(path), hashlib.sha256
    for batch in batches:
        tokens = batch["tokens"]
        ids = memoryview(np.asarray(tokens.flatten()).astype("<u4")).cast("B")
        rows = np.asarray(tokens.offsets).astype(np.int64)
        cuts = ((rows - rows[0]) * 4).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(np.diff(rows)),
                pa.array([sha(ids[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                pa.array([sha(t).hexdigest() for t in decode_tokens(tokens, batch["offsets"], words)], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_round_trip(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and describe both by their digests.

    Encoding and decoding share one pass over the batches, so tokens never leave their task.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _readable(docs).mapInArrow(
        lambda batches: digest_batches(encode_batches(batches, path), path),
        f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
