"""Text model: hashed-context bit predictors joined by gated, online-trained logistic mixing.

A text is a string of bytes closed by an end byte. A byte is spelt in digits of four binary choices,
frequent bytes in fewer digits. For every choice, one predictor for each context looks up how often the bit was 0 or 1 after the same last
bytes, or after the same beginning of a word and the word before it. Their log odds are added with
weights picked by a gate (the bit's number, the place in the word, and whether the longest
bytes and the word before were seen). Each text adapts the weights to itself as it goes on. A last
table, picked by the byte before and the mixed odds, refines the result.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

ORDERS = (3, 5)
PREDICTORS = len(ORDERS) + 2  # the word so far, alone and after the word before
SLOT_BITS = 24  # at most
GATES, STEPS = 128, 97
PRIOR = 0.4
AT_ONCE = 1 << 14  # digits after which the weights that are being learned change
CLOSE = b"\xff"  # not part of any UTF-8 text
GAP = b" " * max(ORDERS)  # what a text's first contexts see before it
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
IN_CACHE = 1 << 12  # digits that are worked on at a time
LEFT = np.arange(3, -1, -1, dtype=np.uint8)[:, None]  # choices of a digit that follow each of the four
NODES = (np.arange(16) >> (LEFT + 1)) | (8 >> LEFT)  # choice, digit: the slot of a block with the choice's odds
STRETCH = 64  # digits of a text after which its weights adapt


class Code(NamedTuple):
    """How bytes are spelt in digits from 0 to 15: a tree of 17 nodes with 16 branches each."""

    nodes: np.ndarray  # byte, place of the digit: the node at which it is chosen
    digits: np.ndarray  # byte, place of the digit
    lengths: np.ndarray  # byte


def shortest_code(counts: np.ndarray) -> Code:
    """The code that spells bytes of these ``counts`` in the fewest digits (Huffman's)."""
    heap = [(int(n), byte, ((byte, ()),)) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    for node in range(16, -1, -1):
        some = [heapq.heappop(heap) for _ in range(16)]
        merged = tuple((byte, ((node, digit), *path)) for digit, (*_, members) in enumerate(some) for byte, path in members)
        heapq.heappush(heap, (sum(n for n, *_ in some), 272 - node, merged))
    paths = dict(heap[0][2])
    lengths = np.array([len(paths[byte]) for byte in range(256)])
    table = np.zeros((2, 256, lengths.max()), np.uint8)
    for byte, path in paths.items():
        table[:, byte, : len(path)] = np.transpose(path)
    return Code(*table, lengths)


HALVES = shortest_code(np.ones(256))  # two digits for each byte


class Model(NamedTuple):
    odds: np.ndarray  # predictor, slot: log odds of a one, in sixteenths; 0 where nothing was counted
    weights: np.ndarray  # predictor, gate
    refine: np.ndarray  # bit value, cell
    code: Code = HALVES


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor that hashes words, and of its inverse."""
    return tuple(np.cumprod(np.full(n, factor, np.uint64)) for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def _contexts(data: np.ndarray, starts: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each predictor's context at each byte, and the place in the word.

    ``data`` holds texts that start at ``starts``, each after a ``GAP``. The first gap is left out of the results.
    """
    gap, n = len(GAP), len(data)
    out = np.empty((PREDICTORS, n - gap), np.uint32)
    wide, context = data.astype(np.uint32) + np.uint32(1), np.zeros(n - gap, np.uint32)
    for back in range(1, gap + 1):
        context += wide[gap - back : n - back]
        context *= np.uint32(0x9E3779B1)
        if back in ORDERS:
            np.bitwise_xor(context, context >> np.uint32(15), out=out[ORDERS.index(back)])
    letter = (data > 32).view(np.uint8)
    place, inside = np.zeros(n - gap, np.uint8), np.uint8(1)
    for back in range(1, 4):
        inside = letter[gap - back : n - back] & inside
        place += inside
    # a word's beginning is hashed as a difference of running sums, moved to the same power
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(wide.astype(np.uint64) * powers[0][:n], out=sums[1:])
    begins = np.flatnonzero(data[gap - 1 : -1] <= 32) + gap
    sizes = np.diff(begins, append=n)
    first, moved = sums[begins], powers[1][begins]
    whole = (sums[begins + sizes - 1] - first) * moved
    whole ^= whole >> np.uint64(29)
    whole[np.searchsorted(begins, starts[1:] - gap + 1) - 1] = 0  # no word before the first of a text
    latest = np.maximum.accumulate(np.where(sizes > 1, np.arange(1, len(sizes) + 1), 0))
    before = np.concatenate([np.zeros(1, np.uint64), whole])[np.concatenate([[0], latest[:-1]])]
    word = sums[gap:-1] - np.repeat(first, sizes)
    word *= np.repeat(moved, sizes)
    word ^= word >> np.uint64(29)
    word *= np.uint64(FACTOR)
    out[-2] = word >> np.uint64(32)
    word += np.repeat((before + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F * FACTOR % (1 << 64)), sizes)
    out[-1] = word >> np.uint64(32)
    return out, place


class Digits(NamedTuple):
    """All digits of some texts, in order."""

    rows: np.ndarray  # predictor, digit: the block of 16 slots that the digit's context has
    values: np.ndarray
    last: np.ndarray  # the byte before
    gates: np.ndarray  # the part of the gate that does not depend on what was seen
    starts: np.ndarray  # text
    lengths: np.ndarray  # text


def _spelt(texts: list[bytes], slots: int, code: Code, stretch: int = 1, at_once: int = 1 << 15) -> Digits:
    """Spell all texts. Each starts at a multiple of ``stretch``, and what lies between them means nothing."""
    gap, lengths = len(GAP), np.fromiter(map(len, texts), np.int64, len(texts)) + len(GAP) + 1
    joined = GAP + (CLOSE + GAP).join([*texts, b""])
    data, sizes = np.frombuffer(joined, np.uint8), np.frombuffer(bytearray(joined).translate(bytes(code.lengths.tolist())), np.uint8)
    starts = np.cumsum(lengths) - lengths + gap
    closed = starts + lengths - gap
    sizes[:gap] = sizes[closed[:, None] + np.arange(gap)] = 0  # gaps are not spelt
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(sizes.astype(np.int64), out=ends[1:])
    spelt = ends[closed] - ends[starts]
    if stretch > 1:
        sizes[closed] = -spelt % stretch
        np.cumsum(sizes.astype(np.int64), out=ends[1:])
    rows = np.empty((PREDICTORS, ends[-1]), np.uint32)
    values, last, gates = np.empty((3, ends[-1]), np.uint8)
    # all digits of all bytes in one row
    listed = np.arange(code.nodes.shape[1]) < code.lengths[:, None]
    keys, digits = code.nodes[listed] * np.uint32(0x85EBCA6B), code.digits[listed]
    firsts = np.cumsum(code.lengths) - code.lengths
    leading = np.zeros(len(keys), np.uint8)
    leading[firsts] = 64
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), at_once)))  # whole texts, few enough for the processor's cache
    cuts = [*cuts[cuts < len(starts)].tolist(), len(starts)]
    powers = _powers(max(lengths[a:b].sum() for a, b in zip(cuts, cuts[1:])) + 1)
    for a, b in zip(cuts, cuts[1:]):
        begin, end = starts[a], closed[b - 1] + 1
        part = slice(ends[begin], ends[end])
        contexts, place = _contexts(data[begin - gap : end], starts[a:b] - begin + gap, powers)
        at = np.repeat(np.arange(end - begin), sizes[begin:end])
        cell = (firsts.take(data[begin:end]) - ends[begin:end]).take(at, mode="clip")
        cell += np.arange(part.start, part.stop)
        key = keys.take(cell, mode="clip")
        for row, context in zip(rows[:, part], contexts):
            context.take(at, out=row, mode="clip")
            row += key
            row *= np.uint32(0xC2B2AE35)
            row >>= np.uint32(37 - slots.bit_length())
        digits.take(cell, out=values[part], mode="clip")
        data[begin - 1 : end - 1].take(at, out=last[part], mode="clip")
        np.add((place * np.uint8(4)).take(at, mode="clip"), leading.take(cell, mode="clip"), out=gates[part])
    return Digits(rows.view(np.int32), values, last, gates, ends[starts], spelt)


def count_halves(texts: list[bytes], counts: np.ndarray, code: Code = HALVES) -> tuple[np.ndarray, np.ndarray]:
    """Add all digits of the texts to ``counts`` (predictor, 16 values of a digit for each context).

    Returns the cells of the flat ``counts`` that cannot hold their number, and these numbers. Such cells start again at 0.
    """
    spelt, full = _spelt(texts, counts.shape[1], code), []
    for k, (own, rows) in enumerate(zip(counts, spelt.rows)):
        cells = np.sort((rows << 4) | spelt.values)
        first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        cells, n = cells[first], np.diff(first, append=len(cells))
        n += own[cells]
        over = np.flatnonzero(n > np.iinfo(own.dtype).max)
        full.append((cells[over] + k * own.size, n[over]))
        n[over] = 0
        own[cells] = n
    return tuple(map(np.concatenate, zip(*full)))


def states_of(counts: np.ndarray) -> np.ndarray:
    """States of the 15 choices in each 16 ``counts``: how often a bit was 0 and 1, up to 5, else the log odds in tenths."""
    pairs = np.zeros((len(counts) // 16, 16, 2), counts.dtype)
    for left in range(4):  # bits of the half after this one
        first = 8 >> left
        pairs[:, first : 2 * first] = counts.reshape(-1, first, 2, 1 << left).sum(axis=3)
    zeros, ones = pairs.reshape(-1, 2).T
    states = ones * 6 + zeros
    many = np.flatnonzero(np.maximum(zeros, ones) > 5)
    odds = np.log((ones[many] + PRIOR) / (zeros[many] + PRIOR))
    states[many] = 36 + np.clip(np.rint(odds * 10) + 110, 0, 219)
    return states.astype(np.uint8)


def learned(texts: list[bytes], states: np.ndarray, code: Code = HALVES) -> list[np.ndarray]:
    """What texts that were not counted teach about ``states`` (predictor, slot), as sums to add up.

    The sums are, for each predictor and state, how often a bit of 0 or 1 followed; the weights
    times the number of texts; the refining table; and the number of texts.
    """
    spelt = _spelt(texts, states.shape[1], code)
    followed, weights, reached = np.zeros((PREDICTORS, 2, 256)), np.full((PREDICTORS, GATES), 0.2), np.zeros(2 * 256 * STEPS)
    blocks = states.view(np.complex128)  # 16 slots are read at once
    for a in range(0, len(spelt.values), AT_ONCE):
        odds_of = np.tile(_odds(followed).astype(np.float32) / 16, 2)  # as far as is known by now
        current, slopes, steepest, cells = weights.astype(np.float32), np.zeros_like(weights), np.ones(GATES), []
        for b in range(a, min(a + AT_ONCE, len(spelt.values)), IN_CACHE):
            some = slice(b, min(b + IN_CACHE, a + AT_ONCE))
            block = _blocks(blocks, spelt.rows[:, some]).view(np.uint8)
            bits, nodes = _choices(spelt.values[some])
            odds, ones = np.empty((PREDICTORS, *bits.shape), np.float32), bits.astype(np.int64) << 8
            for k in range(PREDICTORS):
                seen = block[k].take(nodes, mode="clip").astype(np.int64)
                seen += ones
                odds_of[k].take(seen, out=odds[k], mode="clip")
                followed[k] += np.bincount(seen.ravel(), minlength=512).reshape(2, -1)
            gates = _gates(spelt.gates[some], odds[len(ORDERS) - 1], odds[-1])
            mixed = _mixed(odds, current.take(gates, axis=1, mode="clip"))
            error, gates = _error(mixed, bits), gates.ravel()
            cells.append(_cells(mixed, spelt.last[some], bits).ravel())
            steepest += np.bincount(gates, np.einsum("kln,kln->ln", odds, odds).ravel(), GATES) / 4
            odds *= error
            for slope, o in zip(slopes, odds):
                slope += np.bincount(gates, o.ravel(), GATES)
        reached += np.bincount(np.concatenate(cells), minlength=len(reached))
        weights += slopes / steepest  # steps of this length never go too far: the curvature is at most a quarter of the squares
    return [followed, weights * len(texts), reached.reshape(2, -1), np.array([len(texts)])]


def _blocks(tables: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The blocks in these ``rows`` of each predictor's table."""
    out = np.empty(rows.shape, tables.dtype)
    for table, row, found in zip(tables, rows, out):
        table.take(row, out=found, mode="clip")
    return out


def _choices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four bits of each digit, and where their odds are in the digits' blocks of 16 slots."""
    nodes = NODES.take(values, axis=1, mode="clip")
    nodes += np.arange(0, 16 * len(values), 16)
    return (values >> LEFT) & 1, nodes


def _gates(gates: np.ndarray, longest: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Gates of the four choices, given the odds after the longest bytes and after the word before."""
    return (gates + (longest != 0).view(np.uint8) + ((words != 0).view(np.uint8) << 1) + (LEFT << 4)).astype(np.int64)


def _mixed(odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum over all predictors. Overwrites ``weights``."""
    weights *= odds
    return weights.sum(axis=0).clip(-12, 12)


def _error(mixed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """How far each bit is from its chance."""
    chance = np.exp(-mixed)
    chance += 1
    return bits.astype(np.float32) - np.divide(1, chance, out=chance)


def _cells(mixed: np.ndarray, last: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Cells of the refining table."""
    cells = ((mixed + 12) * np.float32((STEPS - 1) / 24) + np.float32(0.5)).astype(np.int32)
    cells += last.astype(np.int32) * np.int32(STEPS)
    cells += bits.astype(np.int32) * np.int32(256 * STEPS)
    return cells


def _odds(followed: np.ndarray) -> np.ndarray:
    """Log odds of a one after each state, in sixteenths."""
    state = np.arange(256)
    own = np.where(state < 36, np.log((state // 6 + PRIOR) / (state % 6 + PRIOR)), (state - 146) / 10)
    chance = 1 / (1 + np.exp(-own))  # what the counts themselves say, for states that followed little
    odds = np.rint(16 * np.log((followed[:, 1] + 8 * chance) / (followed[:, 0] + 8 * (1 - chance)))).clip(-127, 127)
    return np.where(state == 0, 0, np.where(odds == 0, 1, odds)).astype(np.int8)


def joined_model(states: np.ndarray, followed: np.ndarray, weights: np.ndarray, refine: np.ndarray, texts: np.ndarray) -> Model:
    """The model that follows from the sums of ``learned``."""
    return Model(np.stack([o[s] for o, s in zip(_odds(followed), states)]), (weights / texts).astype(np.float32), refine)


def text_costs(texts: list[bytes], model: Model, rate: float = 0.005) -> np.ndarray:
    """Log2 probability of each whole text, its end included.

    The probabilities of all possible texts add up to one. Each text adapts the weights to itself.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    slots = model.odds.shape[1]
    spelt = _spelt([texts[i] for i in order], slots, model.code, STRETCH)
    by_length = np.argsort(-spelt.lengths, kind="stable")
    order, first, lengths = order[by_length], spelt.starts[by_length] // STRETCH, spelt.lengths[by_length]
    # stretches of all texts in the order in which they are read: the first of each text, the second...
    stretches = -(-lengths // STRETCH)
    alive = np.searchsorted(-stretches, -np.arange(stretches[0]), "left")
    weights = np.ascontiguousarray(model.weights / 16)
    blocks = model.odds.view(np.complex128)  # 16 slots are read at once
    middle = np.tile(np.linspace(-12, 12, STEPS), 256)
    expected = 1 / (1 + np.exp(-middle))
    chances = (model.refine[1] + 30 * expected) / (model.refine.sum(axis=0) + 30)
    costs = np.log2(np.clip([1 - chances, chances], 1e-6, 1 - 1e-6)).astype(np.float32).ravel()
    own = np.zeros((PREDICTORS, 4, len(texts), 1), np.float32)
    total = np.zeros(len(texts))
    begun = np.tri(STRETCH + 1, STRETCH, -1, np.float32)  # marks as many digits as are left
    rows = spelt.rows.reshape(PREDICTORS, -1, STRETCH)
    values, last, gates = (x.reshape(-1, STRETCH) for x in (spelt.values, spelt.last, spelt.gates))
    for step, m in enumerate(alive):
        at, shape = first[:m] + step, (PREDICTORS, 4, m, STRETCH)
        valid = begun.take(lengths[:m] - step * STRETCH, axis=0, mode="clip")
        block = _blocks(blocks, rows.take(at, axis=1, mode="clip").reshape(PREDICTORS, -1)).view(np.int8)
        bits, nodes = _choices(values.take(at, axis=0, mode="clip").ravel())
        odds = block.take(nodes, axis=1, mode="clip").astype(np.float32)
        # whatever was seen has odds at the first choice
        used = weights.take(_gates(gates.take(at, axis=0, mode="clip").ravel(), odds[len(ORDERS) - 1, 0], odds[-1, 0]), axis=1, mode="clip")
        used.reshape(shape)[:] += own[:, :, :m]
        mixed = _mixed(odds, used)
        error = _error(mixed, bits).reshape(shape[1:]) * valid
        cost = costs.take(_cells(mixed, last.take(at, axis=0, mode="clip").ravel(), bits), mode="clip").sum(axis=0).reshape(m, STRETCH)
        own[:, :, :m, 0] += rate / 256 * np.einsum("klms,lms->klm", odds.reshape(shape), error)
        total[:m] += (cost * valid).sum(axis=1)
    out = np.empty(len(texts))
    out[order] = total
    return out
