"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring symbols are replaced by new symbols, round by
round. Each new symbol keeps its pair and the number of ids it stands for, so a
range of ids is decoded from the few symbols that cover it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass
class Grammar:
    """``symbols`` below ``base`` are ids; symbol ``base + i`` stands for the two symbols ``rules[i]``."""

    base: int
    rules: np.ndarray  # uint32, one pair a row
    lengths: np.ndarray  # uint32, ids that each rule expands to
    symbols: np.ndarray  # uint32


def _grouped(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``pairs``, ascending, how often each is there, and the places of all in that order."""
    high, low, bits = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF), len(pairs).bit_length()
    width = int(low.max()).bit_length()
    if int(high.max()).bit_length() + width + bits <= 64:
        # Numbers that hold a pair and its place are sorted several times faster than places by their pairs.
        packed = (high << np.uint64(width) | low) << np.uint64(bits) | np.arange(len(pairs), dtype=np.uint64)
        packed.sort()
        order, values = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
    else:
        order = np.argsort(pairs)
        values = pairs[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return pairs[order[first]], np.diff(np.append(first, len(pairs))), order


def _chosen_pairs(pairs: np.ndarray, places: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Which places of pairs seen ``least`` times there are, and which of them to replace, none overlapping.

    ``pairs`` are those at the ascending ``places``, which must hold all that may be seen so often. Where pairs
    overlap, the most frequent goes first. Of equally frequent ones a hash decides, so that a long repeated passage
    shrinks at many places at once.
    """
    distinct, counts, order = _grouped(pairs)
    ranks = counts.astype(np.uint64) << np.uint64(32) | (distinct * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    ranks[counts < least] = 0
    rank = np.zeros(len(pairs), np.uint64)
    rank[order] = np.repeat(ranks, counts)
    often = np.flatnonzero(rank)
    pairs, places, own = pairs[often], places[often], rank[often]
    beside = places[1:] == places[:-1] + 1
    left, right = np.zeros((2, len(own)), np.uint64)
    left[1:], right[:-1] = own[:-1] * beside, own[1:] * beside
    # In a run of one symbol every second pair is taken.
    same = np.append(False, beside & (pairs[1:] == pairs[:-1]))[: len(own)]
    number = np.arange(len(own))
    in_run = number - np.maximum.accumulate(np.where(same, 0, number))
    return places, places[((own > left) | same) & (own >= right) & (in_run % 2 == 0)]


def compress(ids: np.ndarray, base: int, least: int = 2, rounds: int | None = None) -> Grammar:
    """The grammar of ``ids``, all below ``base``. Pairs are replaced until none is seen ``least`` times.

    ``rounds`` ends it earlier, for a faster but larger result.
    """
    symbols = ids.astype(np.uint64)
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    # Pairs seen too rarely stay so until one of their symbols is replaced, and needn't be counted again.
    places = np.arange(len(symbols) - 1)
    for _ in count() if rounds is None else range(rounds):
        if not len(places):
            break
        pairs = symbols[places] << np.uint64(32) | symbols[places + 1]
        often, at = _chosen_pairs(pairs, places, least)
        if not len(at):
            break
        used, uses, order = _grouped(symbols[at] << np.uint64(32) | symbols[at + 1])
        new = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = np.concatenate([np.ones(base, np.uint32), lengths])
        symbols[at[order]] = np.repeat(np.arange(len(used), dtype=np.uint64) + np.uint64(base + len(lengths)), uses)
        rules.append(new)
        lengths = np.concatenate([lengths, known[new[:, 0]] + known[new[:, 1]]])
        keep, counted = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[at + 1] = False
        counted[often] = counted[at] = counted[np.maximum(at - 1, 0)] = True
        symbols, places = symbols[keep], np.flatnonzero(counted[keep][:-1])
    return Grammar(base, np.concatenate(rules), lengths, symbols.astype(np.uint32))


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, decoded from the symbols that cover them only."""
    lengths = np.ones(len(grammar.symbols), np.int64)
    ruled = grammar.symbols >= grammar.base
    lengths[ruled] = grammar.lengths[grammar.symbols[ruled] - grammar.base]
    ends = np.cumsum(lengths)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if stop <= start:
        return np.zeros(0, np.uint32)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = int(ends[first] - lengths[first])
    symbols, lengths = grammar.symbols[first : last + 1], lengths[first : last + 1]
    known = np.concatenate([np.ones(grammar.base, np.uint32), grammar.lengths])
    # Each symbol stands where its first id goes, until that place holds an id.
    ids, at = np.zeros(int(lengths.sum()), np.uint32), np.cumsum(lengths) - lengths
    ids[at] = symbols
    at = at[symbols >= grammar.base]
    while len(at):
        left, right = grammar.rules[ids[at] - grammar.base].T
        after = at + known[left]
        ids[at], ids[after] = left, right
        at = np.concatenate([at[left >= grammar.base], after[right >= grammar.base]])
    return ids[start - skipped : stop - skipped]
