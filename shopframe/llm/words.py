"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts stay in the byte buffers that Arrow hands over; word starts, ends and
hashes come from whole-buffer operations rather than a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. Only a text that is longer makes a larger piece.
CHUNK_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1


def word_bytes(word: str) -> np.ndarray:
    """A table for ``split_words``: which of the 256 bytes belong to words."""
    return np.array([b >= 128 or chr(b) in word for b in range(256)])


#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = word_bytes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
#: All but white space.
NON_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash factor and of its inverse, modulo 2 to the 64."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            factors = np.full(size, _FACTOR, np.uint64)
            factors[0] = 1
            cls.up = np.multiply.accumulate(factors)
            factors[1:] = pow(_FACTOR, -1, 1 << 64)
            cls.down = np.multiply.accumulate(factors)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of a run of texts: ``bounds[i]`` to ``bounds[i + 1]`` are those of text ``first_row + i``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte places in ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # where each text starts in ``data``


def split_words(
    texts: pa.Array, belongs: np.ndarray = ALPHANUMERIC, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower
) -> Iterator[Words]:
    """The words of ``texts``, a null being empty, in pieces of about ``CHUNK_BYTES``.

    A word is a longest run of bytes that ``belongs`` marks. ``lower`` folds the case of letters.
    """
    if texts.offset:  # a cast part of an array would lose its letters in ``lower``
        texts = pa.concat_arrays([texts])
    texts = lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    _, places, buffer = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(places, places[row] + CHUNK_BYTES, "right")) - 1)
        offsets = places[row : stop + 1] - places[row]
        yield _words(row, data[places[row] : places[stop]], offsets, belongs)
        row = stop


def _words(row: int, data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = belongs[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words don't go on from text to text
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(row, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and each text's bounds in them. A shorter text of words is one shingle."""
    counts = np.diff(words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(size - 1, np.uint64)])
    total = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        total = (total + padded[k : k + len(total)]) * np.uint64(_FACTOR)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], made)
    out = total[at]
    for k in np.flatnonzero((counts > 0) & (counts < size)):  # without the words of the next text
        value = int(counts[k])
        for h in words.hashes[words.bounds[k] : words.bounds[k + 1]].tolist():
            value = (value + h) * _FACTOR % (1 << 64)
        out[bounds[k]] = value
    return mix(out), bounds
