"""Hashes of words and word shingles, computed for whole Arrow columns with NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z.  A word's hash is a polynomial
over random byte values, read off prefix sums, so a column takes a fixed number of
passes over its bytes however long the texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 2**64))
_WORD_STEP = U64(0xD6E8FEB86659FD93)
_SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(32))


_held_powers: dict[int, tuple[np.ndarray, ...]] = {}


def _powers(size: int) -> tuple[np.ndarray, ...]:
    if size not in _held_powers:
        _held_powers.clear()
        _held_powers[size] = tuple(np.multiply.accumulate(np.concatenate([[U64(1)], np.full(size, p, U64)]))
                                   for p in (_BASE, _BASE_INVERSE))
    return _held_powers[size]


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts laid end to end, and the number of words of each text."""
    n = len(data)
    if n == 0:
        return np.empty(0, U64), np.zeros(len(ends), np.int64)
    size = 1 << max(20, int(n).bit_length())
    power, inverse = _powers(size)
    inside = ~_SPACE[data]
    edge = np.ones(n + 1, bool)
    edge[1:n] = ~inside[:-1]
    edge[ends[ends < n]] = True
    starts = np.flatnonzero(inside & edge[:n])
    edge[:n] = ~inside
    edge[ends] = True
    stops = np.flatnonzero(inside & edge[1:]) + 1
    total = np.zeros(n + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * power[:n], out=total[1:])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return mixed((total[stops] - total[starts]) * inverse[starts]), counts


def _slices(column: pa.Array):
    """(bytes, ends of the texts) of consecutive texts, about a megabyte at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at + 1:to + 1] - offsets[at]
        at = to


def shingle_sets(column: pa.Array, width: int):
    """For slices of the column: distinct shingle hashes, sorted within each text, and their counts.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; a text without words, or null, has none.
    """
    for data, ends in _slices(column):
        words, counts = _word_hashes(data, ends)
        last = np.cumsum(counts)
        sets = []
        rolled = np.zeros(max(0, len(words) - width + 1), U64)
        for k in range(width):
            rolled = rolled * _WORD_STEP + words[k:k + len(rolled)]
        rolled = mixed(rolled + U64(width))
        for stop, n in zip(last.tolist(), counts.tolist(), strict=True):
            if n >= width:
                found = np.sort(rolled[stop - n:stop - width + 1])
                if len(found) > 1:
                    found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif n:
                whole = np.zeros(1, U64)
                for word in words[stop - n:stop]:
                    whole = whole * _WORD_STEP + word
                found = mixed(whole + U64(n))
            else:
                found = np.empty(0, U64)
            sets.append(found)
        yield sets
