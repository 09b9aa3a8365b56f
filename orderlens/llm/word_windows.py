"""64-bit hashes of words and of windows of consecutive words, for whole
texts at a time.

A word is a run of bytes other than ASCII white space.  Its hash is a
polynomial over random values of its bytes, taken from running sums, so the
cost does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\x0b\x0c\r"
_random = np.random.default_rng(20_240_229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[list(_SPACES)] = 0
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[base] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits stirred; different values stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the words, in bytes."""
    space = np.concatenate([[True], _IS_SPACE[np.frombuffer(data, dtype=np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word; ``fold_case`` takes A-Z as a-z."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[np.frombuffer(data, dtype=np.uint8)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:k + count]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order.  Sorting is many times faster
    here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return values if width == size else np.minimum(values[:width - size], values[size - width:])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow array of lists of 64-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def lists(array: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow array of 64-bit integers; null is an empty list."""
    offsets, values = array.offsets.to_numpy(), array.values.to_numpy().view(np.uint64)
    return [
        values[a:b] if valid else values[:0]
        for a, b, valid in zip(offsets[:-1].tolist(), offsets[1:].tolist(), array.is_valid().to_pylist())
    ]
