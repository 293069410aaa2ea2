"""64-bit hashes of words and other runs of bytes, computed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

from basketry.llm.tokens import _SPACE

_RANDOM = np.random.default_rng(20_240_607)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    if len(_POWERS[base]) < count:
        steps = np.full(count + (count >> 2) + 1, base)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums over all leading bytes, from which ``run_hashes`` gets the hash of any run."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(BASE, len(data)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``[start, end)``: equal for equal bytes, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(sums))[starts])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; a run ends where its text ends."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs of bytes that are not ASCII white space."""
    return runs(~_SPACE[data], offsets)
