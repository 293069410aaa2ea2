"""Sets of word shingles as sorted 64-bit hashes, and their universal hash minima."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketry.llm.hashing import BASE, LOWER_VALUES, mix, prefix_sums, run_hashes, words
from basketry.llm.tokens import string_bytes

WORDS = 5


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and the offsets of the texts' sets.

    Letters A-Z count as small ones. A text of fewer than ``size`` words has one
    shingle, all its words; a text without words has none.
    """
    data, offsets = string_bytes(texts)
    starts, ends = words(data, offsets)
    hashes = run_hashes(prefix_sums(data, LOWER_VALUES), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    found = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        found = found * BASE + hashes[k : k + len(found)]
    # Shingles that run into the next text go; short texts get theirs instead.
    rows = np.repeat(np.arange(len(texts)), counts)
    inside = rows[: len(found)] == rows[size - 1 :]
    found, rows = mix(found[inside]), rows[: len(inside)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        whole[has] = whole[has] * BASE + hashes[bounds[short[has]] + k]
    found = np.concatenate([found, mix(whole ^ counts[short].astype(np.uint64))])
    rows = np.concatenate([rows, short])
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    found, rows = found[first], rows[first]
    return found, np.searchsorted(rows, np.arange(len(texts) + 1))


def minima(found: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """For each non-empty set, the least value under each of ``hashes`` universal hash functions."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = random.integers(0, 1 << 63, hashes, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    result = np.empty((len(filled), hashes), np.uint64)
    at, step = 0, 1 << 15
    while at < len(filled):  # blocks that fit the processor's cache
        last = max(at + 1, int(np.searchsorted(offsets[filled], offsets[filled[at]] + step)))
        block = found[offsets[filled[at]] : offsets[filled[last - 1] + 1]]
        starts = offsets[filled[at:last]] - offsets[filled[at]]
        held = np.empty_like(block)
        for k in range(hashes):
            np.multiply(block, factors[k], out=held)
            held += terms[k]
            result[at:last, k] = np.minimum.reduceat(held, starts)
        at = last
    return result
