"""Suffix arrays in linear time by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (any integers) in lexicographic order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups begin as
    the first symbols and are processed from the largest down: each suffix of a
    group points to the nearest one before it that lies in a smaller group, and
    suffixes that are pointed to leave their group for a larger one, the larger
    the more pointers they got. Then each group is filled from its front: the
    suffix before one that has its place comes next in its group, and so do those
    that the pointers lead to from there. No suffix is ever compared or renamed.

    A group's name is the place of its first suffix in the result, so groups
    compare as integers and a group that splits needs no other to move.
    """
    count = len(symbols) + 1
    _, ranks = np.unique(symbols, return_inverse=True)
    ranks = np.append(ranks + 1, 0)  # an end that is smaller than all symbols
    order = np.argsort(ranks, kind="stable")
    firsts = np.searchsorted(ranks[order], ranks)
    group = firsts.tolist()
    size = [0] * count
    members: list[list[int] | None] = [None] * count
    bounds = np.append(np.unique(firsts), count).tolist()
    ordered = order.tolist()
    for first, last in zip(bounds, bounds[1:]):
        members[first] = ordered[first:last]
        size[first] = last - first
    before = [-1] * count
    for at in range(count - 1, 0, -1):
        if members[at] is None:
            continue
        pointed: dict[int, int] = {}
        own = [x for x in members[at] if group[x] == at]
        own.sort()
        for suffix in own:
            near = suffix - 1
            while near >= 0 and group[near] >= at:
                near = before[near]
            before[suffix] = near
            if near >= 0:
                pointed[near] = pointed.get(near, 0) + 1
        if len(pointed) == 1:
            moves = [list(pointed)]
        else:
            by_count: dict[tuple[int, int], list[int]] = {}
            for suffix, times in pointed.items():
                by_count.setdefault((-times, group[suffix]), []).append(suffix)
            moves = [by_count[key] for key in sorted(by_count)]
        for moved in moves:
            old = group[moved[0]]
            if size[old] == len(moved):
                continue  # the whole group: nothing to set apart
            size[old] -= len(moved)
            new = old + size[old]
            size[new] = len(moved)
            members[new] = moved
            for suffix in moved:
                group[suffix] = new
    free = list(range(count))
    placed = bytearray(count)
    result = [0] * count
    result[0] = count - 1
    placed[count - 1] = 1
    for at in range(count):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            placed[suffix] = 1
            suffix = before[suffix]
    return np.array(result[1:], np.int64)
