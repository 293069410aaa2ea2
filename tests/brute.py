"""Brute-force reference implementations in plain Python, for small inputs.

They follow the definitions directly: an itemset is frequent when the total
weight of baskets containing it reaches ceil(support * N) computed in
doubles; rules split an itemset into (rest, one item); a profile gets the
consequent of its best applicable rule by confidence, then smallest item.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations


def threshold(support: float, n: int) -> int:
    return math.ceil(float(support) * float(n))


def mine(baskets, support: float, weights=None):
    """Level-wise exact search: {frozenset: count} of every frequent itemset."""
    sets = [frozenset(x for x in b if x is not None) for b in baskets]
    weights = [1] * len(sets) if weights is None else list(weights)
    n = sum(weights)
    need = max(threshold(support, n), 1)
    counts = Counter()
    for s, w in zip(sets, weights):
        for x in s:
            counts[frozenset([x])] += w
    level = {k: v for k, v in counts.items() if v >= need}
    result = dict(level)
    k = 1
    while level:
        frequent_items = sorted({x for s in level for x in s})
        cands = Counter()
        for s, w in zip(sets, weights):
            present = sorted(x for x in s if x in frequent_items)
            if len(present) <= k:
                continue
            for sub in combinations(present, k + 1):
                fs = frozenset(sub)
                if all(fs - {x} in level for x in sub):
                    cands[fs] += w
        level = {key: v for key, v in cands.items() if v >= need}
        result.update(level)
        k += 1
    return result


def rules(itemsets: dict):
    """{(antecedent tuple, consequent): confidence} at minimum confidence 0."""
    out = {}
    for s, f in itemsets.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            out[(tuple(sorted(a)), c)] = f / itemsets[a]
    return out


def recommend(profile, rule_map: dict):
    """Best applicable rule's consequent, or None."""
    p = set(x for x in profile if x is not None)
    best = None
    for (a, c), conf in rule_map.items():
        if c in p or not set(a) <= p:
            continue
        key = (-conf, c)
        if best is None or key < best:
            best = key
    return None if best is None else best[1]
