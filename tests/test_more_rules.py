"""Partners of items, productive rules and bundles against plain Python on stored tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

import pytest

import brute
from basketry.operators.rules import association_rules, bundle_rules, productive_rules
from basketry.plans import feed_jobs as J
from test_brute_force import SUPPORT, _feed_sets


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def sets(tables):
    return [set(x) for x in _feed_sets(tables).values()]


@pytest.fixture(scope="module")
def itemsets(sets):
    return brute.mine(sets, SUPPORT)


def _table(spark, itemsets):
    return spark.createDataFrame([(sorted(s), n) for s, n in itemsets.items()], "items array<int>, freq bigint")


def test_partners_equal_those_of_all_pairs(spark, tables, sets):
    alone = Counter(x for s in sets for x in s)
    both = Counter(p for s in sets for p in combinations(sorted(s), 2))
    least = math.ceil(0.001 * len(sets))
    partners = {}
    for (a, b), n in both.items():
        for item, other in ((a, b), (b, a)):
            if n >= least and n / alone[item] > alone[other] / len(sets):
                partners.setdefault(item, []).append((-n / alone[other], other, n))
    want = {
        (item, rank): (other, n, -strength)
        for item, found in partners.items()
        for rank, (strength, other, n) in enumerate(sorted(found)[:10], 1)
    }
    got = {(r["item"], r["rank"]): tuple(r)[2:] for r in J.bought_together(spark, tables).collect()}
    assert got == want


def test_productive_rules_equal_a_look_at_every_part(spark, tables, sets, itemsets):
    rules = brute.rules(itemsets)
    n = float(len(sets))
    want = {}
    for (antecedent, c), confidence in rules.items():
        base = itemsets[frozenset([c])] / n
        parts = (p for size in range(1, len(antecedent)) for p in combinations(antecedent, size))
        if confidence > base and all(confidence > rules[p, c] for p in parts):
            support = itemsets[frozenset([*antecedent, c])] / n
            want[antecedent, c] = (confidence, support, confidence / base)
    got = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in J.productive_rules(spark, tables).collect()}
    assert got == want


def test_productive_rules_look_below_the_minimum_confidence(spark):
    # a,b => c falls short of the minimum, but a => c below it still outdoes a,b,d => c.
    itemsets = {"a": 50, "b": 40, "c": 45, "d": 20, "ab": 30, "ac": 40, "bc": 15, "cd": 12, "ad": 18, "bd": 15,
                "abc": 10, "abd": 10, "acd": 11, "bcd": 8, "abcd": 7}
    table = spark.createDataFrame([(list(s), n) for s, n in itemsets.items()], "items array<string>, freq bigint")
    found = {("".join(r["antecedent"]), r["consequent"]) for r in productive_rules(table, 100, 0.5).collect()}
    assert ("a", "c") in found and ("abd", "c") not in found
    assert productive_rules(table.limit(0), 0).count() == 0


@pytest.mark.parametrize("minimum", [0.0, 0.4])
def test_bundles_equal_all_splits(spark, itemsets, minimum):
    want = {}
    for items, n in itemsets.items():
        for size in range(1, len(items)):
            for part in combinations(sorted(items), size):
                if n / itemsets[frozenset(part)] >= minimum:
                    want[part, tuple(sorted(items - set(part)))] = (n / itemsets[frozenset(part)], n)
    table = _table(spark, itemsets)
    got = bundle_rules(table, minimum).collect()
    assert len(got) == len(want)
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])): tuple(r)[2:] for r in got} == want
    single = {(tuple(r["antecedent"]), (r["consequent"],)) for r in association_rules(table, minimum).collect()}
    assert single == {rule for rule in want if len(rule[1]) == 1}


def test_bundles_of_nothing(spark):
    assert bundle_rules(spark.createDataFrame([], "items array<int>, freq bigint")).count() == 0
    with pytest.raises(ValueError, match="confidence"):
        bundle_rules(spark.createDataFrame([], "items array<int>, freq bigint"), 1.5)
