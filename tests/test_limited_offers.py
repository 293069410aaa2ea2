"""Recommendations within limits equal a walk over all pairs from the best down."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

import brute
from basketry.operators.limited_offers import recommend_within_limits
from basketry.plans import feed_jobs as J
from test_brute_force import SUPPORT, _feed_sets, _profile_sets


def _walk(profiles, rules, share):
    best = {}
    for profile, items in profiles.items():
        held = set(items)
        for (antecedent, c), confidence in rules.items():
            if c not in held and held.issuperset(antecedent):
                best[profile, c] = max(best.get((profile, c), 0.0), confidence)
    limit, given, recs = math.ceil(share * len(profiles)), Counter(), dict.fromkeys(profiles, (None, None))
    for confidence, item, profile in sorted((-v, c, p) for (p, c), v in best.items()):
        if recs[profile][0] is None and given[item] < limit:
            given[item] += 1
            recs[profile] = (item, -confidence)
    return recs


def _found(table):
    return {r["profile_id"]: (r["rec"], r["confidence"]) for r in table.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_profiles(spark, data_root, name):
    tables = os.path.join(data_root, name)
    rules = brute.rules(brute.mine(_feed_sets(tables).values(), SUPPORT))
    assert _found(J.recommend_within_limits(spark, tables)) == _walk(_profile_sets(tables), rules, 0.05)


@pytest.mark.parametrize("share", [0.1, 0.3, 1.0])
def test_many_ask_for_the_same(spark, share):
    """Made-up profiles that mostly want one item; item 0 counts like any other, and confidences tie."""
    choose = random.Random(5)
    profiles = {p: sorted({choose.randrange(3, 9) for _ in range(choose.randrange(4))}) for p in range(40)}
    rules = {((a,), c): choose.choice([0.5, 0.75, 0.9]) for a in range(3, 9) for c in range(4) if a != c}
    table = spark.createDataFrame(list(profiles.items()), "profile_id bigint, items array<int>")
    rows = [(list(a), c, v) for (a, c), v in rules.items()]
    ruled = spark.createDataFrame(rows, "antecedent array<int>, consequent int, confidence double")
    found = _found(recommend_within_limits(table, ruled, share))
    assert found == _walk(profiles, rules, share)
    if share == 1.0:
        assert {p: rec for p, (rec, _) in found.items()} == {p: brute.recommend(x, rules) for p, x in profiles.items()}


def test_no_profiles_and_no_rules(spark):
    profiles = spark.createDataFrame([(1, [2])], "profile_id bigint, items array<int>")
    rules = spark.createDataFrame([], "antecedent array<int>, consequent int, confidence double")
    assert _found(recommend_within_limits(profiles, rules, 0.5)) == {1: (None, None)}
    assert recommend_within_limits(profiles.limit(0), rules, 0.5).count() == 0
    with pytest.raises(ValueError, match="share"):
        recommend_within_limits(profiles, rules, 0.0)
