"""Maximal itemsets equal the frequent ones that no other frequent one contains."""

from __future__ import annotations

import random

import pytest

import brute
from basketry.operators import maximal_itemsets as M
from basketry.plans import workloads as W


def _found(table):
    rows = table.collect()
    found = {tuple(r["items"]): r["freq"] for r in rows}
    assert len(found) == len(rows)
    return found


def _maximal(itemsets):
    return {tuple(sorted(s)): n for s, n in itemsets.items() if not any(s < other for other in itemsets)}


def _table(spark, baskets):
    return spark.createDataFrame([(sorted(b), w) for b, w in baskets], "items array<int>, weight bigint")


@pytest.mark.parametrize("counted", [M.MAX_COUNTED, 5])
def test_random_baskets(spark, monkeypatch, counted):
    monkeypatch.setattr(M, "MAX_COUNTED", counted)
    choose = random.Random(6)
    baskets = [({int(choose.gauss(6, 3)) % 14 for _ in range(choose.randrange(9))}, choose.randrange(1, 4)) for _ in range(80)]
    want = _maximal(brute.mine([b for b, _ in baskets], 0.08, [w for _, w in baskets]))
    assert _found(M.maximal_itemsets(_table(spark, baskets), 0.08)) == want and len(want) > 5


def test_forty_items_at_once(spark):
    choose = random.Random(7)
    noise = [({choose.randrange(60) for _ in range(5)}, 1) for _ in range(100)]
    planted = [(set(range(10, 50)), 1)] * 20
    found = _found(M.maximal_itemsets(_table(spark, planted + noise), 0.15))
    assert found[tuple(range(10, 50))] == 20


def test_words_equal_the_largest_closed_itemsets(spark, odd):
    closed = {frozenset(r["items"]): r["freq"] for r in W.closed_word_itemsets(spark, odd).collect()}
    assert _found(W.maximal_word_itemsets(spark, odd)) == _maximal(closed)


def test_nothing_to_find(spark):
    assert M.maximal_itemsets(_table(spark, []), 0.5).count() == 0
    assert _found(M.maximal_itemsets(_table(spark, [({1}, 1), (set(), 1)]), 0.5)) == {(1,): 1}
