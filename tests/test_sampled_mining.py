"""Mining by a sample and one exact pass, whatever the sample is like."""

from __future__ import annotations

import random

import pytest

import brute
from basketry import frequent_itemsets
from basketry.operators import sampled_mining as S
from basketry.operators.baskets import as_basket_table
from basketry.operators.top_itemsets import best_in_sample, top_itemsets
from basketry.plans.context import keep


def _baskets(spark, seed, weights=(1,), kind="int"):
    choose = random.Random(seed)
    groups = [choose.sample(range(30), choose.randrange(2, 6)) for _ in range(8)]
    rows = []
    for _ in range(900):
        items = {choose.randrange(30) for _ in range(choose.randrange(5))}
        items |= {x for x in choose.choice(groups) if choose.random() < 0.8}
        rows.append((sorted(items), choose.choice(weights)))
    if kind == "string":
        rows = [(sorted(f"é{x}" for x in items), w) for items, w in rows]
    table = spark.createDataFrame(rows, f"items array<{kind}>, weight bigint")
    return rows, keep(as_basket_table(table.repartition(4), weight="weight"))


def _found(df):
    rows = df.collect()
    assert all(r["items"] == sorted(r["items"]) for r in rows)
    found = {frozenset(r["items"]): r["freq"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(("sample", "weights", "kind"), [
    (None, (1,), "int"), (200, (1,), "string"), (200, (1, 2, 3, 700), "int"),
])
def test_equals_brute_force(spark, sample, weights, kind):
    rows, baskets = _baskets(spark, len(weights), weights, kind)
    want = brute.mine([r[0] for r in rows], 0.04, [r[1] for r in rows])
    assert _found(S.mine_by_sample(baskets, 0.04, sample_baskets=sample)) == want


@pytest.mark.parametrize("sample", [0, 15])
def test_a_bad_sample_is_made_up_for(spark, sample, monkeypatch):
    rows, baskets = _baskets(spark, 9)
    repeats = []
    complete = S.complete_counts
    monkeypatch.setattr(S, "complete_counts", lambda *args: repeats.append(1) or complete(*args))
    assert _found(S.mine_by_sample(baskets, 0.04, sample_baskets=sample)) == brute.mine([r[0] for r in rows], 0.04)
    assert repeats


def test_itemsets_are_counted_in_several_passes(spark, monkeypatch):
    rows, baskets = _baskets(spark, 4)
    monkeypatch.setattr(S, "MAX_COUNTED", 7)
    wanted = [[1, 2], [3], [1, 2, 3], [99], [4, 5], [5, 6], [7, 8], [8, 9, 10], [11, 12]]
    got = _found(S.count_itemsets(baskets, spark.createDataFrame([(w,) for w in wanted], "items array<int>")))
    assert got == {frozenset(w): sum(set(w) <= set(r[0]) for r in rows) for w in wanted}


def test_the_task_that_mines_the_sample_reads_nothing_else(spark):
    _, baskets = _baskets(spark, 6)
    sample = baskets.sample(0.2, 1)
    for found in (S.itemsets_to_test(sample, range(30), 9), best_in_sample(sample, 5, 1)):
        assert found.inputFiles() and not set(found.inputFiles()) & set(baskets.inputFiles())


def test_small_and_empty_tables(spark):
    few = spark.createDataFrame([([1, 2, 3],), ([],), (None,), ([2, None, 2],)], "items array<int>")
    assert _found(frequent_itemsets(as_basket_table(few), 0.5, strategy="sample")) == {frozenset([2]): 2}
    assert frequent_itemsets(as_basket_table(few.limit(0)), 0.5, strategy="sample").count() == 0
    with pytest.raises(ValueError, match="groups"):
        frequent_itemsets(as_basket_table(few), 0.5, by=["weight"], strategy="sample")


@pytest.mark.parametrize(("k", "length", "sample"), [(40, 3, 50_000), (40, 3, 100), (25, 1, 300), (10**6, 5, 50_000)])
def test_top_itemsets_with_ties_at_the_cut(spark, k, length, sample):
    rows, baskets = _baskets(spark, 6)
    if k > 1000:  # all there are, so of a few baskets only
        rows = rows[:40]
        baskets = as_basket_table(spark.createDataFrame(rows, "items array<int>, weight bigint"))
    every = brute.mine([r[0] for r in rows], 1 / len(rows) if k > 1000 else 0.005)
    order = sorted((-n, len(items), sorted(items)) for items, n in every.items() if len(items) >= length)
    if k < 1000:  # the next place that ties with the one after it
        k = next(at for at in range(k, len(order)) if order[at - 1][0] == order[at][0])
    got = top_itemsets(baskets, k, length, sample).orderBy("rank").collect()
    assert [(r["rank"], -r["freq"], len(r["items"]), r["items"]) for r in got] == [
        (rank, *row) for rank, row in enumerate(order[:k], 1)
    ]
    with pytest.raises(ValueError):
        top_itemsets(baskets, k, 0)
