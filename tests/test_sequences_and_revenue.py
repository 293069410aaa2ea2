"""Purchase sequences and valuable brand sets against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from basketry.operators.sequences import frequent_sequences
from basketry.operators.valuable_sets import valuable_sets
from basketry.plans import workloads as W


def _contains(steps, sequence):
    at = 0
    for items in steps:
        at += at < len(sequence) and sequence[at] in items
    return at == len(sequence)


def _sequences(histories, support):
    least = max(math.ceil(support * len(histories)), 1)
    items = sorted({x for steps in histories for s in steps for x in s})
    found, level = {}, {(): None}
    while level:
        longer = {}
        for sequence, before in level.items():
            for item in items:
                n = sum(_contains(steps, (*sequence, item)) for steps in histories)
                if n >= least:
                    longer[*sequence, item] = n
                    found[*sequence, item] = (n, n / before if before else None)
        level = longer
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_equal_a_look_at_every_history(spark, seed):
    choose = random.Random(seed)
    histories = [[{choose.choice("abcde") for _ in range(choose.randrange(1, 4))} for _ in range(choose.randrange(8))] for _ in range(60)]
    rows = [([[*s, None] for s in steps],) for steps in histories]
    got = frequent_sequences(spark.createDataFrame(rows, "steps array<array<string>>"), 0.15).collect()
    want = _sequences(histories, 0.15)
    assert len(got) == len(want) and max(map(len, want)) > 2
    assert {tuple(r["sequence"]): (r["histories"], r["confidence"]) for r in got} == want


def test_sequences_of_nothing(spark):
    empty = spark.createDataFrame([], "steps array<array<string>>")
    assert frequent_sequences(empty, 0.5).count() == 0
    assert frequent_sequences(spark.createDataFrame([(None,), ([None, []],)], empty.schema), 0.5).count() == 0


def test_customers_take_up_brands(spark, small):
    # Few customers make long sequences frequent by chance, so the support is higher here.
    tables = {n: pq.read_table(os.path.join(small, f"{n}.parquet")).to_pylist() for n in ("orders", "lineitem", "part")}
    brand = {r["p_partkey"]: r["p_brand"] for r in tables["part"]}
    order = {r["o_orderkey"]: (r["o_custkey"], r["o_orderdate"]) for r in tables["orders"]}
    steps = defaultdict(lambda: defaultdict(set))
    for r in tables["lineitem"]:
        customer, date = order.get(r["l_orderkey"], (None, None))
        if None not in (customer, date, brand.get(r["l_partkey"])):
            steps[customer][date].add(brand[r["l_partkey"]])
    want = _sequences([[s for _, s in sorted(h.items())] for h in steps.values()], 0.6)
    got = W.purchase_sequences(spark, small, 0.6).collect()
    assert {tuple(r["brands"]): (r["customers"], r["confidence"]) for r in got} == want and want


def _valuable(rows, share):
    """All sets that baskets hold, with the value of their own items there."""
    baskets = defaultdict(Counter)
    for basket, item, value in rows:
        baskets[basket][item] += value
    held, value = Counter(), Counter()
    for worth in baskets.values():
        for size in range(1, len(worth) + 1):
            for items in combinations(sorted(worth), size):
                held[items] += 1
                value[items] += sum(worth[x] for x in items)
    total = sum(r[2] for r in rows)
    return {items: (held[items], v) for items, v in value.items() if v >= share * total}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_brand_sets_equal_all_sets_of_orders(spark, data_root, name):
    tables = os.path.join(data_root, name)
    brand = {r["p_partkey"]: r["p_brand"] for r in pq.read_table(os.path.join(tables, "part.parquet")).to_pylist()}
    rows = []
    for r in pq.read_table(os.path.join(tables, "lineitem.parquet")).to_pylist():
        if None not in (brand.get(r["l_partkey"]), r["l_extendedprice"], r["l_discount"]):
            value = r["l_extendedprice"] * (1 - r["l_discount"])
            if 0 < value < math.inf:
                rows.append((r["l_orderkey"], brand[r["l_partkey"]], value))
    want = _valuable(rows, 0.003)
    got = {tuple(r["brands"]): (r["orders"], r["revenue"]) for r in W.revenue_brand_sets(spark, tables).collect()}
    assert got.keys() == want.keys() and max(map(len, want)) > 1
    assert all(got[s][0] == n and math.isclose(got[s][1], v, rel_tol=1e-9) for s, (n, v) in want.items())


def test_a_set_can_bring_more_than_its_parts(spark):
    rows = [(1, "a", 3.0), (1, "b", 3.0), (1, "a", 1.0), (2, "c", 5.0)]
    found = valuable_sets(spark.createDataFrame(rows, "basket int, item string, value double"), 0.5)
    assert [tuple(r) for r in found.collect()] == [(["a", "b"], 1, 7.0, 7 / 12)]
    assert valuable_sets(spark.createDataFrame([], "basket int, item string, value double"), 0.5).count() == 0
