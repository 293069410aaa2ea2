"""The miner, rules and recommendations against a plain-Python brute force on stored tables."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from basketry import (
    anchored_itemsets,
    association_rules,
    frequent_itemsets,
    matching_rules,
    recommend,
    recommend_by_band,
)
from basketry.operators.baskets import as_basket_table, compact_baskets, merge_baskets
from basketry.operators.mining import mine
from basketry.sources.tables import batch_baskets, feed_baskets, read_table, snapshot_profiles

SUPPORT = 0.02


def _feed_sets(tables_dir):
    """One item set per basket_id, from its earliest landed delivery that has items."""
    rows = pq.read_table(os.path.join(tables_dir, "basket_feed.parquet")).to_pylist()
    first = {}
    for r in rows:
        k = r["basket_id"]
        first.setdefault(k, None)
        if r["items"] is not None and (first[k] is None or r["landed_at"] < first[k]["landed_at"]):
            first[k] = r
    return {k: sorted({x for x in ((r or {}).get("items") or []) if x is not None}) for k, r in first.items()}


def _profile_sets(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "profile_snapshot.parquet")).to_pylist()
    out = {}
    for r in rows:
        out.setdefault(r["profile_id"], sorted({x for x in (r["items"] or []) if x is not None}))
    return out


def _as_dict(df):
    return {frozenset(r["items"]): r["freq"] for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(tables):
    sets = _feed_sets(tables)
    itemsets = brute.mine(list(sets.values()), SUPPORT)
    return sets, itemsets, brute.rules(itemsets)


@pytest.fixture(scope="module")
def mined(spark, tables):
    baskets = feed_baskets(read_table(spark, tables, "basket_feed"))
    return baskets, frequent_itemsets(baskets, SUPPORT, key=["basket_id"]).cache()


def test_itemsets_equal_brute_force(mined, expected):
    _, got = mined
    assert _as_dict(got) == expected[1]


def test_rules_equal_brute_force(mined, expected):
    _, itemsets = mined
    got = {
        (tuple(r["antecedent"]), r["consequent"]): r["confidence"]
        for r in association_rules(itemsets, 0.0).collect()
    }
    assert got.keys() == expected[2].keys()
    for k, v in expected[2].items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_recommendations_equal_brute_force(spark, tables, mined):
    _, itemsets = mined
    rules = association_rules(itemsets, 0.0).cache()
    rule_map = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    profiles = snapshot_profiles(read_table(spark, tables, "profile_snapshot"))
    got = {r["profile_id"]: r["rec"] for r in recommend(profiles, rules).collect()}
    want = {pid: brute.recommend(items, rule_map) for pid, items in _profile_sets(tables).items()}
    assert got == want
    banded = {r["profile_id"]: r["rec"] for r in recommend_by_band(profiles, rules).collect()}
    assert banded == want


def test_matching_rules_equal_brute_force(spark, tables, mined):
    _, itemsets = mined
    rules = association_rules(itemsets, 0.0)
    profiles = snapshot_profiles(read_table(spark, tables, "profile_snapshot"))
    got = sorted(
        (r["profile_id"], tuple(r["antecedent"]), r["consequent"]) for r in matching_rules(profiles, rules).collect()
    )
    rule_keys = brute.rules(brute.mine(list(_feed_sets(tables).values()), SUPPORT)).keys()
    want = sorted(
        (pid, a, c)
        for pid, items in _profile_sets(tables).items()
        for a, c in rule_keys
        if c not in items and set(a) <= set(items)
    )
    assert got == want


def test_anchored_shards_partition_the_result(mined, expected):
    baskets, _ = mined
    parts = [_as_dict(anchored_itemsets(baskets, SUPPORT, g, 3, key=["basket_id"])) for g in range(3)]
    union = {}
    for p in parts:
        assert not (union.keys() & p.keys())
        union.update(p)
    assert union == expected[1]


def test_weighted_batches_equal_expanded_baskets(spark, tables):
    batches, _ = batch_baskets(read_table(spark, tables, "basket_batches"))
    got = _as_dict(mine(compact_baskets(batches), SUPPORT).itemsets())
    rows = pq.read_table(os.path.join(tables, "basket_batches.parquet")).to_pylist()
    sets, weights = [], []
    for r in rows:
        if r["weight"] is not None and r["weight"] > 0:
            sets.append(sorted({x for x in (r["items"] or []) if x is not None}))
            weights.append(r["weight"])
    assert got == brute.mine(sets, SUPPORT, weights)


def test_merged_baskets_weights_add_up(spark, tables):
    batches, _ = batch_baskets(read_table(spark, tables, "basket_batches"))
    feed = feed_baskets(read_table(spark, tables, "basket_feed"))
    merged = merge_baskets(batches, feed)
    (total,) = merged.agg(F.sum("weight")).collect()[0]
    (want,) = batches.agg(F.sum("weight")).collect()[0]
    assert total == want + feed.count()
    assert merged.groupBy("items").count().where("count > 1").count() == 0


def test_grouped_mining_equals_mining_each_group(spark, tables):
    feed = read_table(spark, tables, "basket_feed").where(F.col("checkout_at").isNotNull())
    baskets = feed_baskets(feed.withColumn("month", F.date_format("checkout_at", "yyyy-MM")), keep=("month",))
    got = {}
    for r in mine(baskets, 0.05, by=["month"], key=["basket_id"]).itemsets().collect():
        got.setdefault(r["month"], {})[frozenset(r["items"])] = r["freq"]
    rows = baskets.select("month", "items").collect()
    months = sorted({r["month"] for r in rows})
    for m in months:
        sets = [r["items"] for r in rows if r["month"] == m]
        assert got.get(m, {}) == brute.mine(sets, 0.05), m


def test_random_baskets_do_not_depend_on_order_or_partitioning(spark):
    rng = random.Random(7)
    sets = [sorted(rng.sample(range(12), rng.randint(0, 6))) for _ in range(300)]
    want = brute.mine(sets, 0.05)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "basket_id long, items array<int>")
    forward = _as_dict(frequent_itemsets(as_basket_table(df, keep=["basket_id"]), 0.05, key=["basket_id"]))
    shuffled = as_basket_table(df.repartition(5).orderBy(F.rand(3)), keep=["basket_id"])
    again = _as_dict(frequent_itemsets(shuffled, 0.05, num_partitions=3))
    assert forward == want
    assert again == want
    for s, f in want.items():
        for x in s:
            if len(s) > 1:
                assert want[s - {x}] >= f
