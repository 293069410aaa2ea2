"""Bounded-memory estimates against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.sketches import approx_frequent_items
from basketry.plans import feed_jobs as J
from basketry.sources.tables import feed_baskets, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_hitters_keep_their_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    baskets = feed_baskets(read_table(spark, tables, "basket_feed")).cache()
    n = baskets.count()
    exact = {
        r["item"]: r["c"]
        for r in baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("c")).collect()
    }
    got = {r["item"]: r["est_freq"] for r in J.approx_frequent_items(spark, tables).collect()}
    s, e = 0.01, 0.001
    for item, c in exact.items():
        if c >= s * n:
            assert item in got
        if c < (s - e) * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= e * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up skewed baskets: item 1 in every basket, a long tail of rare items.
    rows = [(i, [1, 2 + i % 50, 1000 + i]) for i in range(2000)]
    df = spark.createDataFrame(rows, "basket_id long, items array<int>").select(
        "items", F.lit(1).cast("long").alias("weight")
    ).repartition(4)
    got = {r["item"]: r["est_freq"] for r in approx_frequent_items(df, 0.1, 0.05).collect()}
    assert set(got) == {1}
    assert 2000 - 0.05 * 2000 <= got[1] <= 2000


def test_distinct_items_within_five_percent(spark, odd):
    feed = read_table(spark, odd, "basket_feed").where(F.col("checkout_at").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in feed.select(F.to_date("checkout_at").alias("day"), F.explode_outer("items").alias("item"))
        .groupBy("day")
        .agg(F.countDistinct("item").alias("n"))
        .collect()
    }
    got = {r["day"]: r["distinct_items"] for r in J.approx_distinct_items(spark, odd).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
