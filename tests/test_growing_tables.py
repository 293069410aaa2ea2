"""Jobs see what a table holds when they run, also if the same session ran them before it grew."""

from __future__ import annotations

import os
import tempfile

from basketry.plans import feed_jobs


def test_results_follow_a_growing_table(spark, small):
    folder = tempfile.mkdtemp(prefix="basketry-test-growing-")
    feed = spark.read.parquet(os.path.join(small, "basket_feed.parquet"))
    path = os.path.join(folder, "basket_feed.parquet")
    feed.filter("pmod(xxhash64(basket_id), 2) = 0").coalesce(1).write.parquet(path)
    before = feed_jobs.support_threshold(spark, folder).first()
    itemsets = feed_jobs.frequent_itemsets(spark, folder).count()
    assert itemsets > 0
    feed.filter("pmod(xxhash64(basket_id), 2) = 1").coalesce(1).write.mode("append").parquet(path)
    after = feed_jobs.support_threshold(spark, folder).first()
    assert after == feed_jobs.support_threshold(spark, small).first() != before
    grown = {(tuple(r["items"]), r["freq"]) for r in feed_jobs.frequent_itemsets(spark, folder).collect()}
    assert grown == {(tuple(r["items"]), r["freq"]) for r in feed_jobs.frequent_itemsets(spark, small).collect()}
