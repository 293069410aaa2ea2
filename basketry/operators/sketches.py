"""Approximate item statistics in bounded memory.

Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most
``k`` counters; whenever more are live it subtracts the (k+1)-th largest
count from all of them. Summaries add up across tasks, and every item's
count is underestimated by at most M / (k + 1), where M is the total weight
of item occurrences (baskets times their length). Choosing
``k = ceil(M / (e * N))`` keeps the error below ``e * N`` for N baskets: the
memory per task is the average basket length over ``e`` counters, whatever
the input size. Distinct counts use Spark's HyperLogLog++.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import ITEMS, WEIGHT


def _prune(items: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(items) <= k:
        return items, counts
    cut = np.partition(counts, len(counts) - (k + 1))[len(counts) - (k + 1)]
    counts = counts - cut
    live = counts > 0
    return items[live], counts[live]


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            lists = [np.asarray(v, dtype=np.int64) for v in pdf[ITEMS]]
            weights = pdf[WEIGHT].to_numpy(dtype=np.int64)
            flat = np.concatenate(lists) if lists else np.empty(0, dtype=np.int64)
            flat_w = np.repeat(weights, [len(v) for v in lists])
            batch_items, inverse = np.unique(flat, return_inverse=True)
            batch_counts = np.bincount(inverse, weights=flat_w, minlength=len(batch_items)).astype(np.int64)
            merged_items, merged_inverse = np.unique(np.concatenate([items, batch_items]), return_inverse=True)
            merged_counts = np.bincount(
                merged_inverse, weights=np.concatenate([counts, batch_counts]), minlength=len(merged_items)
            ).astype(np.int64)
            items, counts = _prune(merged_items, merged_counts, k)
        yield pd.DataFrame({"item": items.astype(np.int32), "count": counts})

    return summarize


def approx_frequent_items(baskets: DataFrame, min_support: float, error: float) -> DataFrame:
    """Items with estimated count at least (min_support - error) * N, in one bounded pass.

    Every item held by at least ``min_support * N`` baskets is reported, none
    held by fewer than ``(min_support - error) * N``, and ``est_freq`` is at
    most ``error * N`` below the true count. One aggregate pass measures N and
    the occurrence weight M; each task then keeps ``ceil(M / (error * N))``
    counters, the average basket length over ``error``.
    """
    if not (0 < error <= min_support <= 1):
        raise ValueError("need 0 < error <= min_support <= 1")
    n, m = baskets.agg(
        F.coalesce(F.sum(WEIGHT), F.lit(0)), F.coalesce(F.sum(F.size(ITEMS) * F.col(WEIGHT)), F.lit(0))
    ).collect()[0]
    k = max(1, math.ceil(float(m) / (error * float(n)))) if n else 1
    summaries = baskets.select(ITEMS, WEIGHT).mapInPandas(_summaries(k), "item int, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est_freq"))
    floor = (min_support - error) * float(n)
    return merged.where(F.col("est_freq").cast("double") >= F.lit(floor)).select(
        "item", F.col("est_freq").cast("long").alias("est_freq")
    )


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd=rsd).cast("long").alias("distinct"))
