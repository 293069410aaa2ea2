"""Maximal itemsets, found without listing what they contain.

An itemset of 40 items has a trillion parts, all as frequent. So the search looks ahead: with
each itemset it also counts the one that holds every item it could still grow by. If that is
frequent, all between them is settled at once. One pass over the baskets counts many such
steps; baskets are never shuffled, and tasks send sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import ITEMS, WEIGHT, check_support, item_counts
from basketry.operators.sampled_mining import Bitmaps, bitmap_parts
from basketry.plans.context import cut_lineage

# Itemsets counted in one pass, as every task holds a sum for each.
MAX_COUNTED = 1_000_000


@dataclass(frozen=True)
class _Step:
    """A frequent itemset, as item numbers, and the items that it can still grow by."""

    held: tuple[int, ...]
    freq: int
    more: tuple[int, ...]


class _Found:
    """Frequent itemsets, none inside another that was known when it came."""

    def __init__(self):
        self.freq: dict[int, int] = {}

    @staticmethod
    def _bits(items: tuple[int, ...]) -> int:
        return sum(1 << item for item in items)

    def covers(self, items: tuple[int, ...]) -> bool:
        bits = self._bits(items)
        return any(bits & known == bits for known in self.freq)

    def add(self, items: tuple[int, ...], freq: int) -> None:
        if not self.covers(items):
            bits = self._bits(items)
            self.freq = {known: n for known, n in self.freq.items() if known & bits != known}
            self.freq[bits] = freq


def _count_steps(baskets: DataFrame, values: list, steps: list[_Step]) -> list[np.ndarray]:
    """For each step the counts of its itemset with each further item, and last with all of them."""
    ends = np.cumsum([len(step.more) + 1 for step in steps])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ends[-1], np.int64)
        for rows in batches:
            items = pa.array(values, rows.column(0).type.value_type)
            for part in bitmap_parts(rows, len(values)):
                bitmaps = Bitmaps(part, items)
                for step, end in zip(steps, ends):
                    both = bitmaps.bits[list(step.more)] & np.bitwise_and.reduce(bitmaps.bits[list(step.held)])
                    every = np.bitwise_and.reduce(both, keepdims=True)
                    totals[end - len(both) - 1 : end] += bitmaps.weigh(np.concatenate([both, every]))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["number", "freq"])

    slots = baskets.sparkSession.sparkContext.defaultParallelism
    sums = baskets.select(ITEMS, WEIGHT).coalesce(slots).mapInArrow(count, "number bigint, freq bigint")
    sums = sums.groupBy("number").agg(F.sum("freq").alias("freq")).toArrow()
    totals = np.zeros(ends[-1], np.int64)
    totals[np.asarray(sums["number"])] = np.asarray(sums["freq"])
    return np.split(totals, ends[:-1])


def maximal_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """The frequent itemsets that no other frequent one contains: items (ascending) and freq.

    ``baskets`` is a stored basket table. An itemset is frequent if at least ceil(min_support * N)
    baskets hold it. The frequent items and the result pass through the driver.
    """
    support = check_support(min_support)
    (n,) = baskets.agg(F.coalesce(F.sum(WEIGHT), F.lit(0))).first()
    least = max(math.ceil(support * float(n)), 1)
    singles = cut_lineage(item_counts(baskets).where(F.col("freq") >= least), "items")
    # Rare items first: they have the most to grow by, and the least of it is frequent.
    rows = singles.orderBy("freq", "item").collect()
    values, found = [r["item"] for r in rows], _Found()
    open_steps = [_Step((k,), r["freq"], tuple(range(k + 1, len(rows)))) for k, r in enumerate(rows)][::-1]
    while open_steps:
        steps, size = [], 0
        while open_steps and size < MAX_COUNTED:
            step = open_steps.pop()
            if not step.more:
                found.add(step.held, step.freq)
            elif not found.covers(step.held + step.more):
                steps.append(step)
                size += len(step.more) + 1
        for step, counts in zip(steps, _count_steps(baskets, values, steps) if steps else ()):
            if counts[-1] >= least:
                found.add(step.held + step.more, int(counts[-1]))
                continue
            often = sorted((int(freq), item) for freq, item in zip(counts, step.more) if freq >= least)
            if not often:
                found.add(step.held, step.freq)
            after = [item for _, item in often]
            grown = [_Step((*step.held, item), freq, tuple(after[k:])) for k, (freq, item) in enumerate(often, 1)]
            open_steps += grown[::-1]
    sets = [
        (sorted(values[k] for k in range(len(values)) if bits >> k & 1), freq) for bits, freq in found.freq.items()
    ]
    item_type = baskets.schema[ITEMS].dataType.simpleString()
    return baskets.sparkSession.createDataFrame(sets, f"{ITEMS} {item_type}, freq bigint")
