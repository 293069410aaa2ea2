"""Frequent itemsets of the last days, kept up to date for every window while baskets come and change.

What is kept is a count for each day: of its baskets (the empty itemset is in all of them),
of its items, and of every larger itemset tested so far. A window adds up the counts of its
days, so a day that expires leaves without being read again, and a late basket reaches every
window of its day. Baskets are read again only for itemsets that were never tested.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import ITEMS, WEIGHT, check_support, item_counts
from basketry.operators.sampled_mining import MAX_COUNTED, Bitmaps, bitmap_parts, numbered_itemsets
from basketry.plans.context import cut_lineage
from basketry.sources.text import path_exists


@dataclass(frozen=True)
class Windows:
    """Windows of ``days`` days, and how many of a window's baskets make an itemset frequent."""

    days: int
    min_support: float
    min_count: int = 1

    def sums(self, counts: DataFrame) -> DataFrame:
        """Counts of days added up for the windows that end on each day from theirs on."""
        ends = F.explode(F.sequence("day", F.date_add("day", self.days - 1)))
        return counts.select(ends.alias("day"), ITEMS, "freq").groupBy("day", ITEMS).agg(F.sum("freq").cast("long").alias("freq"))

    def least(self, counts: DataFrame) -> DataFrame:
        """The count that is frequent in each window; there is one for each day with baskets."""
        sizes = counts.where(F.size(ITEMS) == 0)
        share = F.ceil(F.lit(check_support(self.min_support)) * F.col("freq").cast("double"))
        least = F.greatest(share, F.lit(max(self.min_count, 1))).cast("long")
        return self.sums(sizes).join(sizes.select("day"), "day", "left_semi").select("day", least.alias("least"))

    def frequent(self, counts: DataFrame, least: DataFrame) -> DataFrame:
        """The non-empty itemsets that are frequent in each window: day, items and freq."""
        sums = self.sums(counts.where(F.size(ITEMS) > 0))
        return sums.join(least, "day").where(F.col("freq") >= F.col("least")).select("day", ITEMS, "freq")


@dataclass
class DayCounts:
    """``counts`` (day, items, freq) of days, and the itemsets of two or more items ``tested`` on all of them."""

    counts: DataFrame
    tested: DataFrame

    def write(self, path: str) -> None:
        """Store the counts in the folder ``path``, in place of what a broken run left there."""
        self.counts.write.mode("overwrite").parquet(f"{path}/counts")
        self.tested.write.mode("overwrite").parquet(f"{path}/tested")


def read_day_counts(spark: SparkSession, path: str) -> DayCounts | None:
    """Counts stored in ``path``, or None if there are none."""
    if not path_exists(spark, f"{path}/tested/_SUCCESS"):
        return None
    return DayCounts(spark.read.parquet(f"{path}/counts"), spark.read.parquet(f"{path}/tested"))


def by_day(baskets: DataFrame) -> DataFrame:
    """Store baskets in the order of their days; a day with many is spread over several tasks."""
    baskets = baskets.select("day", ITEMS, WEIGHT).where(F.size(ITEMS) > 1)
    spread = baskets.repartitionByRange("day", F.xxhash64(ITEMS)).sortWithinPartitions("day")
    return cut_lineage(spread, "days")


def _count_listed(baskets: DataFrame, listed: list[list]) -> DataFrame:
    values, table = numbered_itemsets(listed)
    item_type = baskets.schema[ITEMS].dataType.elementType

    def sums(day: int, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers = np.flatnonzero(totals).astype(np.int32)
        days = pa.array(np.full(len(numbers), day, np.int32)).cast(pa.date32())
        yield pa.RecordBatch.from_arrays([days, pa.array(numbers), pa.array(totals[numbers])], ["day", "number", "freq"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals = None, None
        for rows in batches:
            items = pa.array(values, rows.column(1).type.value_type)
            days = np.asarray(rows.column(0).cast(pa.int32()))
            starts = [0, *(np.flatnonzero(np.diff(days)) + 1), len(days)] if len(days) else []
            for start, end in zip(starts, starts[1:]):
                if days[start] != current:
                    if current is not None:
                        yield from sums(current, totals)
                    current, totals = days[start], np.zeros(len(table), np.int64)
                for part in bitmap_parts(rows.select([1, 2]).slice(start, end - start), len(values)):
                    totals += Bitmaps(part, items).count(table)
        if current is not None:
            yield from sums(current, totals)

    found = baskets.select("day", ITEMS, WEIGHT).mapInArrow(count, "day date, number int, freq bigint")
    found = found.groupBy("day", "number").agg(F.sum("freq").cast("long").alias("freq"))
    names = baskets.sparkSession.createDataFrame(list(enumerate(listed)), f"number int, {ITEMS} array<{item_type.simpleString()}>")
    return found.join(names, "number").select("day", ITEMS, "freq")


def count_by_day(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """How many baskets of each day hold each of ``itemsets``, where any do; one pass for every MAX_COUNTED."""
    passes = -(-itemsets.count() // MAX_COUNTED)
    found = baskets.select("day", ITEMS, F.lit(0).cast("long").alias("freq")).limit(0)
    for k in range(passes):
        listed = [r[ITEMS] for r in itemsets.where(F.pmod(F.xxhash64(ITEMS), F.lit(passes)) == k).collect()]
        if listed:
            found = found.unionByName(_count_listed(baskets, listed))
    return cut_lineage(found, "counted")


def _grown(frequent: DataFrame) -> DataFrame:
    """Itemsets with one item more whose parts without either of the last two are frequent in one window."""
    ends = frequent.select(
        "day", F.slice(ITEMS, F.lit(1), F.size(ITEMS) - 1).alias("first"), F.element_at(ITEMS, -1).alias("last")
    )
    other = ends.withColumnRenamed("last", "after")
    both = ends.join(other, ["day", "first"]).where(F.col("after") > F.col("last"))
    return both.select(F.concat("first", F.array("last", "after")).alias(ITEMS)).distinct()


def update_day_counts(
    kept: DayCounts | None, change: DataFrame, baskets: DataFrame, windows: Windows
) -> tuple[DayCounts, DataFrame]:
    """The counts after ``change``, and the frequent itemsets of all windows: day, items (ascending) and freq.

    ``change`` has baskets to add and, with negative weights, to take away; ``baskets`` are all
    there are after it. Both have a ``day``, which is never null.
    """
    change = cut_lineage(change.select("day", ITEMS, WEIGHT), "change")
    nothing = F.slice(ITEMS, 1, 0).alias(ITEMS)
    sizes = change.select("day", nothing, WEIGHT).groupBy("day", ITEMS).agg(F.sum(WEIGHT).cast("long").alias("freq"))
    counts = sizes.unionByName(item_counts(change, ["day"]).select("day", F.array("item").alias(ITEMS), "freq"))
    tested = change.select(ITEMS).limit(0) if kept is None else kept.tested
    if kept is not None:
        counts = counts.unionByName(kept.counts)
        for sign in (1, -1):
            part = change.where(F.col(WEIGHT) * sign > 0).withColumn(WEIGHT, F.col(WEIGHT) * sign)
            counted = count_by_day(by_day(part), tested)
            counts = counts.unionByName(counted.withColumn("freq", F.col("freq") * sign))
        counts = counts.groupBy("day", ITEMS).agg(F.sum("freq").cast("long").alias("freq")).where(F.col("freq") != 0)
    counts = cut_lineage(counts, "day-counts")
    least = cut_lineage(windows.least(counts), "least")
    frequent = cut_lineage(windows.frequent(counts, least), "frequent")
    stored = None
    while True:
        new = cut_lineage(_grown(frequent).join(tested, ITEMS, "left_anti"), "new")
        if new.isEmpty():
            return DayCounts(counts, tested), frequent
        stored = by_day(baskets) if stored is None else stored
        counted = count_by_day(stored, new)
        counts, tested = counts.unionByName(counted), tested.unionByName(new)
        frequent = frequent.unionByName(cut_lineage(windows.frequent(counted, least), "frequent"))
