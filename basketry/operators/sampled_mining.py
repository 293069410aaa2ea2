"""Frequent itemsets from a sample, confirmed by one pass over all baskets.

A sample that fits one task is mined at a slightly lower support. What it tests, frequent
there or not, is then counted exactly over all baskets. Everything that the sample finds
infrequent borders on what it finds frequent; so if none of that proves frequent after all,
nothing else can be, and the result is complete. Otherwise the itemsets are grown from what
is now known, and only new ones are counted, until none is left.

Baskets are held as bitmaps: for each item one bit for each basket. Counting an itemset is
an intersection and a count of bits. Baskets are never shuffled; tasks send sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from basketry.operators.baskets import ITEMS, WEIGHT, check_support, item_counts
from basketry.plans.context import cut_lineage

# The count that a just frequent itemset can expect in the sample.
EXPECTED_IN_SAMPLE = 400
# Counts below the expected one by this many standard deviations still pass in the sample.
MARGIN = 3.0
# Fewer baskets of a sample than these say nothing: any itemset that one basket holds would pass.
LEAST_IN_SAMPLE = 8.0
# Itemsets that are counted in one pass, as every task holds their list.
MAX_COUNTED = 200_000
_CELLS = 1 << 25


def held_items(sets: pa.Array, items: pa.Array) -> np.ndarray:
    """A row for each of ``items`` that tells which of the ``sets`` hold it."""
    found = pc.index_in(pc.list_flatten(sets), value_set=items)
    held = np.zeros((len(items), len(sets)), bool)
    held[np.asarray(found.drop_null()), np.asarray(pc.list_parent_indices(sets))[np.asarray(pc.is_valid(found))]] = True
    return held


class Bitmaps:
    """Which of some baskets hold which of ``items``: a row of bits for each item."""

    def __init__(self, baskets: pa.RecordBatch, items: pa.Array):
        rows = len(baskets)
        cells = np.zeros((len(items), -(-max(rows, 1) // 64) * 64), bool)
        cells[:, :rows] = held_items(baskets.column(0), items)
        self.bits = np.packbits(cells, axis=1).view(np.uint64)
        weights = np.zeros(cells.shape[1], np.int64)
        weights[:rows] = np.asarray(baskets.column(1))
        digits = range(int(weights.max()).bit_length())
        # One row of bits for each binary digit of the weights; none if all weigh one.
        self.digits = [np.packbits(weights >> k & 1 == 1).view(np.uint64) for k in digits] if weights.max() > 1 else []

    def weigh(self, bits: np.ndarray) -> np.ndarray:
        """The summed weight of the baskets in each row of bits."""
        if not self.digits:
            return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        return sum(np.bitwise_count(bits & digit).sum(axis=1, dtype=np.int64) << k for k, digit in enumerate(self.digits))

    def count(self, itemsets: np.ndarray) -> np.ndarray:
        """The weight of the baskets that hold each itemset: a row of item numbers, filled up with -1."""
        counts = np.zeros(len(itemsets), np.int64)
        step = max(1, (1 << 19) // self.bits.shape[1])
        for at in range(0, len(itemsets), step):
            part = itemsets[at : at + step]
            held = self.bits[part[:, 0]]
            for k in range(1, part.shape[1]):
                more = np.flatnonzero(part[:, k] >= 0)
                held[more] &= self.bits[part[more, k]]
            counts[at : at + step] = self.weigh(held)
        return counts

    def grow(self, least: float) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
        """Every itemset worth testing, as its first items, its possible last ones and their counts.

        All pairs are tested, and each larger itemset whose parts without either of its last two
        items reach ``least``. Rare items come first, which keeps what follows them small.
        """

        def below(first: tuple[int, ...], items: np.ndarray, held: np.ndarray) -> Iterator:
            for k in range(len(items) - 1):
                both = held[k + 1 :] & held[k]
                counts, itemset = self.weigh(both), (*first, int(items[k]))
                yield itemset, items[k + 1 :], counts
                often = counts >= least
                if np.count_nonzero(often) > 1:
                    yield from below(itemset, items[k + 1 :][often], both[often])

        order = np.argsort(self.weigh(self.bits), kind="stable")
        yield from below((), order, self.bits[order])


def bitmap_parts(rows: pa.RecordBatch, items: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that its bitmaps fit in memory however many items there are."""
    step = max(64, _CELLS // max(items, 1) // 64 * 64)
    for at in range(0, len(rows), step):
        yield rows.slice(at, step)


def numbered_itemsets(listed: list[list]) -> tuple[list, np.ndarray]:
    """All items in ascending order, and each itemset as a row of their numbers, filled up with -1."""
    values = sorted({item for itemset in listed for item in itemset})
    number = {item: k for k, item in enumerate(values)}
    table = np.full((len(listed), max(map(len, listed))), -1, np.int32)
    for row, itemset in enumerate(listed):
        table[row, : len(itemset)] = [number[item] for item in itemset]
    return values, table


def _count_listed(baskets: DataFrame, listed: list[list]) -> DataFrame:
    """The count of each listed itemset; itemsets without a basket are left out."""
    item_type = baskets.schema[ITEMS].dataType.elementType
    values, table = numbered_itemsets(listed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, items = np.zeros(len(table), np.int64), None
        for rows in batches:
            if items is None:
                items = pa.array(values, rows.column(0).type.value_type)
            for part in bitmap_parts(rows, len(values)):
                totals += Bitmaps(part, items).count(table)
        for at in range(0, len(table) if items is not None else 0, 10_000):
            some = at + np.flatnonzero(totals[at : at + 10_000])
            sets = [[values[k] for k in itemset if k >= 0] for itemset in table[some].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.list_(items.type)), pa.array(totals[some])], names=[ITEMS, "freq"]
            )

    # Baskets are stored, so a task reads one split of them, however many there are.
    sums = baskets.select(ITEMS, WEIGHT).mapInArrow(
        count, f"{ITEMS} array<{item_type.simpleString()}>, freq bigint"
    )
    return sums.groupBy(ITEMS).agg(F.sum("freq").cast("long").alias("freq"))


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """How many baskets hold each of ``itemsets`` (distinct ascending arrays in ``items``): items and freq.

    One pass over the baskets for every MAX_COUNTED itemsets. Itemsets of no basket have freq 0.
    """
    itemsets = cut_lineage(itemsets.select(ITEMS), "uncounted")
    passes = -(-itemsets.count() // MAX_COUNTED)
    part = F.pmod(F.xxhash64(ITEMS), F.lit(max(passes, 1)))
    found = itemsets.select(ITEMS, F.lit(0).cast("long").alias("freq")).limit(0)
    for k in range(passes):
        listed = [r[ITEMS] for r in itemsets.where(part == k).collect()]
        if listed:
            found = found.unionByName(_count_listed(baskets, listed))
    counted = itemsets.join(found, ITEMS, "left").select(ITEMS, F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))
    return cut_lineage(counted, "counted")


def joined_itemsets(frequent: DataFrame) -> DataFrame:
    """Itemsets with one item more that can be frequent: their parts without either of the last two items are."""
    ends = frequent.where(F.size(ITEMS) > 1).select(
        F.slice(ITEMS, 1, F.size(ITEMS) - 1).alias("first"), F.element_at(ITEMS, -1).alias("last")
    )
    other = ends.select("first", F.col("last").alias("after"))
    both = ends.join(other, "first").where(F.col("after") > F.col("last"))
    return both.select(F.concat("first", F.array("last", "after")).alias(ITEMS))


def complete_counts(baskets: DataFrame, counted: DataFrame, least: int) -> DataFrame:
    """Add all itemsets of at least ``least`` baskets that ``counted`` lacks, and others that border on them.

    ``counted`` has true counts, among them those of all pairs of frequent items. Itemsets are grown
    from the frequent ones, and those not counted yet are.
    """
    while True:
        new = joined_itemsets(counted.where(F.col("freq") >= least)).join(counted, ITEMS, "left_anti")
        new = cut_lineage(new, "new")
        if new.isEmpty():
            return counted
        counted = cut_lineage(counted.unionByName(count_itemsets(baskets, new)), "counted")


def in_one_task(sample: DataFrame) -> DataFrame:
    """A few baskets for one task, stored first so that it reads them alone and not all that they were drawn from."""
    return cut_lineage(sample.select(ITEMS, WEIGHT), "sample").coalesce(1)


def itemsets_to_test(sample: DataFrame, items: Sequence, least: float) -> DataFrame:
    """Mine a few baskets in one task: each itemset tested there, and whether it reached ``least``.

    All pairs of ``items`` are tested, also in an empty sample.
    """
    values = sorted(items)
    item_type = sample.schema[ITEMS].dataType.elementType
    arrow_type = pa.list_(to_arrow_type(item_type))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(ITEMS, arrow_type), (WEIGHT, pa.int64())]))
        held, weights = (pa.concat_arrays(c.chunks or [pa.array([], c.type)]) for c in table.columns)
        bitmaps = Bitmaps(pa.RecordBatch.from_arrays([held, weights], [ITEMS, WEIGHT]), pa.array(values, arrow_type.value_type))
        for first, last, counts in bitmaps.grow(least):
            itemsets = pa.array([[values[k] for k in sorted((*first, item))] for item in last.tolist()], arrow_type)
            yield pa.RecordBatch.from_arrays([itemsets, pa.array(counts >= least)], [ITEMS, "often"])

    schema = f"{ITEMS} array<{item_type.simpleString()}>, often boolean"
    return in_one_task(sample).mapInArrow(mine, schema)


def counted_by_sample(
    baskets: DataFrame, items: Sequence, least: int, sample_baskets: int | None = None, seed: int = 1
) -> DataFrame:
    """All itemsets of two or more ``items`` that ``least`` baskets hold, and others that border on them, with true counts."""
    rows, n = baskets.agg(F.count(F.lit(1)), F.sum(WEIGHT)).first()
    share = min(least / n, 1.0)
    wanted = int(EXPECTED_IN_SAMPLE / share) if sample_baskets is None else sample_baskets
    sample, enough = baskets, float(least)
    if wanted < rows:
        sample = baskets.sample(wanted / rows, seed)
        expected = least * wanted / rows
        enough = max(expected - MARGIN * (expected * (1 - share)) ** 0.5, expected / 2, LEAST_IN_SAMPLE)
    tested = cut_lineage(itemsets_to_test(sample, items, enough), "tested")
    counted = count_itemsets(baskets, tested)
    missed = tested.where(~F.col("often")).join(counted.where(F.col("freq") >= least), ITEMS, "left_semi")
    return counted if missed.isEmpty() else complete_counts(baskets, counted, least)


def mine_by_sample(
    baskets: DataFrame, min_support: float, *, min_count: int | None = None, sample_baskets: int | None = None, seed: int = 1
) -> DataFrame:
    """Every itemset held by at least ceil(min_support * N) baskets, with its count: items (ascending) and freq.

    ``baskets`` is a stored basket table without groups; ``min_count`` asks for a count in place of
    a support. The sample takes ``sample_baskets`` rows, by default as many as give a just frequent
    itemset 400 of them. It only guides the search: any sample gives the same result. The frequent
    items, at most the average basket's length over the support, pass through the driver.
    """
    s = check_support(min_support)
    (n,) = baskets.agg(F.coalesce(F.sum(WEIGHT), F.lit(0))).first()
    least = max(math.ceil(s * float(n)) if min_count is None else min_count, 1)
    singles = cut_lineage(item_counts(baskets).where(F.col("freq") >= least), "items")
    items = [r["item"] for r in singles.select("item").collect()]
    found = singles.select(F.array("item").alias(ITEMS), "freq")
    if len(items) < 2:
        return found
    counted = counted_by_sample(baskets, items, least, sample_baskets, seed)
    return found.unionByName(counted.where(F.col("freq") >= least))
