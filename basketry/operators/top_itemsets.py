"""The most frequent itemsets of some least length, without a support to guess.

The best itemsets of a sample are counted over all baskets. As many itemsets as are wanted
have at least the smallest of these counts, so no wanted one has less. The threshold thus
rises from nothing to nearly its final height before everything is mined at it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from basketry.operators.baskets import ITEMS, WEIGHT
from basketry.operators.sampled_mining import Bitmaps, count_itemsets, in_one_task, mine_by_sample
from basketry.plans.context import keep

SAMPLE_BASKETS = 50_000


def best_in_sample(sample: DataFrame, k: int, least_length: int) -> DataFrame:
    """About the ``k`` most frequent itemsets of a few baskets, mined in one task at a falling threshold.

    All there are if they are fewer.
    """
    item_type = sample.schema[ITEMS].dataType.elementType
    arrow_type = pa.list_(to_arrow_type(item_type))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(ITEMS, arrow_type), (WEIGHT, pa.int64())]))
        held, weights = (pa.concat_arrays(c.chunks or [pa.array([], c.type)]) for c in table.columns)
        rows = pa.RecordBatch.from_arrays([held, weights], [ITEMS, WEIGHT])
        holders = pc.value_counts(pc.list_flatten(held))
        items, known = holders.field("values"), np.asarray(holders.field("counts"))
        heaviest = int(np.asarray(weights).max(initial=1))
        least, best = max(len(rows) // 2, 1), []
        while True:
            # A single heavy basket can lift an item, so rows and weights both count here.
            often = items.filter(pa.array(known * heaviest >= least))
            found = []
            if least_length == 1:
                bitmaps = Bitmaps(rows, often)
                found += [(int(n), (item,)) for item, n in zip(often.to_pylist(), bitmaps.weigh(bitmaps.bits)) if n >= least]
            values = often.to_pylist()
            for first, last, counts in Bitmaps(rows, often).grow(least) if values else ():
                if len(first) + 1 >= least_length:
                    for at in np.flatnonzero(counts >= least):
                        found.append((int(counts[at]), (*(values[i] for i in first), values[last[at]])))
            best = heapq.nlargest(k, found)
            if len(found) >= k or least == 1:
                break
            least = max(int(least * 0.7), 1)
        yield pa.RecordBatch.from_arrays([pa.array([sorted(x) for _, x in best], arrow_type)], [ITEMS])

    found = in_one_task(sample).mapInArrow(mine, f"{ITEMS} array<{item_type.simpleString()}>")
    return found


def top_itemsets(baskets: DataFrame, k: int, least_length: int = 1, sample_baskets: int = SAMPLE_BASKETS) -> DataFrame:
    """The ``k`` most frequent itemsets of at least ``least_length`` items: ``rank`` from 1, ``items``, ``freq``.

    Of equally frequent ones the shorter goes first, then the one with the smaller items. If the
    baskets hold fewer such itemsets, all are given. ``baskets`` is a basket table; the sample of
    ``sample_baskets`` rows only sets the threshold.
    """
    if k < 1 or least_length < 1:
        raise ValueError(f"k and the least length must be at least 1, got {k!r} and {least_length!r}")
    baskets = keep(baskets.where(F.size(ITEMS) > 0))
    rows = baskets.count()
    while True:
        sample = baskets if sample_baskets >= rows else baskets.sample(sample_baskets / rows, 1)
        counts = count_itemsets(baskets, best_in_sample(sample, k, least_length))
        found, least = counts.agg(F.count(F.lit(1)), F.min("freq")).first()
        if found >= k or sample_baskets >= rows:
            break
        sample_baskets *= 4
    itemsets = mine_by_sample(baskets, 0.0, min_count=least if found >= k else 1)
    order = [F.desc("freq"), F.size(ITEMS), ITEMS]
    best = itemsets.where(F.size(ITEMS) >= least_length).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), ITEMS, "freq")
