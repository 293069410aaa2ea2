"""Sequences that many histories contain, each item at a later step than the one before.

Sequences grow by one item at a time. For each frequent one, a task looks up where each of
its histories has contained it at the earliest, and which items still follow. So all items
are tested at once, histories are never shuffled, and tasks send sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import check_support
from basketry.plans.context import cut_lineage

# Sequences that are extended in one pass, as every task holds their list.
MAX_EXTENDED = 50_000
_CELLS = 1 << 24


def _later_steps(steps: pa.Array, items: pa.Array) -> np.ndarray:
    """For each history, step number and item: the next step that has it.

    Steps count from 1 and 0 is the start. What no step has comes after the last one, at a
    number that all histories share and from which nothing follows.
    """
    lengths = np.asarray(pc.list_value_length(steps), np.int64)
    end = int(lengths.max(initial=0)) + 1
    history = np.repeat(np.arange(len(steps)), lengths)
    step = np.arange(len(history)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    sets = pc.list_flatten(steps)
    item = pc.index_in(pc.list_flatten(sets), value_set=items)
    known, parent = np.asarray(pc.is_valid(item)), np.asarray(pc.list_parent_indices(sets))
    later = np.full((len(steps), end + 1, len(items)), end, np.int32)
    at = parent[known]
    # An item of step s follows step s - 1; what follows a step also follows those before it.
    later[history[at], step[at] - 1, np.asarray(item.drop_null())] = step[at]
    for s in range(end - 1, -1, -1):
        np.minimum(later[:, s], later[:, s + 1], out=later[:, s])
    return later


def _follow(later: np.ndarray, sequences: list[list[int]], totals: np.ndarray) -> None:
    """Add to ``totals``, for each sequence and item, the histories that have the item after the sequence."""
    rows, end = np.arange(len(later)), later.shape[1] - 1
    path, places = [], [(rows, np.zeros(len(later), np.int64))]
    for number, sequence in enumerate(sequences):
        same = 0
        while same < len(path) and path[same] == sequence[same]:
            same += 1
        del path[same:], places[same + 1 :]
        for item in sequence[same:]:
            held, at = places[-1]
            after = later[held, at, item]
            found = after < end
            path.append(item)
            places.append((held[found], after[found]))
        held, at = places[-1]
        totals[number] += np.count_nonzero(later[held, at] < end, axis=0)


def _extended(histories: DataFrame, sequences: list[list], items: list) -> DataFrame:
    """``sequence`` with each item that follows it somewhere, and in how many histories it does."""
    item_type = histories.schema["steps"].dataType.elementType.elementType.simpleString()
    number = {item: k for k, item in enumerate(items)}
    # In order, so that neighbours share the search for what they start with.
    numbered = sorted([number[item] for item in sequence] for sequence in sequences)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(numbered), len(items)), np.int64)
        for rows in batches:
            steps, at = rows.column(0), 0
            values = pa.array(items, steps.type.value_type.value_type)
            lengths = np.asarray(pc.list_value_length(steps), np.int64) + 2
            while at < len(steps):
                longest = np.maximum.accumulate(lengths[at:])
                fits = longest * np.arange(1, len(longest) + 1) * len(items) <= _CELLS
                size = max(int(np.count_nonzero(fits)), 1)
                _follow(_later_steps(steps.slice(at, size), values), numbered, totals)
                at += size
        first, last = np.nonzero(totals)
        for k in range(0, len(first), 50_000):
            part = slice(k, k + 50_000)
            columns = [first[part].astype(np.int32), last[part].astype(np.int32), totals[first[part], last[part]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "last", "histories"])

    slots = histories.sparkSession.sparkContext.defaultParallelism
    sums = histories.select("steps").coalesce(slots).mapInArrow(count, "first int, last int, histories bigint")
    sums = sums.groupBy("first", "last").agg(F.sum("histories").cast("long").alias("histories"))
    spark = histories.sparkSession
    names = [(k, [items[i] for i in sequence]) for k, sequence in enumerate(numbered)]
    firsts = spark.createDataFrame(names, f"first int, sequence array<{item_type}>")
    lasts = spark.createDataFrame(list(enumerate(items)), f"last int, item {item_type}")
    return sums.join(firsts, "first").join(lasts, "last").select("sequence", "item", "histories")


def frequent_sequences(histories: DataFrame, min_support: float) -> DataFrame:
    """Every sequence that at least ceil(min_support * N) histories contain.

    ``histories`` has one row each with ``steps``, the item sets in the order of time. Result:
    ``sequence``, ``histories`` that contain it, and ``confidence``, the share of the histories
    with all but its last item that go on to the last one; null for a single item. A sequence
    can name an item repeatedly. Histories with null or empty steps count, but contain nothing there.
    """
    no_sets = F.expr("filter(transform(coalesce(steps, array()), s -> array_compact(s)), s -> size(s) > 0)")
    histories = cut_lineage(histories.select(no_sets.alias("steps")), "histories")
    least = max(math.ceil(check_support(min_support) * float(histories.count())), 1)
    held = histories.select(F.explode(F.array_distinct(F.flatten("steps"))).alias("item"))
    singles = held.groupBy("item").agg(F.count(F.lit(1)).alias("histories")).where(F.col("histories") >= least)
    no_share = F.lit(None).cast("double").alias("confidence")
    level = cut_lineage(singles.select(F.array("item").alias("sequence"), "histories", no_share), "sequences")
    items = sorted(r["sequence"][0] for r in level.select("sequence").collect())
    found, size = level, len(items)
    while size:
        passes = -(-size // MAX_EXTENDED)
        longer = None
        for k in range(passes):
            block = level.where(F.pmod(F.xxhash64("sequence"), F.lit(passes)) == k)
            listed = [r["sequence"] for r in block.select("sequence").collect()]
            if listed:
                more = _extended(histories, listed, items).where(F.col("histories") >= least)
                longer = more if longer is None else longer.unionByName(more)
        before = level.select("sequence", F.col("histories").alias("before"))
        level = cut_lineage(
            longer.join(before, "sequence").select(
                F.concat("sequence", F.array("item")).alias("sequence"),
                "histories",
                (F.col("histories") / F.col("before")).alias("confidence"),
            ),
            "sequences",
        )
        found, size = found.unionByName(level), level.count()
    return found
