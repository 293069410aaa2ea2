"""Sets of items that bring much value, though few baskets may hold them.

A set's value can rise or fall as it grows, so it can't end the search by itself. What can
is a bound: the set's own value and that of all later items in the baskets that hold it.
No larger set that starts with it brings more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import check_support
from basketry.plans.context import cut_lineage

# Sums of doubles depend a little on their order; the bound must not lose a set to that.
_ROUNDING = 1e-9


def _worth(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0.0), lambda total, entry: total + entry["value"])


def valuable_sets(rows: DataFrame, min_share: float) -> DataFrame:
    """Every set of items that brings at least ``min_share`` of all value.

    ``rows`` has ``basket``, ``item`` and ``value``, which is above 0. A set's value is summed
    over the baskets that hold all of it, from its own items. Result: ``items`` (ascending),
    ``baskets``, ``value`` and ``share``.
    """
    share = check_support(min_share)
    worth = rows.groupBy("basket", "item").agg(F.sum("value").alias("value"))
    (total,) = rows.agg(F.sum("value")).first()
    least = F.lit(share * (total or 0.0))
    entries = F.array_sort(F.collect_list(F.struct("item", "value")))
    whole = worth.groupBy("basket").agg(entries.alias("later"))
    nothing = F.transform(F.slice("later", 1, 0), lambda entry: entry["item"])
    level = whole.select(nothing.alias("items"), F.lit(0.0).alias("value"), "later")
    found = None
    while True:
        # Each row is one basket's part in one set; it grows by each of the later items.
        grown = level.select("items", "value", "later", F.posexplode("later").alias("at", "entry")).select(
            F.concat("items", F.array("entry.item")).alias("items"),
            (F.col("value") + F.col("entry.value")).alias("value"),
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"),
        )
        grown = cut_lineage(grown, "grown")
        sums = grown.groupBy("items").agg(
            F.count(F.lit(1)).alias("baskets"),
            F.sum("value").alias("value"),
            F.sum(F.col("value") + _worth(F.col("later"))).alias("bound"),
        )
        sums = cut_lineage(sums.where(F.col("bound") >= least * (1 - _ROUNDING)), "sets")
        good = sums.where(F.col("value") >= least).select(
            "items", "baskets", "value", (F.col("value") / F.lit(total or 1.0)).alias("share")
        )
        found = good if found is None else found.unionByName(good)
        if sums.isEmpty():
            return found
        level = grown.where(F.size("later") > 0).join(sums.select("items"), "items", "left_semi")
