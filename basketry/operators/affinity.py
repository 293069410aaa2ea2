"""Pairs of items that belong together, also where both are rare.

Pairs are counted by themselves, far below the support at which mining all itemsets would
still end. A hot item's pairs are spread by their other item, and only its best partners
are ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.baskets import WEIGHT, encode_baskets, frequent_items, rank_items, thresholds
from basketry.plans.context import cut_lineage, keep


def pair_counts(encoded: DataFrame) -> DataFrame:
    """How many baskets hold each pair of ranks: ``first`` < ``second`` and ``baskets``.

    Equal encoded baskets are merged first, and pairs are summed up before the shuffle.
    """
    merged = encoded.where(F.size("ranks") > 1).groupBy("ranks").agg(F.sum(WEIGHT).alias(WEIGHT))
    firsts = merged.select(F.posexplode("ranks").alias("_at", "first"), "ranks", WEIGHT)
    later = F.slice("ranks", F.col("_at") + 2, F.size("ranks"))
    pairs = firsts.select("first", F.explode(later).alias("second"), WEIGHT)
    return pairs.groupBy("first", "second").agg(F.sum(WEIGHT).cast("long").alias("baskets"))


def bought_together(baskets: DataFrame, min_support: float, k: int, key: Sequence[str]) -> DataFrame:
    """For each item its ``k`` best partners: ``item``, ``rank`` from 1, ``partner``, ``baskets``, ``strength``.

    A pair needs ceil(min_support * N) baskets that hold both. A partner belongs with an item if
    it is more common among the item's baskets than among all. The strength is the share of the
    partner's baskets that hold the item too; of equally strong partners the smaller goes first.
    ``key`` names the columns that tell baskets apart.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    baskets = keep(baskets)
    limits = thresholds(baskets, min_support)
    n_baskets, least = limits.select("n_baskets", "min_count").first()
    items = cut_lineage(rank_items(frequent_items(baskets, min_support, limits=limits)), "ranks")
    pairs = pair_counts(encode_baskets(baskets, items, key)).where(F.col("baskets") >= F.lit(max(least, 1)))
    pairs = cut_lineage(pairs, "pairs")
    both_ways = pairs.unionByName(pairs.select(F.col("second").alias("first"), F.col("first").alias("second"), "baskets"))
    item = items.select(F.col("rank").alias("first"), "item", F.col("freq").alias("_item_n"))
    partner = items.select(F.col("rank").alias("second"), F.col("item").alias("partner"), F.col("freq").alias("_partner_n"))
    scored = (
        both_ways.join(item, "first")
        .join(partner, "second")
        .where(F.col("baskets") / F.col("_item_n") > F.col("_partner_n") / F.lit(float(n_baskets)))
        .withColumn("strength", F.col("baskets") / F.col("_partner_n"))
    )
    order = Window.partitionBy("item").orderBy(F.desc("strength"), "partner")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item", "rank", "partner", "baskets", "strength")
