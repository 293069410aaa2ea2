"""Frequent itemset mining as a sequence of Spark aggregations.

The miner grows itemsets one item at a time over *projected databases*, the
same decomposition parallel FP-growth uses, but every step is a DataFrame
operation, so no group of baskets is ever gathered into one task:

1. Items are counted (map-side partial aggregation) and ranked, rank 0 being
   the most frequent; each basket becomes the ascending ranks of its frequent
   items and equal encoded baskets are compacted into weighted rows.
2. Level 1 holds, for every basket and each of its ranks ``a``, the ranks
   before ``a``: the conditional base of pattern ``[a]``.
3. At each level, the rows ``(pattern, prefix, weight)`` are exploded by
   prefix item ``r`` and summed per ``(pattern, r)``; sums at or above the
   threshold are the frequent itemsets ``pattern + [r]``. Prefixes are then cut
   down to the pattern's frequent extensions (an infrequent item can never
   join a frequent superset), re-projected on each extension, compacted, and
   checkpointed to cut lineage before the next level.

Patterns grow from their rarest item (the *anchor*) towards more frequent
ones, so an anchor predicate selects a disjoint part of the result: mining
shard ``g`` keeps the itemsets whose anchor rank is ``g`` modulo the shard
count. Weights make pre-counted baskets cost one row. Optional group columns
mine every group (source file, month, ...) independently with its own
threshold, in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import (
    ITEMS,
    WEIGHT,
    check_partitions,
    check_support,
    encode_baskets,
    frequent_items,
    rank_items,
    thresholds,
)
from basketry.operators.sampled_mining import mine_by_sample
from basketry.plans.context import cut_lineage, keep


@dataclass
class Mined:
    """Everything one mining run produces, per group when groups are used.

    ``limits``: n_baskets and min_count. ``ranked``: item, freq, rank.
    ``ranked_itemsets``: ranks (ascending) and freq of every frequent itemset.
    """

    by: tuple[str, ...]
    limits: DataFrame
    ranked: DataFrame
    ranked_itemsets: DataFrame
    count: int | None = None

    def itemsets(self) -> DataFrame:
        """Itemsets as item ids, ascending, with their counts."""
        decoded = decode_itemsets(self.ranked_itemsets, self.ranked, self.by)
        return decoded.select(*self.by, F.array_sort(ITEMS).alias(ITEMS), "freq")


def _with_min_count(df: DataFrame, limits: DataFrame, by: Sequence[str], scalar: int | None) -> DataFrame:
    if scalar is not None:
        return df.withColumn("min_count", F.lit(scalar).cast("long"))
    return df.join(limits.select(*by, "min_count"), list(by))


def mine(
    baskets: DataFrame,
    min_support: float,
    *,
    by: Sequence[str] = (),
    key: Sequence[str] | None = None,
    anchor: Callable[[Column], Column] | None = None,
    num_partitions: int | None = None,
    budget: int | None = None,
    at_least: int = 1,
) -> Mined:
    """Mine a basket table (``items`` sets, ``weight``) level by level.

    ``key`` names columns identifying each basket row; without it a row id is
    generated and the table is checkpointed so the id stays stable if tasks
    are retried. ``anchor`` is a predicate on the anchor rank that restricts
    the result to the itemsets whose rarest item satisfies it. With a
    ``budget``, the running itemset count is tracked and mining stops as soon
    as it passes the budget; ``count`` is then None, else the exact count.
    ``at_least`` is a count that itemsets need however few baskets there are.
    """
    s = check_support(min_support)
    parts = check_partitions(num_partitions)
    by = tuple(by)
    if key is None:
        baskets = cut_lineage(baskets.withColumn("_basket", F.monotonically_increasing_id()))
        key = ("_basket",)
    else:
        baskets = keep(baskets)
    limits = thresholds(baskets, s, by)
    if at_least > 1:
        limits = limits.withColumn("min_count", F.greatest("min_count", F.lit(at_least).cast("long")))
    limits = cut_lineage(limits, "thresholds")
    scalar = None
    if not by:
        (row,) = limits.select(F.greatest(F.col("min_count"), F.lit(1))).collect()
        scalar = int(row[0])
    ranked = cut_lineage(rank_items(frequent_items(baskets, s, by, limits), by), "ranks")

    encoded = encode_baskets(baskets, ranked, list(key), by).where(F.size("ranks") > 0)
    compacted = encoded.groupBy(*by, "ranks").agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))
    if parts:
        compacted = compacted.repartition(parts)

    keep_anchor = (lambda c: F.lit(True)) if anchor is None else anchor
    singles = ranked.where(keep_anchor(F.col("rank"))).select(
        *by, F.array(F.col("rank")).alias("ranks"), F.col("freq").cast("long").alias("freq")
    )
    results = [singles]
    running = singles.count() if budget is not None else None
    if running is not None and running > budget:
        return Mined(by, limits, ranked, singles, None)

    # Level 1: conditional bases of single-item patterns, pattern kept descending.
    rows = (
        compacted.select(*by, F.posexplode("ranks").alias("pos", "anchor"), F.col("ranks").alias("_r"), WEIGHT)
        .where(keep_anchor(F.col("anchor")) & (F.col("pos") > 0))
        .select(*by, F.array("anchor").alias("pattern"), F.slice("_r", 1, F.col("pos")).alias("prefix"), WEIGHT)
        .groupBy(*by, "pattern", "prefix")
        .agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))
    )
    rows = cut_lineage(rows, "level")
    while True:
        counts = (
            rows.select(*by, "pattern", F.explode("prefix").alias("item"), WEIGHT)
            .groupBy(*by, "pattern", "item")
            .agg(F.sum(WEIGHT).cast("long").alias("freq"))
        )
        frequent = _with_min_count(counts, limits, by, scalar).where(F.col("freq") >= F.col("min_count"))
        frequent = cut_lineage(frequent.select(*by, "pattern", "item", "freq"), "frequent")
        found = frequent.count()
        if found == 0:
            break
        if running is not None:
            running += found
            if running > budget:
                return Mined(by, limits, ranked, singles, None)
        results.append(
            frequent.select(
                *by, F.reverse(F.concat("pattern", F.array("item"))).alias("ranks"), "freq"
            )
        )
        allowed = frequent.groupBy(*by, "pattern").agg(F.collect_list("item").alias("allowed"))
        projected = (
            rows.join(allowed, [*by, "pattern"])
            .select(
                *by,
                "pattern",
                F.array_sort(F.array_intersect("prefix", "allowed")).alias("prefix"),
                WEIGHT,
            )
            .where(F.size("prefix") > 1)
            .select(*by, "pattern", F.posexplode("prefix").alias("pos", "item"), F.col("prefix").alias("_p"), WEIGHT)
            .where(F.col("pos") > 0)
            .select(
                *by,
                F.concat("pattern", F.array("item")).alias("pattern"),
                F.slice("_p", 1, F.col("pos")).alias("prefix"),
                WEIGHT,
            )
            .groupBy(*by, "pattern", "prefix")
            .agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))
        )
        if parts:
            projected = projected.repartition(parts, *by, "pattern", "prefix")
        rows = cut_lineage(projected, "level")

    ranked_itemsets = results[0]
    for part in results[1:]:
        ranked_itemsets = ranked_itemsets.unionByName(part)
    return Mined(by, limits, ranked, ranked_itemsets, running)


def _mine_with_fpgrowth(baskets: DataFrame, min_support: float, num_partitions: int | None) -> DataFrame:
    """Spark MLlib's parallel FP-growth on unit-weight baskets, for cross-checking."""
    from pyspark.ml.fpm import FPGrowth

    (heaviest,) = baskets.agg(F.coalesce(F.max(WEIGHT), F.lit(1))).collect()[0]
    if heaviest != 1:
        raise ValueError("the fpgrowth strategy needs one row per basket (all weights 1)")
    params = {"itemsCol": ITEMS, "minSupport": float(min_support)}
    if num_partitions:
        params["numPartitions"] = int(num_partitions)
    model = FPGrowth(**params).fit(baskets.select(ITEMS))
    return model.freqItemsets.select(F.array_sort(ITEMS).alias(ITEMS), F.col("freq").cast("long").alias("freq"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    *,
    by: Sequence[str] = (),
    key: Sequence[str] | None = None,
    num_partitions: int | None = None,
    strategy: str = "projection",
) -> DataFrame:
    """Every itemset held by at least ceil(min_support * N) baskets, with its count.

    N is the total weight of the basket table (per group with ``by``); items
    come back ascending. ``strategy='sample'`` mines a sample and confirms it in
    one pass over all baskets, the fastest way for tables without groups.
    ``strategy='fpgrowth'`` runs Spark MLlib instead, for unit-weight tables
    without groups.
    """
    check_support(min_support)
    parts = check_partitions(num_partitions)
    if strategy in ("fpgrowth", "sample") and by:
        raise ValueError(f"the {strategy} strategy does not mine groups")
    if strategy == "sample":
        return mine_by_sample(keep(baskets), min_support)
    if strategy == "fpgrowth":
        return _mine_with_fpgrowth(baskets, min_support, parts)
    if strategy != "projection":
        raise ValueError(f"unknown mining strategy {strategy!r}")
    return mine(baskets, min_support, by=by, key=key, num_partitions=parts).itemsets()


def decode_itemsets(
    ranked_itemsets: DataFrame, ranked: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Map rank arrays back to items, position by position.

    Returns ``ranks`` (as given), ``items`` (``items[i]`` has rank ``ranks[i]``)
    and ``freq``.
    """
    lookup = ranked.select(*by, "rank", F.col("item").alias("_item"))
    return (
        ranked_itemsets.select(*by, "ranks", "freq", F.posexplode("ranks").alias("pos", "rank"))
        .join(lookup, [*by, "rank"])
        .groupBy(*by, "ranks", "freq")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "_item"))).alias("_pairs"))
        .select(*by, "ranks", F.transform("_pairs", lambda p: p["_item"]).alias(ITEMS), "freq")
    )


def anchored_itemsets(
    baskets: DataFrame,
    min_support: float,
    shard: int,
    num_shards: int,
    *,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Frequent itemsets whose rarest item has rank ``shard`` modulo ``num_shards``.

    Only that shard's conditional bases are mined, so the shards' results are
    disjoint and together give every frequent itemset. Returns items
    (ascending), freq and the anchor item.
    """
    if not 0 <= shard < num_shards:
        raise ValueError("shard must lie in [0, num_shards)")
    mined = mine(
        baskets,
        min_support,
        key=key,
        anchor=lambda r: F.pmod(r, F.lit(num_shards)) == shard,
    )
    decoded = decode_itemsets(mined.ranked_itemsets, mined.ranked)
    return decoded.select(
        F.array_sort(ITEMS).alias(ITEMS),
        "freq",
        F.element_at(ITEMS, -1).alias("anchor"),
    )


def itemset_count(itemsets: DataFrame) -> DataFrame:
    """One row: the number of frequent itemsets."""
    return itemsets.agg(F.count(F.lit(1)).cast("long").alias("itemsets"))


def itemsets_per_length(itemsets: DataFrame) -> DataFrame:
    """Itemsets per length, plus a total row whose length is null."""
    return (
        itemsets.rollup(F.size(ITEMS).cast("int").alias("length"))
        .agg(F.count(F.lit(1)).cast("long").alias("itemsets"))
    )


def top_itemsets_per_item(itemsets: DataFrame, k: int) -> DataFrame:
    """For each item, the itemsets holding it whose count reaches its k-th largest count.

    Ties at the cut are all kept. The cut is found on the distinct counts per
    item, not on the itemsets themselves, so a hot item held by a large share
    of the itemsets never has them all sorted in one task.
    """
    from pyspark.sql import Window

    if k <= 0:
        raise ValueError("k must be positive")
    per_item = itemsets.select(F.explode(ITEMS).alias("item"), ITEMS, "freq")
    levels = per_item.groupBy("item", "freq").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item").orderBy(F.col("freq").desc())
    running = levels.withColumn(
        "above", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ).fillna({"above": 0})
    cut = running.where(F.col("above") < k).groupBy("item").agg(F.min("freq").alias("cut"))
    return (
        per_item.join(cut, "item")
        .where(F.col("freq") >= F.col("cut"))
        .select("item", ITEMS, "freq")
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets whose count drops with any further item; ``maximal`` if none with one more is frequent.

    They hold all that ``itemsets``, a complete mining result, says: an itemset's count is
    the highest among the closed ones that contain it. Items are ascending.
    """
    smaller = itemsets.where(F.size(ITEMS) > 1).select(ITEMS, "freq", F.explode(ITEMS).alias("_left_out"))
    larger = (
        smaller.select(F.array_remove(ITEMS, F.col("_left_out")).alias(ITEMS), "freq")
        .groupBy(ITEMS)
        .agg(F.max("freq").alias("_larger"))
    )
    return (
        itemsets.join(larger, ITEMS, "left")
        .where(F.col("_larger").isNull() | (F.col("_larger") < F.col("freq")))
        .select(ITEMS, "freq", F.col("_larger").isNull().alias("maximal"))
    )


def diff_itemsets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Itemsets frequent in either result whose presence or count differs.

    ``freq_a`` and ``freq_b`` are null where the itemset is not frequent.
    """
    left = a.select(ITEMS, F.col("freq").alias("freq_a"))
    right = b.select(ITEMS, F.col("freq").alias("freq_b"))
    return left.join(right, ITEMS, "full_outer").where(~F.col("freq_a").eqNullSafe(F.col("freq_b")))
