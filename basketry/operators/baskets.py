"""Basket-level operators: thresholds, item counts, ranks, encoding, sharding, compaction.

A *basket table* has an ``items`` column holding each basket as a set
(distinct, ascending, no nulls) and a ``weight`` column counting how many
identical baskets the row stands for. Optional *group* columns (``by``) make
every operator work per group, for instance per source file or per month, with
its own basket count and threshold.

Ranks follow the miner's dictionary: rank 0 is the item held by the most
baskets, equal counts are broken by the smaller item, and ranks are dense.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sets import item_set

ITEMS = "items"
WEIGHT = "weight"


def check_support(min_support: float) -> float:
    """Reject a minimum support outside [0, 1]."""
    if min_support is None or not (0.0 <= float(min_support) <= 1.0):
        raise ValueError(f"minimum support must lie in [0, 1], got {min_support!r}")
    return float(min_support)


def check_partitions(num_partitions: int | None) -> int | None:
    """Reject a negative partition count; 0 means 'use the input's partitioning'."""
    if num_partitions is None:
        return None
    if int(num_partitions) < 0:
        raise ValueError(f"partition count must not be negative, got {num_partitions!r}")
    return int(num_partitions) or None


def as_basket_table(
    df: DataFrame,
    items: str = ITEMS,
    weight: str | None = None,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalise ``df`` into a basket table: ``by``, ``keep``, ``items`` as a set, ``weight``.

    Rows whose weight is null or not positive are not baskets and are left out;
    use :func:`split_by_weight` to keep them aside as a quarantine.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    out = df.select(*by, *keep, item_set(items).alias(ITEMS), w.alias(WEIGHT))
    if weight is not None:
        out = out.where(F.col(WEIGHT) > 0)
    return out


def split_by_weight(df: DataFrame, weight: str = WEIGHT) -> tuple[DataFrame, DataFrame]:
    """Split rows into (positive weight, quarantined null/zero/negative weight)."""
    ok = F.coalesce(F.col(weight) > 0, F.lit(False))
    return df.where(ok), df.where(~ok)


def thresholds(baskets: DataFrame, min_support: float, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_baskets`` (total weight) and ``min_count`` = ceil(s * n) in doubles."""
    s = check_support(min_support)
    return (
        baskets.groupBy(*by)
        .agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("n_baskets"))
        .withColumn("min_count", F.ceil(F.lit(s).cast("double") * F.col("n_baskets").cast("double")).cast("long"))
    )


def support_threshold(baskets: DataFrame, min_support: float, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets and derive the minimum count an itemset needs to be frequent.

    Baskets with no item, or only infrequent ones, still count. The threshold
    is computed in 64-bit floating point, so 0.07 of 100 baskets is 8.
    """
    return thresholds(baskets, min_support, by)


def _join_thresholds(df: DataFrame, limits: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return df.join(limits.select(*by, "min_count"), list(by))
    # A single threshold row: attach it as a scalar subquery-free literal.
    (row,) = limits.select("min_count").collect()
    return df.withColumn("min_count", F.lit(max(int(row[0]), 1)).cast("long"))


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted basket count of every item; partial aggregation happens map-side."""
    return (
        baskets.select(*by, F.explode(ITEMS).alias("item"), WEIGHT)
        .groupBy(*by, "item")
        .agg(F.sum(WEIGHT).cast("long").alias("freq"))
    )


def frequent_items(
    baskets: DataFrame, min_support: float, by: Sequence[str] = (), limits: DataFrame | None = None
) -> DataFrame:
    """Items held by at least the threshold number of baskets, with their counts."""
    limits = thresholds(baskets, min_support, by) if limits is None else limits
    counted = _join_thresholds(item_counts(baskets, by), limits, by)
    return counted.where(F.col("freq") >= F.greatest(F.col("min_count"), F.lit(1))).select(*by, "item", "freq")


def rank_items(freq_items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number frequent items from 0 by falling count, then ascending item.

    The input holds only frequent items, at most (item occurrences / threshold)
    rows per group, so the ordered window stays small even without groups.
    """
    order = Window.partitionBy(*by).orderBy(F.col("freq").desc(), F.col("item").asc())
    return freq_items.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))


def encode_baskets(
    baskets: DataFrame,
    ranked: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Replace each basket's items by the ascending ranks of its frequent items.

    Items are exploded, looked up in the rank dictionary and regrouped per basket
    ``key``. With ``keep_empty`` a basket without any frequent item keeps a row
    with an empty array; otherwise it is dropped, as mining does not need it.
    """
    exploded = baskets.select(*by, *key, WEIGHT, F.explode_outer(ITEMS).alias("item"))
    lookup = ranked.select(*by, "item", "rank")
    how = "left" if keep_empty else "inner"
    joined = exploded.join(lookup, [*by, "item"], how)
    out = joined.groupBy(*by, *key).agg(
        F.array_sort(F.collect_list("rank")).alias("ranks"),
        F.first(WEIGHT).alias(WEIGHT),
    )
    return out


def compact_baskets(baskets: DataFrame, items: str = ITEMS, by: Sequence[str] = ()) -> DataFrame:
    """Collapse equal baskets into one row whose weight is the sum of theirs."""
    return baskets.groupBy(*by, items).agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))


def merge_baskets(*tables: DataFrame) -> DataFrame:
    """Bag union of weighted basket tables: equal sets add their weights."""
    first, *rest = tables
    union = first.select(ITEMS, WEIGHT)
    for t in rest:
        union = union.unionByName(t.select(ITEMS, WEIGHT))
    return compact_baskets(union)


def _last_position_in_shard(ranks: Column, shard: Column, num_shards: int) -> Column:
    """1-based position of the last rank of ``ranks`` that falls in ``shard``."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(ranks)),
        F.lit(0),
        lambda acc, i: F.when(F.pmod(F.element_at(ranks, i), F.lit(num_shards)) == shard, i).otherwise(acc),
    )


def shard_baskets(encoded: DataFrame, num_shards: int, ranks: str = "ranks", keep: Sequence[str] = ()) -> DataFrame:
    """One prefix per shard present in each encoded basket.

    The shard of rank ``r`` is ``r mod num_shards``. For each shard among a
    basket's ranks the prefix runs from its first rank through the last rank of
    that shard, so each shard can mine the itemsets it anchors on its own. The
    work is a per-row array expression: no shuffle.
    """
    if num_shards <= 0:
        raise ValueError("the number of shards must be positive")
    r = F.col(ranks)
    shards = F.array_distinct(F.transform(r, lambda x: F.pmod(x, F.lit(num_shards))))
    per_shard = F.transform(
        shards,
        lambda g: F.struct(
            g.cast("int").alias("shard"),
            F.slice(r, 1, _last_position_in_shard(r, g, num_shards)).alias("prefix"),
        ),
    )
    return encoded.select(*keep, F.explode(per_shard).alias("p")).select(*keep, "p.shard", "p.prefix")


def compact_prefixes(prefixes: DataFrame, weight: str | None = None) -> DataFrame:
    """Collapse equal (shard, prefix) rows into weighted rows, each shard's miner input."""
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    return prefixes.groupBy("shard", "prefix").agg(F.sum(w).cast("long").alias(WEIGHT))


def conditional_bases(encoded: DataFrame, ranks: str = "ranks", by: Sequence[str] = ()) -> DataFrame:
    """For every rank in a basket, the ranks before it, counted over baskets.

    One row per distinct (rank, prefix) with the total weight of baskets giving
    it; the prefix holds the more frequent items seen with that item and may be
    empty. For each rank the weights add up to that item's count.
    """
    return (
        encoded.select(*by, F.posexplode(ranks).alias("pos", "rank"), F.col(ranks).alias("_ranks"), WEIGHT)
        .select(*by, "rank", F.slice("_ranks", 1, F.col("pos")).alias("prefix"), WEIGHT)
        .groupBy(*by, "rank", "prefix")
        .agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))
    )
