"""Readers that turn the stored tables into basket and profile tables.

Feeds repeat baskets when a delivery is retried; every reader here reduces
its input to one row per basket or profile before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.sets import item_set, item_set_of
from basketry.operators.baskets import ITEMS, WEIGHT, split_by_weight


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def earliest_present(column: str, order: str = "landed_at") -> Column:
    """Aggregate: the value of ``column`` from the earliest delivery that carries one.

    Deliveries of a basket should agree; a delivery with a missing (null)
    value does not erase the value another delivery brings. Null only when no
    delivery has a value.
    """
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order)))


def feed_baskets(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One basket per ``basket_id``: its set of non-null items, weight 1.

    Each column takes its earliest landed non-null value, so the result never
    depends on partitioning or delivery order. A null or empty item list is
    an empty basket.
    """
    first = feed.groupBy("basket_id").agg(
        *[earliest_present(k).alias(k) for k in keep], earliest_present(ITEMS).alias("_items")
    )
    return first.select("basket_id", *keep, item_set("_items").alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT))


def feed_rows_as_baskets(feed: DataFrame) -> DataFrame:
    """Every delivered row as its own basket (re-deliveries count again)."""
    return feed.select(item_set(ITEMS).alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT))


def snapshot_profiles(snapshot: DataFrame) -> DataFrame:
    """One profile per ``profile_id``: the set of its non-null items."""
    one = snapshot.select("profile_id", "items").dropDuplicates(["profile_id"])
    return one.select("profile_id", item_set(ITEMS).alias(ITEMS))


def batch_baskets(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted baskets from pre-counted batches, and the rows set aside.

    A row with a null, zero or negative weight is not a basket; it goes to the
    quarantine as it came.
    """
    good, bad = split_by_weight(batches, "weight")
    baskets = good.select(item_set(ITEMS).alias(ITEMS), F.col("weight").cast("long").alias(WEIGHT))
    return baskets, bad


def string_baskets(df: DataFrame, key: list[str], items: str) -> DataFrame:
    """Basket table keyed by ``key`` with string items collected per key."""
    grouped = df.groupBy(*key).agg(F.collect_set(items).alias("_items"))
    return grouped.select(*key, item_set_of("_items", "string").alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT))
