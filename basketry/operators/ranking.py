"""Global ranking without funnelling every row through one task.

A window ordered over the whole table runs in a single partition. Instead the
distinct sort keys are range-partitioned by a distributed sort, each partition
counts its rows, a prefix sum over the (few) partition totals gives each
partition its offset, and a row's rank is that offset plus its place within
its partition. Equal keys always land in the same range partition, so ties
share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage


def competition_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows whose key sorts strictly before this row's.

    ``keys`` are the columns that define ties and ``order`` their sort order.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ordered = cut_lineage(groups.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    totals = ordered.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked_keys = (
        ordered.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(offsets, "_part")
        .select(*keys, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias(name))
    )
    return df.join(ranked_keys, list(keys)).select(*df.columns, name)
