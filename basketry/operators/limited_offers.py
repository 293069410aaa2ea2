"""One recommendation per profile, while no item goes to more than its share of the profiles.

The best pairs of profile and item win, as if all pairs were gone through from the best down.
That takes no pass over all pairs one by one: each profile asks for its best item, an item
that too many ask for keeps the best of them, and the others ask for their next. Both sides
rank pairs alike, so this ends with the same pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.best_first import list_candidates
from basketry.operators.ranking import competition_rank
from basketry.operators.recommend import undominated_rules
from basketry.plans.context import cut_lineage


def _best_open(full: dict) -> Column:
    """A profile's first candidate whose item is not given to better pairs only.

    ``full`` has the last pair that each full item keeps. Full items are few: each holds its
    whole share of the profiles.
    """

    def is_open(candidate: Column) -> Column:
        closed = F.lit(False)
        for item, (falling, profile) in full.items():
            worse = (candidate["falling"] > F.lit(falling)) | (
                (candidate["falling"] == F.lit(falling)) & (F.col("profile_id") > F.lit(profile))
            )
            closed = closed | ((candidate["item"] == F.lit(item)) & worse)
        return ~closed

    return F.get(F.filter("candidates", is_open), F.lit(0))


def recommend_within_limits(profiles: DataFrame, rules: DataFrame, max_share: float) -> DataFrame:
    """``profile_id``, ``rec`` and its ``confidence``; no item goes to more than ceil(max_share * profiles).

    Every consequent of an applicable rule is a candidate, at its highest confidence. Of all
    pairs of profile and candidate, those of higher confidence go first, then those of the
    smaller item, then those of the smaller profile_id. A profile whose candidates are all given
    away has nulls. With a share of 1 this recommends what :func:`recommend` does.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, got {max_share!r}")
    lists = cut_lineage(list_candidates(profiles, undominated_rules(rules)), "candidates")
    limit = math.ceil(max_share * float(lists.count()))
    full: dict = {}
    while True:
        asked = lists.select("profile_id", _best_open(full).alias("best")).select("profile_id", "best.*")
        crowded = asked.where(F.col("item").isNotNull()).groupBy("item").count().where(F.col("count") > limit)
        crowds = sorted(tuple(r) for r in crowded.collect())
        if not crowds:
            return asked.select("profile_id", F.col("item").alias("rec"), (-F.col("falling")).alias("confidence"))
        last, before = [], 0
        for _, n in crowds:
            last.append(before + limit)
            before += n
        order = ["item", "falling", "profile_id"]
        rivals = asked.where(F.col("item").isin([item for item, _ in crowds])).select(*order)
        ranked = competition_rank(rivals, order, [F.col(c) for c in order])
        for r in ranked.where(F.col("rank").isin(last)).collect():
            full[r["item"]] = (r["falling"], r["profile_id"])
