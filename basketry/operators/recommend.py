"""Scoring profiles against rules: the set-containment join and its arg-max.

A rule applies to a profile when the profile holds its whole antecedent and
lacks its consequent. Rather than pairing every profile with every rule, each
rule is keyed on one antecedent item, the one held by the fewest profiles,
and equi-joined to the profiles' exploded items: a (profile, rule) pair meets
at most once and only when the rarest antecedent item is present. Rules whose
antecedent holds an item no profile has are dropped before the join.

The best applicable rule has the highest confidence, then the smallest
consequent. It is found with ``min(struct(-confidence, consequent))``, which
Spark aggregates partially before the shuffle, so no profile's candidate list
is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.functions.sets import size_band
from basketry.operators.best_first import list_candidates, recommend_best_first
from basketry.plans.context import keep


def rule_vocabulary(rules: DataFrame) -> DataFrame:
    """Every item some rule mentions, in its antecedent or as its consequent."""
    antecedent_items = rules.select(F.explode("antecedent").alias("item"))
    return antecedent_items.unionByName(rules.select(F.col("consequent").alias("item"))).distinct()


def restrict_profiles(profiles: DataFrame, rules: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Cut each profile down to the items some rule mentions.

    Whether a rule applies depends only on the profile's items inside the
    rule's own items, so the rest can go. Long profiles (documents with
    thousands of distinct words) shrink to a few frequent items, which makes
    every containment test cheap. Each profile keeps its row, possibly with
    an empty set.
    """
    vocab = rule_vocabulary(rules).withColumn("_known", F.lit(True))
    exploded = profiles.select("profile_id", *keep_columns, F.explode_outer("items").alias("item"))
    known = exploded.join(vocab, "item", "left")
    return known.groupBy("profile_id", *keep_columns).agg(
        F.array_sort(F.collect_list(F.when(F.col("_known"), F.col("item")))).alias("items")
    )


def spread_profiles(profiles: DataFrame) -> DataFrame:
    """Hash-partition profiles by ``profile_id`` into the session's shuffle partition count.

    Restricted profiles are small in bytes but costly to score, so adaptive
    execution would coalesce them into a few tasks; an explicit partition
    count keeps the scoring spread, and the later per-profile aggregate reuses
    this partitioning without another shuffle.
    """
    spark = profiles.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        n = spark.sparkContext.defaultParallelism
    return profiles.repartition(max(n, 1), "profile_id")


def undominated_rules(rules: DataFrame) -> DataFrame:
    """Leave out rules that never decide a recommendation.

    A rule is left out if the same consequent follows with at least its confidence
    once one item is taken from its antecedent: wherever the longer rule applies, the
    shorter one does too. Antecedents are ascending, as rules come from mining.
    """
    rules = keep(rules.select("antecedent", "consequent", "confidence"))
    shorter = rules.select(
        F.col("antecedent").alias("_antecedent"), "consequent", F.col("confidence").alias("_confidence")
    )
    dominated = (
        rules.where(F.size("antecedent") > 1)
        .select("*", F.explode("antecedent").alias("_left_out"))
        .withColumn("_antecedent", F.array_remove("antecedent", F.col("_left_out")))
        .join(shorter, ["_antecedent", "consequent"])
        .where(F.col("_confidence") >= F.col("confidence"))
    )
    columns = ["antecedent", "consequent", "confidence"]
    return keep(rules.join(dominated.select(columns), columns, "left_anti"))


def key_rules(rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach ``key_item``: the antecedent item held by the fewest profiles.

    Rules with an antecedent item that no profile holds can never apply and
    are left out.
    """
    holders = (
        profiles.select(F.explode("items").alias("key_item"))
        .groupBy("key_item")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    exploded = rules.select(
        "antecedent", "consequent", "confidence", F.explode("antecedent").alias("key_item")
    )
    chosen = (
        exploded.join(holders, "key_item")
        .groupBy("antecedent", "consequent", "confidence")
        .agg(
            F.count(F.lit(1)).alias("_present"),
            F.min(F.struct("_holders", "key_item")).alias("_rarest"),
        )
        .where(F.col("_present") == F.size("antecedent"))
    )
    return chosen.select("antecedent", "consequent", "confidence", F.col("_rarest.key_item").alias("key_item"))


def _applies(items: Column) -> Column:
    return (F.size("antecedent") <= F.size(items)) & ~F.array_contains(items, F.col("consequent")) & F.forall(
        "antecedent", lambda x: F.array_contains(items, x)
    )


def matching_rules(profiles: DataFrame, rules: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Every (profile, applicable rule) pair; profiles with no applicable rule give no rows."""
    profiles = keep(spread_profiles(restrict_profiles(profiles, rules)))
    keyed = key_rules(rules, profiles) if keyed is None else keyed
    exploded = profiles.select("profile_id", "items", F.explode("items").alias("key_item"))
    return (
        exploded.join(keyed, "key_item")
        .where(_applies(F.col("items")))
        .select("profile_id", "antecedent", "consequent", "confidence")
    )


def recommend(
    profiles: DataFrame,
    rules: DataFrame,
    default: int | str | None = None,
    keyed: DataFrame | None = None,
    keep_columns: Sequence[str] = (),
    restricted: bool = False,
) -> DataFrame:
    """One row per profile: the consequent of its best applicable rule.

    ``profiles`` has one row per ``profile_id`` with ``items`` as a set. A
    profile without an applicable rule gets ``default`` (null unless given).
    ``keep_columns`` are profile columns carried to the output; ``restricted``
    says the profiles were already cut down with :func:`restrict_profiles`.
    Plain items are scored best rule first; the join is for items that are structs.
    """
    if keyed is None and not isinstance(profiles.schema["items"].dataType.elementType, StructType):
        return recommend_best_first(profiles, rules, default, keep_columns)
    if keyed is None:
        rules = undominated_rules(rules)
    if not restricted:
        # Read twice (rule keys, then scoring): persisted, one short row per profile.
        profiles = keep(spread_profiles(restrict_profiles(profiles, rules, keep_columns)))
    keyed = key_rules(rules, profiles) if keyed is None else keyed
    exploded = profiles.select(
        "profile_id", *keep_columns, "items", F.explode_outer("items").alias("key_item")
    )
    scored = exploded.join(keyed, "key_item", "left").select(
        "profile_id",
        *keep_columns,
        F.when(
            F.col("consequent").isNotNull() & _applies(F.col("items")),
            F.struct((-F.col("confidence")).alias("neg_confidence"), F.col("consequent").alias("consequent")),
        ).alias("_cand"),
    )
    best = scored.groupBy("profile_id", *keep_columns).agg(F.min("_cand").alias("_best"))
    rec = F.col("_best.consequent")
    if default is not None:
        rec = F.coalesce(rec, F.lit(default))
    return best.select("profile_id", *keep_columns, rec.alias("rec"))


def recommend_top_k(profiles: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Each profile's ``k`` best items: ``rank`` from 1, ``rec`` and its highest ``confidence``.

    Every consequent of an applicable rule is a candidate, once. Higher confidence
    goes first, then the smaller item, so rank 1 is what :func:`recommend` gives.
    Profiles with fewer candidates have fewer rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    best = list_candidates(profiles, undominated_rules(rules), k)
    return best.select("profile_id", F.posexplode("candidates").alias("place", "best")).select(
        "profile_id", (F.col("place") + 1).alias("rank"), F.col("best.item").alias("rec"), (-F.col("best.falling")).alias("confidence")
    )


def profile_size_bands(profiles: DataFrame) -> DataFrame:
    """``size`` (distinct items) and ``band`` 0 to 4 (<= 25, <= 50, <= 100, <= 500, more)."""
    return profiles.select(
        "profile_id",
        F.size("items").cast("int").alias("size"),
        size_band(F.size("items")).alias("band"),
    )


def recommend_by_band(
    profiles: DataFrame,
    rules: DataFrame,
    default: int | str | None = None,
    partitions_per_band: int | None = None,
) -> DataFrame:
    """Score each size band on its own, spread evenly, then merge in profile order.

    Large profiles cost far more to score than small ones; giving every band
    its own evenly spread set of tasks keeps a few large profiles from
    stretching one task. The rows equal :func:`recommend`'s. Unless
    ``partitions_per_band`` is given, a band has as many tasks as its size asks for.
    """
    banded = profiles.withColumn("band", size_band(F.size("items")))
    rules = keep(rules)
    spread = [partitions_per_band, "profile_id"] if partitions_per_band else ["profile_id"]
    parts = []
    for band in range(5):
        members = banded.where(F.col("band") == band).repartition(*spread)
        parts.append(recommend(members, rules, default, keep_columns=["band"]))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.select("profile_id", F.col("band").cast("int").alias("band"), "rec").orderBy("profile_id")


def coverage_by_band(banded_recs: DataFrame) -> DataFrame:
    """Per band: profiles, those with a recommendation, and their share."""
    return (
        banded_recs.groupBy("band")
        .agg(
            F.count(F.lit(1)).cast("long").alias("profiles"),
            F.count("rec").cast("long").alias("with_rec"),
        )
        .withColumn("coverage", F.col("with_rec").cast("double") / F.col("profiles").cast("double"))
    )
