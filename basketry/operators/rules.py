"""Association rules, their recommendation order, the productive ones, and rules for whole bundles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import competition_rank
from basketry.plans.context import cut_lineage

RULE_KEY = ("antecedent", "consequent")


def check_confidence(min_confidence: float) -> float:
    """Reject a minimum confidence outside [0, 1]."""
    if min_confidence is None or not (0.0 <= float(min_confidence) <= 1.0):
        raise ValueError(f"minimum confidence must lie in [0, 1], got {min_confidence!r}")
    return float(min_confidence)


def rule_candidates(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each itemset of two or more items into (the rest, one item) pairs.

    ``antecedent`` stays ascending because it is the sorted itemset with one
    element removed; ``freq`` is the whole itemset's count.
    """
    return (
        itemsets.where(F.size("items") > 1)
        .select(*by, "items", "freq", F.explode("items").alias("consequent"))
        .select(*by, F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = 0.0, by: Sequence[str] = (), with_counts: bool = False
) -> DataFrame:
    """Rules A => c with confidence freq(A + c) / freq(A), kept when at or above the minimum.

    The candidates are equi-joined to the itemsets on the sorted antecedent;
    every antecedent of a frequent itemset is itself frequent, so no candidate
    is lost. ``with_counts`` keeps ``freq`` and ``antecedent_freq``.
    """
    m = check_confidence(min_confidence)
    cands = rule_candidates(itemsets, by)
    supports = itemsets.select(*by, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    rules = (
        cands.join(supports, [*by, "antecedent"])
        .withColumn("confidence", F.col("freq").cast("double") / F.col("antecedent_freq").cast("double"))
        .where(F.col("confidence") >= F.lit(m))
    )
    cols = [*by, "antecedent", "consequent", "confidence"]
    if with_counts:
        cols += ["freq", "antecedent_freq"]
    return rules.select(*cols)


def rank_rules(rules: DataFrame) -> DataFrame:
    """Add ``rule_rank``: 1 + rules with higher confidence, or equal confidence and smaller consequent.

    Confidence compares as a raw double and the consequent in its own type,
    so integer items order numerically. The antecedent plays no part.
    """
    return competition_rank(
        rules,
        ["confidence", "consequent"],
        [F.col("confidence").desc(), F.col("consequent").asc()],
        name="rule_rank",
    )


def top_rules(ranked_rules: DataFrame, k: int) -> DataFrame:
    """Rules ranked within the best ``k``; rules tied at the cut are all kept."""
    if k <= 0:
        raise ValueError("k must be positive")
    return ranked_rules.where(F.col("rule_rank") <= k)


def productive_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.0) -> DataFrame:
    """Rules that say more than chance and more than every simpler rule for the same item.

    A simpler rule has the same consequent and a part of the antecedent; the simplest one has
    none, and its confidence is the share of the ``n_baskets`` baskets that hold the consequent.
    A rule stays if its confidence is higher than theirs; equal is not higher.

    Antecedents are taken by length. Each rule hears from the rules with one item less what the
    highest confidence up to there is, so no rule ever looks at all parts of its antecedent.
    ``itemsets`` is a complete mining result. Returns antecedent (ascending), consequent,
    confidence, support (the share of baskets with all the rule's items) and lift.
    """
    m = check_confidence(min_confidence)
    n = F.lit(float(n_baskets))
    base = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), (F.col("freq") / n).alias("base_rate")
    )
    rules = association_rules(itemsets, with_counts=True).join(base, "consequent")
    rules = cut_lineage(rules.withColumn("support", F.col("freq") / n), "rules")
    (longest,) = rules.agg(F.max(F.size("antecedent"))).first()
    below = rules.where(F.size("antecedent") == 1).withColumn("simpler", F.col("base_rate"))
    levels = [below]
    for length in range(2, (longest or 1) + 1):
        level = rules.where(F.size("antecedent") == length)
        highest = below.select(
            F.col("antecedent").alias("_part"), "consequent", F.greatest("confidence", "simpler").alias("_highest")
        )
        heard = (
            level.select("antecedent", "consequent", F.explode("antecedent").alias("_left_out"))
            .withColumn("_part", F.array_remove("antecedent", F.col("_left_out")))
            .join(highest, ["_part", "consequent"])
            .groupBy(*RULE_KEY)
            .agg(F.max("_highest").alias("simpler"))
        )
        below = cut_lineage(level.join(heard, list(RULE_KEY)), "productive")
        levels.append(below)
    return (
        reduce(DataFrame.unionByName, levels)
        .where((F.col("confidence") > F.col("simpler")) & (F.col("confidence") >= F.lit(m)))
        .select(*RULE_KEY, "confidence", "support", (F.col("confidence") / F.col("base_rate")).alias("lift"))
    )


def bundle_rules(itemsets: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Rules that suggest one or more items: every split of a frequent itemset into two parts.

    Consequents grow by one item at a time. Moving an item from the antecedent to the consequent
    never raises the confidence, so only bundles that reach the minimum grow further. Returns
    antecedent and consequent, each ascending, confidence, and freq, the count of both together.
    ``itemsets`` is a complete mining result.
    """
    m = check_confidence(min_confidence)
    counts = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_alone"))
    (longest,) = itemsets.agg(F.max(F.size("items"))).first()
    nothing = F.array().cast(itemsets.schema["items"].dataType)
    grown = itemsets.select(F.col("items").alias("antecedent"), nothing.alias("consequent"), "freq")
    levels = []
    for _ in range(1, max(longest or 0, 2)):
        # Items join a consequent in ascending order, so each bundle is made once.
        grown = (
            grown.where(F.size("antecedent") > 1)
            .select("*", F.explode("antecedent").alias("_moved"))
            .where((F.size("consequent") == 0) | (F.col("_moved") > F.try_element_at("consequent", F.lit(-1))))
            .select(
                F.array_remove("antecedent", F.col("_moved")).alias("antecedent"),
                F.concat("consequent", F.array("_moved")).alias("consequent"),
                "freq",
            )
            .join(counts, "antecedent")
            .withColumn("confidence", F.col("freq") / F.col("_alone"))
            .where(F.col("confidence") >= F.lit(m))
        )
        grown = cut_lineage(grown.select(*RULE_KEY, "confidence", "freq"), "bundles")
        levels.append(grown)
    return reduce(DataFrame.unionByName, levels)
