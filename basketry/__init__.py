"""Market-basket analytics on Spark.

Mines frequent itemsets from baskets, derives single-consequent association
rules ranked by confidence, and recommends to each user profile the best item
it does not hold yet. Every step is a function from DataFrame to DataFrame, so
the work is planned by Catalyst and spread by Spark's shuffles.
"""

from basketry.operators.baskets import (
    compact_baskets,
    conditional_bases,
    encode_baskets,
    frequent_items,
    merge_baskets,
    rank_items,
    shard_baskets,
    support_threshold,
)
from basketry.operators.mining import (
    anchored_itemsets,
    closed_itemsets,
    decode_itemsets,
    frequent_itemsets,
    itemset_count,
    itemsets_per_length,
    top_itemsets_per_item,
)
from basketry.operators.rules import association_rules, rank_rules, rule_candidates, top_rules
from basketry.operators.recommend import (
    matching_rules,
    profile_size_bands,
    recommend,
    recommend_by_band,
    recommend_top_k,
)

__all__ = [
    "anchored_itemsets",
    "association_rules",
    "closed_itemsets",
    "compact_baskets",
    "conditional_bases",
    "decode_itemsets",
    "encode_baskets",
    "frequent_items",
    "frequent_itemsets",
    "itemset_count",
    "itemsets_per_length",
    "matching_rules",
    "merge_baskets",
    "profile_size_bands",
    "rank_items",
    "rank_rules",
    "recommend",
    "recommend_by_band",
    "recommend_top_k",
    "rule_candidates",
    "shard_baskets",
    "support_threshold",
    "top_itemsets_per_item",
    "top_rules",
]
