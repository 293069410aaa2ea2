"""Basket workloads built from the shared star-schema, event and document tables.

Each turns a table into baskets with Spark (a join and a grouping, or a
split of text), then runs the same miner and scorer as the raw-file jobs:

* order brands: per order, the brand numbers of its parts;
* order types: per order, the part type strings;
* user days: per user and calendar day, the event types produced;
* document words: per document, its space-separated tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.sets import item_set, item_set_of
from basketry.operators import mining as M
from basketry.operators import recommend as R
from basketry.operators import rules as RU
from basketry.operators.baskets import ITEMS, WEIGHT
from basketry.operators.maximal_itemsets import maximal_itemsets
from basketry.operators.sampled_mining import mine_by_sample
from basketry.operators.sequences import frequent_sequences
from basketry.operators.valuable_sets import valuable_sets
from basketry.plans.context import keep
from basketry.sources.tables import read_table, string_baskets

BRAND_SUPPORT = 0.003
TYPE_SUPPORT = 0.092
EVENT_SUPPORT = 0.05
WORD_SUPPORT = 0.3


def order_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items joined to their parts; line items without a part are left out."""
    lineitem = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_brand", "p_type")
    return lineitem.join(part, lineitem.l_partkey == part.p_partkey)


def order_brand_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the set of brand numbers (the integer after ``Brand#``)."""
    brand = F.regexp_extract("p_brand", r"^Brand#([0-9]+)$", 1)
    brand_no = F.when(brand != "", brand.cast("int"))
    joined = order_parts(spark, tables_dir).select("l_orderkey", brand_no.alias("brand"))
    grouped = joined.groupBy("l_orderkey").agg(F.collect_set("brand").alias("_b"))
    return grouped.select("l_orderkey", item_set("_b").alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT))


def order_brand_recommendations(spark: SparkSession, tables_dir: str, sample_modulus: int = 5) -> DataFrame:
    """Suggest a brand to the sampled orders (order key divisible by ``sample_modulus``)."""
    baskets = keep(order_brand_baskets(spark, tables_dir))
    itemsets = mine_by_sample(baskets, BRAND_SUPPORT)
    rules = keep(RU.association_rules(itemsets, 0.0))
    sampled = baskets.where(F.pmod("l_orderkey", F.lit(sample_modulus)) == 0).select(
        F.col("l_orderkey").alias("profile_id"), ITEMS
    )
    return R.recommend(sampled, rules, default=0)


def order_type_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part types often ordered together, at the default support of 0.092."""
    joined = order_parts(spark, tables_dir).select("l_orderkey", "p_type")
    baskets = string_baskets(joined, ["l_orderkey"], "p_type")
    return mine_by_sample(keep(baskets), TYPE_SUPPORT)


def user_day_event_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types the same user produces on the same (stored, unshifted) calendar day."""
    events = read_table(spark, tables_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    days = events.select("user_id", F.to_date("ts").alias("day"), "event_type")
    baskets = string_baskets(days, ["user_id", "day"], "event_type")
    return mine_by_sample(keep(baskets), EVENT_SUPPORT)


def document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the set of its tokens split on U+0020, empty tokens dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = F.filter(F.split(F.coalesce("text", F.lit("")), " ", -1), lambda t: t != "")
    return docs.select("doc_id", item_set_of(tokens, "string").alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT))


def document_word_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words co-occurring in at least 30% of documents."""
    return mine_by_sample(keep(document_words(spark, tables_dir)), WORD_SUPPORT)


def closed_word_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words' itemsets without those that a larger one with the same count implies."""
    return M.closed_itemsets(keep(document_word_itemsets(spark, tables_dir)))


def maximal_word_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest sets of words that occur together in at least 30% of documents."""
    return maximal_itemsets(keep(document_words(spark, tables_dir)), WORD_SUPPORT)


def document_word_band_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend a word to every document, scoring the five size bands separately."""
    docs = keep(document_words(spark, tables_dir))
    itemsets = mine_by_sample(docs, WORD_SUPPORT)
    rules = keep(RU.association_rules(itemsets, 0.0))
    profiles = docs.select(F.col("doc_id").alias("profile_id"), ITEMS)
    banded = R.recommend_by_band(profiles, rules)
    return banded.select(F.col("profile_id").alias("doc_id"), "band", "rec")


def purchase_sequences(spark: SparkSession, tables_dir: str, support: float = 0.2) -> DataFrame:
    """In which order customers take up brands, and how often the last brand follows the rest.

    A customer's history has one step for each order date.
    """
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    parts = order_parts(spark, tables_dir).select("l_orderkey", "p_brand")
    bought = orders.join(parts, orders.o_orderkey == parts.l_orderkey).dropna(subset=["o_custkey", "o_orderdate", "p_brand"])
    dates = bought.groupBy("o_custkey", "o_orderdate").agg(F.collect_set("p_brand").alias("brands"))
    steps = F.array_sort(F.collect_list(F.struct("o_orderdate", "brands")))
    histories = dates.groupBy("o_custkey").agg(F.transform(steps, lambda step: step["brands"]).alias("steps"))
    found = frequent_sequences(histories, support)
    return found.select(F.col("sequence").alias("brands"), F.col("histories").alias("customers"), "confidence")


def revenue_brand_sets(spark: SparkSession, tables_dir: str, share: float = 0.003) -> DataFrame:
    """The brand combinations that bring the most money, however few orders hold them."""
    lineitem = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_brand").where(F.col("p_brand").isNotNull())
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    rows = lineitem.join(part, lineitem.l_partkey == part.p_partkey).select(
        F.col("l_orderkey").alias("basket"), F.col("p_brand").alias("item"), revenue.alias("value")
    )
    # Not a number sorts above infinity.
    counted = keep(rows.where((F.col("value") > 0) & (F.col("value") < F.lit(float("inf")))))
    found = valuable_sets(counted, share)
    return found.select(
        F.col("items").alias("brands"), F.col("baskets").alias("orders"), F.col("value").alias("revenue"), "share"
    )
