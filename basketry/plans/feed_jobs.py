"""Jobs over the basket feed, the profile snapshot and the pre-counted batches.

The feed may deliver a basket more than once; unless a job says otherwise a
basket is one ``basket_id`` and its set of non-null items. Support defaults to
0.02 and confidence to 0. Each job takes the folder of stored tables and
returns a DataFrame; jobs that also write tables put them under a fresh
folder in the shared checkpoint folder unless told where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.formatting import format_itemset, format_rule
from basketry.functions.sets import item_set
from basketry.functions.time import utc_day, utc_month
from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import mining as M
from basketry.operators import recommend as R
from basketry.operators import rules as RU
from basketry.operators.limited_offers import recommend_within_limits as offer_within_limits
from basketry.operators.sampled_mining import mine_by_sample
from basketry.operators.sketches import approx_distinct_per_group, approx_frequent_items as mg_frequent_items
from basketry.operators.top_itemsets import top_itemsets
from basketry.plans.context import keep, scratch_path
from basketry.sources.tables import batch_baskets, feed_baskets, feed_rows_as_baskets, read_table, snapshot_profiles
from basketry.sources.text import folder_names, path_exists

SUPPORT = 0.02
CONFIDENCE = 0.0
NUM_SHARDS = 8


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_feed")


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep(feed_baskets(_feed(spark, tables_dir)))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep(snapshot_profiles(read_table(spark, tables_dir, "profile_snapshot")))


def _mined(spark: SparkSession, tables_dir: str, support: float = SUPPORT) -> M.Mined:
    return M.mine(_baskets(spark, tables_dir), support, key=["basket_id"])


def _itemsets(spark: SparkSession, tables_dir: str, support: float = SUPPORT) -> DataFrame:
    return mine_by_sample(_baskets(spark, tables_dir), support)


def _rules(spark: SparkSession, tables_dir: str, with_counts: bool = False) -> DataFrame:
    return keep(RU.association_rules(_itemsets(spark, tables_dir), CONFIDENCE, with_counts=with_counts))


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    baskets = _baskets(spark, tables_dir)
    return B.rank_items(B.frequent_items(baskets, SUPPORT))


def _encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    baskets = _baskets(spark, tables_dir)
    ranked = keep(B.rank_items(B.frequent_items(baskets, SUPPORT)))
    return B.encode_baskets(baskets, ranked, ["basket_id"], keep_empty=True)


# --- thresholds, items and ranks -------------------------------------------


def support_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets and the minimum count of a frequent itemset."""
    return B.support_threshold(_baskets(spark, tables_dir), SUPPORT)


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items held by at least the threshold number of baskets."""
    return B.frequent_items(_baskets(spark, tables_dir), SUPPORT)


def rank_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The miner's dictionary: frequent items ranked by falling count."""
    return _ranked(spark, tables_dir)


def encode_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket as the ascending ranks of its frequent items."""
    return _encoded(spark, tables_dir).select("basket_id", "ranks")


def shard_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket and shard present, the prefix through that shard's last rank."""
    return B.shard_baskets(_encoded(spark, tables_dir), NUM_SHARDS, keep=["basket_id"])


def compact_shard_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal shard prefixes collapsed into weighted rows."""
    return B.compact_prefixes(B.shard_baskets(_encoded(spark, tables_dir), NUM_SHARDS))


def conditional_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rank, the weighted prefixes of more frequent ranks seen with it."""
    encoded = _encoded(spark, tables_dir).where(F.size("ranks") > 0)
    return B.conditional_bases(encoded)


def compact_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal baskets collapsed into one weighted row."""
    return B.compact_baskets(_baskets(spark, tables_dir))


def _feed_and_batches(spark: SparkSession, tables_dir: str, output_dir: str | None) -> DataFrame:
    batches, bad = batch_baskets(read_table(spark, tables_dir, "basket_batches"))
    out = output_dir or scratch_path(spark, "batch-quarantine")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    feed = _baskets(spark, tables_dir).select(B.ITEMS, B.WEIGHT)
    return B.merge_baskets(batches, feed)


def merge_baskets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bag union of positive-weight batch rows and the feed's baskets, compacted."""
    return _feed_and_batches(spark, tables_dir, output_dir)


# --- mining -------------------------------------------------------------------


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent itemset of the feed's baskets with its count."""
    return _itemsets(spark, tables_dir)


def decode_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets in rank space with their items in rank order."""
    mined = _mined(spark, tables_dir)
    return M.decode_itemsets(mined.ranked_itemsets, mined.ranked)


def anchored_itemsets(spark: SparkSession, tables_dir: str, shard: int = 3) -> DataFrame:
    """The itemsets whose rarest item's rank falls in one shard of eight."""
    return M.anchored_itemsets(_baskets(spark, tables_dir), SUPPORT, shard, NUM_SHARDS, key=["basket_id"])


def itemset_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of frequent itemsets."""
    return M.itemset_count(_itemsets(spark, tables_dir))


def itemsets_per_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets per length with a total row."""
    return M.itemsets_per_length(_itemsets(spark, tables_dir))


def top_itemsets_per_item(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per frequent item, its most frequent itemsets, ties at the cut kept."""
    return M.top_itemsets_per_item(_itemsets(spark, tables_dir), k)


def top_combinations(spark: SparkSession, tables_dir: str, k: int = 1000, least_length: int = 3) -> DataFrame:
    """The most frequent combinations of three or more items."""
    return top_itemsets(_baskets(spark, tables_dir), k, least_length)


def weighted_frequent_itemsets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Itemsets of the pre-counted batches, each row counting ``weight`` times."""
    batches, bad = batch_baskets(read_table(spark, tables_dir, "basket_batches"))
    out = output_dir or scratch_path(spark, "batch-quarantine")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return M.mine(B.compact_baskets(batches), SUPPORT).itemsets()


def mine_merged_baskets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Itemsets of the batches and the feed mined together as one weighted set."""
    return M.mine(_feed_and_batches(spark, tables_dir, output_dir), SUPPORT).itemsets()


def diff_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets with every delivered row as a basket against one basket per id."""
    every_row = M.mine(feed_rows_as_baskets(_feed(spark, tables_dir)), SUPPORT).itemsets()
    return M.diff_itemsets(every_row, _itemsets(spark, tables_dir))


def frequent_itemsets_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UTC month of checkouts mined on its own."""
    baskets = feed_baskets(_feed(spark, tables_dir), keep=("checkout_at",)).where(F.col("checkout_at").isNotNull())
    baskets = baskets.select("basket_id", utc_month("checkout_at").alias("month"), B.ITEMS, B.WEIGHT)
    return M.mine(baskets, SUPPORT, by=["month"], key=["basket_id"]).itemsets()


def choose_support_level(
    spark: SparkSession,
    tables_dir: str,
    grid: tuple[float, ...] = (0.5, 0.2, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001),
    budget: int = 5000,
) -> DataFrame:
    """Step down a support grid until the itemset count first exceeds ``budget``.

    Mining at a level stops as soon as its running count passes the budget,
    so an exploding level costs no more than the budget.
    """
    baskets = _baskets(spark, tables_dir)
    tried = []
    for level in grid:
        count = M.mine(baskets, level, key=["basket_id"], budget=budget).count
        tried.append((float(level), count))
        if count is None:
            break
    within = [lvl for lvl, c in tried if c is not None]
    chosen = min(within) if within else None
    rows = [(lvl, c, c is not None, lvl == chosen) for lvl, c in tried]
    return spark.createDataFrame(rows, "support double, itemsets long, within_budget boolean, chosen boolean")


# --- rules --------------------------------------------------------------------


def rule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rest, one item) splits of every frequent itemset of two or more items."""
    return RU.rule_candidates(_itemsets(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single-consequent rule with its confidence."""
    return RU.association_rules(_itemsets(spark, tables_dir), CONFIDENCE)


def rank_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with their rank in recommendation order."""
    return RU.rank_rules(_rules(spark, tables_dir))


def top_rules(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The best ``k`` ranks of rules, ties at the cut kept."""
    return RU.top_rules(RU.rank_rules(_rules(spark, tables_dir)), k)


def productive_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that say more than chance and than every simpler rule for the same item."""
    baskets = _baskets(spark, tables_dir)
    itemsets = mine_by_sample(baskets, SUPPORT)
    return RU.productive_rules(itemsets, baskets.count(), CONFIDENCE)


def bundle_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that suggest one or more items at once."""
    return RU.bundle_rules(_itemsets(spark, tables_dir), CONFIDENCE)


def bought_together(spark: SparkSession, tables_dir: str, support: float = 0.001, k: int = 10) -> DataFrame:
    """The items that most belong with each item, rare items included."""
    return A.bought_together(_baskets(spark, tables_dir), support, k, ["basket_id"])


def format_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets as display text ``{1,2}: 5``."""
    its = _itemsets(spark, tables_dir)
    return its.select("items", format_itemset("items", "freq").alias("text"))


def format_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules as display text ``{1, 2} => 3: 0.6``."""
    rules = _rules(spark, tables_dir)
    return rules.select("antecedent", "consequent", format_rule("antecedent", "consequent", "confidence").alias("text"))


def mine_feed_to_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mine the feed and replace the itemset and rule tables; returns the rules with counts."""
    out = output_dir or scratch_path(spark, "feed-tables")
    itemsets = _itemsets(spark, tables_dir)
    rules = keep(RU.association_rules(itemsets, CONFIDENCE, with_counts=True))
    itemsets.write.mode("overwrite").parquet(f"{out}/itemsets")
    rules.write.mode("overwrite").parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


# --- profiles and recommendations ---------------------------------------------


def dedup_profiles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One clean item set per user; written as a table."""
    snap = read_table(spark, tables_dir, "profile_snapshot")
    clean = snap.dropDuplicates(["profile_id"]).select("profile_id", item_set("items").alias("items"), "seen_at")
    out = output_dir or scratch_path(spark, "profiles")
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def profile_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's distinct item count and size band."""
    return R.profile_size_bands(_profiles(spark, tables_dir))


def matching_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (profile, applicable rule) pair."""
    return R.matching_rules(_profiles(spark, tables_dir), _rules(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's best applicable rule's consequent, or null."""
    return R.recommend(_profiles(spark, tables_dir), _rules(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each profile's ``k`` best items with their confidence, best first."""
    return R.recommend_top_k(_profiles(spark, tables_dir), _rules(spark, tables_dir), k)


def recommend_within_limits(
    spark: SparkSession, tables_dir: str, max_share: float = 0.05, output_dir: str | None = None
) -> DataFrame:
    """One item for each profile, none for more than a twentieth of them; replaces the table."""
    out = output_dir or scratch_path(spark, "limited-offers")
    recs = offer_within_limits(_profiles(spark, tables_dir), _rules(spark, tables_dir), max_share)
    recs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recommend_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations scored band by band and merged in profile order."""
    return R.recommend_by_band(_profiles(spark, tables_dir), _rules(spark, tables_dir))


def recommendation_coverage_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size band, how many profiles got a recommendation."""
    return R.coverage_by_band(recommend_by_band(spark, tables_dir))


def recommend_snapshot(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recommend to every snapshot profile from the feed's rules; replaces the table."""
    out = output_dir or scratch_path(spark, "recommendations")
    recs = R.recommend(_profiles(spark, tables_dir), _rules(spark, tables_dir))
    recs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _month_rules(spark: SparkSession, tables_dir: str, month: str) -> DataFrame:
    baskets = feed_baskets(_feed(spark, tables_dir), keep=("checkout_at",))
    baskets = baskets.where(utc_month("checkout_at") == F.lit(month)).select("basket_id", B.ITEMS, B.WEIGHT)
    itemsets = mine_by_sample(keep(baskets), SUPPORT)
    return keep(RU.association_rules(itemsets, CONFIDENCE))


def recommendation_diff(
    spark: SparkSession, tables_dir: str, before: str = "2026-01", after: str = "2026-03"
) -> DataFrame:
    """Profiles whose recommendation differs between two months' rules (null counts as a value)."""
    profiles = _profiles(spark, tables_dir)
    a = R.recommend(profiles, _month_rules(spark, tables_dir, before)).withColumnRenamed("rec", "rec_jan")
    b = R.recommend(profiles, _month_rules(spark, tables_dir, after)).withColumnRenamed("rec", "rec_mar")
    return a.join(b, "profile_id").where(~F.col("rec_jan").eqNullSafe(F.col("rec_mar")))


def holdout_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hide each profile's largest item and measure how often it is recommended back."""
    profiles = _profiles(spark, tables_dir).where(F.size("items") >= 2)
    test = profiles.select(
        "profile_id",
        F.array_max("items").alias("hidden"),
        F.array_remove("items", F.array_max("items")).alias("items"),
    )
    test = keep(test)
    recs = R.recommend(test.select("profile_id", "items"), _rules(spark, tables_dir))
    scored = test.select("profile_id", "hidden").join(recs, "profile_id")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("profiles"),
        F.count("rec").cast("long").alias("with_rec"),
        F.sum(F.when(F.col("rec") == F.col("hidden"), 1).otherwise(0)).cast("long").alias("hits"),
    ).select(
        "profiles",
        "with_rec",
        "hits",
        F.when(F.col("profiles") > 0, F.col("hits") / F.col("profiles")).cast("double").alias("hit_rate"),
    )


# --- data quality and sketches ------------------------------------------------


def basket_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the feed, with null checkout days as one group."""
    feed = _feed(spark, tables_dir)
    non_null = F.filter("items", lambda x: x.isNotNull())
    return (
        feed.groupBy(utc_day("checkout_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("basket_id").alias("baskets"),
            F.sum(F.col("items").isNull().cast("long")).alias("null_items"),
            F.sum((F.col("items").isNotNull() & (F.size("items") == 0)).cast("long")).alias("empty_items"),
            F.sum(F.coalesce(F.exists("items", lambda x: x.isNull()), F.lit(False)).cast("long")).alias(
                "null_elements"
            ),
            F.sum(
                F.coalesce(F.size(F.array_distinct(non_null)) < F.size(non_null), F.lit(False)).cast("long")
            ).alias("repeated_items"),
            F.sum(
                F.coalesce(
                    F.unix_micros("landed_at") - F.unix_micros("checkout_at") > F.lit(3_600_000_000), F.lit(False)
                ).cast("long")
            ).alias("late_rows"),
        )
        .select(
            "day",
            F.col("rows").cast("long"),
            F.col("baskets").cast("long"),
            (F.col("rows") - F.col("baskets")).cast("long").alias("repeated_rows"),
            F.col("null_items").cast("long"),
            F.col("empty_items").cast("long"),
            F.col("null_elements").cast("long"),
            F.col("repeated_items").cast("long"),
            F.col("late_rows").cast("long"),
        )
    )


def approx_frequent_items(spark: SparkSession, tables_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Frequent items from bounded-memory summaries, counts within ``error * N``."""
    return mg_frequent_items(_baskets(spark, tables_dir), support, error)


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items sold per UTC checkout day."""
    feed = _feed(spark, tables_dir).where(F.col("checkout_at").isNotNull())
    # explode_outer keeps days whose rows hold no item; the estimate skips nulls.
    items = feed.select(utc_day("checkout_at").alias("day"), F.explode_outer("items").alias("item"))
    return approx_distinct_per_group(items, "day", "item").withColumnRenamed("distinct", "distinct_items")


# --- upsert of the feed ---------------------------------------------------------


def merge_deliveries(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge feed rows into a table that remembers, per basket, what later merges need.

    Each value goes with the time it landed, and ``landings`` holds the basket's distinct
    landing times. So rows can be merged in any order, in any portions and repeatedly.
    """
    new = rows.select(
        "basket_id",
        "items",
        F.when(F.col("items").isNotNull(), F.col("landed_at")).alias("items_landed_at"),
        "checkout_at",
        F.when(F.col("checkout_at").isNotNull(), F.col("landed_at")).alias("checkout_landed_at"),
        F.array_compact(F.array("landed_at")).alias("landings"),
    )
    both = new if current is None else current.unionByName(new)
    return both.groupBy("basket_id").agg(
        F.min_by("items", "items_landed_at").alias("items"),
        F.min("items_landed_at").alias("items_landed_at"),
        F.min_by("checkout_at", "checkout_landed_at").alias("checkout_at"),
        F.min("checkout_landed_at").alias("checkout_landed_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("landings")))).alias("landings"),
    )


def merged_baskets(merged: DataFrame) -> DataFrame:
    """One row per basket of a merged table, with its first and last landing and distinct deliveries."""
    return merged.select(
        "basket_id",
        "items",
        "checkout_at",
        F.array_min("landings").alias("first_landed_at"),
        F.array_max("landings").alias("last_landed_at"),
        F.size("landings").cast("long").alias("deliveries"),
    )


def upsert_table(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` into the table at ``table_path`` and return the merged table.

    Each merge writes a new numbered version beside the earlier ones, which stay. A
    version counts once it is complete, so a merge that breaks off changes nothing.
    """
    versions = [int(name) for name in folder_names(spark, table_path) if name.isdigit()]
    complete = [n for n in versions if path_exists(spark, f"{table_path}/{n}/_SUCCESS")]
    current = spark.read.parquet(f"{table_path}/{max(complete)}") if complete else None
    path = f"{table_path}/{max(versions, default=0) + 1}"
    merge_deliveries(current, rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_feed_baskets(spark: SparkSession, tables_dir: str, output_dir: str | None = None, steps: int = 3) -> DataFrame:
    """Merge the feed into a one-row-per-basket table in landing-time slices.

    The feed is cut into ``steps`` consecutive landing-time slices merged one
    after another. Merging a slice again changes nothing.
    """
    feed = keep(_feed(spark, tables_dir))
    target = output_dir or scratch_path(spark, "feed-baskets")
    t = F.unix_micros("landed_at")
    bounds = feed.select(t.alias("t")).approxQuantile("t", [i / steps for i in range(1, steps)], 0.001)
    slices = []
    lower = None
    for upper in [*sorted(set(int(b) for b in bounds)), None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (t > F.lit(lower))
        if upper is not None:
            cond = cond & (t <= F.lit(upper))
        slices.append(feed.where(cond))
        lower = upper
    for part in slices:
        merged = upsert_table(spark, target, part)
    return merged_baskets(merged)
