"""Each job against the DuckDB SQL that states what it returns, over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from basketry.plans import feed_jobs as J
from basketry.plans import feed_sql as S
from basketry.plans import workloads as W
from basketry.plans import workloads_sql as WS

CASES = {
    "support_threshold": (J.support_threshold, S.SUPPORT_THRESHOLD_SQL),
    "frequent_items": (J.frequent_items, S.FREQUENT_ITEMS_SQL),
    "rank_items": (J.rank_items, S.RANK_ITEMS_SQL),
    "encode_baskets": (J.encode_baskets, S.ENCODE_BASKETS_SQL),
    "shard_baskets": (J.shard_baskets, S.SHARD_BASKETS_SQL),
    "compact_shard_prefixes": (J.compact_shard_prefixes, S.COMPACT_SHARD_PREFIXES_SQL),
    "conditional_bases": (J.conditional_bases, S.CONDITIONAL_BASES_SQL),
    "compact_baskets": (J.compact_baskets, S.COMPACT_BASKETS_SQL),
    "frequent_itemsets": (J.frequent_itemsets, S.FREQUENT_ITEMSETS_SQL),
    "decode_itemsets": (J.decode_itemsets, S.DECODE_ITEMSETS_SQL),
    "anchored_itemsets": (J.anchored_itemsets, S.ANCHORED_ITEMSETS_SQL),
    "itemset_count": (J.itemset_count, S.ITEMSET_COUNT_SQL),
    "itemsets_per_length": (J.itemsets_per_length, S.ITEMSETS_PER_LENGTH_SQL),
    "top_itemsets_per_item": (J.top_itemsets_per_item, S.TOP_ITEMSETS_PER_ITEM_SQL),
    "weighted_frequent_itemsets": (J.weighted_frequent_itemsets, S.WEIGHTED_FREQUENT_ITEMSETS_SQL),
    "merge_baskets": (J.merge_baskets, S.MERGE_BASKETS_SQL),
    "mine_merged_baskets": (J.mine_merged_baskets, S.MINE_MERGED_BASKETS_SQL),
    "diff_itemsets": (J.diff_itemsets, S.DIFF_ITEMSETS_SQL),
    "frequent_itemsets_per_month": (J.frequent_itemsets_per_month, S.FREQUENT_ITEMSETS_PER_MONTH_SQL),
    "rule_candidates": (J.rule_candidates, S.RULE_CANDIDATES_SQL),
    "association_rules": (J.association_rules, S.ASSOCIATION_RULES_SQL),
    "rank_rules": (J.rank_rules, S.RANK_RULES_SQL),
    "top_rules": (J.top_rules, S.TOP_RULES_SQL),
    "format_itemsets": (J.format_itemsets, S.FORMAT_ITEMSETS_SQL),
    "dedup_profiles": (J.dedup_profiles, S.DEDUP_PROFILES_SQL),
    "profile_size_bands": (J.profile_size_bands, S.PROFILE_SIZE_BANDS_SQL),
    "matching_rules": (J.matching_rules, S.MATCHING_RULES_SQL),
    "recommend": (J.recommend, S.RECOMMEND_SQL),
    "recommend_snapshot": (J.recommend_snapshot, S.RECOMMEND_SNAPSHOT_SQL),
    "recommend_by_band": (J.recommend_by_band, S.RECOMMEND_BY_BAND_SQL),
    "recommendation_coverage_by_band": (J.recommendation_coverage_by_band, S.RECOMMENDATION_COVERAGE_BY_BAND_SQL),
    "holdout_hit_rate": (J.holdout_hit_rate, S.HOLDOUT_HIT_RATE_SQL),
    "recommendation_diff": (J.recommendation_diff, S.RECOMMENDATION_DIFF_SQL),
    "basket_quality_report": (J.basket_quality_report, S.BASKET_QUALITY_REPORT_SQL),
    "order_brand_recommendations": (W.order_brand_recommendations, WS.ORDER_BRAND_RECOMMENDATIONS_SQL),
    "order_type_itemsets": (W.order_type_itemsets, WS.ORDER_TYPE_ITEMSETS_SQL),
    "user_day_event_itemsets": (W.user_day_event_itemsets, WS.USER_DAY_EVENT_ITEMSETS_SQL),
    "document_word_itemsets": (W.document_word_itemsets, WS.DOCUMENT_WORD_ITEMSETS_SQL),
    "document_word_band_recommendations": (
        W.document_word_band_recommendations,
        WS.DOCUMENT_WORD_BAND_RECOMMENDATIONS_SQL,
    ),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 12) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _sql_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, scale)
    cols, want = _sql_rows(tables_dir, sql)
    df = job(spark, tables_dir)
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert got == want
