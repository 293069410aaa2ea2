"""DuckDB SQL stating what the basket-feed jobs return, used to test them.

Each constant runs over the stored tables registered as views under their
own names (``basket_feed``, ``profile_snapshot``, ``basket_batches``) and
returns the same columns as the job of the same name in
:mod:`basketry.plans.feed_jobs`. The SQL follows the definitions directly:
frequent itemsets grow level by level in a recursive query (an itemset of
k + 1 items is its sorted first k items, which must be frequent, plus a
larger frequent item), counting the weight of the baskets that hold them.
"""

from __future__ import annotations

# A basket per basket_id: each column from the earliest landed delivery that
# has a value (arg_min skips nulls), items as a sorted set of non-null items.
_FEED_BASKETS = """
feed_first AS (
  SELECT basket_id, arg_min(items, landed_at) AS items, arg_min(checkout_at, landed_at) AS checkout_at
  FROM basket_feed GROUP BY basket_id),
baskets AS (
  SELECT basket_id, checkout_at,
         list_sort(list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL))) AS items
  FROM feed_first)"""

# One profile per profile_id, as a sorted set of its non-null items.
_PROFILES = """
profiles AS (
  SELECT profile_id,
         list_sort(list_distinct(list_filter(coalesce(any_value(items), []), lambda x: x IS NOT NULL))) AS items
  FROM profile_snapshot GROUP BY profile_id)"""


def mining_ctes(support: float, source: str) -> str:
    """CTEs ``limits``, ``singles`` and ``itemsets(grp, items, freq)`` over ``source(grp, items, weight)``.

    Rows are first cut down to their frequent items (``trimmed``): no other
    item can extend a frequent itemset.
    """
    return f"""
mining_input AS ({source}),
limits AS (
  SELECT grp, greatest(CAST(ceil(CAST({support} AS DOUBLE) * sum(weight)) AS BIGINT), 1) AS min_count
  FROM mining_input GROUP BY grp),
singles AS (
  SELECT i.grp, i.item, sum(i.weight) AS freq
  FROM (SELECT grp, unnest(items) AS item, weight FROM mining_input) i JOIN limits m ON m.grp = i.grp
  GROUP BY i.grp, i.item, m.min_count HAVING sum(i.weight) >= m.min_count),
numbered AS (SELECT row_number() OVER () AS rid, grp, items, weight FROM mining_input),
trimmed AS (
  SELECT u.rid, any_value(u.grp) AS grp, any_value(u.weight) AS weight, list_sort(list(u.item)) AS items
  FROM (SELECT rid, grp, weight, unnest(items) AS item FROM numbered) u
  JOIN singles s ON s.grp = u.grp AND s.item = u.item
  GROUP BY u.rid),
itemsets(grp, items, freq) AS (
  SELECT grp, [item], freq FROM singles
  UNION ALL
  SELECT e.grp, list_append(e.items, e.item), sum(e.weight)
  FROM (
    SELECT l.grp, l.items, b.weight, unnest(list_filter(b.items, lambda y: y > list_last(l.items))) AS item
    FROM itemsets l JOIN trimmed b ON b.grp = l.grp AND list_has_all(b.items, l.items)) e
  JOIN limits m ON m.grp = e.grp
  GROUP BY e.grp, e.items, e.item, m.min_count
  HAVING sum(e.weight) >= m.min_count)"""


_FEED_ITEMSETS = _FEED_BASKETS + "," + mining_ctes(0.02, "SELECT 0 AS grp, items, 1 AS weight FROM baskets")

# Rules A => c from the itemsets: A is the itemset without c.
RULES_CTES = """
candidates AS (
  SELECT grp, list_filter(items, lambda x: x <> c) AS antecedent, c AS consequent, freq
  FROM (SELECT grp, items, freq, unnest(items) AS c FROM itemsets WHERE len(items) > 1)),
rules AS (
  SELECT c.grp, c.antecedent, c.consequent, CAST(c.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence
  FROM candidates c JOIN itemsets a ON a.grp = c.grp AND a.items = c.antecedent
  WHERE CAST(c.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) >= 0.0)"""

# Each profile's best applicable rule per rule group: confidence, then smallest
# consequent. A profile holds a rule's antecedent when every antecedent item
# matches one of its items (an equi-join on the item, counted per pair).
BEST_RULE_CTES = """
rule_items AS (SELECT grp, antecedent, consequent, confidence, unnest(antecedent) AS item FROM rules),
profile_items AS (SELECT profile_id, unnest(items) AS item FROM profiles),
held AS (
  SELECT p.profile_id, r.grp, r.antecedent, r.consequent, r.confidence
  FROM profile_items p JOIN rule_items r ON r.item = p.item
  GROUP BY p.profile_id, r.grp, r.antecedent, r.consequent, r.confidence
  HAVING count(*) = len(r.antecedent)),
applicable AS (
  SELECT h.profile_id, h.grp, h.antecedent, h.consequent, h.confidence
  FROM held h JOIN profiles p ON p.profile_id = h.profile_id
  WHERE NOT list_contains(p.items, h.consequent)),
best AS (
  SELECT profile_id, grp, arg_min(consequent, (-confidence, consequent)) AS rec
  FROM applicable GROUP BY profile_id, grp)"""

_RANKED = """
ranked AS (
  SELECT dense_rank() OVER (ORDER BY freq DESC, item) - 1 AS rank, item, freq FROM singles)"""

SUPPORT_THRESHOLD_SQL = f"""
WITH {_FEED_BASKETS.strip()}
SELECT CAST(count(*) AS BIGINT) AS n_baskets,
       CAST(ceil(CAST(0.02 AS DOUBLE) * count(*)) AS BIGINT) AS min_count
FROM baskets
"""

FREQUENT_ITEMS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}
SELECT CAST(item AS INT) AS item, CAST(freq AS BIGINT) AS freq FROM singles
"""

RANK_ITEMS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()}
SELECT CAST(item AS INT) AS item, CAST(freq AS BIGINT) AS freq, CAST(rank AS INT) AS rank FROM ranked
"""

ENCODE_BASKETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()}
SELECT b.basket_id,
       coalesce(list_sort(list(CAST(r.rank AS INT)) FILTER (WHERE r.rank IS NOT NULL)), CAST([] AS INT[])) AS ranks
FROM (SELECT basket_id, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS item FROM baskets) b
LEFT JOIN ranked r ON r.item = b.item
GROUP BY b.basket_id
"""

_ENCODED = """
encoded AS (
  SELECT b.basket_id, list_sort(list(CAST(r.rank AS INT))) AS ranks
  FROM (SELECT basket_id, unnest(items) AS item FROM baskets) b JOIN ranked r ON r.item = b.item
  GROUP BY b.basket_id)"""

# For each shard g present in a basket: the ranks up to the last one in shard g.
_SHARDED = """
sharded AS (
  SELECT basket_id, shard,
         list_filter(ranks, lambda r: r <= list_max(list_filter(ranks, lambda q: q % 8 = shard))) AS prefix
  FROM (SELECT basket_id, ranks, unnest(list_distinct(list_transform(ranks, lambda r: r % 8))) AS shard
        FROM encoded))"""

SHARD_BASKETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()}, {_ENCODED.strip()}, {_SHARDED.strip()}
SELECT basket_id, CAST(shard AS INT) AS shard, prefix FROM sharded
"""

COMPACT_SHARD_PREFIXES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()}, {_ENCODED.strip()}, {_SHARDED.strip()}
SELECT CAST(shard AS INT) AS shard, prefix, CAST(count(*) AS BIGINT) AS weight FROM sharded GROUP BY shard, prefix
"""

CONDITIONAL_BASES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()}, {_ENCODED.strip()}
SELECT CAST(ranks[i] AS INT) AS rank, ranks[1:i - 1] AS prefix, CAST(count(*) AS BIGINT) AS weight
FROM (SELECT ranks, unnest(range(1, len(ranks) + 1)) AS i FROM encoded)
GROUP BY ALL
"""

COMPACT_BASKETS_SQL = f"""
WITH {_FEED_BASKETS.strip()}
SELECT items, CAST(count(*) AS BIGINT) AS weight FROM baskets GROUP BY items
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

DECODE_ITEMSETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()},
by_rank AS (
  SELECT s.items AS key, s.freq, r.rank, r.item
  FROM (SELECT items, freq, unnest(items) AS item FROM itemsets) s JOIN ranked r ON r.item = s.item)
SELECT list(CAST(rank AS INT) ORDER BY rank) AS ranks, list(item ORDER BY rank) AS items, CAST(freq AS BIGINT) AS freq
FROM by_rank GROUP BY key, freq
"""

ANCHORED_ITEMSETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {_RANKED.strip()},
anchors AS (
  SELECT s.items, s.freq, arg_max(r.item, r.rank) AS anchor, max(r.rank) AS anchor_rank
  FROM (SELECT items, freq, unnest(items) AS item FROM itemsets) s JOIN ranked r ON r.item = s.item
  GROUP BY s.items, s.freq)
SELECT items, CAST(freq AS BIGINT) AS freq, CAST(anchor AS INT) AS anchor FROM anchors WHERE anchor_rank % 8 = 3
"""

ITEMSET_COUNT_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}
SELECT CAST(count(*) AS BIGINT) AS itemsets FROM itemsets
"""

ITEMSETS_PER_LENGTH_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}
SELECT CAST(len(items) AS INT) AS length, CAST(count(*) AS BIGINT) AS itemsets
FROM itemsets GROUP BY ROLLUP (len(items))
"""

TOP_ITEMSETS_PER_ITEM_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()},
per_item AS (SELECT unnest(items) AS item, items, freq FROM itemsets),
ranked_per_item AS (SELECT item, items, freq, rank() OVER (PARTITION BY item ORDER BY freq DESC) AS r FROM per_item)
SELECT CAST(item AS INT) AS item, items, CAST(freq AS BIGINT) AS freq FROM ranked_per_item WHERE r <= 5
"""

_BATCHES = """
batch_sets AS (
  SELECT list_sort(list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL))) AS items, weight
  FROM basket_batches WHERE weight > 0)"""

WEIGHTED_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_BATCHES.strip()}, {mining_ctes(0.02, "SELECT 0 AS grp, items, weight FROM batch_sets").strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

_MERGED_SOURCE = "SELECT items, weight FROM batch_sets UNION ALL SELECT items, 1 AS weight FROM baskets"

MERGE_BASKETS_SQL = f"""
WITH {_FEED_BASKETS.strip()}, {_BATCHES.strip()}
SELECT items, CAST(sum(weight) AS BIGINT) AS weight FROM ({_MERGED_SOURCE}) GROUP BY items
"""

MINE_MERGED_BASKETS_SQL = f"""
WITH RECURSIVE {_FEED_BASKETS.strip()}, {_BATCHES.strip()},
{mining_ctes(0.02, f"SELECT 0 AS grp, items, weight FROM ({_MERGED_SOURCE})").strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

# Group 1: every delivered row is a basket; group 2: one basket per basket_id.
DIFF_ITEMSETS_SQL = f"""
WITH RECURSIVE {_FEED_BASKETS.strip()},
{mining_ctes(0.02, '''
  SELECT 1 AS grp, list_sort(list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL))) AS items,
         1 AS weight FROM basket_feed
  UNION ALL SELECT 2 AS grp, items, 1 AS weight FROM baskets''').strip()}
SELECT coalesce(a.items, b.items) AS items, CAST(a.freq AS BIGINT) AS freq_a, CAST(b.freq AS BIGINT) AS freq_b
FROM (SELECT items, freq FROM itemsets WHERE grp = 1) a
FULL OUTER JOIN (SELECT items, freq FROM itemsets WHERE grp = 2) b ON a.items = b.items
WHERE a.freq IS DISTINCT FROM b.freq
"""

_MONTH = "strftime(timezone('UTC', checkout_at), '%Y-%m')"

FREQUENT_ITEMSETS_PER_MONTH_SQL = f"""
WITH RECURSIVE {_FEED_BASKETS.strip()},
{mining_ctes(0.02, f"SELECT {_MONTH} AS grp, items, 1 AS weight FROM baskets WHERE checkout_at IS NOT NULL").strip()}
SELECT grp AS month, items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

RULE_CANDIDATES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}
SELECT antecedent, CAST(consequent AS INT) AS consequent, CAST(freq AS BIGINT) AS freq FROM candidates
"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}
SELECT antecedent, CAST(consequent AS INT) AS consequent, confidence FROM rules
"""

_RULE_RANKS = """
rule_ranks AS (
  SELECT antecedent, consequent, confidence,
         CAST(rank() OVER (ORDER BY confidence DESC, consequent) AS BIGINT) AS rule_rank
  FROM rules)"""

RANK_RULES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_RULE_RANKS.strip()}
SELECT antecedent, CAST(consequent AS INT) AS consequent, confidence, rule_rank FROM rule_ranks
"""

TOP_RULES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_RULE_RANKS.strip()}
SELECT antecedent, CAST(consequent AS INT) AS consequent, confidence, rule_rank FROM rule_ranks
WHERE rule_rank <= 20
"""

FORMAT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}
SELECT items, '{{' || array_to_string(items, ',') || '}}: ' || CAST(freq AS VARCHAR) AS text FROM itemsets
"""

DEDUP_PROFILES_SQL = """
SELECT profile_id,
       list_sort(list_distinct(list_filter(coalesce(any_value(items), []), lambda x: x IS NOT NULL))) AS items,
       any_value(seen_at) AS seen_at
FROM profile_snapshot GROUP BY profile_id
"""

BAND_CASE = "CASE WHEN len(items) <= 25 THEN 0 WHEN len(items) <= 50 THEN 1 WHEN len(items) <= 100 THEN 2 " \
        "WHEN len(items) <= 500 THEN 3 ELSE 4 END"

PROFILE_SIZE_BANDS_SQL = f"""
WITH {_PROFILES.strip()}
SELECT profile_id, CAST(len(items) AS INT) AS size, CAST({BAND_CASE} AS INT) AS band FROM profiles
"""

MATCHING_RULES_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_PROFILES.strip()}, {BEST_RULE_CTES.strip()}
SELECT profile_id, antecedent, CAST(consequent AS INT) AS consequent, confidence FROM applicable
"""

RECOMMEND_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_PROFILES.strip()}, {BEST_RULE_CTES.strip()}
SELECT p.profile_id, CAST(b.rec AS INT) AS rec FROM profiles p LEFT JOIN best b ON b.profile_id = p.profile_id
"""

RECOMMEND_SNAPSHOT_SQL = RECOMMEND_SQL

RECOMMEND_BY_BAND_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_PROFILES.strip()}, {BEST_RULE_CTES.strip()}
SELECT p.profile_id, CAST({BAND_CASE.replace("items", "p.items")} AS INT) AS band, CAST(b.rec AS INT) AS rec
FROM profiles p LEFT JOIN best b ON b.profile_id = p.profile_id
ORDER BY p.profile_id
"""

RECOMMENDATION_COVERAGE_BY_BAND_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_PROFILES.strip()}, {BEST_RULE_CTES.strip()},
banded AS (
  SELECT {BAND_CASE.replace("items", "p.items")} AS band, b.rec
  FROM profiles p LEFT JOIN best b ON b.profile_id = p.profile_id)
SELECT CAST(band AS INT) AS band, CAST(count(*) AS BIGINT) AS profiles, CAST(count(rec) AS BIGINT) AS with_rec,
       CAST(count(rec) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS coverage
FROM banded GROUP BY band
"""

HOLDOUT_HIT_RATE_SQL = f"""
WITH RECURSIVE {_FEED_ITEMSETS.strip()}, {RULES_CTES.strip()}, {_PROFILES.strip().replace("profiles AS", "all_profiles AS")},
held_out AS (SELECT profile_id, items, list_max(items) AS hidden FROM all_profiles WHERE len(items) >= 2),
profiles AS (SELECT profile_id, list_filter(items, lambda x: x <> hidden) AS items FROM held_out),
{BEST_RULE_CTES.strip()}
SELECT CAST(count(*) AS BIGINT) AS profiles, CAST(count(b.rec) AS BIGINT) AS with_rec,
       CAST(count(*) FILTER (WHERE b.rec = h.hidden) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE b.rec = h.hidden) AS DOUBLE) / count(*) AS hit_rate
FROM held_out h LEFT JOIN best b ON b.profile_id = h.profile_id
"""

# Two rule groups: January and March 2026 checkouts.
RECOMMENDATION_DIFF_SQL = f"""
WITH RECURSIVE {_FEED_BASKETS.strip()},
{mining_ctes(0.02, f"SELECT {_MONTH} AS grp, items, 1 AS weight FROM baskets WHERE {_MONTH} IN ('2026-01', '2026-03')").strip()},
{RULES_CTES.strip()}, {_PROFILES.strip()}, {BEST_RULE_CTES.strip()},
both_months AS (
  SELECT p.profile_id,
         (SELECT rec FROM best b WHERE b.profile_id = p.profile_id AND b.grp = '2026-01') AS rec_jan,
         (SELECT rec FROM best b WHERE b.profile_id = p.profile_id AND b.grp = '2026-03') AS rec_mar
  FROM profiles p)
SELECT profile_id, CAST(rec_jan AS INT) AS rec_jan, CAST(rec_mar AS INT) AS rec_mar
FROM both_months WHERE rec_jan IS DISTINCT FROM rec_mar
"""

_DAY = "CAST(timezone('UTC', checkout_at) AS DATE)"

BASKET_QUALITY_REPORT_SQL = f"""
SELECT {_DAY} AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT basket_id) AS BIGINT) AS baskets,
       CAST(count(*) - count(DISTINCT basket_id) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE items IS NULL) AS BIGINT) AS null_items,
       CAST(count(*) FILTER (WHERE len(items) = 0) AS BIGINT) AS empty_items,
       CAST(count(*) FILTER (WHERE len(list_filter(items, lambda x: x IS NULL)) > 0) AS BIGINT) AS null_elements,
       CAST(count(*) FILTER (
         WHERE len(list_distinct(items)) < len(list_filter(items, lambda x: x IS NOT NULL))) AS BIGINT) AS repeated_items,
       CAST(count(*) FILTER (WHERE landed_at > checkout_at + INTERVAL 1 HOUR) AS BIGINT) AS late_rows
FROM basket_feed GROUP BY {_DAY}
"""
