"""DuckDB SQL stating what the workload jobs return, used to test them.

Each constant runs over the shared tables registered as views under their own
names and returns the same columns as the job of the same name in
:mod:`basketry.plans.workloads`. Mining uses the level-wise recursive query of
:mod:`basketry.plans.feed_sql`.
"""

from __future__ import annotations

from basketry.plans.feed_sql import BAND_CASE, BEST_RULE_CTES, RULES_CTES, mining_ctes

# Per order with a matching part: the set of brand numbers after 'Brand#'.
_ORDER_BRANDS = """
order_brands AS (
  SELECT l.l_orderkey AS id,
         list_sort(list_distinct(list_filter(
           list(CASE WHEN regexp_matches(p.p_brand, '^Brand#[0-9]+$') THEN CAST(substr(p.p_brand, 7) AS INT) END),
           lambda x: x IS NOT NULL))) AS items
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  GROUP BY l.l_orderkey)"""

ORDER_BRAND_RECOMMENDATIONS_SQL = f"""
WITH RECURSIVE {_ORDER_BRANDS.strip()},
{mining_ctes(0.003, "SELECT 0 AS grp, items, 1 AS weight FROM order_brands").strip()},
{RULES_CTES.strip()},
profiles AS (SELECT id AS profile_id, items FROM order_brands WHERE id % 5 = 0),
{BEST_RULE_CTES.strip()}
SELECT p.profile_id, CAST(coalesce(b.rec, 0) AS INT) AS rec
FROM profiles p LEFT JOIN best b ON b.profile_id = p.profile_id
"""

ORDER_TYPE_ITEMSETS_SQL = f"""
WITH RECURSIVE
order_types AS (
  SELECT l.l_orderkey AS id, list_sort(list_distinct(list_filter(list(p.p_type), lambda x: x IS NOT NULL))) AS items
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  GROUP BY l.l_orderkey),
{mining_ctes(0.092, "SELECT 0 AS grp, items, 1 AS weight FROM order_types").strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

USER_DAY_EVENT_ITEMSETS_SQL = f"""
WITH RECURSIVE
user_days AS (
  SELECT user_id, CAST(ts AS DATE) AS day,
         list_sort(list_distinct(list_filter(list(event_type), lambda x: x IS NOT NULL))) AS items
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, CAST(ts AS DATE)),
{mining_ctes(0.05, "SELECT 0 AS grp, items, 1 AS weight FROM user_days").strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

# Per document: the set of its tokens split on U+0020, empty tokens dropped.
_DOCUMENT_WORDS = """
document_words AS (
  SELECT doc_id,
         list_sort(list_distinct(list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> ''))) AS items
  FROM documents)"""

DOCUMENT_WORD_ITEMSETS_SQL = f"""
WITH RECURSIVE {_DOCUMENT_WORDS.strip()},
{mining_ctes(0.3, "SELECT 0 AS grp, items, 1 AS weight FROM document_words").strip()}
SELECT items, CAST(freq AS BIGINT) AS freq FROM itemsets
"""

DOCUMENT_WORD_BAND_RECOMMENDATIONS_SQL = f"""
WITH RECURSIVE {_DOCUMENT_WORDS.strip()},
{mining_ctes(0.3, "SELECT 0 AS grp, items, 1 AS weight FROM document_words").strip()},
{RULES_CTES.strip()},
profiles AS (SELECT doc_id AS profile_id, items FROM document_words),
{BEST_RULE_CTES.strip()}
SELECT p.profile_id AS doc_id, CAST({BAND_CASE.replace("items", "p.items")} AS INT) AS band, b.rec
FROM profiles p LEFT JOIN best b ON b.profile_id = p.profile_id
"""
