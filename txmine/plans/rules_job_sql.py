"""Reference SQL (DuckDB dialect) of the queries over stored rules and of the
rules job's final master rows (``rule_id`` left out: its value is open)."""

from txmine.plans.mining_sql import _RULES, _SEG, _TX, _itemsets_cte

_STORED = f"""
ante AS (SELECT master_id, list_sort(list(order_code)) AS antecedent FROM rules_detail GROUP BY master_id),
stored AS (
  SELECT m.id, m.{_SEG.replace(', ', ', m.')},
         coalesce(a.antecedent, []::VARCHAR[]) AS antecedent, m.antecedent_items_count,
         m.consequent, m.confidence, m.itemset_frequency,
         m.antecedent_items_count = len(coalesce(a.antecedent, []::VARCHAR[])) AS count_matches
  FROM rules_master m LEFT JOIN ante a ON a.master_id = m.id
)"""

STORED_RULES_WITH_ANTECEDENTS_SQL = f"WITH {_STORED} SELECT * FROM stored"

RULE_TABLE_INTEGRITY_SQL = f"""
WITH {_STORED},
d AS (SELECT master_id, count(*) AS k FROM rules_detail GROUP BY master_id),
dup AS (SELECT count(*) - 1 AS extra FROM stored GROUP BY {_SEG}, consequent, antecedent HAVING count(*) > 1)
SELECT (SELECT count(*) FROM rules_master)::BIGINT AS masters,
       (SELECT count(*) FROM rules_detail)::BIGINT AS details,
       (SELECT count(*) FROM rules_detail WHERE master_id NOT IN (SELECT id FROM rules_master))::BIGINT
         AS orphan_details,
       (SELECT count(*) FROM rules_master WHERE id NOT IN (SELECT master_id FROM rules_detail))::BIGINT
         AS masters_without_details,
       (SELECT count(*) FROM stored WHERE NOT count_matches)::BIGINT AS count_mismatches,
       (SELECT coalesce(sum(extra), 0) FROM dup)::BIGINT AS duplicate_rules"""

RULES_CHANGE_REPORT_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}, {_STORED},
m AS (SELECT {_SEG} FROM cnt WHERE n > 2),
rsegs AS (SELECT {_SEG} FROM stored UNION SELECT {_SEG} FROM m),
j AS (
  SELECT coalesce(s.region, r.region) AS region, coalesce(s.country, r.country) AS country,
         coalesce(s.language, r.language) AS language, coalesce(s.sales_segment, r.sales_segment) AS sales_segment,
         coalesce(s.cms_segment, r.cms_segment) AS cms_segment, coalesce(s.catalog_id, r.catalog_id) AS catalog_id,
         s.id IS NOT NULL AS is_old, r.consequent IS NOT NULL AS is_new,
         abs(s.confidence - r.confidence) > 1e-9 AS diff
  FROM stored s FULL OUTER JOIN rules r
    ON s.region = r.region AND s.country = r.country AND s.language = r.language
   AND s.sales_segment = r.sales_segment AND s.cms_segment = r.cms_segment AND s.catalog_id = r.catalog_id
   AND s.antecedent = r.antecedent AND s.consequent = r.consequent
),
agg AS (
  SELECT {_SEG},
    count(*) FILTER (WHERE is_old AND is_new) AS matched,
    count(*) FILTER (WHERE is_old AND NOT is_new) AS dropped,
    count(*) FILTER (WHERE is_new AND NOT is_old) AS added,
    count(*) FILTER (WHERE is_old AND is_new AND diff) AS changed,
    count(*) FILTER (WHERE is_old) AS stored_n
  FROM j GROUP BY ALL
)
SELECT s.*, (mm.region IS NOT NULL) AS mineable,
  (CASE WHEN mm.region IS NOT NULL THEN coalesce(a.matched, 0) ELSE coalesce(a.stored_n, 0) END)::BIGINT AS kept,
  (CASE WHEN mm.region IS NOT NULL THEN coalesce(a.dropped, 0) ELSE 0 END)::BIGINT AS dropped,
  (CASE WHEN mm.region IS NOT NULL THEN coalesce(a.added, 0) ELSE 0 END)::BIGINT AS added,
  (CASE WHEN mm.region IS NOT NULL THEN coalesce(a.changed, 0) ELSE 0 END)::BIGINT AS changed
FROM rsegs s LEFT JOIN agg a USING ({_SEG}) LEFT JOIN m mm USING ({_SEG})"""

BASKET_RULE_SUGGESTIONS_SQL = f"""
WITH {_TX}, {_STORED},
fire AS (
  SELECT t.{_SEG.replace(', ', ', t.')}, t.beacon_id, s.consequent AS item, s.confidence, s.id
  FROM tx t JOIN stored s
    ON s.region = t.region AND s.country = t.country AND s.language = t.language
   AND s.sales_segment = t.sales_segment AND s.cms_segment = t.cms_segment AND s.catalog_id = t.catalog_id
  WHERE len(s.antecedent) > 0 AND list_has_all(t.items, s.antecedent)
    AND NOT list_contains(t.items, s.consequent)
)
SELECT {_SEG}, beacon_id, item, max(confidence) AS confidence, count(*) AS n_rules,
       arg_min(id, (-confidence, id)) AS rule_id
FROM fire GROUP BY ALL"""

BASKET_RULES_REFRESH_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}, {_STORED}
SELECT {_SEG}, antecedent, antecedent_items_count, consequent, confidence, itemset_frequency
FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM mc WHERE mc.region = s.region AND mc.country = s.country AND mc.language = s.language
   AND mc.sales_segment = s.sales_segment AND mc.cms_segment = s.cms_segment AND mc.catalog_id = s.catalog_id)
UNION ALL
SELECT {_SEG}, antecedent, len(antecedent)::INT, consequent, confidence, freq_antecedent FROM rules"""

INCREMENTAL_BASKET_RULES_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}, {_STORED},
touched AS (
  SELECT DISTINCT {_SEG} FROM qual
  WHERE beacon_id IN (SELECT beacon_id FROM basket_item WHERE loaded_at > TIMESTAMPTZ '2026-06-01 00:00:00+00')
),
redo AS (SELECT {_SEG} FROM mc SEMI JOIN touched USING ({_SEG}))
SELECT {_SEG}, antecedent, antecedent_items_count, consequent, confidence, itemset_frequency
FROM stored s ANTI JOIN redo USING ({_SEG})
UNION ALL
SELECT {_SEG}, antecedent, len(antecedent)::INT, consequent, confidence, freq_antecedent FROM rules SEMI JOIN redo USING ({_SEG})"""
