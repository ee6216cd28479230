"""Reference SQL (DuckDB dialect) of the basket-side queries.

These restate each query's definition by brute force over the same tables
(registered as views under their table names), without FP-growth: itemsets
are enumerated as bitmask subsets of each basket's items that are frequent
on their own. The test suite compares the Spark results with them.
"""

# Shared building blocks -----------------------------------------------------
_SEG = "region, country, language, sales_segment, cms_segment, catalog_id"

_VALID = """
    region IS NOT NULL AND trim(region, ' ') <> ''
    AND sales_segment IS NOT NULL AND trim(sales_segment, ' ') <> ''
    AND country IS NOT NULL AND language IS NOT NULL
    AND cms_segment IS NOT NULL AND catalog_id IS NOT NULL"""

_ITEM = "CASE WHEN trim(order_code, ' ') <> '' THEN trim(order_code, ' ') END"

_TX = f"""
lines AS (
  SELECT *, {_ITEM} AS item, ({_VALID}) AS ok FROM basket_item
),
qual AS (
  SELECT {_SEG}, beacon_id, count(*) AS n_rows FROM lines
  WHERE ok AND item IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
bitems AS (
  SELECT beacon_id, list_sort(list(DISTINCT item)) AS items FROM lines
  WHERE item IS NOT NULL GROUP BY beacon_id
),
tx AS (
  SELECT q.{_SEG.replace(', ', ', q.')}, q.beacon_id, b.items
  FROM qual q JOIN bitems b USING (beacon_id)
),
segs AS (SELECT DISTINCT {_SEG} FROM lines WHERE ok),
cnt AS (SELECT {_SEG}, count(*) AS n FROM tx GROUP BY ALL)"""


def _itemsets_cte(min_count_expr: str, name: str = "its") -> str:
    """Frequent itemsets per mineable segment at ``min_count_expr`` (over n)."""
    return f"""
mc AS (SELECT {_SEG}, n, {min_count_expr} AS min_count FROM cnt WHERE n > 2),
ex AS (SELECT tx.*, mc.n, mc.min_count, unnest(tx.items) AS item FROM tx JOIN mc USING ({_SEG})),
fi AS (SELECT {_SEG}, item FROM ex GROUP BY {_SEG}, item, min_count HAVING count(*) >= min_count),
ftx AS (
  SELECT {_SEG}, beacon_id, min_count, list_sort(list(item)) AS f
  FROM ex SEMI JOIN fi USING ({_SEG}, item) GROUP BY ALL
),
sub AS (
  SELECT {_SEG}, min_count,
         list_filter(f, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM (SELECT *, unnest(range(1, (1 << len(f))::BIGINT)) AS m FROM ftx)
),
{name} AS (
  SELECT {_SEG}, items, len(items)::INT AS size, count(*)::BIGINT AS freq
  FROM sub GROUP BY {_SEG}, items, min_count HAVING count(*) >= min_count
)"""


_RULES = f"""
cand AS (
  SELECT i.{_SEG.replace(', ', ', i.')}, i.freq AS freq_itemset, c AS consequent,
         list_filter(i.items, lambda x: x <> c) AS antecedent
  FROM (SELECT *, unnest(items) AS c FROM its WHERE size >= 2) i
),
allrules AS (
  SELECT c.*, a.freq AS freq_antecedent, c.freq_itemset / a.freq AS confidence
  FROM cand c JOIN its a ON a.items = c.antecedent
   AND a.region = c.region AND a.country = c.country AND a.language = c.language
   AND a.sales_segment = c.sales_segment AND a.cms_segment = c.cms_segment AND a.catalog_id = c.catalog_id
),
rules AS (SELECT * FROM allrules WHERE freq_itemset * 10 >= freq_antecedent * 8)"""

# Queries ------------------------------------------------------------------------
VALID_BASKET_SEGMENTS_SQL = f"SELECT DISTINCT {_SEG} FROM basket_item WHERE {_VALID}"

BASKET_ITEM_CLEAN_SQL = f"""
SELECT basket_item_id, {_SEG}, beacon_id, {_ITEM} AS item, ordered_at, loaded_at
FROM basket_item WHERE {_VALID} AND {_ITEM} IS NOT NULL"""

BASKET_ITEM_VALIDATION_REPORT_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN region IS NULL OR trim(region, ' ') = '' THEN 'bad_region'
    WHEN sales_segment IS NULL OR trim(sales_segment, ' ') = '' THEN 'bad_sales_segment'
    WHEN country IS NULL OR language IS NULL OR cms_segment IS NULL OR catalog_id IS NULL
      THEN 'null_segment_column'
    WHEN order_code IS NULL THEN 'null_code'
    WHEN trim(order_code, ' ') = '' THEN 'blank_code'
    ELSE 'ok' END AS reason
  FROM basket_item) GROUP BY reason"""

QUALIFYING_BEACONS_SQL = f"WITH {_TX} SELECT * FROM qual"

SEGMENT_TRANSACTIONS_SQL = f"WITH {_TX} SELECT *, len(items)::INT AS n_items FROM tx"

TRANSACTION_LINES_SQL = f"WITH {_TX} SELECT {_SEG}, beacon_id, array_to_string(items, ' ') AS line FROM tx"

SEGMENT_TRANSACTION_COUNTS_SQL = f"""
WITH {_TX}
SELECT s.*, coalesce(c.n, 0)::BIGINT AS n_transactions, coalesce(c.n, 0) > 2 AS mineable,
       CASE WHEN coalesce(c.n, 0) > 2 THEN ceil(0.2 * c.n)::BIGINT END AS min_count
FROM segs s LEFT JOIN cnt c USING ({_SEG})"""

GATED_OUT_SEGMENTS_SQL = f"""
WITH {_TX},
stored AS (SELECT {_SEG}, count(*) AS k FROM rules_master GROUP BY ALL)
SELECT s.*, coalesce(c.n, 0)::BIGINT AS n_transactions, coalesce(st.k, 0)::BIGINT AS stored_rules
FROM segs s LEFT JOIN cnt c USING ({_SEG}) LEFT JOIN stored st USING ({_SEG})
WHERE coalesce(c.n, 0) <= 2"""

CROSS_SEGMENT_BEACONS_SQL = f"""
WITH {_TX},
own AS (
  SELECT {_SEG}, beacon_id, list(DISTINCT item) AS own_items FROM lines
  WHERE ok AND item IS NOT NULL GROUP BY ALL
),
per AS (
  SELECT tx.*, len(list_filter(tx.items, lambda x: NOT list_contains(own.own_items, x))) AS foreign_n
  FROM tx JOIN own USING ({_SEG}, beacon_id)
)
SELECT {_SEG}, count(*) AS n_transactions, count(*) FILTER (WHERE foreign_n > 0) AS n_mixed,
       sum(foreign_n)::BIGINT AS foreign_items
FROM per GROUP BY ALL"""

ITEM_FREQUENCY_BY_SEGMENT_SQL = f"""
WITH {_TX},
f AS (SELECT {_SEG}, unnest(items) AS item FROM tx)
SELECT {_SEG}, item, count(*) AS baskets, count(*) / any_value(n) AS share
FROM f JOIN cnt USING ({_SEG}) GROUP BY ALL"""

TOP_ITEMS_PER_SEGMENT_SQL = f"""
WITH {_TX},
f AS (SELECT {_SEG}, unnest(items) AS item FROM tx),
g AS (SELECT {_SEG}, item, count(*) AS baskets FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_SEG} ORDER BY baskets DESC, item) AS rank FROM g)
SELECT {_SEG}, rank::INT AS rank, item, baskets FROM r WHERE rank <= 10"""

ITEM_PAIR_COOCCURRENCE_SQL = f"""
WITH {_TX},
f AS (SELECT {_SEG}, beacon_id, unnest(items) AS item FROM tx),
g AS (SELECT {_SEG}, item, count(*) AS baskets FROM f GROUP BY ALL),
p AS (
  SELECT a.{_SEG.replace(', ', ', a.')}, a.item AS item_a, b.item AS item_b, count(*) AS together
  FROM f a JOIN f b ON a.beacon_id = b.beacon_id AND a.item < b.item
   AND a.region = b.region AND a.country = b.country AND a.language = b.language
   AND a.sales_segment = b.sales_segment AND a.cms_segment = b.cms_segment AND a.catalog_id = b.catalog_id
  GROUP BY ALL
)
SELECT p.*, ga.baskets AS baskets_a, gb.baskets AS baskets_b
FROM p JOIN g ga ON ga.item = p.item_a AND ga.region = p.region AND ga.country = p.country
   AND ga.language = p.language AND ga.sales_segment = p.sales_segment
   AND ga.cms_segment = p.cms_segment AND ga.catalog_id = p.catalog_id
 JOIN g gb ON gb.item = p.item_b AND gb.region = p.region AND gb.country = p.country
   AND gb.language = p.language AND gb.sales_segment = p.sales_segment
   AND gb.cms_segment = p.cms_segment AND gb.catalog_id = p.catalog_id"""

FREQUENT_ITEMSETS_SQL = f"WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')} SELECT * FROM its"

ASSOCIATION_RULES_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}
SELECT r.{_SEG.replace(', ', ', r.')}, antecedent, consequent, confidence, freq_antecedent, freq_itemset,
       c.n AS n_transactions
FROM rules r JOIN cnt c USING ({_SEG})"""

NON_REDUNDANT_RULES_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}
SELECT r.{_SEG.replace(', ', ', r.')}, antecedent, consequent, confidence, freq_antecedent, freq_itemset,
       c.n AS n_transactions
FROM rules r JOIN cnt c USING ({_SEG})
WHERE NOT EXISTS (
  SELECT 1 FROM rules s WHERE ({', '.join('s.' + c for c in _SEG.split(', '))}) = ({', '.join('r.' + c for c in _SEG.split(', '))})
    AND s.consequent = r.consequent AND len(s.antecedent) < len(r.antecedent)
    AND list_has_all(r.antecedent, s.antecedent)
    AND s.freq_itemset * r.freq_antecedent >= r.freq_itemset * s.freq_antecedent)"""

RULE_LIFT_SUPPORT_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}
SELECT r.{_SEG.replace(', ', ', r.')}, antecedent, consequent, confidence,
       freq_itemset / c.n AS support, confidence / (s.freq / c.n) AS lift
FROM rules r JOIN cnt c USING ({_SEG})
JOIN its s ON s.size = 1 AND s.items[1] = r.consequent AND s.region = r.region AND s.country = r.country
  AND s.language = r.language AND s.sales_segment = r.sales_segment
  AND s.cms_segment = r.cms_segment AND s.catalog_id = r.catalog_id"""

RULE_SIZE_HISTOGRAM_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES}
SELECT {_SEG}, len(antecedent)::INT AS antecedent_items_count, count(*) AS n_rules FROM rules GROUP BY ALL"""

RULES_AT_CONFIDENCES_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES},
lv AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS m)
SELECT mc.{_SEG.replace(', ', ', mc.')}, lv.m::DOUBLE AS min_confidence,
       (SELECT count(*) FROM allrules a WHERE a.region = mc.region AND a.country = mc.country
          AND a.language = mc.language AND a.sales_segment = mc.sales_segment
          AND a.cms_segment = mc.cms_segment AND a.catalog_id = mc.catalog_id
          AND a.freq_itemset >= a.freq_antecedent * lv.m)::BIGINT AS n_rules
FROM mc, lv"""

ITEMSETS_AT_SUPPORTS_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.1 * n)')},
lv AS (SELECT unnest([0.1, 0.2, 0.3, 0.5]) AS s)
SELECT mc.{_SEG.replace(', ', ', mc.')}, lv.s::DOUBLE AS support,
       count(i.size)::BIGINT AS n_itemsets, coalesce(max(i.size), 0)::INT AS max_size
FROM mc CROSS JOIN lv
LEFT JOIN its i ON i.region = mc.region AND i.country = mc.country AND i.language = mc.language
  AND i.sales_segment = mc.sales_segment AND i.cms_segment = mc.cms_segment
  AND i.catalog_id = mc.catalog_id AND i.freq >= ceil(lv.s * mc.n)
GROUP BY ALL"""

SEGMENT_MINING_REPORT_SQL = f"""
WITH {_TX}, {_itemsets_cte('ceil(0.2 * n)')}, {_RULES},
ni AS (SELECT {_SEG}, count(*) AS k FROM its GROUP BY ALL),
nr AS (SELECT {_SEG}, count(*) AS k FROM rules GROUP BY ALL)
SELECT s.*, coalesce(c.n, 0)::BIGINT AS n_transactions, coalesce(c.n, 0) > 2 AS mineable,
       coalesce(ni.k, 0)::BIGINT AS n_itemsets, coalesce(nr.k, 0)::BIGINT AS n_rules
FROM segs s LEFT JOIN cnt c USING ({_SEG}) LEFT JOIN ni USING ({_SEG}) LEFT JOIN nr USING ({_SEG})"""

MINING_RUN_SUMMARY_SQL = f"""
WITH rep AS ({SEGMENT_MINING_REPORT_SQL})
SELECT count(*)::BIGINT AS n_segments, count(*) FILTER (WHERE mineable)::BIGINT AS n_mineable,
       coalesce(sum(n_transactions), 0)::BIGINT AS n_transactions,
       coalesce(sum(n_itemsets), 0)::BIGINT AS n_itemsets, coalesce(sum(n_rules), 0)::BIGINT AS n_rules
FROM rep"""

ADAPTIVE_MIN_SUPPORT_SQL = f"""
WITH {_TX}
SELECT {_SEG}, n::BIGINT AS n_transactions, exp(-0.001 * n - 0.002) AS min_support,
       greatest(ceil(exp(-0.001 * n - 0.002) * n), 1)::BIGINT AS min_count
FROM cnt WHERE n > 2"""


def _one_set_itemsets(baskets_sql: str) -> str:
    """Itemsets of one set of baskets (``b(items)``), all lines counted in n."""
    return f"""
b AS ({baskets_sql}),
nb AS (SELECT count(*) AS n, ceil(0.2 * count(*)) AS min_count FROM b),
ex AS (SELECT row_number() OVER () AS tid, items FROM b),
e1 AS (SELECT tid, unnest(items) AS item FROM ex),
fi AS (SELECT item FROM e1 GROUP BY item HAVING count(*) >= (SELECT min_count FROM nb)),
ftx AS (SELECT tid, list_sort(list(item)) AS f FROM e1 SEMI JOIN fi USING (item) GROUP BY tid),
sub AS (
  SELECT list_filter(f, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM (SELECT *, unnest(range(1, (1 << len(f))::BIGINT)) AS m FROM ftx)
),
its AS (
  SELECT items, len(items)::INT AS size, count(*)::BIGINT AS freq FROM sub GROUP BY items
  HAVING count(*) >= (SELECT min_count FROM nb)
)"""


_GLOBAL_BASKETS = f"""
  SELECT list_sort(list(DISTINCT {_ITEM})) AS items FROM basket_item
  WHERE {_ITEM} IS NOT NULL GROUP BY beacon_id"""

_TEXT_BASKETS = """
  SELECT list_sort(list_distinct(list_filter(string_split(line, ' '), lambda t: t <> ''))) AS items
  FROM basket_lines"""

_ONE_SET_RULES = """
cand AS (
  SELECT freq AS freq_itemset, c AS consequent, list_filter(items, lambda x: x <> c) AS antecedent
  FROM (SELECT *, unnest(items) AS c FROM its WHERE size >= 2)
),
rules AS (
  SELECT c.*, a.freq AS freq_antecedent, c.freq_itemset / a.freq AS confidence
  FROM cand c JOIN its a ON a.items = c.antecedent
  WHERE c.freq_itemset * 10 >= a.freq * 8
)"""

FREQUENT_ITEMSETS_GLOBAL_SQL = f"WITH {_one_set_itemsets(_GLOBAL_BASKETS)} SELECT * FROM its"

ASSOCIATION_RULES_GLOBAL_SQL = f"""
WITH {_one_set_itemsets(_GLOBAL_BASKETS)}, {_ONE_SET_RULES}
SELECT antecedent, consequent, confidence, freq_antecedent, freq_itemset,
       freq_itemset / (SELECT n FROM nb) AS support,
       confidence / (s.freq / (SELECT n FROM nb)) AS lift
FROM rules r JOIN its s ON s.size = 1 AND s.items[1] = r.consequent"""

TEXT_BASKETS_PARSE_SQL = """
SELECT line_no, list_sort(list_distinct(list_filter(string_split(line, ' '), lambda t: t <> ''))) AS items,
       len(list_filter(string_split(line, ' '), lambda t: t <> ''))::INT AS n_tokens
FROM basket_lines"""

TEXT_BASKET_ITEMSETS_SQL = f"WITH {_one_set_itemsets(_TEXT_BASKETS)} SELECT * FROM its"

TEXT_BASKET_RULES_SQL = f"""
WITH {_one_set_itemsets(_TEXT_BASKETS)}, {_ONE_SET_RULES}
SELECT antecedent, consequent, confidence, freq_itemset, freq_antecedent FROM rules"""

ITEM_CODE_SPELLINGS_SQL = r"""
WITH items AS (
    SELECT trim(order_code, ' ') AS item, count(*) AS n
    FROM basket_item
    WHERE trim(order_code, ' ') <> ''
    GROUP BY 1
), coded AS (
    SELECT *, translate(
        regexp_replace(item, '[\x{09}-\x{0D}\x{20}\x{A0}\x{3000}]', '', 'g'),
        '０１２３４５６７８９abcdefghijklmnopqrstuvwxyz', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM items
)
SELECT code, list(item ORDER BY item) AS spellings, sum(n)::BIGINT AS n_rows,
       first(item ORDER BY n DESC, item) AS main_spelling, (sum(n) - max(n))::BIGINT AS split_rows
FROM coded
WHERE code <> ''
GROUP BY code
HAVING count(*) > 1
"""
