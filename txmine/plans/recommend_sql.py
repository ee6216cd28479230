"""Reference SQL (DuckDB dialect) of the relational rating-side queries."""

from txmine.plans.mining_sql import _SEG, _VALID

_VALID_RATING = f"({_VALID}) AND user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL"
_V = f"v AS (SELECT * FROM user_order_code_rating WHERE {_VALID_RATING})"

RATING_ROWS_CLEAN_SQL = f"SELECT * FROM user_order_code_rating WHERE {_VALID_RATING}"

RATING_VALIDATION_REPORT_SQL = """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN region IS NULL OR trim(region, ' ') = '' THEN 'bad_region'
    WHEN sales_segment IS NULL OR trim(sales_segment, ' ') = '' THEN 'bad_sales_segment'
    WHEN country IS NULL OR language IS NULL OR cms_segment IS NULL OR catalog_id IS NULL
      THEN 'null_segment_column'
    WHEN user_id IS NULL THEN 'null_user'
    WHEN order_code_id IS NULL THEN 'null_item'
    WHEN rating IS NULL THEN 'null_rating'
    ELSE 'ok' END AS reason
  FROM user_order_code_rating) GROUP BY reason"""

VALID_RATING_SEGMENTS_SQL = f"SELECT DISTINCT {_SEG} FROM user_order_code_rating WHERE {_VALID}"

SEGMENT_USERS_SQL = f"WITH {_V} SELECT {_SEG}, user_id, count(*) AS n_ratings FROM v GROUP BY ALL"

SEGMENT_RATING_REPORT_SQL = f"""
SELECT {_SEG}, count(*) AS n_rows,
  count(*) FILTER (WHERE user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL) AS n_ratings,
  count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL)
    AS n_users,
  count(DISTINCT order_code_id) FILTER (WHERE user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL)
    AS n_items,
  avg(rating::DOUBLE) FILTER (WHERE user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL)
    AS mean_rating,
  (count(*) FILTER (WHERE user_id IS NOT NULL AND order_code_id IS NOT NULL AND rating IS NOT NULL) > 0)::INT
    AS n_replaced
FROM user_order_code_rating WHERE {_VALID} GROUP BY ALL"""

REPEATED_RATINGS_SQL = f"""
WITH {_V}
SELECT {_SEG}, user_id, order_code_id, count(*) AS n,
  arg_min(rating, (rated_at, rating_id)) AS first_rating,
  arg_max(rating, (rated_at, rating_id)) AS latest_rating,
  min(rating) <> max(rating) AS changed
FROM v GROUP BY ALL HAVING count(*) >= 2"""

ITEM_RATING_STATS_SQL = f"""
WITH {_V}
SELECT {_SEG}, order_code_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  avg(rating::DOUBLE) AS mean_rating, stddev_samp(rating::DOUBLE) AS stddev_rating,
  count(*) FILTER (WHERE rating = 0.0) AS zero_ratings
FROM v GROUP BY ALL"""

USERS_ACROSS_SEGMENTS_SQL = f"""
WITH {_V}
SELECT user_id, count(DISTINCT ({_SEG})) AS n_segments, count(DISTINCT catalog_id) AS n_catalogs,
  count(*) AS n_ratings
FROM v GROUP BY user_id HAVING count(DISTINCT ({_SEG})) >= 2"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_V},
ru AS (SELECT DISTINCT {_SEG}, user_id FROM v),
su AS (SELECT DISTINCT {_SEG}, user_id FROM order_code_recommendation),
j AS (
  SELECT coalesce(ru.region, su.region) AS region, coalesce(ru.country, su.country) AS country,
    coalesce(ru.language, su.language) AS language, coalesce(ru.sales_segment, su.sales_segment) AS sales_segment,
    coalesce(ru.cms_segment, su.cms_segment) AS cms_segment, coalesce(ru.catalog_id, su.catalog_id) AS catalog_id,
    ru.user_id IS NOT NULL AS r, su.user_id IS NOT NULL AS s
  FROM ru FULL OUTER JOIN su USING ({_SEG}, user_id)
)
SELECT {_SEG}, count(*) FILTER (WHERE r) AS rating_users, count(*) FILTER (WHERE s) AS recommended_users,
  count(*) FILTER (WHERE r AND s) AS covered_users, count(*) FILTER (WHERE s AND NOT r) AS orphan_users,
  CASE WHEN count(*) FILTER (WHERE r) > 0
       THEN count(*) FILTER (WHERE r AND s) / count(*) FILTER (WHERE r) END AS coverage
FROM j GROUP BY ALL"""

RECOMMENDED_ALREADY_RATED_SQL = f"""
WITH {_V}
SELECT {_SEG}, count(*) AS n_recs,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM v WHERE v.region = o.region AND v.country = o.country AND v.language = o.language
      AND v.sales_segment = o.sales_segment AND v.cms_segment = o.cms_segment AND v.catalog_id = o.catalog_id
      AND v.user_id = o.user_id AND v.order_code_id = o.order_code_id)) AS n_rated,
  n_rated / count(*) AS share, max(rating) AS max_score
FROM order_code_recommendation o GROUP BY ALL"""

STALE_RECOMMENDATIONS_KEPT_SQL = f"""
WITH {_V}
SELECT {_SEG}, recommendation_id, user_id, order_code_id, rating
FROM order_code_recommendation ANTI JOIN (SELECT DISTINCT {_SEG} FROM v) USING ({_SEG})"""

STORED_RECOMMENDATIONS_BY_USER_SQL = f"""
SELECT {_SEG}, user_id,
  list(order_code_id ORDER BY rating DESC, order_code_id, recommendation_id) AS items,
  list(rating ORDER BY rating DESC, order_code_id, recommendation_id) AS scores,
  count(*) AS n
FROM order_code_recommendation GROUP BY ALL"""

_GOOD = r"regexp_full_match(line, '(-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\.[0-9]+)?)')"
_IN_RANGE = """
  TRY_CAST(split_part(line, ',', 1) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  AND TRY_CAST(split_part(line, ',', 2) AS HUGEINT) BETWEEN -2147483648 AND 2147483647"""

TEXT_RATINGS_PARSE_SQL = f"""
SELECT line_no, split_part(line, ',', 1)::INT AS user, split_part(line, ',', 2)::INT AS item,
       split_part(line, ',', 3)::DOUBLE AS rating
FROM rating_lines WHERE {_GOOD} AND {_IN_RANGE}"""

TEXT_RATINGS_REJECTS_SQL = f"""
SELECT line_no, line FROM rating_lines
WHERE NOT coalesce({_GOOD} AND {_IN_RANGE}, false)"""

SIMILAR_ITEM_PAIRS_SQL = f"""
WITH {_V},
u AS (SELECT {_SEG}, user_id, order_code_id AS item, avg(rating::DOUBLE) AS x FROM v GROUP BY ALL),
l AS (SELECT {_SEG}, item, sqrt(sum(x * x)) AS len FROM u GROUP BY ALL),
p AS (
  SELECT {_SEG}, a.item AS item_a, b.item AS item_b, count(*) AS n_common, sum(a.x * b.x) AS dot
  FROM u a JOIN u b USING ({_SEG}, user_id) WHERE a.item < b.item GROUP BY ALL)
SELECT {_SEG}, item_a, item_b, n_common,
  CASE WHEN la.len > 0 AND lb.len > 0 THEN dot / (la.len * lb.len) END AS similarity
FROM p JOIN (SELECT * RENAME (item AS item_a) FROM l) la USING ({_SEG}, item_a)
JOIN (SELECT * RENAME (item AS item_b) FROM l) lb USING ({_SEG}, item_b)"""
