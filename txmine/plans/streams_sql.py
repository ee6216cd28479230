"""Reference SQL (DuckDB dialect) of the final tables of the streaming jobs."""

from txmine.plans.mining_sql import _SEG, _VALID
from txmine.plans.recommend_sql import _VALID_RATING

STREAM_BASKET_INGEST_SQL = "SELECT * FROM basket_item"

STREAM_BASKET_DEDUP_SQL = """
SELECT w.*, g.n_copies FROM (
  SELECT beacon_id, ordered_at, order_code, count(*) AS n_copies,
         arg_min(basket_item_id, (loaded_at, basket_item_id)) AS first_id
  FROM basket_item GROUP BY beacon_id, ordered_at, order_code) g
JOIN basket_item w ON w.basket_item_id = g.first_id"""

STREAM_SEGMENT_DAILY_ORDERS_SQL = f"""
SELECT {_SEG}, (ordered_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_lines,
       count(DISTINCT beacon_id) AS n_orders,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ordered_at) > 86400000000) AS n_late
FROM basket_item WHERE {_VALID} GROUP BY ALL"""

STREAM_RATING_SEGMENT_STATS_SQL = f"""
SELECT {_SEG}, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT order_code_id) AS n_items, avg(rating::DOUBLE) AS mean_rating,
       max(rated_at) AS last_rated_at
FROM user_order_code_rating WHERE {_VALID_RATING} GROUP BY ALL"""

RATING_UPSERT_LATEST_SQL = f"""
SELECT {_SEG}, user_id, order_code_id,
       arg_max(rating_id, (rated_at, rating_id)) AS rating_id,
       arg_max(rating, (rated_at, rating_id)) AS rating,
       max(rated_at) AS rated_at
FROM user_order_code_rating WHERE {_VALID_RATING} GROUP BY ALL"""
