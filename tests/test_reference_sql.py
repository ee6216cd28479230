"""Every query with an exact definition equals its DuckDB reference SQL."""

import pytest

from tests.oracle import assert_matches
from txmine.plans import  rules_job, rules_job_sql

BASKET = [
    "basket_item_clean",
    "basket_item_validation_report",
    "valid_basket_segments",
    "qualifying_beacons",
    "segment_transactions",
    "transaction_lines",
    "segment_transaction_counts",
    "gated_out_segments",
    "cross_segment_beacons",
    "item_frequency_by_segment",
    "top_items_per_segment",
    "item_pair_cooccurrence",
    "item_code_spellings",
    "adaptive_min_support",
    "text_baskets_parse",
]
MINED = [
    "frequent_itemsets",
    "itemsets_at_supports",
    "association_rules",
    "non_redundant_rules",
    "rules_at_confidences",
    "rule_lift_support",
    "rule_size_histogram",
    "segment_mining_report",
    "mining_run_summary",
    "frequent_itemsets_global",
    "association_rules_global",
    "text_basket_itemsets",
    "text_basket_rules",
]
STORED = ["stored_rules_with_antecedents", "rule_table_integrity", "rules_change_report", "basket_rule_suggestions"]
RATING = [
    "rating_rows_clean",
    "rating_validation_report",
    "valid_rating_segments",
    "segment_users",
    "segment_rating_report",
    "repeated_ratings",
    "similar_item_pairs",
    "item_rating_stats",
    "users_across_segments",
    "recommendation_coverage",
    "recommended_already_rated",
    "stale_recommendations_kept",
    "stored_recommendations_by_user",
]
TEXT_RATING = ["text_ratings_parse", "text_ratings_rejects"]


def test_rules_job_final_masters(spark, data_dir):
    root = f"{data_dir}/odd"
    got = rules_job.basket_rules_refresh(spark, root)
    assert got.select("rule_id").distinct().count() == got.count()
    assert_matches(got.drop("rule_id"), rules_job_sql.BASKET_RULES_REFRESH_SQL, root)


def test_incremental_rules_final_masters(spark, data_dir):
    root = f"{data_dir}/odd"
    got = rules_job.incremental_basket_rules(spark, root)
    assert got.select("rule_id").distinct().count() == got.count()
    assert_matches(got.drop("rule_id"), rules_job_sql.INCREMENTAL_BASKET_RULES_SQL, root)
