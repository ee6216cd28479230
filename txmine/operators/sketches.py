"""Approximate sizing statistics computed with mergeable aggregates.

Partial aggregates are combined map-side, so a hot segment or item never
funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.functions import item_of, valid_segment
from txmine.schema import SEG
from txmine.workspace import materialize

ORDERS_RSD = 0.01  # HyperLogLog++ relative standard deviation
EXACT_BELOW = 200  # segments estimated below this get an exact distinct count
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_orders_per_segment(basket_item: DataFrame) -> DataFrame:
    """Lines (exact) and distinct orders (HyperLogLog++) per valid segment;
    small segments, where a relative error is a visible miscount, are
    recounted exactly over their own rows only."""
    rows = basket_item.where(valid_segment()).select(*SEG, "beacon_id")
    est = materialize(
        rows.groupBy(*SEG).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.approx_count_distinct("beacon_id", ORDERS_RSD).alias("approx_orders"),
        ),
        "segment-order-estimates",
    )
    small = est.where(F.col("approx_orders") < EXACT_BELOW).select(*SEG)
    exact = (
        rows.join(small, SEG, "left_semi")
        .where(F.col("beacon_id").isNotNull())
        .select(*SEG, "beacon_id")
        .distinct()
        .groupBy(*SEG)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, SEG, "left").select(
        *SEG,
        "n_lines",
        F.when(F.col("approx_orders") < EXACT_BELOW, F.coalesce("_exact", F.lit(0)))
        .otherwise(F.col("approx_orders"))
        .cast("bigint")
        .alias("approx_orders"),
    )


def hot_codes(basket_item: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Items holding at least ``min_share`` of all item-carrying rows.

    Counts come from one partial aggregation per item (its result has one
    row per distinct item), so the estimate is the exact count."""
    counts = materialize(
        basket_item.select(item_of("order_code").alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("approx_count")),
        "item-counts",
    )
    n = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(min_share * n)).select(
        "item", "approx_count", (F.col("approx_count") / F.lit(float(max(n, 1)))).alias("share")
    )


def basket_size_quantiles(transactions: DataFrame, min_transactions: int = 3) -> DataFrame:
    """Median, 90th and 99th percentile of basket size per mineable segment."""
    q = F.percentile_approx("n_items", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        transactions.groupBy(*SEG)
        .agg(F.count(F.lit(1)).alias("n_transactions"), q.alias("_q"))
        .where(F.col("n_transactions") >= min_transactions)
        .select(
            *SEG,
            "n_transactions",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
