"""Rating rows: validation, per-segment facts and stored recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.functions import nonblank, valid_rating_row, valid_segment
from txmine.schema import SEG

SPLIT_SEED = 42
TRAIN_SHARE = 0.8


def clean_ratings(rating: DataFrame) -> DataFrame:
    """Valid rows (valid segment, non-null user, item and rating), as stored."""
    return rating.where(valid_rating_row())


def validation_report(rating: DataFrame) -> DataFrame:
    reason = (
        F.when(~nonblank("region"), "bad_region")
        .when(~nonblank("sales_segment"), "bad_sales_segment")
        .when(
            F.col("country").isNull()
            | F.col("language").isNull()
            | F.col("cms_segment").isNull()
            | F.col("catalog_id").isNull(),
            "null_segment_column",
        )
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("order_code_id").isNull(), "null_item")
        .when(F.col("rating").isNull(), "null_rating")
        .otherwise("ok")
    )
    return rating.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def valid_segments(rating: DataFrame) -> DataFrame:
    return rating.where(valid_segment()).select(*SEG).distinct()


def rows_of_rerated_segments(valid: DataFrame, rated_after: datetime) -> DataFrame:
    """All valid rows of the segments that have one rated after this time."""
    return valid.join(valid.where(F.col("rated_at") > F.lit(rated_after)).select(*SEG).distinct(), SEG, "left_semi")


def segment_users(valid: DataFrame) -> DataFrame:
    return valid.groupBy(*SEG, "user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def segment_rating_report(rating: DataFrame) -> DataFrame:
    """Per valid segment: all rows, valid ratings, users, items, mean rating.

    Distinct users and items are counted by a two-level aggregation (first
    per (segment, id), then per segment), which keeps the state of a large
    segment spread over many tasks.
    """
    seg_rows = rating.where(valid_segment())
    ok = valid_rating_row()
    base = seg_rows.groupBy(*SEG).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("n_ratings"),
        F.avg(F.when(ok, F.col("rating").cast("double"))).alias("mean_rating"),
    )
    valid = seg_rows.where(ok)
    users = valid.select(*SEG, "user_id").distinct().groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_users"))
    items = valid.select(*SEG, "order_code_id").distinct().groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_items"))
    return (
        base.join(users, SEG, "left")
        .join(items, SEG, "left")
        .select(
            *SEG,
            "n_rows",
            "n_ratings",
            F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            "mean_rating",
            F.when(F.col("n_ratings") > 0, 1).otherwise(0).cast("int").alias("n_replaced"),
        )
    )


def split_column(seed: int = SPLIT_SEED, share: float = TRAIN_SHARE, id_col: str = "rating_id") -> F.Column:
    """'train' or 'test' from a seeded 64-bit hash of the row id: uniform,
    unrelated to the rating values, and identical on every rerun whatever
    the partitioning (unlike rand(), which depends on row order)."""
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.when(u < F.lit(share), "train").otherwise("test")


def rating_split(valid: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return valid.select("rating_id", split_column(seed).alias("split"))


def repeated_ratings(valid: DataFrame) -> DataFrame:
    order = F.struct("rated_at", "rating_id")
    return (
        valid.groupBy(*SEG, "user_id", "order_code_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("rating", order).alias("first_rating"),
            F.max_by("rating", order).alias("latest_rating"),
            (F.min("rating") != F.max("rating")).alias("changed"),
        )
        .where(F.col("n") >= 2)
    )


def item_rating_stats(valid: DataFrame) -> DataFrame:
    r = F.col("rating").cast("double")
    return valid.groupBy(*SEG, "order_code_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("stddev_rating"),
        F.sum(F.when(F.col("rating") == 0.0, 1).otherwise(0)).cast("bigint").alias("zero_ratings"),
    )


def users_across_segments(valid: DataFrame) -> DataFrame:
    per_seg = valid.groupBy("user_id", *SEG).agg(F.count(F.lit(1)).alias("k"))
    return (
        per_seg.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_segments"),
            F.count_distinct("catalog_id").alias("n_catalogs"),
            F.sum("k").cast("bigint").alias("n_ratings"),
        )
        .where(F.col("n_segments") >= 2)
    )


def recommendation_coverage(valid: DataFrame, recs: DataFrame) -> DataFrame:
    ru = valid.select(*SEG, "user_id").distinct().withColumn("_r", F.lit(1))
    su = recs.select(*SEG, "user_id").distinct().withColumn("_s", F.lit(1))
    both = ru.join(su, [*SEG, "user_id"], "full_outer")
    agg = both.groupBy(*SEG).agg(
        F.count("_r").alias("rating_users"),
        F.count("_s").alias("recommended_users"),
        F.sum(F.when(F.col("_r").isNotNull() & F.col("_s").isNotNull(), 1).otherwise(0)).cast("bigint").alias("covered_users"),
        F.sum(F.when(F.col("_r").isNull() & F.col("_s").isNotNull(), 1).otherwise(0)).cast("bigint").alias("orphan_users"),
    )
    return agg.withColumn(
        "coverage", F.when(F.col("rating_users") > 0, F.col("covered_users") / F.col("rating_users"))
    )


def recommended_already_rated(valid: DataFrame, recs: DataFrame) -> DataFrame:
    rated = valid.select(*SEG, "user_id", "order_code_id").distinct().withColumn("_rated", F.lit(1))
    j = recs.join(rated, [*SEG, "user_id", "order_code_id"], "left")
    return j.groupBy(*SEG).agg(
        F.count(F.lit(1)).alias("n_recs"),
        F.count("_rated").alias("n_rated"),
        (F.count("_rated") / F.count(F.lit(1))).alias("share"),
        F.max("rating").alias("max_score"),
    )


def refreshed_segments(valid: DataFrame) -> DataFrame:
    return valid.select(*SEG).distinct()


def stale_recommendations_kept(valid: DataFrame, recs: DataFrame) -> DataFrame:
    return recs.join(refreshed_segments(valid), SEG, "left_anti").select(
        *SEG, "recommendation_id", "user_id", "order_code_id", "rating"
    )


def stored_recommendations_by_user(recs: DataFrame) -> DataFrame:
    ordered = F.sort_array(
        F.collect_list(F.struct((-F.col("rating")).alias("k"), "order_code_id", "recommendation_id", "rating"))
    )
    return (
        recs.groupBy(*SEG, "user_id")
        .agg(ordered.alias("_l"), F.count(F.lit(1)).alias("n"))
        .select(
            *SEG,
            "user_id",
            F.transform("_l", lambda x: x["order_code_id"]).alias("items"),
            F.transform("_l", lambda x: x["rating"]).alias("scores"),
            "n",
        )
    )
