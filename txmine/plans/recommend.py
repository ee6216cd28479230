"""Rating-side queries and the recommendation job.

Each function takes ``(spark, root)``; ``root`` holds the input tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.operators import ratings as RT
from txmine.operators import similarity
from txmine.operators.factorization import GroupFactorization, top_k_items, training_objective
from txmine.schema import SEG
from txmine.sinks.tables import (
    BUCKET,
    buckets_of,
    commit_buckets,
    commit_tables,
    has_buckets,
    latest_commit,
    read_committed,
    replace_segments,
    segment_bucket,
)
from txmine.sources import read_table
from txmine.workspace import materialize, new_work_dir

TOP_K = 5


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_order_code_rating")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return RT.clean_ratings(_ratings(spark, root))


def _recs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_code_recommendation")


def rating_rows_clean(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root)


def rating_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return RT.validation_report(_ratings(spark, root))


def valid_rating_segments(spark: SparkSession, root: str) -> DataFrame:
    return RT.valid_segments(_ratings(spark, root))


def segment_users(spark: SparkSession, root: str) -> DataFrame:
    return RT.segment_users(_valid(spark, root))


def segment_rating_report(spark: SparkSession, root: str) -> DataFrame:
    return RT.segment_rating_report(_ratings(spark, root))


def rating_split(spark: SparkSession, root: str) -> DataFrame:
    return RT.rating_split(_valid(spark, root))


def rating_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Train and test row counts of the split."""
    return rating_split(spark, root).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def repeated_ratings(spark: SparkSession, root: str) -> DataFrame:
    return RT.repeated_ratings(_valid(spark, root))


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return RT.item_rating_stats(_valid(spark, root))


def users_across_segments(spark: SparkSession, root: str) -> DataFrame:
    return RT.users_across_segments(_valid(spark, root))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return RT.recommendation_coverage(_valid(spark, root), _recs(spark, root))


def recommended_already_rated(spark: SparkSession, root: str) -> DataFrame:
    return RT.recommended_already_rated(_valid(spark, root), _recs(spark, root))


def stale_recommendations_kept(spark: SparkSession, root: str) -> DataFrame:
    return RT.stale_recommendations_kept(_valid(spark, root), _recs(spark, root))


def stored_recommendations_by_user(spark: SparkSession, root: str) -> DataFrame:
    return RT.stored_recommendations_by_user(_recs(spark, root))


# ------------------------------------------------------------------- models
def segment_top_k(valid: DataFrame, k: int = TOP_K, **als_params) -> DataFrame:
    """Top-k items per (segment, user) from one fit over all segments."""
    fz = GroupFactorization(valid.select(*SEG, "user_id", "order_code_id", "rating"), SEG, **als_params)
    return top_k_items(fz.user_factors(), fz.item_factors(), SEG, k)


def segment_user_top5(spark: SparkSession, root: str) -> DataFrame:
    valid = materialize(_valid(spark, root), "valid-ratings")
    return segment_top_k(valid, TOP_K)


def recommend_for_user(spark: SparkSession, root: str, user: int = 2) -> DataFrame:
    """Top items of one user in each segment where the user has ratings, from
    the models of the refresh. For a user without ratings, the one with
    ratings in the most segments is taken (the smallest id among equals)."""
    valid = materialize(_valid(spark, root), "valid-ratings")
    if valid.where(F.col("user_id") == user).isEmpty():
        segments = valid.select("user_id", *SEG).distinct().groupBy("user_id").count()
        widest = segments.orderBy(F.desc("count"), "user_id").first()
        user = widest["user_id"] if widest else user
    fz = GroupFactorization(valid.select(*SEG, "user_id", "order_code_id", "rating"), SEG)
    return top_k_items(fz.user_factors().where(F.col("user_id") == user), fz.item_factors(), SEG, TOP_K)


def run_recommend_refresh(
    spark: SparkSession,
    rating: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    k: int = TOP_K,
    rated_after: datetime | None = None,
) -> str:
    """Fit, score, replace the refreshed segments and commit atomically.

    With ``rated_after``, only segments with a valid rating given after it are
    fitted, on all their ratings, and replaced, and the table is kept in buckets of
    segments. ``stored`` None takes the recommendations of the last such run and
    writes only the buckets of refreshed segments. Commits the recommendation table,
    a per-segment report (ratings, users and items fitted) and, as ``high_water``,
    the newest rating time seen."""
    valid = RT.clean_ratings(rating)
    high_water = valid.agg(F.max("rated_at")).first()[0]
    if rated_after is not None:
        valid = RT.rows_of_rerated_segments(valid, rated_after)
    valid = materialize(valid, "valid-ratings")
    refreshed, columns = RT.refreshed_segments(valid), [*SEG, "user_id", "order_code_id", "rating"]
    written = None
    if stored is None:
        written = buckets_of(refreshed)
        stored = read_committed(spark, out_dir, "order_code_recommendation", written)
    final = stored.select(*columns)
    if not valid.isEmpty():
        new = materialize(segment_top_k(valid, k), "new-recommendations")
        final = replace_segments(final, new.select(*columns), refreshed)
    report = RT.segment_rating_report(rating if rated_after is None else valid)
    meta = {"high_water": high_water.astimezone(timezone.utc).isoformat() if high_water else ""}
    if rated_after is None:
        return commit_tables(spark, out_dir, {"order_code_recommendation": final, "run_report": report}, meta)
    final = final.withColumn(BUCKET, segment_bucket())
    return commit_buckets(spark, out_dir, {"order_code_recommendation": final}, written, {"run_report": report}, meta)


def rating_recommend_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "recommend-job")
    run_recommend_refresh(spark, _ratings(spark, root), _recs(spark, root), out_dir)
    return read_committed(spark, out_dir, "order_code_recommendation")


#: Where the first incremental run starts if no earlier run left its mark.
PREVIOUS_RUN_END = datetime(2026, 6, 1, tzinfo=timezone.utc)


def incremental_rating_recommend(
    spark: SparkSession, root: str, out_dir: str | None = None, since: datetime | None = None
) -> DataFrame:
    """Refresh only segments with ratings given after ``since``; all other
    stored recommendations stay as they are.

    ``since`` defaults to the mark of the last commit below ``out_dir``. Stored
    recommendations come from that commit, or from the input tables before the
    first one. A run that was stopped has committed nothing, so the next one does
    the same work again."""
    out_dir = out_dir or new_work_dir(spark, "recommend-incremental")
    last = latest_commit(spark, out_dir)
    if since is None:
        since = datetime.fromisoformat(last["high_water"]) if last and last.get("high_water") else PREVIOUS_RUN_END
    if has_buckets(spark, out_dir, "order_code_recommendation"):
        stored = None
    else:
        stored = read_committed(spark, out_dir, "order_code_recommendation") if last else _recs(spark, root)
    run_recommend_refresh(spark, _ratings(spark, root), stored, out_dir, rated_after=since)
    return read_committed(spark, out_dir, "order_code_recommendation")


def similar_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Items that the same users of a segment rate alike."""
    return similarity.similar_item_pairs(_valid(spark, root))


def _holdout(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings with their split and the prediction of the models that
    were fitted on the training rows."""
    valid = materialize(_valid(spark, root).withColumn("split", RT.split_column()), "split-ratings")
    train = valid.where(F.col("split") == "train")
    return GroupFactorization(train.select(*SEG, "user_id", "order_code_id", "rating"), SEG).predict(valid)


def als_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fit every segment on its training rows; predict all valid rows."""
    return _holdout(spark, root).select("rating_id", "split", "prediction")


def als_holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE over train and over test rows per segment (rows with a
    prediction only)."""
    predicted = _holdout(spark, root).where(F.col("prediction").isNotNull())
    return predicted.groupBy(*SEG, "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
    )


def als_training_loss(spark: SparkSession, root: str, max_iter: int = 10) -> DataFrame:
    """Objective per iteration and segment, of the models that the refresh fits."""
    valid = materialize(_valid(spark, root).select(*SEG, "user_id", "order_code_id", "rating"), "valid-ratings")
    return training_objective(GroupFactorization(valid, SEG, max_iter=1), max_iter)
