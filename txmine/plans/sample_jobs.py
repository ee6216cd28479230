"""The two text-file sample jobs: baskets from a text file (see mining) and
ratings from a ``user,item,rating`` text file: parse, split 80/20, fit on the
training part, export factors as text and recommend to one user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.operators.factorization import GroupFactorization, top_k_items
from txmine.operators.ratings import split_column
from txmine.sources import read_table
from txmine.sources.text import parse_rating_lines, rejected_rating_lines
from txmine.workspace import materialize, new_work_dir

SAMPLE_USER = 2
TOP_K = 5


def text_ratings_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, root, "rating_lines"))


def text_ratings_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_rating_lines(read_table(spark, root, "rating_lines"))


def _split(spark: SparkSession, root: str) -> DataFrame:
    good = text_ratings_parse(spark, root)
    return materialize(good.withColumn("split", split_column(id_col="line_no")), "text-ratings-split")


def _fit(spark: SparkSession, root: str) -> tuple[DataFrame, GroupFactorization]:
    rows = _split(spark, root)
    train = rows.where(F.col("split") == "train").select("user", "item", "rating")
    return rows, GroupFactorization(train, [], user_col="user", item_col="item")


def text_rating_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the sample job's input: good and rejected lines, train and
    test rows."""
    lines = read_table(spark, root, "rating_lines")
    rows = _split(spark, root)
    rejected = rejected_rating_lines(lines).agg(F.count(F.lit(1)).alias("rejected_lines"))
    split = rows.agg(
        F.count(F.lit(1)).alias("good_lines"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
    )
    # two one-row aggregates side by side, combined without a join
    return split.unionByName(rejected, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["good_lines", "rejected_lines", "train_rows", "test_rows"]]
    )


def factor_lines(factors: DataFrame, id_col: str) -> DataFrame:
    """``id,[f1, f2, ...]`` with the factors printed as doubles."""
    feats = F.col("features").cast("array<double>")
    line = F.concat(
        F.col(id_col).cast("string"),
        F.lit(",["),
        F.array_join(F.transform(feats, lambda x: x.cast("string")), ", "),
        F.lit("]"),
    )
    return factors.select(F.col(id_col).cast("int").alias(id_col), feats.alias("features"), line.alias("line"))


def _export(spark: SparkSession, root: str, side: str, out_dir: str | None) -> DataFrame:
    _, fz = _fit(spark, root)
    if side == "user":
        lines = factor_lines(fz.user_factors(), "user")
    else:
        lines = factor_lines(fz.item_factors(), "item")
    out_dir = out_dir or new_work_dir(spark, f"{side}-features")
    lines.select("line").write.mode("errorifexists").text(out_dir)
    text = spark.read.text(out_dir)
    parts = F.split(F.col("value"), ",", 2)
    return text.select(
        parts[0].cast("int").alias(side),
        F.from_json(F.element_at(parts, 2), "array<double>").alias("features"),
        F.col("value").alias("line"),
    )


def text_rating_user_factors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the user factor lines as a text folder and returns them."""
    return _export(spark, root, "user", out_dir)


def text_rating_item_factors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the item factor lines as a text folder and returns them."""
    return _export(spark, root, "item", out_dir)


def text_rating_user_recs(spark: SparkSession, root: str, user: int = SAMPLE_USER) -> DataFrame:
    """Top five training items for one user (the smallest training user id
    when ``user`` has no training row)."""
    _, fz = _fit(spark, root)
    users = fz.user_factors()
    chosen = users.where(F.col("user") == user)
    if chosen.limit(1).count() == 0:
        smallest = users.agg(F.min("user")).first()[0]
        chosen = users.where(F.col("user") == smallest)
    recs = top_k_items(chosen, fz.item_factors(), [], TOP_K, user_col="user", item_col="item")
    return recs.select("user", "item", "rating", "rank")
