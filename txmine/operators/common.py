"""Generic distributed helpers used by several operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio_at_least(num: str | Column, den: str | Column, threshold: float) -> Column:
    """num / den >= threshold, decided in exact decimal arithmetic."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    d = Decimal(str(threshold))
    scale = max(-d.as_tuple().exponent, 1)
    t = F.lit(str(d)).cast(f"decimal(20,{scale})")
    return num.cast("decimal(20,0)") >= den.cast("decimal(20,0)") * t


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order_cols``.

    Two rounds keep a hot group from landing whole in one task: rows are first
    ranked inside (group, salt) sub-groups and cut to ``k``; the final ranking
    then sees at most ``k * salt_buckets`` rows per group. ``order_cols`` must
    make the order total for the result to be deterministic.
    """
    salt = F.xxhash64(F.col(salt_col)) if salt_col else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
