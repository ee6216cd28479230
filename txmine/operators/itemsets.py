"""Frequent itemsets of many segments at once, each at its own support.

``pyspark.ml.fpm.FPGrowth`` has one threshold per fit, while the support of a
segment is relative to its own basket count. Items are therefore tagged with
a 16-hex-digit segment key (items of two segments never share a basket) and
segments are grouped into buckets of ``floor(log2(min_count))``. One fit per
bucket mines at the bucket's smallest count; every itemset is then kept only
if it reaches its own segment's count. Inside a bucket the counts differ by
less than 2x, so the extra itemsets a fit produces are bounded. The number of
fits grows with the logarithm of the largest segment; as FP-growth brings the
frequent single items of a fit to the driver, a bucket is also split by segment
key once there are more than ``GROUPS_PER_FIT`` segments.

FP-growth itself is distributed by item (conditional trees merged with
map-side combine), so a segment holding a large share of all baskets does
not become one task.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmine.functions import segment_hash
from txmine.schema import SEG
from txmine.workspace import materialize

TAG_WIDTH = 16  # hex digits of the segment key put in front of every item
FIT_THREADS = 8  # bucket fits submitted at the same time
GROUPS_PER_FIT = 20_000  # about as many segments share a fit at most
ITEMS_PER_TASK = 50_000  # items in the baskets that one task of a fit reads, about


def _mining_partitions(spark: SparkSession, n_items: int) -> int:
    """Tasks for the itemsets of one fit. The work lies in the itemsets, not in
    the few bytes of the baskets, so the input's own partitions are too few."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-n_items // ITEMS_PER_TASK))


def _fit(baskets: DataFrame, n: int, n_items: int, min_count: int, num_partitions: int | None) -> DataFrame:
    """Itemsets that at least ``min_count`` of the ``n`` baskets hold.

    A task keeps the prefix trees of all its baskets in memory, and these take
    some hundred times the room of the baskets. The baskets are therefore dealt
    out by their number of items, not by their bytes.
    """
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); this
    # support makes that bound exactly min_count.
    support = max(0.0, min(1.0, (min_count - 0.5) / n))
    num_partitions = num_partitions or _mining_partitions(baskets.sparkSession, n_items)
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0, numPartitions=num_partitions)
    if n_items > ITEMS_PER_TASK:
        baskets = baskets.repartition(-(-n_items // ITEMS_PER_TASK))
    return fp.fit(baskets).freqItemsets


def _tag(items: str) -> F.Column:
    prefix = F.lpad(F.hex(F.col("seg_key")), TAG_WIDTH, "0")
    return F.transform(F.col(items), lambda x: F.concat(prefix, x))


def _untag(items: str) -> F.Column:
    return F.sort_array(F.transform(F.col(items), lambda x: F.substring(x, TAG_WIDTH + 1, 1 << 30)))


def _key_of_tagged(items: str) -> F.Column:
    # a negative target base makes conv() read the hex digits as a signed value
    return F.conv(F.substring(F.element_at(F.col(items), 1), 1, TAG_WIDTH), 16, -10).cast("bigint")


def segment_keys(segments: DataFrame) -> DataFrame:
    """Attach the 64-bit segment key and fail if two segments share one."""
    keyed = segments.withColumn("seg_key", segment_hash())
    clash = keyed.groupBy("seg_key").count().where(F.col("count") > 1).limit(1).count()
    if clash:
        raise ValueError("segment key collision; cannot tag items unambiguously")
    return keyed


def mine_by_segment(
    transactions: DataFrame,
    min_counts: DataFrame,
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Frequent itemsets of every group in ``min_counts``.

    ``transactions``: group columns + ``items`` (distinct, non-empty strings).
    ``min_counts``: group columns + ``min_count`` (>= 1), one row per group to
    mine; groups absent from it are not mined.
    Returns group columns + ``seg_key``, ``items`` (sorted), ``size``, ``freq``.
    """
    group_cols = group_cols or SEG
    spark = transactions.sparkSession
    keyed = segment_keys(min_counts.select(*group_cols, "min_count"))
    keyed = materialize(keyed, "mined-groups")
    parts_of_bucket = keyed.count() // GROUPS_PER_FIT + 1
    keyed = keyed.select(
        "*",
        F.floor(F.log2(F.col("min_count").cast("double"))).cast("int").alias("bucket"),
        F.pmod("seg_key", F.lit(parts_of_bucket)).cast("int").alias("part"),
    )
    tagged = materialize(
        transactions.join(keyed, group_cols).select("bucket", "part", _tag("items").alias("items")),
        "tagged-baskets",
        partition_by=["bucket", "part"],
    )
    buckets = (
        tagged.groupBy("bucket", "part")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("items")).alias("n_items"))
        .join(keyed.groupBy("bucket", "part").agg(F.min("min_count").alias("t")), ["bucket", "part"])
        .collect()
    )

    def fit(row) -> DataFrame:
        mine = (F.col("bucket") == row["bucket"]) & (F.col("part") == row["part"])
        return _fit(tagged.where(mine).select("items"), row["n"], row["n_items"], row["t"], num_partitions)

    # Each fit runs a few small jobs on its own bucket (counts, frequent
    # items); submitting them together keeps the cluster busy while the
    # itemsets themselves are computed later in one union.
    ordered = sorted(buckets, key=lambda r: (r["bucket"], r["part"]))
    with ThreadPoolExecutor(max_workers=max(1, min(FIT_THREADS, len(ordered)))) as pool:
        parts = list(pool.map(fit, ordered))
    if not parts:
        schema = ", ".join(f"{c} {t}" for c, t in min_counts.select(*group_cols).dtypes)
        return spark.createDataFrame(
            [], f"{schema}, seg_key bigint, items array<string>, size int, freq bigint"
        )
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    found = found.select(
        _key_of_tagged("items").alias("seg_key"),
        _untag("items").alias("items"),
        F.col("freq"),
    )
    return (
        found.join(keyed.select(*group_cols, "seg_key", "min_count"), "seg_key")
        .where(F.col("freq") >= F.col("min_count"))
        .select(*group_cols, "seg_key", "items", F.size("items").alias("size"), "freq")
    )


def mine_one_set(baskets: DataFrame, min_count: int, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets of one set of baskets (``items`` column) at an
    absolute count. Returns ``items`` (sorted), ``size``, ``freq``."""
    n, n_items = baskets.agg(F.count(F.lit(1)), F.sum(F.size("items"))).first()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint")
    return _fit(baskets.select("items"), n, n_items or 0, min_count, num_partitions).select(
        F.sort_array("items").alias("items"), F.size("items").alias("size"), "freq"
    ).where(F.col("freq") >= min_count)


def exact_min_count(fraction: float, n: int) -> int:
    """ceil(fraction * n) on the exact decimal product, at least 1."""
    from decimal import Decimal

    return max(1, math.ceil(Decimal(str(fraction)) * n))
