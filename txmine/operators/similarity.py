"""Items that the same users rate alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.operators.itemsets import segment_keys
from txmine.schema import SEG
from txmine.workspace import materialize

#: Ratings of one user that one task pairs at once; a user with more is cut into blocks.
BLOCK = 256


def similar_item_pairs(valid: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each segment and pair ``item_a`` < ``item_b`` that a user rated both
    of: ``n_common``, the number of such users, and ``similarity``, the cosine of
    the items' ratings over all users of the segment.

    A user's value of an item is the mean of their ratings of it; 0 counts as a
    rating. An item with nothing but zeros is like no other: null.

    Ratings are divided by their item's length first, so that a pair's cosine is
    one sum over its users. Pairs come from a join on the user. A user with more
    than ``block`` items has them dealt into blocks, and each pair of blocks is a
    join key of its own, so no task pairs all items of such a user.
    """
    segments = segment_keys(valid.select(*SEG).distinct())
    value = F.avg(F.col("rating").cast("double")).alias("value")
    values = valid.join(segments, SEG).groupBy("seg_key", "user_id", F.col("order_code_id").alias("item")).agg(value)
    values = materialize(values, "item-values")
    lengths = values.groupBy("seg_key", "item").agg(F.nullif(F.sqrt(F.sum(F.col("value") ** 2)), F.lit(0.0)).alias("length"))
    blocks = values.groupBy("seg_key", "user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    rows = values.join(lengths, ["seg_key", "item"]).join(blocks, ["seg_key", "user_id"])
    rows = materialize(
        rows.select(
            "seg_key",
            "user_id",
            "item",
            (F.col("value") / F.col("length")).alias("share"),
            "blocks",
            F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int").alias("own"),
        ),
        "item-shares",
    )
    # A pair of blocks meets under (smaller, larger); within one block, the smaller item comes first.
    first = rows.select("*", F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high")).withColumnRenamed("own", "low")
    second = rows.select("*", F.explode(F.sequence(F.lit(0), "own")).alias("low")).withColumnRenamed("own", "high")
    key = ["seg_key", "user_id", "low", "high"]
    a, b = (x.select(*key, F.col("item").alias(f"item_{n}"), F.col("share").alias(f"share_{n}")) for n, x in (("x", first), ("y", second)))
    pairs = a.join(b, key).where((F.col("low") < F.col("high")) | (F.col("item_x") < F.col("item_y")))
    pairs = pairs.groupBy(
        "seg_key", F.least("item_x", "item_y").alias("item_a"), F.greatest("item_x", "item_y").alias("item_b")
    ).agg(F.count(F.lit(1)).alias("n_common"), F.sum(F.col("share_x") * F.col("share_y")).alias("similarity"))
    return pairs.join(F.broadcast(segments), "seg_key").select(*SEG, "item_a", "item_b", "n_common", "similarity")
