"""From order lines to per-segment baskets.

A beacon (order) *qualifies* in a valid segment when at least two of its rows
in that segment carry an item (rows are counted, repeats and reloads too).
Its basket holds the distinct items of *all* its rows, whatever segment they
carry, so one beacon may have the same basket in several segments.

Baskets take one scan and one shuffle, on ``beacon_id``: rows are reduced per
beacon and segment, then per beacon, and each beacon's basket is handed to the
segments in which it qualifies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.functions import exact_ceil, item_of, nonblank, valid_segment
from txmine.operators.common import top_k_per_group
from txmine.schema import SEG

MIN_ROWS_PER_BEACON = 2  # a beacon needs this many item-carrying rows in a segment
MIN_TRANSACTIONS = 3  # a segment is mined only with more than 2 baskets
DEFAULT_MIN_SUPPORT = 0.2


def clean_basket_items(basket_item: DataFrame) -> DataFrame:
    """Rows fit for mining: valid segment and a usable code, code trimmed."""
    return basket_item.where(valid_segment()).select(
        "basket_item_id", *SEG, "beacon_id", item_of("order_code").alias("item"), "ordered_at", "loaded_at"
    ).where(F.col("item").isNotNull())


def validation_reason(basket_item: DataFrame) -> DataFrame:
    """One reason per row, first match wins."""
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
        .when(F.col("order_code").isNull(), "null_code")
        .when(F.trim("order_code") == "", "blank_code")
        .otherwise("ok")
    )
    return basket_item.withColumn("reason", reason)


def validation_report(basket_item: DataFrame) -> DataFrame:
    return validation_reason(basket_item).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def valid_segments(basket_item: DataFrame) -> DataFrame:
    """Distinct valid segments, values as stored, whatever the codes hold."""
    return basket_item.where(valid_segment()).select(*SEG).distinct()


def _lines(basket_item: DataFrame) -> DataFrame:
    """Order lines reduced to what basket building needs, partitioned by beacon."""
    return basket_item.select(
        "beacon_id", *SEG, item_of("order_code").alias("item"), valid_segment().alias("_valid")
    ).repartition("beacon_id")


def _baskets(basket_item: DataFrame) -> DataFrame:
    """Qualifying (segment, beacon) pairs with the beacon's ``items`` and those
    of its rows in the segment (``own_items``). Rows without a beacon belong to
    no order, so they make no basket."""
    qualifies = F.col("_valid") & (F.col("n_rows") >= MIN_ROWS_PER_BEACON)
    per_segment = (
        _lines(basket_item.where(F.col("beacon_id").isNotNull()))
        .where(F.col("item").isNotNull())
        .groupBy("beacon_id", *SEG, "_valid")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("item").alias("own_items"))
    )
    per_beacon = per_segment.groupBy("beacon_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("own_items")))).alias("items"),
        F.collect_list(F.when(qualifies, F.struct(*SEG, "own_items"))).alias("segments"),
    )
    return per_beacon.select("beacon_id", "items", F.explode("segments").alias("s")).select("s.*", "beacon_id", "items")


def rows_of_touched_segments(basket_item: DataFrame, loaded_after: datetime) -> tuple[DataFrame, DataFrame]:
    """The valid segments of all orders with a row loaded after a time, and
    every row of each order that has a row in one of them. Baskets built from
    these rows are complete in those segments, and in no others."""
    fresh = basket_item.where(F.col("loaded_at") > F.lit(loaded_after)).select("beacon_id").distinct()
    touched = basket_item.where(valid_segment()).join(fresh, "beacon_id", "left_semi").select(*SEG).distinct()
    orders = basket_item.join(touched, SEG, "left_semi").select("beacon_id").distinct()
    return touched, basket_item.join(orders, "beacon_id", "left_semi")


def qualifying_beacons(basket_item: DataFrame) -> DataFrame:
    """(segment, beacon) pairs with at least two item-carrying rows there. Rows
    without a beacon are counted under NULL, to show how many there are."""
    return (
        basket_item.where(valid_segment() & item_of("order_code").isNotNull())
        .groupBy(*SEG, "beacon_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= MIN_ROWS_PER_BEACON)
    )


def segment_transactions(basket_item: DataFrame) -> DataFrame:
    """One basket per qualifying (segment, beacon): the beacon's distinct
    items from all of its rows, sorted by code point."""
    return _baskets(basket_item).select(*SEG, "beacon_id", "items", F.size("items").alias("n_items"))


def transaction_lines(transactions: DataFrame) -> DataFrame:
    """Baskets as export text, items joined by one space."""
    return transactions.select(*SEG, "beacon_id", F.array_join("items", " ").alias("line"))


def cross_segment_beacons(basket_item: DataFrame) -> DataFrame:
    """Per segment: baskets that draw items from rows outside the segment."""
    foreign = F.size("items") - F.size("own_items")
    return (
        _baskets(basket_item)
        .withColumn("_foreign", foreign)
        .groupBy(*SEG)
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum(F.when(F.col("_foreign") > 0, 1).otherwise(0)).cast("bigint").alias("n_mixed"),
            F.sum("_foreign").cast("bigint").alias("foreign_items"),
        )
    )


def segment_counts(transactions: DataFrame) -> DataFrame:
    """Baskets per segment (segments with at least one basket)."""
    return transactions.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_transactions"))


def segment_transaction_counts(
    basket_item: DataFrame, transactions: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Every valid segment with its basket count, gate and minimum count."""
    n = F.coalesce(F.col("n_transactions"), F.lit(0)).cast("bigint")
    mineable = n >= MIN_TRANSACTIONS
    return (
        valid_segments(basket_item)
        .join(segment_counts(transactions), SEG, "left")
        .select(
            *SEG,
            n.alias("n_transactions"),
            mineable.alias("mineable"),
            F.when(mineable, exact_ceil(min_support, n)).alias("min_count"),
        )
    )


def mineable_segments(transactions: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Segments over the gate with the minimum basket count of an itemset."""
    return (
        segment_counts(transactions)
        .where(F.col("n_transactions") >= MIN_TRANSACTIONS)
        .withColumn("min_count", exact_ceil(min_support, "n_transactions"))
    )


#: Full-width digits and lower-case letters with what they count as, then white space, which counts as nothing.
_SPELLED = "０１２３４５６７８９" + "abcdefghijklmnopqrstuvwxyz" + "\t\n\v\f\r \u00a0\u3000"
_MEANT = "0123456789" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def item_code_spellings(basket_item: DataFrame) -> DataFrame:
    """Codes that were typed in several ways, which splits their support in
    mining, with the rows that the less frequent spellings hold."""
    item = F.trim("order_code")
    spelling = (
        basket_item.where(item != "")
        .groupBy(item.alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("code", F.translate("item", _SPELLED, _MEANT))
        .where("code != ''")
    )
    main = F.array_min(F.collect_list(F.struct((-F.col("n")).alias("less"), "item")))
    several = spelling.groupBy("code").agg(F.sort_array(F.collect_list("item")).alias("spellings"), F.sum("n").alias("n_rows"), main.alias("main"))
    return several.where(F.size("spellings") > 1).select(
        "code", "spellings", "n_rows", F.col("main.item").alias("main_spelling"), (F.col("n_rows") + F.col("main.less")).alias("split_rows")
    )


def gated_out_segments(counts: DataFrame, rules_master: DataFrame) -> DataFrame:
    """Valid segments under the gate, with how many stored rules they keep."""
    stored = rules_master.groupBy(*SEG).agg(F.count(F.lit(1)).alias("stored_rules"))
    return (
        counts.where(~F.col("mineable"))
        .join(stored, SEG, "left")
        .select(*SEG, "n_transactions", F.coalesce("stored_rules", F.lit(0)).cast("bigint").alias("stored_rules"))
    )


def item_frequency_by_segment(transactions: DataFrame) -> DataFrame:
    """Baskets containing each item, per segment, and its share of them."""
    per_item = (
        transactions.select(*SEG, F.explode("items").alias("item"))
        .groupBy(*SEG, "item")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    return per_item.join(segment_counts(transactions), SEG).select(
        *SEG, "item", "baskets", (F.col("baskets") / F.col("n_transactions")).alias("share")
    )


def top_items_per_segment(item_frequency: DataFrame, k: int = 10) -> DataFrame:
    """The k items in most baskets of each segment, ties by item."""
    ranked = top_k_per_group(
        item_frequency.select(*SEG, "item", "baskets"),
        SEG,
        [F.col("baskets").desc(), F.col("item").asc()],
        k,
        salt_col="item",
    )
    return ranked.select(*SEG, F.col("rank").cast("int"), "item", "baskets")


def item_pair_cooccurrence(transactions: DataFrame, item_frequency: DataFrame) -> DataFrame:
    """Baskets holding both items of every co-bought pair, per segment.

    Pairs are generated inside each basket (bounded by its size) and counted
    with a partial aggregation, so no join within a segment is needed.
    """
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("items") - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice("items", i + 1, F.size("items")),
                lambda b: F.struct(F.element_at("items", i).alias("a"), b.alias("b")),
            ),
        )
    )
    together = (
        transactions.where(F.size("items") >= 2)
        .select(*SEG, F.explode(pairs).alias("p"))
        .groupBy(*SEG, F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("together"))
    )
    fa = item_frequency.select(*SEG, F.col("item").alias("item_a"), F.col("baskets").alias("baskets_a"))
    fb = item_frequency.select(*SEG, F.col("item").alias("item_b"), F.col("baskets").alias("baskets_b"))
    return together.join(fa, [*SEG, "item_a"]).join(fb, [*SEG, "item_b"]).select(
        *SEG, "item_a", "item_b", "together", "baskets_a", "baskets_b"
    )


def beacon_baskets(basket_item: DataFrame) -> DataFrame:
    """One basket per beacon with at least one usable code, segments ignored."""
    return (
        basket_item.select("beacon_id", item_of("order_code").alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("beacon_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
