"""Column lists and fixed schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns that identify a customer segment, in storage order.
SEG: list[str] = ["region", "country", "language", "sales_segment", "cms_segment", "catalog_id"]

_SEG_FIELDS = [
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("sales_segment", T.StringType()),
    T.StructField("cms_segment", T.StringType()),
    T.StructField("catalog_id", T.IntegerType()),
]

BASKET_ITEM = T.StructType(
    [T.StructField("basket_item_id", T.LongType())]
    + _SEG_FIELDS
    + [
        T.StructField("beacon_id", T.LongType()),
        T.StructField("order_code", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

USER_ORDER_CODE_RATING = T.StructType(
    [T.StructField("rating_id", T.LongType())]
    + _SEG_FIELDS
    + [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_code_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

ORDER_CODE_RECOMMENDATION = T.StructType(
    [T.StructField("recommendation_id", T.LongType())]
    + _SEG_FIELDS
    + [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_code_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

RULES_MASTER = T.StructType(
    [T.StructField("id", T.LongType())]
    + _SEG_FIELDS
    + [
        T.StructField("antecedent_items_count", T.IntegerType()),
        T.StructField("consequent", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("itemset_frequency", T.LongType()),
    ]
)

RULES_DETAIL = T.StructType(
    [T.StructField("master_id", T.LongType()), T.StructField("order_code", T.StringType())]
)

TEXT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "basket_item": BASKET_ITEM,
    "user_order_code_rating": USER_ORDER_CODE_RATING,
    "order_code_recommendation": ORDER_CODE_RECOMMENDATION,
    "rules_master": RULES_MASTER,
    "rules_detail": RULES_DETAIL,
    "basket_lines": TEXT_LINES,
    "rating_lines": TEXT_LINES,
}
