"""Small hand-made inputs built as DataFrames for the unit tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from txmine.schema import BASKET_ITEM, USER_ORDER_CODE_RATING

T0 = datetime(2026, 1, 5, 10, 0, tzinfo=timezone.utc)
SEG_A = ("EU", "UK", "en", "SMB", "C1", 1)
SEG_B = ("EU", "UK", "en", "SMB", "C1", 2)


def basket_rows(spark, rows):
    """rows: (segment tuple, beacon_id, order_code[, loaded offset days])."""
    out = []
    for n, r in enumerate(rows, start=1):
        seg, beacon, code = r[0], r[1], r[2]
        loaded = T0 + timedelta(days=r[3] if len(r) > 3 else 0, hours=1)
        out.append((n, *seg, beacon, code, T0, loaded))
    return spark.createDataFrame(out, BASKET_ITEM)


def rating_rows(spark, rows):
    """rows: (segment tuple, user_id, item, rating[, rated offset hours])."""
    out = []
    for n, r in enumerate(rows, start=1):
        seg, user, item, rating = r[:4]
        at = T0 + timedelta(hours=r[4] if len(r) > 4 else n)
        out.append((n, *seg, user, item, rating, at))
    return spark.createDataFrame(out, USER_ORDER_CODE_RATING)


# The six baskets of the classic FP-growth sample, one line each.
SAMPLE_BASKET_LINES = [
    "r z h k p",
    "z y x w v u t s",
    "s x o n r",
    "x z y m t s q e",
    "z",
    "x z y r q t p",
]

# 4 users x 4 items, user 2 has not rated items 2 and 3.
SAMPLE_RATINGS = [
    (1, 1, 5.0), (1, 2, 1.0), (1, 3, 5.0), (1, 4, 1.0),
    (2, 1, 5.0), (2, 4, 1.0),
    (3, 1, 1.0), (3, 2, 5.0), (3, 3, 1.0), (3, 4, 5.0),
    (4, 1, 1.0), (4, 2, 5.0), (4, 3, 1.0), (4, 4, 5.0),
]
