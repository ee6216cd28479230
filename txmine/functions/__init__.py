"""Column expressions shared by all jobs (built-in Spark functions only)."""

from txmine.functions.columns import (
    exact_ceil,
    item_of,
    nonblank,
    segment_hash,
    utc_day,
    valid_rating_row,
    valid_segment,
)

__all__ = [
    "exact_ceil",
    "item_of",
    "nonblank",
    "segment_hash",
    "utc_day",
    "valid_rating_row",
    "valid_segment",
]
