"""Validation and normalisation expressions.

All of them are plain Catalyst expressions, so they stay inside whole-stage
codegen and can be pushed towards the scan where Spark allows it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmine.schema import SEG


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank(c: str | Column) -> Column:
    """Non-null and not empty once U+0020 spaces are removed at both ends.

    Spark's ``trim`` removes only the space character, so tabs and other
    white space count as content, as the validity rules require.
    """
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def valid_segment() -> Column:
    """A segment is valid when region and sales_segment are non-blank and the
    other four columns are non-null. Values are compared as stored."""
    return (
        nonblank("region")
        & nonblank("sales_segment")
        & F.col("country").isNotNull()
        & F.col("language").isNotNull()
        & F.col("cms_segment").isNotNull()
        & F.col("catalog_id").isNotNull()
    )


def valid_rating_row() -> Column:
    """Valid segment and non-null user, item and rating."""
    return (
        valid_segment()
        & F.col("user_id").isNotNull()
        & F.col("order_code_id").isNotNull()
        & F.col("rating").isNotNull()
    )


def item_of(c: str | Column = "order_code") -> Column:
    """The item an order line carries: the code with U+0020 trimmed at both
    ends, or NULL when the code is NULL or blank. Case, inner spaces and
    Unicode are kept."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def segment_hash() -> Column:
    """64-bit hash of the six segment columns, used as a compact join and tag
    key. Callers that rely on it check that it is collision free."""
    return F.xxhash64(*[F.col(c) for c in SEG])


def exact_ceil(fraction: float, n: str | Column) -> Column:
    """ceil(fraction * n) computed in decimal arithmetic, so 0.2 * 30 is 6 and
    not 7: a double product can land one ulp above an integer."""
    d = Decimal(str(fraction))
    scale = max(-d.as_tuple().exponent, 1)
    lit = F.lit(str(d)).cast(f"decimal(20,{scale})")
    return F.ceil(lit * _col(n).cast("decimal(20,0)")).cast("bigint")


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))
