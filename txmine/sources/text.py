"""Parsers of the two text inputs: basket lines and rating lines.

Both are read as (line_no, line) rows, so a rejected line keeps its position
and can be quarantined. Parsing is done with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# user,item,rating: two decimal integers and a decimal number, no white space
RATING_LINE = r"^(-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\.[0-9]+)?)\z"


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """One item array per line: split on U+0020, empty tokens dropped,
    duplicates removed, sorted by code point. A line without tokens gives
    an empty array and still counts as a transaction."""
    tokens = F.filter(F.split(F.col("line"), " "), lambda t: t != "")
    return lines.select(
        "line_no",
        F.sort_array(F.array_distinct(tokens)).alias("items"),
        F.size(tokens).cast("int").alias("n_tokens"),
    )


def _rating_fields(lines: DataFrame) -> DataFrame:
    def grp(i: int) -> F.Column:
        return F.regexp_extract("line", RATING_LINE, i)

    # try_cast gives null for numbers outside the range, however long
    user, item = grp(1).try_cast("int"), grp(2).try_cast("int")
    ok = F.col("line").rlike(RATING_LINE) & user.isNotNull() & item.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        "line_no",
        "line",
        ok.alias("_ok"),
        F.when(ok, user).alias("user"),
        F.when(ok, item).alias("item"),
        F.when(ok, grp(3).cast("double")).alias("rating"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as (line_no, user INT, item INT, rating DOUBLE)."""
    return _rating_fields(lines).where("_ok").select("line_no", "user", "item", "rating")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines the fixed schema does not accept, text unchanged."""
    return _rating_fields(lines).where(~F.col("_ok")).select("line_no", "line")
