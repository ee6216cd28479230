from pyspark.sql import functions as F

from txmine.functions import exact_ceil, item_of, nonblank, utc_day


def test_blank_means_spaces_only(spark):
    df = spark.createDataFrame([("  ",), ("\t",), (None,), (" a ",), ("",)], "s string")
    got = [r[0] for r in df.select(nonblank("s")).collect()]
    assert got == [False, True, False, True, False]


def test_item_trims_spaces_keeps_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Ab c ",), ("   ",), (None,), ("\tx",)], "s string")
    assert [r[0] for r in df.select(item_of("s")).collect()] == ["Ab c", None, None, "\tx"]


def test_exact_ceil_on_decimal_product(spark):
    df = spark.createDataFrame([(30,), (5,), (3,), (7,), (100001,)], "n long")
    got = [r[0] for r in df.select(exact_ceil(0.1, "n")).collect()]
    assert got == [3, 1, 1, 1, 10001]
    got = [r[0] for r in df.select(exact_ceil(0.2, "n")).collect()]
    assert got == [6, 1, 1, 2, 20001]


def test_utc_day_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-03-01 23:30:00' AS t")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        a = df.select(utc_day("t")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = df.select(utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b
    assert str(df.select(F.lit(1)).first()[0]) == "1"
