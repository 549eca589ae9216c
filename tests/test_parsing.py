import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import feed_date, money, utc_day, utc_midnight, whole_number

MONEY = [("12345.67", Decimal("12345.67")), ("12345", Decimal("12345.00")), (" 968.34 ", Decimal("968.34")),
         ("12.345", Decimal("12.35")), ("-12.345", Decimal("-12.35")), ("-2550.21", Decimal("-2550.21")),
         ("N/A", None), ("", None), ("$12,345.67", None), ("1.550e+05", None), (None, None),
         ("12345678901234567.00", None), ("9999999999999999.99", Decimal("9999999999999999.99"))]

WHOLE = [("32", 32), (" 180 ", 180), ("12.5", 13), ("-12.5", -13), ("0", 0), ("-1", -1), ("n/a", None),
         ("", None), (None, None), ("3000000000", None)]

DATES = [("2021-02-28", dt.date(2021, 2, 28)), (" 2021-02-03 ", dt.date(2021, 2, 3)),
         ("2024/02/20", dt.date(2024, 2, 20)), ("2021-02-30", None), ("02/14/2023", None),
         ("oops", None), ("", None), (None, None), ("2021-2-3", None), ("2021-02/03", None)]


@pytest.mark.parametrize("text,expected", MONEY)
def test_money(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(money(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", WHOLE)
def test_whole_number(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(whole_number(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", DATES)
def test_feed_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(feed_date(F.col("t"))).first()[0] == expected


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            utc_day(F.col("ts")), F.unix_seconds(utc_midnight(F.lit(dt.date(2024, 1, 2))))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.date(2024, 1, 1)
    assert row[1] == int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp())
