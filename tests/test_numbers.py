"""Lenient parsing of raw numbers and UTC dates."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.numbers import is_number, lenient_double, lenient_int, utc_date

# Made-up raw values covering every shape the feed delivers.
CASES = [
    ("3.0", 3, 3.0), ("12.5", 12, 12.5), ("-3.9", -3, -3.9), ("+4", 4, 4.0),
    ("R", 0, 0.0), ("NaN", 0, 0.0), ("1d", 0, 0.0), ("", 0, 0.0), (" 3", 0, 0.0),
    ("3 ", 0, 0.0), ("DQ", 0, 0.0), ("W", 0, 0.0), (None, 0, 0.0), ("Infinity", 0, 0.0),
    ("1e3", 0, 0.0), (".5", 0, 0.0), ("99999999999", 0, 99999999999.0), ("-0.5", 0, -0.5),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", lenient_int("t").alias("i"), lenient_double("t").alias("d"),
                    is_number("t").alias("ok")).collect()
    by_text = {r.t: r for r in got}
    for text, i, d in CASES:
        r = by_text[text]
        assert r.i == i, text
        assert r.d == d, text
        assert r.ok is not None


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2020, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.select(utc_date(F.lit(None).cast("timestamp")).alias("d")).first().d is None


def test_trailing_line_feed_is_no_number(spark):
    df = spark.createDataFrame([("3\n",)], "t string")
    assert df.select(lenient_int("t"), lenient_double("t"), is_number("t")).first() == (0, 0.0, False)
