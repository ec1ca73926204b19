"""Golden cases for timestamp, epoch and calendar-period expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import times

UTC = dt.timezone.utc


def _one(spark, expr, ddl, row):
    return spark.createDataFrame([row], ddl).select(expr.alias("x")).first()["x"]


# start date, as-of date, (years, months, days), total days
PERIODS = [
    ("2024-02-01", "2024-02-01", (0, 0, 0), 0),
    ("2024-01-31", "2024-02-01", (0, 0, 1), 1),
    ("2024-01-02", "2024-02-01", (0, 0, 30), 30),
    ("2024-01-01", "2024-02-01", (0, 1, 0), 31),
    ("2023-10-24", "2024-02-01", (0, 3, 8), 100),
    ("2024-01-31", "2024-02-29", (0, 0, 29), 29),
    ("2024-01-31", "2024-03-01", (0, 1, 1), 30),
    ("2023-01-30", "2023-03-01", (0, 1, 1), 30),
    ("2024-02-10", "2024-02-01", (0, 0, -9), -9),
    ("2024-03-15", "2024-01-20", (0, -1, -26), -55),
    ("1969-12-31", "2024-02-01", (54, 1, 1), 19755),
    ("2000-01-01", "2024-02-01", (24, 1, 0), 8797),
]


@pytest.mark.parametrize("start,end,ymd,total", PERIODS)
def test_uptime_period_matches_iso_calendar(spark, start, end, ymd, total):
    df = spark.createDataFrame([(start, end)], "s string, e string")
    p = df.select(times.uptime_period(F.col("s").cast("date"), F.col("e").cast("date")).alias("p")).first()["p"]
    assert (p["years"], p["months"], p["days"]) == ymd
    assert p["total_days"] == total


def test_uptime_period_null_start(spark):
    df = spark.createDataFrame([(None, "2024-02-01")], "s string, e string")
    assert df.select(times.uptime_period(F.col("s").cast("date"), F.col("e").cast("date")).alias("p")).first()["p"] is None


# text, expected instant (None: rejected)
WIRE_TEXTS = [
    ("2024-01-15T10:00:00.123+02:00", dt.datetime(2024, 1, 15, 8, 0, 0, 123000)),
    ("2024-01-15T08:00:00.123Z", dt.datetime(2024, 1, 15, 8, 0, 0, 123000)),
    ("2024-01-15T03:30:00.000-04:30", dt.datetime(2024, 1, 15, 8, 0, 0)),
    ("2024-01-15T08:00:00Z", None),
    ("2024-01-15T08:00:00.123", None),
    ("2024-02-30T00:00:00.000Z", None),
    ("2024-01-15T08:00:00.123Zjunk", None),
    ("2024-01-15T08:00:00.5Z", None),
    ("2024-01-15T24:00:00.000Z", None),
    (" 2024-01-15T08:00:00.123Z", None),
    ("2024-01-15T08:00:00.123Z\n", None),
    ("17", None),
    (None, None),
]


@pytest.mark.parametrize("text,instant", WIRE_TEXTS)
def test_parse_wire_timestamp_is_strict(spark, text, instant):
    got = _one(spark, times.parse_wire_timestamp("t"), "t string", (text,))
    assert got == instant


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2024-01-15T10:00:00.123+02:00",)], "t string").select(
            F.unix_millis(times.parse_wire_timestamp("t")).alias("ms")).first()["ms"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1705305600123


@pytest.mark.parametrize("ms,zone,text", [
    (1705305600123, "Europe/Madrid", "2024-01-15T09:00:00.123+01:00"),
    (1720000000000, "Europe/Madrid", "2024-07-03T11:46:40.000+02:00"),
    (1705305600123, "UTC", "2024-01-15T08:00:00.123Z"),
    (-1, "UTC", "1969-12-31T23:59:59.999Z"),
    (None, "UTC", None),
])
def test_format_wire_timestamp(spark, ms, zone, text):
    got = _one(spark, times.format_wire_timestamp(F.timestamp_millis("ms"), zone), "ms long", (ms,))
    assert got == text


def test_format_truncates_to_earlier_millisecond(spark):
    df = spark.createDataFrame([(-1500,)], "us long").select(F.timestamp_micros("us").alias("t"))
    assert df.select(times.format_wire_timestamp("t").alias("x")).first()["x"] == "1969-12-31T23:59:59.998Z"


@pytest.mark.parametrize("ms,zone,day", [
    (1706743800000, "Europe/Madrid", dt.date(2024, 2, 1)),   # 2024-01-31T23:30Z
    (1706743800000, "UTC", dt.date(2024, 1, 31)),
    (-1, "UTC", dt.date(1969, 12, 31)),
    (-3600001, "Europe/Madrid", dt.date(1969, 12, 31)),
])
def test_local_date(spark, ms, zone, day):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = _one(spark, times.local_date(F.timestamp_millis("ms"), zone), "ms long", (ms,))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == day


@pytest.mark.parametrize("ms,floor10,trunc10,second", [
    (1704067200000, 1704067200000, 1704067200000, 0),
    (1704067194000, 1704067190000, 1704067190000, 54),
    (1704067209999, 1704067200000, 1704067200000, 9),
    (-1, -10000, 0, 0),
    (-10001, -20000, -10000, 50),
    (-61000, -70000, -60000, 59),
])
def test_epoch_arithmetic(spark, ms, floor10, trunc10, second):
    row = spark.createDataFrame([(ms,)], "ms long").select(
        times.floor_multiple("ms", 10000).alias("f"), times.trunc_multiple("ms", 10000).alias("t"),
        times.second_of_minute("ms").alias("s")).first()
    assert (row["f"], row["t"], row["s"]) == (floor10, trunc10, second)


@pytest.mark.parametrize("text,value", [
    ("1704067200000", 1704067200000), ("-5", -5), ("007", 7), (" 1", None), ("1 ", None),
    ("", None), ("n/a", None), ("NaN", None), ("-", None), ("+5", None), ("1.0", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), (None, None),
])
def test_numeric_key(spark, text, value):
    assert _one(spark, times.numeric_key("k"), "k string", (text,)) == value


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_ntz_as_utc_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-01-01 00:09:58.778549",)], "t string")
        ms = df.select(F.unix_millis(times.ntz_as_utc(F.col("t").cast("timestamp_ntz"))).alias("ms")).first()["ms"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ms == 1704067798778
