"""Event values and lateness labels. Values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from plantpulse.functions.events import decode_event_value, encode_event_value, lateness_label


@pytest.mark.parametrize("value,parts", [
    ("1704067200000, 0, on time", (1704067200000, 0, "on time")),
    ("1704067190000, 54, late", (1704067190000, 54, "late")),
    ("-10000, 59, x", (-10000, 59, "x")),
    ("1, 2, ", (1, 2, "")),
    ("1,2,on time", (None, None, None)),
    ("1, 2, on time, retried", (None, None, None)),
    ("a, 2, on time", (None, None, None)),
    (" 1, 2, on time", (None, None, None)),
    ("1, 2", (None, None, None)),
    (None, (None, None, None)),
])
def test_decode_event_value(spark, value, parts):
    r = spark.createDataFrame([(value,)], "v string").select(decode_event_value("v").alias("d")).first()["d"]
    assert (r["window_ms"], r["second"], r["message"]) == parts


@pytest.mark.parametrize("event_ms,label,text", [
    (1704067200000, "on time", "1704067200000, 0, on time"),
    (1704067194000, "late", "1704067190000, 54, late"),
    (-1, "on time", "0, 0, on time"),
])
def test_encode_event_value_round_trips(spark, event_ms, label, text):
    df = spark.createDataFrame([(event_ms, label)], "e long, l string")
    got = df.select(encode_event_value("e", "l").alias("v")).first()["v"]
    assert got == text
    back = spark.createDataFrame([(got,)], "v string").select(decode_event_value("v").alias("d")).first()["d"]
    assert back["message"] == label


@pytest.mark.parametrize("lateness,label", [(1001, "late"), (1000, "on time"), (0, "on time"),
                                            (-5000, "on time"), (None, None)])
def test_lateness_label(spark, lateness, label):
    got = spark.createDataFrame([(lateness,)], "x long").select(lateness_label(F.col("x"), 1000).alias("l")).first()["l"]
    assert got == label
