"""Validation and decoding of health-check JSON, one rule at a time.

All records here are made up for the test.
"""

import datetime as dt
import json
import re

import pytest

from plantpulse.functions.health import HEALTH_FIELDS
from plantpulse.operators.health import checked_records, decode_health, health_rejects, validate_health
from tests.support import data_dir

GOOD = ('{"event":"HEALTH_CHECK","factory":"Northfield","serial":"AB12-CD34","type":"WIND",'
        '"status":"NUCLEAR","lastStartedAt":"2024-01-15T10:00:00.123+02:00","temperature":42.0,'
        '"ipAddress":"10.0.0.1"}')


def _with(**changes):
    body = GOOD
    for field, raw in changes.items():
        if raw is None:
            body = re.sub(rf',?"{field}":("[^"]*"|[0-9.]+)', "", body)
        else:
            body = re.sub(rf'"{field}":("[^"]*"|[0-9.]+)', f'"{field}":{raw}', body)
    return body


CASES = [
    ("good", GOOD, None),
    ("spaced", ' \n{"event" : "HEALTH_CHECK", "factory" : "N", "ipAddress" : "10.0.0.1", '
               '"lastStartedAt" :  "2024-01-15T10:00:00.123Z" , "serial" : "AB12-CD34", '
               '"status" : "RUNNING", "temperature" : 42.5, "type" : "WIND"}\t', None),
    ("extra field", GOOD[:-1] + ',"note":{"deep":[1,2,3]}}', None),
    ("numeric serial", _with(serial="170083"), None),
    ("repeated field", GOOD[:-1] + ',"serial":"ZZ99-ZZ99"}', None),
    ("repeated name in an extra field", GOOD[:-1] + ',"note":{"a":1,"a":2}}', None),
    ("repeated field, last one null", GOOD[:-1] + ',"serial":null}', "missing"),
    ("not a number", _with(temperature="NaN"), "not_object"),
    ("lower-case serial", _with(serial='"ab12-cd34"'), None),
    ("other event", _with(event='"HEARTBEAT"'), None),
    ("whole temperature", _with(temperature="42"), None),
    ("null value", None, "empty"),
    ("empty", "", "empty"),
    ("blanks", "  \t\n ", "empty"),
    ("text null", "null", "not_object"),
    ("array", "[" + GOOD + "]", "not_object"),
    ("truncated", GOOD[:40], "not_object"),
    ("trailing text", GOOD + " x", "not_object"),
    ("two objects", GOOD + GOOD, "not_object"),
    ("comma-joined objects", GOOD + "," + GOOD, "not_object"),
    ("extra brace", GOOD + "}", "not_object"),
    ("extra bracket", GOOD + "]", "not_object"),
    ("bracket then brace", GOOD + "]}", "not_object"),
    ("bracket inside a valid value", GOOD[:-1] + ',"list":[1,[2]]}', None),
    ("single quotes", GOOD.replace('"', "'"), "not_object"),
    ("missing serial", _with(serial=None), "missing"),
    ("null serial", _with(serial="null"), "missing"),
    ("upper-case name", GOOD.replace('"serial"', '"Serial"'), "missing"),
    ("text temperature", _with(temperature='"hot"'), "bad_type"),
    ("numeric text temperature", _with(temperature='"42"'), "bad_type"),
    ("boolean status", _with(status="true"), "bad_type"),
    ("object factory", _with(factory='{"a":1}'), "bad_type"),
    ("numeric start", _with(lastStartedAt="17"), "bad_time"),
    ("start without fraction", _with(lastStartedAt='"2024-01-15T08:00:00Z"'), "bad_time"),
    ("start without offset", _with(lastStartedAt='"2024-01-15T08:00:00.123"'), "bad_time"),
    ("start with one digit", _with(lastStartedAt='"2024-01-15T08:00:00.5Z"'), "bad_time"),
    ("start with trailing text", _with(lastStartedAt='"2024-01-15T08:00:00.123Zjunk"'), "bad_time"),
    ("start on 30 February", _with(lastStartedAt='"2024-02-30T00:00:00.000Z"'), "bad_time"),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1), None, v) for i, (_, v, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    return {r["offset"]: r for r in checked_records(records).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_first_reject_reason(checked, i):
    assert checked[i]["reason"] == CASES[i][2]


def test_valid_record_decodes_every_field(checked):
    r = checked[0]
    assert (r["event"], r["factory"], r["serial"], r["type"], r["status"], r["ipAddress"]) == (
        "HEALTH_CHECK", "Northfield", "AB12-CD34", "WIND", "NUCLEAR", "10.0.0.1")
    assert r["lastStartedAt"] == dt.datetime(2024, 1, 15, 8, 0, 0, 123000)
    assert r["temperature"] == pytest.approx(42.0)


def test_numeric_serial_becomes_its_text(checked):
    i = [c[0] for c in CASES].index("numeric serial")
    assert checked[i]["serial"] == "170083"


def test_last_of_repeated_fields_counts(checked):
    assert checked[[c[0] for c in CASES].index("repeated field")]["serial"] == "ZZ99-ZZ99"


def test_numbers_in_text_fields_are_kept_as_written(spark):
    # made-up records, with numbers, quotes and names in places where a careless search would find them
    numbers = ["1.50", "1e5", "-0", "-1.0E+2", "123456789012345678901234567890123456789012345", "7"]
    before = r'{"note":{"serial":2.50,"x":"\\"},"odd \"serial\":3.0 ":[1.0,-2],'
    rows = [(0, i, dt.datetime(2024, 1, 1), None, before + _with(serial=n, status="0.10")[1:]) for i, n in enumerate(numbers)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    got = {r["offset"]: r for r in decode_health(records).collect()}
    assert [(got[i]["serial"], got[i]["status"], got[i]["ipAddress"]) for i in range(len(numbers))] == [
        (n, "0.10", "10.0.0.1") for n in numbers]


def test_rejected_records_have_no_fields(checked):
    for i, (_, _, reason) in enumerate(CASES):
        if reason is not None:
            assert all(checked[i][f] is None for f in HEALTH_FIELDS)


def test_copies_count_once_and_outputs_partition_the_input(spark):
    # made-up topic: a replayed copy at the same partition and offset, and an
    # equal value sent again at another offset (a different record)
    rows = [(0, 1, dt.datetime(2024, 1, 1), None, GOOD), (0, 1, dt.datetime(2024, 1, 1), None, GOOD),
            (0, 2, dt.datetime(2024, 1, 1), None, GOOD), (1, 1, dt.datetime(2024, 1, 1), "k", "null")]
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    ok = {(r[0], r[1]): r[2] for r in validate_health(records).collect()}
    assert ok == {(0, 1): True, (0, 2): True, (1, 1): False}
    assert decode_health(records).count() == 2
    rej = health_rejects(records).collect()
    assert [(r["partition"], r["offset"], r["value"], r["reason"]) for r in rej] == [(1, 1, "null", "not_object")]


def test_decode_is_the_same_whatever_the_input_splits(spark):
    records = spark.read.parquet(f"{data_dir('odd')}/healthchecks.parquet")
    one = records.coalesce(1)
    many = records.repartition(2 * spark.sparkContext.defaultParallelism)
    for op in (decode_health, health_rejects, validate_health):
        a = sorted(map(tuple, op(one).collect()), key=repr)
        b = sorted(map(tuple, op(many).collect()), key=repr)
        assert a == b


def test_text_fields_are_kept_verbatim(spark):
    # made-up records: factory names in composed and decomposed form, blanks, escapes
    composed, decomposed = "Br\u00fcckenau", "Bru\u0308ckenau"
    rows = []
    for i, (factory, serial) in enumerate([(composed, "AB12-CD34"), (decomposed, "AB12-CD34"),
                                           ("  Fenwater ", " ab12-cd34"), ('Quote "Q" \\ Town', "AB12-CD34 ")]):
        value = ('{"event":"HEALTH_CHECK","factory":%s,"serial":%s,"type":"WIND","status":"RUNNING",'
                 '"lastStartedAt":"2024-01-15T10:00:00.123Z","temperature":1.5,"ipAddress":"10.0.0.1"}'
                 % (json.dumps(factory), json.dumps(serial)))
        rows.append((0, i, dt.datetime(2024, 1, 1), None, value))
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    got = {r["offset"]: (r["factory"], r["serial"]) for r in decode_health(records).collect()}
    assert got == {0: (composed, "AB12-CD34"), 1: (decomposed, "AB12-CD34"),
                   2: ("  Fenwater ", " ab12-cd34"), 3: ('Quote "Q" \\ Town', "AB12-CD34 ")}
