"""Extreme keys, empty topics and values that JSON can't hold. All records are made up for the tests."""

import datetime as dt
import glob
import json
import uuid

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import events as event_ops
from plantpulse.operators import health as health_ops
from plantpulse.plans import events, health, jobs
from plantpulse.session import work_root
from plantpulse.sources.topics import read_topic_stream
from plantpulse.streaming import jobs as streams
from plantpulse.streaming.sinks import read_batches, read_latest, snapshot_latest, write_batch

ENVELOPE = "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


def folder(spark):
    return f"{work_root(spark)}/edge-{uuid.uuid4().hex}"


def check(serial="A", status="RUNNING", **more):
    return json.dumps({"event": "HEALTH_CHECK", "factory": "f", "serial": serial, "type": "WIND", "status": status,
                       "lastStartedAt": "2024-01-01T00:00:00.000Z", "temperature": 5, "ipAddress": "1.1.1.1"} | more)


def topic(spark, name, rows):
    """A data folder whose one topic has these ``(timestamp, key, value)`` records."""
    path = folder(spark)
    spark.createDataFrame([(0, i, *r) for i, r in enumerate(rows)], ENVELOPE).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


KEYS = ["-9223372036854775808", "9223372036854775807", "1704456000000000000", str(int(NOON.timestamp() * 1000) - 2000)]


def test_keys_at_the_ends_of_bigint(spark):
    path = topic(spark, "event_log", [(NOON, k, "x") for k in KEYS])
    late = {r["offset"]: r["lateness_ms"] for r in events.event_lateness(spark, path).collect()}
    assert late[0] is None and late[3] == 2000
    assert sum(r["count"] for r in events.event_time_count(spark, path).collect()) == 3
    assert sum(r["record_count"] for r in events.clock_compare_counts(spark, path).collect()) == 4
    assert [(r["records"], r["late"]) for r in events.late_share_hourly(spark, path).collect()] == [(4, 2)]


def test_a_key_in_nanoseconds_does_not_stop_the_event_clock(spark):
    path, out = topic(spark, "event_log", [(NOON, k, "x") for k in KEYS]), folder(spark)
    query = streams.start_window_count_job(read_topic_stream(spark, f"{path}/event_log.parquet"), f"{out}/a", f"{out}/c",
                                           clock="event")
    query.awaitTermination()
    assert [r["value"] for r in read_batches(spark, f"{out}/a").collect()] == ["1"]


def test_empty_serials_are_estimated_too(spark):
    path = topic(spark, "healthchecks", [(NOON, None, check(s)) for s in ("", "A", "B", "A")])
    assert round(health.approx_serials_per_hour(spark, path).first()["serials"]) == 3


@pytest.mark.parametrize("rows", [[], [(NOON, None, "null")]])
def test_loading_a_topic_without_valid_records(spark, rows):
    assert jobs.health_table_load(spark, topic(spark, "healthchecks", rows)).collect() == []


def test_a_load_writes_few_files_for_a_date(spark):
    rows = [(NOON + dt.timedelta(days=i % 3), None, check(f"S{i}")) for i in range(300)]
    path, out = topic(spark, "healthchecks", rows), folder(spark)
    streams.start_health_load(read_topic_stream(spark, f"{path}/healthchecks.parquet"), f"{out}/t", f"{out}/r", f"{out}/c",
                              files_per_date=2).awaitTermination()
    files = glob.glob(f"{out.removeprefix('file:')}/t/*/*/*.parquet")
    assert len({f.split("/")[-2] for f in files}) == 3 and len(files) <= 6


def test_a_load_spreads_a_date_with_many_rows(spark):
    rows = [(NOON + dt.timedelta(days=i % 100 == 0), None, check(f"S{i}")) for i in range(400)]
    path, out = topic(spark, "healthchecks", rows), folder(spark)
    streams.start_health_load(read_topic_stream(spark, f"{path}/healthchecks.parquet"), f"{out}/t", f"{out}/r", f"{out}/c",
                              rows_per_file=20).awaitTermination()
    written = (read_batches(spark, f"{out}/t").groupBy("record_date", F.input_file_name().alias("file")).count().collect())
    assert sum(r["count"] for r in written) == 400 and max(r["count"] for r in written) <= 20
    assert len({r["file"].split("part-")[1][:5] for r in written}) > 8


def test_a_snapshot_before_the_first_batch_hides_nothing(spark):
    log = folder(spark)
    assert snapshot_latest(spark, log, ["key"], f"{log}-snapshot", "key STRING, value STRING") == -1
    write_batch(spark.createDataFrame([("a", "1")], "key STRING, value STRING"), log, 0)
    assert [tuple(r) for r in read_latest(spark, log, ["key"], f"{log}-snapshot").collect()] == [("a", "1")]


def test_published_checks_are_valid_and_others_are_set_aside(spark):
    path = folder(spark)
    rows = [(i, NOON, "HEALTH_CHECK", "f", "A", "WIND", "RUNNING", NOON, t, "1.1.1.1")
            for i, t in enumerate([5.0, float("nan"), float("inf"), None])]
    spark.createDataFrame(rows, "check_id LONG, checked_at TIMESTAMP, event STRING, factory STRING, serial STRING, type STRING, "
                                "status STRING, lastStartedAt TIMESTAMP, temperature FLOAT, ipAddress STRING"
                          ).write.parquet(f"{path}/machine_checks.parquet")
    published = jobs.health_publish_job(spark, path).withColumns({"partition": F.lit(0), "offset": F.lit(0)})
    assert [r["ok"] for r in health_ops.validate_health(published).collect()] == [True]


def test_status_changes_across_midnight(spark):
    late = dt.datetime(2024, 1, 5, 23, 59, tzinfo=dt.timezone.utc)
    said = [(late, "STARTING"), (late + dt.timedelta(minutes=2), "RUNNING"), (late + dt.timedelta(minutes=3), "RUNNING"),
            (late + dt.timedelta(hours=30), "SHUT_DOWN")]
    path = topic(spark, "healthchecks", [(t, None, check(status=s)) for t, s in said])
    got = sorted((r["offset"], r["from_status"], r["to_status"]) for r in health.serial_status_changes(spark, path).collect())
    assert got == [(1, "STARTING", "RUNNING"), (3, "RUNNING", "SHUT_DOWN")]


def test_decoding_has_one_plan_for_one_file_and_for_many(spark):
    path = folder(spark)
    rows = spark.createDataFrame([(0, i, NOON, None, check()) for i in range(40)], ENVELOPE)
    shapes = set()
    for files in (1, 20):
        rows.repartition(files).write.parquet(f"{path}/{files}")
        plan = health_ops.decode_health(spark.read.schema(ENVELOPE).parquet(f"{path}/{files}"))
        text = plan._jdf.queryExecution().executedPlan().toString()
        shapes.add(tuple(line.split("(")[0].strip(" +-:*") .split(" ")[0] for line in text.splitlines()))
    assert len(shapes) == 1


def test_event_records_keep_lateness_null_without_a_key(spark):
    rows = spark.createDataFrame([(0, 0, NOON, "n/a", "x")], ENVELOPE)
    assert event_ops.event_lateness(rows).first()["label"] is None
