"""Jobs as they run for long: many batches, snapshots, a real commit interval and today's date."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from plantpulse.plans import jobs as plans
from plantpulse.sources.topics import ENVELOPE_DDL, read_topic_stream
from plantpulse.streaming import jobs
from plantpulse.streaming.sinks import read_batches, read_upserted, upsert_sink
from tests.support import assert_same, data_dir, duck

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "key string, value string"


def _append(spark, folder, seconds, first_offset):
    rows = [(0, first_offset + i, T0 + dt.timedelta(seconds=s), None, "x") for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, ENVELOPE_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_a_backlog_in_many_batches_gives_the_counts_of_one(spark, tmp_path):
    folder = data_dir("odd")
    records = plans.backlog_stream(spark, folder, "event_log", str(tmp_path), batch_bytes=1)
    plans.run_window_count_job(spark, records, str(tmp_path))
    assert read_batches(spark, f"{tmp_path}/aggregate").select("batch_id").distinct().count() > 3
    assert_same(plans.read_latest_counts(spark, str(tmp_path)), duck(folder), plans.WINDOW_COUNT_JOB_SQL)


def test_a_table_is_read_from_its_snapshot_and_survives_replays(spark, tmp_path):
    folder = str(tmp_path / "table")
    sink, want = upsert_sink(folder, ["key"], every=3), {}
    table = lambda: read_upserted(spark, folder, ["key"], SCHEMA)
    assert table().count() == 0
    for batch in range(11):
        rows = [(str(k), str(batch)) for k in range(batch % 4, 12, 4)]
        want |= dict(rows)
        for _ in range(1 + (batch in (4, 5))):
            sink(spark.createDataFrame(rows, SCHEMA), batch)
        assert dict(map(tuple, table().collect())) == want
    # batches 0 to 8 stand in the snapshot, so only two are read besides it
    read = {name.split("/table/")[1].rsplit("/", 1)[0] for name in table().inputFiles()}
    assert read == {"snapshots/upto=8", "batch_id=9", "batch_id=10"}
    # half of a snapshot does not count
    (tmp_path / "table/snapshots/upto=10").mkdir()
    assert dict(map(tuple, table().collect())) == want


def test_arrivals_within_one_commit_give_one_update_per_window(spark, tmp_path):
    source, out, every = str(tmp_path / "source"), str(tmp_path / "counts"), 12
    _append(spark, source, [1, 2], 0)
    query = jobs.start_window_count_job(read_topic_stream(spark, source, single_file=False), out, str(tmp_path / "checkpoint"),
                                        trigger={"processingTime": f"{every} seconds"}, state_partitions=2)
    try:
        wait = time.time() + 120
        while not query.lastProgress and time.time() < wait:
            time.sleep(0.1)
        # commits are due at multiples of the interval; both files arrive right after one
        time.sleep(every - time.time() % every + 0.5)
        _append(spark, source, [3, 11], 2)
        _append(spark, source, [4, 12, 13], 4)
        updates = lambda: {tuple(map(int, r)) for r in read_batches(spark, out, SCHEMA).where("batch_id > 0").select(
            (F.col("key").cast("long") / 1000 % 60).cast("long"), "value").collect()}
        while not updates() and time.time() < wait:
            time.sleep(0.5)
    finally:
        query.stop()
    assert updates() == {(0, 4), (10, 3)}


def test_uptime_is_measured_to_today_without_a_date(spark, tmp_path):
    # a health check made up for the test; its machine started on the first of a month
    value = {"event": "HEALTH_CHECK", "factory": "f", "serial": "s", "type": "WIND", "status": "RUNNING",
             "lastStartedAt": "2024-01-01T12:00:00.000Z", "temperature": 1, "ipAddress": "1.2.3.4"}
    source = str(tmp_path / "source")
    spark.createDataFrame([(0, 0, T0, None, json.dumps(value))], ENVELOPE_DDL).write.parquet(source)
    before = dt.datetime.now(dt.timezone.utc)
    plans.run_uptime_job(spark, read_topic_stream(spark, source, single_file=False), str(tmp_path), as_of=None)
    days = {str(t.day - 1) for t in (before, dt.datetime.now(dt.timezone.utc))}
    assert {r["value"] for r in plans.read_uptimes(spark, str(tmp_path)).collect()} <= days
