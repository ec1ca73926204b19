"""Scripted streams: late data, watermark expiry, restarts and replays.

Each step appends a file to a source folder and runs the job again with an
``availableNow`` trigger on the same checkpoint, so no sleeps are needed.
Records are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plantpulse.plans import jobs as plan_jobs
from plantpulse.sources.topics import ENVELOPE_DDL, read_topic, read_topic_stream, table_path
from plantpulse.streaming import jobs
from plantpulse.streaming.sinks import latest_rows, read_batches, write_batch
from tests.support import data_dir

T0 = dt.datetime(2024, 1, 1)


def _records(spark, seconds, first_offset):
    rows = [(0, first_offset + i, T0 + dt.timedelta(seconds=s), str(s), "x") for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, ENVELOPE_DDL)


def _new_rows(spark, folder, seen):
    log = read_batches(spark, folder, "key STRING, value STRING")
    rows = [r for r in log.collect() if r["batch_id"] not in seen]
    seen.update(r["batch_id"] for r in log.collect())
    t0_ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return sorted(((int(r["key"]) - t0_ms) // 1000, int(r["value"])) for r in rows)


def test_scripted_window_count_stream(spark):
    run = tempfile.mkdtemp(prefix="script-")
    source, out, ckpt = f"{run}/source", f"{run}/aggregate", f"{run}/checkpoint"
    steps = [
        ([50, 51, 52, 53, 55, 56, 57, 58, 59], [(50, 9)]),
        ([60, 61, 54], [(50, 10), (60, 2)]),
        ([172800], [(172800, 1)]),
        ([54, 172801], [(172800, 2)]),
    ]
    seen, offset, dropped = set(), 0, 0
    for seconds, emitted in steps:
        _records(spark, seconds, offset).write.mode("append").parquet(source)
        offset += len(seconds)
        q = jobs.start_window_count_job(read_topic_stream(spark, source, single_file=False), out, ckpt)
        q.awaitTermination()
        dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
        assert _new_rows(spark, out, seen) == emitted
    assert dropped == 1


def test_latest_value_equals_batch_count_across_a_restart(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="restart-")
    source = f"{run}/source"
    topic = read_topic(spark, table_path(folder, "event_log"))
    cut = F.lit("2024-01-02T00:00:05Z").cast("timestamp")
    for part in (topic.where(F.col("timestamp") < cut), topic.where(F.col("timestamp") >= cut)):
        part.write.mode("append").parquet(source)
        plan_jobs.run_window_count_job(spark, read_topic_stream(spark, source, single_file=False), run)
    got = {(r["key"], r["value"]) for r in plan_jobs.read_latest_counts(spark, run).collect()}
    want = {(r["key"], r["value"]) for r in plan_jobs.window_count_job(spark, folder).collect()}
    assert got == want


def test_uptime_job_restart_neither_loses_nor_repeats(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="uptime-restart-")
    source = f"{run}/source"
    topic = read_topic(spark, table_path(folder, "healthchecks"))
    cut = F.lit("2024-01-16T00:00:00Z").cast("timestamp")
    for part in (topic.where(F.col("timestamp") < cut), topic.where(F.col("timestamp") >= cut),
                 topic.where(F.col("timestamp") < cut)):
        part.write.mode("append").parquet(source)
        plan_jobs.run_uptime_job(spark, read_topic_stream(spark, source, single_file=False), run)
    got = sorted(tuple(r) for r in plan_jobs.read_uptimes(spark, run).collect())
    want = sorted(tuple(r) for r in plan_jobs.uptime_job(spark, folder).collect())
    assert got == want


def test_replayed_batch_is_written_once(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    write_batch(df, folder, 7)
    write_batch(df, folder, 7)
    assert read_batches(spark, folder).count() == 2
    assert sorted(os.listdir(folder)) == ["batch_id=7"]


def test_latest_rows_keeps_greatest_batch(spark):
    log = spark.createDataFrame([("w1", "3", 0), ("w1", "5", 2), ("w2", "1", 1), ("w1", "4", 1)],
                                "key string, value string, batch_id long")
    assert sorted(tuple(r) for r in latest_rows(log, ["key"]).collect()) == [("w1", "5"), ("w2", "1")]


def test_fail_fast_stops_at_first_bad_record(spark):
    run = tempfile.mkdtemp(prefix="fail-fast-")
    good = ('{"event":"HEALTH_CHECK","factory":"F","serial":"AB12-CD34","type":"WIND","status":"RUNNING",'
            '"lastStartedAt":"2024-01-15T10:00:00.123Z","temperature":1.0,"ipAddress":"10.0.0.1"}')
    rows = [(0, 0, T0, None, good), (0, 1, T0, None, '{"event":')]
    spark.createDataFrame(rows, ENVELOPE_DDL).write.parquet(f"{run}/source")
    with pytest.raises(StreamingQueryException, match="does not decode"):
        plan_jobs.run_uptime_job(spark, read_topic_stream(spark, f"{run}/source", single_file=False),
                                 run, fail_fast=True)


def test_uptime_latest_ignores_older_late_record(spark):
    run = tempfile.mkdtemp(prefix="latest-")
    rec = ('{"event":"HEALTH_CHECK","factory":"F","serial":"AB12-CD34","type":"WIND","status":"RUNNING",'
           '"lastStartedAt":"%s","temperature":1.0,"ipAddress":"10.0.0.1"}')
    newer = (0, 5, T0 + dt.timedelta(days=2), None, rec % "2024-01-02T00:00:00.000Z")
    older = (0, 9, T0 + dt.timedelta(days=1), None, rec % "2023-12-01T00:00:00.000Z")
    for row in (newer, older):
        spark.createDataFrame([row], ENVELOPE_DDL).write.mode("append").parquet(f"{run}/source")
        q = jobs.start_uptime_latest(read_topic_stream(spark, f"{run}/source", single_file=False),
                                     f"{run}/latest", f"{run}/ckpt", as_of="2024-02-01")
        q.awaitTermination()
    log = read_batches(spark, f"{run}/latest", "serial STRING, timestamp TIMESTAMP, lastStartedAt TIMESTAMP, days INT")
    (row,) = latest_rows(log, ["serial"]).collect()
    assert row["lastStartedAt"] == dt.datetime(2024, 1, 2) and row["days"] == 30


def test_command_line_runs_both_pipelines_and_resumes(spark):
    from plantpulse.__main__ import main
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="cli-")
    src_h, src_e = f"{run}/hc", f"{run}/ev"
    read_topic(spark, table_path(folder, "healthchecks")).write.parquet(src_h)
    read_topic(spark, table_path(folder, "event_log")).write.parquet(src_e)
    args = ["all", "--health-source", src_h, "--events-source", src_e, "--out", f"{run}/out",
            "--as-of", "2024-02-01", "--once"]
    main(args)
    main(args)
    got = sorted(tuple(r) for r in plan_jobs.read_uptimes(spark, f"{run}/out").collect())
    want = sorted(tuple(r) for r in plan_jobs.uptime_job(spark, folder).collect())
    assert got == want
    counts = {tuple(r) for r in plan_jobs.read_latest_counts(spark, f"{run}/out").collect()}
    assert counts == {tuple(r) for r in plan_jobs.window_count_job(spark, folder).collect()}


@pytest.mark.parametrize("replays,expected", [("exact", 3), ("1 day", 3), ("none", 4)])
def test_replay_modes(spark, replays, expected):
    run = tempfile.mkdtemp(prefix="replays-")
    # made-up records: offset 1 arrives twice; offset 2 carries an equal value at another offset
    rows = [(0, 1, T0, "k", "v"), (0, 2, T0, "k", "v"), (0, 3, T0 + dt.timedelta(hours=1), None, None)]
    spark.createDataFrame(rows, ENVELOPE_DDL).write.parquet(f"{run}/source")
    spark.createDataFrame(rows[:1], ENVELOPE_DDL).write.mode("append").parquet(f"{run}/source")
    q = jobs.start_record_copy(read_topic_stream(spark, f"{run}/source", single_file=False, max_files_per_trigger=1),
                               f"{run}/topic", f"{run}/ckpt", columns=("partition", "offset", "key", "value"),
                               replays=replays)
    q.awaitTermination()
    assert spark.read.parquet(f"{run}/topic").count() == expected


def test_snapshot_then_newer_batches_equal_the_full_changelog(spark):
    from plantpulse.streaming.sinks import read_latest, snapshot_latest
    folder = tempfile.mkdtemp(prefix="snap-")
    batches = {0: [("w1", "1"), ("w2", "1")], 1: [("w1", "2")], 2: [("w3", "1")], 3: [("w2", "5")]}
    for b in (0, 1, 2):
        write_batch(spark.createDataFrame(batches[b], "key string, value string"), folder, b)
    snap = f"{folder}-snapshot"
    assert snapshot_latest(spark, folder, ["key"], snap) == 2
    write_batch(spark.createDataFrame(batches[3], "key string, value string"), folder, 3)
    full = sorted(tuple(r) for r in latest_rows(read_batches(spark, folder), ["key"]).collect())
    assert sorted(tuple(r) for r in read_latest(spark, folder, ["key"], snap).collect()) == full
    assert full == [("w1", "2"), ("w2", "5"), ("w3", "1")]
    snap2 = f"{folder}-snapshot2"
    assert snapshot_latest(spark, folder, ["key"], snap2, previous=snap) == 3
    assert sorted(tuple(r) for r in read_latest(spark, folder, ["key"], snap2).collect()) == full


def test_latest_only_start_resumes_without_skipping_or_recounting(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="since-restart-")
    source = f"{run}/source"
    topic = read_topic(spark, table_path(folder, "event_log"))
    cut = F.lit("2024-01-02T12:00:00Z").cast("timestamp")
    for part in (topic.where(F.col("timestamp") < cut), topic.where(F.col("timestamp") >= cut)):
        part.write.mode("append").parquet(source)
        plan_jobs.run_window_count_job(spark, read_topic_stream(spark, source, single_file=False), run,
                                       since=plan_jobs.SINCE)
    got = {tuple(r) for r in plan_jobs.read_latest_counts(spark, run).collect()}
    want = {tuple(r) for r in plan_jobs.latest_only_start(spark, folder).collect()}
    assert got == want


def test_event_clock_stream_equals_batch_event_time_count(spark):
    from plantpulse.plans import events
    folder = data_dir("odd")
    run = tempfile.mkdtemp(prefix="event-clock-")
    q = jobs.start_window_count_job(read_topic_stream(spark, table_path(folder, "event_log")),
                                    f"{run}/aggregate", f"{run}/checkpoint", clock="event")
    q.awaitTermination()
    got = {(int(r["key"]), int(r["value"])) for r in plan_jobs.read_latest_counts(spark, run).collect()}
    want = {(r["window_start_ms"], r["count"]) for r in events.event_time_count(spark, folder).collect()}
    assert got == want


def test_record_copy_accepts_a_batch_function(spark):
    run = tempfile.mkdtemp(prefix="copy-fn-")
    rows = [(0, i, T0, str(i), "v") for i in range(5)] + [(0, 0, T0, "0", "v")]
    spark.createDataFrame(rows, ENVELOPE_DDL).write.parquet(f"{run}/source")
    q = jobs.start_record_copy(read_topic_stream(spark, f"{run}/source", single_file=False),
                               lambda df, batch_id: write_batch(df, f"{run}/out", batch_id), f"{run}/ckpt")
    q.awaitTermination()
    assert read_batches(spark, f"{run}/out").count() == 5


def test_reading_a_changelog_before_any_batch_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="empty-log-")
    df = read_batches(spark, f"{folder}/never-written", "key STRING, value STRING")
    assert df.count() == 0 and df.columns == ["key", "value", "batch_id"]


def test_kafka_reader_names_the_missing_connector(spark):
    from plantpulse.sources.topics import read_kafka
    try:
        read_kafka(spark, "localhost:9092", "healthchecks")
    except RuntimeError as exc:
        assert "spark-sql-kafka" in str(exc)
    else:
        pytest.skip("the Kafka connector is installed")


def test_command_line_counts_by_event_time(spark):
    from plantpulse.__main__ import main
    from plantpulse.plans import events
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="cli-event-")
    read_topic(spark, table_path(folder, "event_log")).write.parquet(f"{run}/ev")
    main(["counts", "--source", f"{run}/ev", "--out", f"{run}/out", "--clock", "event",
          "--state-partitions", "3", "--once"])
    got = {(int(r["key"]), int(r["value"])) for r in plan_jobs.read_latest_counts(spark, f"{run}/out").collect()}
    want = {(r["window_start_ms"], r["count"]) for r in events.event_time_count(spark, folder).collect()}
    assert got == want
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_stream_reads_a_table_stored_as_a_folder_named_like_a_file(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="folder-table-")
    read_topic(spark, table_path(folder, "event_log")).write.parquet(f"{run}/event_log.parquet")
    got = {tuple(r) for r in plan_jobs.window_count_job(spark, run).collect()}
    want = {tuple(r) for r in plan_jobs.window_count_job(spark, folder).collect()}
    assert got == want and got
