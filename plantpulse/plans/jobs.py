"""Streaming jobs run over the available input of a data folder.

Each function starts the job with an ``availableNow`` trigger, waits for it
to finish, and returns what it wrote, read back. Checkpoints and sinks go to
a fresh folder under the session's shared work folder
(:func:`plantpulse.session.new_run_folder`).
"""

from __future__ import annotations

import re

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.health import HEALTH_DDL, HEALTH_FIELDS, encode_health
from plantpulse.operators.events import event_records
from plantpulse.operators.health import health_rejects
from plantpulse.operators.heat import ALERT_SCHEMA
from plantpulse.plans.checks import period_days_sql
from plantpulse.plans.health import HEALTH_DECODE_CTE, health_records
from plantpulse.plans.ticks import distinct_ticks
from plantpulse.session import cluster_cores, new_run_folder
from plantpulse.sources.topics import read_topic, read_topic_stream, table_path, write_by_day, write_topic
from plantpulse.streaming import jobs
from plantpulse.streaming.sinks import BATCH_COLUMN, read_batches, read_upserted, upsert_sink

AS_OF = "2024-02-01"
ZONE = "UTC"
#: Input of one batch.
BATCH_BYTES = 256 << 30
SINCE = "2024-01-02T00:00:00Z"

UPTIMES_SCHEMA = "key STRING, value STRING"
REJECTS_SCHEMA = "partition INT, offset BIGINT, value STRING, reason STRING"
RECOVERED_SCHEMA = "partition INT, offset BIGINT, serial STRING, lastStartedAt TIMESTAMP, days INT"
AGGREGATE_SCHEMA = "key STRING, value STRING"
HEALTH_TABLE_SCHEMA = f"partition INT, offset BIGINT, timestamp TIMESTAMP, record_date DATE, key STRING, {HEALTH_DDL}"


def topic_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw topic of a data folder read as a stream, in batches of about :data:`BATCH_BYTES`."""
    return read_topic_stream(spark, table_path(data_dir, name), max_bytes_per_trigger=BATCH_BYTES)


def backlog_stream(spark: SparkSession, data_dir: str, name: str, run_dir: str,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw topic as a stream in the order of record time, with the columns that counts need.

    The files of a dump need not be in time order, and a count would lose the
    records that are behind the watermark of an earlier batch. Sorted by day,
    any number of batches gives the counts of a single one.
    """
    folder = f"{run_dir}/backlog-{name}"
    write_by_day(read_topic(spark, table_path(data_dir, name)).select("partition", "offset", "timestamp"), folder)
    return read_topic_stream(spark, folder, single_file=False, max_bytes_per_trigger=batch_bytes,
                             schema="partition INT, offset BIGINT, timestamp TIMESTAMP")


def run_uptime_job(spark: SparkSession, records: DataFrame, run_dir: str,
                   as_of: str | None = AS_OF, zone: str = ZONE, fail_fast: bool = False) -> None:
    q = jobs.start_uptime_job(records, f"{run_dir}/uptimes", f"{run_dir}/rejects",
                              f"{run_dir}/checkpoints/uptimes", as_of=as_of, zone=zone,
                              fail_fast=fail_fast, state_partitions=cluster_cores(spark))
    q.awaitTermination()


def read_uptimes(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_batches(spark, f"{run_dir}/uptimes", UPTIMES_SCHEMA).select("key", "value")


def uptime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the health-check stream and publish uptime records keyed by serial."""
    run_dir = new_run_folder(spark, "uptime-job")
    run_uptime_job(spark, topic_stream(spark, data_dir, "healthchecks"), run_dir)
    return read_uptimes(spark, run_dir)


def recover_rejects(spark: SparkSession, rejects_dir: str, run_dir: str, as_of: str | None = AS_OF,
                    zone: str = ZONE) -> None:
    """Recover what can be read of a reject folder; a second run adds nothing."""
    rejects = read_topic_stream(spark, rejects_dir, schema=REJECTS_SCHEMA, max_bytes_per_trigger=BATCH_BYTES)
    q = jobs.start_reject_recovery(rejects, f"{run_dir}/recovered", f"{run_dir}/uptimes", f"{run_dir}/unreadable",
                                   f"{run_dir}/checkpoints/recovery", as_of=as_of, zone=zone,
                                   state_partitions=cluster_cores(spark))
    q.awaitTermination()


def reject_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected health checks whose start time rolls over, and publish their uptime."""
    run_dir = new_run_folder(spark, "reject-recovery")
    health_rejects(health_records(spark, data_dir)).write.parquet(f"{run_dir}/rejects")
    recover_rejects(spark, f"{run_dir}/rejects", run_dir)
    return read_batches(spark, f"{run_dir}/recovered", RECOVERED_SCHEMA).drop(BATCH_COLUMN)


def run_window_count_job(spark: SparkSession, records: DataFrame, run_dir: str,
                         since: str | None = None) -> None:
    q = jobs.start_window_count_job(records, upsert_sink(f"{run_dir}/aggregate", ["key"]),
                                    f"{run_dir}/checkpoints/aggregate", since=since,
                                    state_partitions=cluster_cores(spark))
    q.awaitTermination()


def read_latest_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Latest value per window that the window count job has written."""
    return read_upserted(spark, f"{run_dir}/aggregate", ["key"], AGGREGATE_SCHEMA)


def window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event topic into a changelog of window counts; return the latest per window."""
    run_dir = new_run_folder(spark, "window-count-job")
    run_window_count_job(spark, backlog_stream(spark, data_dir, "event_log", run_dir), run_dir)
    return read_latest_counts(spark, run_dir)


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of latest running totals per window, upserted from the changelog."""
    latest = window_count_job(spark, data_dir)
    return latest.select(F.col("key").cast("long").alias("window_start_ms"),
                         F.col("value").cast("long").alias("count"))


def latest_only_start(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Count job that starts at the latest point: records before ``since`` are skipped."""
    run_dir = new_run_folder(spark, "latest-only")
    run_window_count_job(spark, backlog_stream(spark, data_dir, "event_log", run_dir), run_dir, since=since)
    return read_latest_counts(spark, run_dir)


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the event stream to a topic folder, each record once; return the folder."""
    run_dir = new_run_folder(spark, "write-records")
    q = jobs.start_record_copy(topic_stream(spark, data_dir, "event_log"), f"{run_dir}/topic",
                               f"{run_dir}/checkpoints/topic", state_partitions=cluster_cores(spark))
    q.awaitTermination()
    return spark.read.parquet(f"{run_dir}/topic").select("key", "value", "timestamp")


def replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the event stream on with each record once although copies arrive later."""
    run_dir = new_run_folder(spark, "replay-dedupe")
    cols = ("partition", "offset", "timestamp", "key", "value")
    q = jobs.start_record_copy(topic_stream(spark, data_dir, "event_log"), f"{run_dir}/topic",
                               f"{run_dir}/checkpoints/topic", columns=cols,
                               state_partitions=cluster_cores(spark))
    q.awaitTermination()
    return spark.read.parquet(f"{run_dir}/topic").select(*cols)


def uptime_latest(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  zone: str = ZONE) -> DataFrame:
    """Table of the latest uptime per serial, upserted as health checks arrive."""
    run_dir = new_run_folder(spark, "uptime-latest")
    q = jobs.start_uptime_latest(topic_stream(spark, data_dir, "healthchecks"),
                                 upsert_sink(f"{run_dir}/latest", ["serial"]), f"{run_dir}/checkpoints/latest",
                                 as_of=as_of, zone=zone, state_partitions=cluster_cores(spark))
    q.awaitTermination()
    return read_upserted(spark, f"{run_dir}/latest", ["serial"],
                         "serial STRING, timestamp TIMESTAMP, lastStartedAt TIMESTAMP, days INT")


def run_overheating_alerts(spark: SparkSession, records: DataFrame, run_dir: str) -> None:
    q = jobs.start_overheating_alerts(records, f"{run_dir}/runs", f"{run_dir}/alerts", f"{run_dir}/checkpoints/alerts",
                                      state_partitions=cluster_cores(spark))
    q.awaitTermination()


def read_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The alerts that stand after all checks so far."""
    return read_upserted(spark, f"{run_dir}/alerts", ["serial", "day"], ALERT_SCHEMA).select("serial", F.inline("alerts"))


def overheating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a machine kept reporting more than 80 degrees, raised from the stream."""
    run_dir = new_run_folder(spark, "overheating")
    run_overheating_alerts(spark, topic_stream(spark, data_dir, "healthchecks"), run_dir)
    return read_alerts(spark, run_dir)


def health_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the health-check topic into a typed table partitioned by record date."""
    run_dir = new_run_folder(spark, "health-load")
    q = jobs.start_health_load(topic_stream(spark, data_dir, "healthchecks"), f"{run_dir}/table",
                               f"{run_dir}/rejects", f"{run_dir}/checkpoints/load",
                               state_partitions=cluster_cores(spark))
    q.awaitTermination()
    table = read_batches(spark, f"{run_dir}/table", HEALTH_TABLE_SCHEMA)
    return table.select("partition", "offset", "timestamp", "record_date", "key", *HEALTH_FIELDS)


def run_both_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the uptime and window count jobs together in one session.

    Each has its own checkpoint and sink folder and could be started alone;
    the result is both outputs tagged by topic (``uptimes``, ``aggregate``).
    """
    run_dir = new_run_folder(spark, "both-jobs")
    up = jobs.start_uptime_job(topic_stream(spark, data_dir, "healthchecks"), f"{run_dir}/uptimes",
                               f"{run_dir}/rejects", f"{run_dir}/checkpoints/uptimes",
                               as_of=AS_OF, zone=ZONE, state_partitions=cluster_cores(spark))
    wc = jobs.start_window_count_job(backlog_stream(spark, data_dir, "event_log", run_dir),
                                     upsert_sink(f"{run_dir}/aggregate", ["key"]), f"{run_dir}/checkpoints/aggregate",
                                     state_partitions=cluster_cores(spark))
    up.awaitTermination()
    wc.awaitTermination()
    return (read_uptimes(spark, run_dir).select(F.lit("uptimes").alias("topic"), "key", "value")
            .unionByName(read_latest_counts(spark, run_dir)
                         .select(F.lit("aggregate").alias("topic"), "key", "value")))


def health_publish_job(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Publish the typed health-check table as keyless JSON records on a topic folder.

    Rows with a null field or a temperature that JSON has no number for go to
    a reject folder with their ``check_id``.
    """
    run_dir = new_run_folder(spark, "health-publish")
    checks = spark.read.parquet(table_path(data_dir, "machine_checks"))
    finite = F.abs("temperature") < float("inf")
    encoded = checks.select("check_id", F.when(finite, encode_health(zone=zone)).alias("value"),
                            F.timestamp_millis(F.unix_millis("checked_at")).alias("timestamp"))
    encoded = encoded.persist()
    try:
        write_topic(encoded.where(F.col("value").isNotNull())
                    .select(F.lit(None).cast("string").alias("key"), "value", "timestamp"),
                    f"{run_dir}/topic")
        encoded.where(F.col("value").isNull()).select("check_id").write.parquet(f"{run_dir}/rejects")
    finally:
        encoded.unpersist()
    return spark.read.schema("key STRING, value STRING, timestamp TIMESTAMP").parquet(f"{run_dir}/topic")


def event_publish_job(spark: SparkSession, data_dir: str, tolerance_ms: int = 1000) -> DataFrame:
    """Publish timestamped rows as event records keyed by event time."""
    run_dir = new_run_folder(spark, "event-publish")
    ticks = distinct_ticks(spark, data_dir)
    write_topic(event_records(ticks, tolerance_ms=tolerance_ms), f"{run_dir}/topic")
    return spark.read.schema("key STRING, value STRING, timestamp TIMESTAMP").parquet(f"{run_dir}/topic")


def uptime_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uptime job in fail-fast mode: it stops at the first invalid record.

    Returns one row: whether the job failed, the error it stopped with, and
    how many uptime records it had committed before stopping.
    """
    run_dir = new_run_folder(spark, "uptime-fail-fast")
    error = None
    try:
        run_uptime_job(spark, topic_stream(spark, data_dir, "healthchecks"), run_dir, fail_fast=True)
    except StreamingQueryException as exc:
        found = re.search(r"health check does not decode: [a-z_]*", str(exc))
        error = found.group(0) if found else str(exc).splitlines()[0][:500]
    written = read_uptimes(spark, run_dir).count()
    return spark.createDataFrame([(error is not None, error, written)],
                                 "failed BOOLEAN, error STRING, records_written BIGINT")


# Expected results (DuckDB statements) of what each run leaves in its sink.

def _health_sql(body: str) -> str:
    return "WITH " + HEALTH_DECODE_CTE.strip() + "\n" + body


_period_days = period_days_sql


_MS = '((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000)'
_WINDOW = f"({_MS} - (({_MS} % 10000) + 10000) % 10000)"

UPTIME_JOB_SQL = _health_sql(f"""
, u AS (SELECT serial, CAST("lastStartedAt" AS DATE) AS sd, DATE '{AS_OF}' AS ed FROM valid)
SELECT serial AS key, CAST({_period_days('sd', 'ed')} AS VARCHAR) AS value FROM u""")

#: Numbers of the start time that roll over; DuckDB has no lenient date reader either.
REJECT_RECOVERY_SQL = _health_sql(rf"""
, b AS (SELECT partition, "offset", serial, regexp_extract(txt,
          '^[ \t]*([0-9]{{4}})-[ \t]*([0-9]{{1,4}})-[ \t]*([0-9]{{1,4}})T[ \t]*([0-9]{{1,4}}):[ \t]*([0-9]{{1,4}}):[ \t]*([0-9]{{1,4}})\.[ \t]*([0-9]{{1,9}})[ \t]*(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])',
          ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS t
        FROM c WHERE reason = 'bad_time'),
i AS (SELECT partition, "offset", serial,
             make_date(CAST(t.y AS INT), 1, 1) + to_months(CAST(t.mo AS INT) - 1) + to_days(CAST(t.d AS INT) - 1)
             + to_hours(CAST(t.h AS INT)) + to_minutes(CAST(t.mi AS INT)) + to_seconds(CAST(t.s AS INT))
             + to_milliseconds(CAST(t.f AS BIGINT))
             - CASE WHEN t.z = 'Z' THEN to_minutes(0)
                    ELSE to_minutes(CAST(substr(t.z, 1, 1) || '1' AS INT)
                                    * (CAST(substr(t.z, 2, 2) AS INT) * 60 + CAST(substr(t.z, 5, 2) AS INT))) END AS started
      FROM b WHERE t.y <> ''),
u AS (SELECT *, CAST(started AS DATE) AS sd, DATE '{AS_OF}' AS ed FROM i)
SELECT partition, "offset", serial, started AS "lastStartedAt", CAST({_period_days('sd', 'ed')} AS INT) AS days FROM u""")

WINDOW_COUNT_JOB_SQL = f"""
SELECT CAST({_WINDOW} AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value
FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM event_log) GROUP BY {_WINDOW}
"""

COUNT_CHANGELOG_SQL = f"""
SELECT {_WINDOW} AS window_start_ms, count(*) AS count
FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM event_log) GROUP BY {_WINDOW}
"""

LATEST_ONLY_START_SQL = f"""
SELECT CAST({_WINDOW} AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value
FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM event_log
      WHERE "timestamp" >= TIMESTAMPTZ '{SINCE}') GROUP BY {_WINDOW}
"""

WRITE_RECORDS_SQL = """
SELECT key, value, timezone('UTC', "timestamp") AS "timestamp"
FROM (SELECT DISTINCT partition, "offset", "timestamp", key, value FROM event_log)
"""

REPLAY_DEDUPE_SQL = """
SELECT DISTINCT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", key, value FROM event_log
"""

UPTIME_LATEST_SQL = _health_sql(f"""
, l AS (SELECT serial, arg_max("timestamp", ("timestamp", partition, "offset")) AS ts,
               arg_max("lastStartedAt", ("timestamp", partition, "offset")) AS started
        FROM valid GROUP BY serial),
u AS (SELECT serial, ts, started, CAST(started AS DATE) AS sd, DATE '{AS_OF}' AS ed FROM l)
SELECT serial, timezone('UTC', ts) AS "timestamp", started AS "lastStartedAt",
       CAST({_period_days('sd', 'ed')} AS INT) AS days
FROM u""")

OVERHEATING_ALERTS_SQL = _health_sql("""
, m AS (SELECT upper(trim(serial)) AS serial, timezone('UTC', "timestamp") AS ts, max(temperature) AS t
        FROM valid GROUP BY 1, 2),
s AS (SELECT *, lead(ts) OVER w AS following, count(*) FILTER (t <= 80) OVER w AS cooler
      FROM m WINDOW w AS (PARTITION BY serial ORDER BY ts))
SELECT serial, min(ts) AS started_at, list(ts ORDER BY ts)[3] AS alert_at, list(following ORDER BY ts)[-1] AS ended_at,
       count(*) AS checks, max(t) AS max_temperature
FROM s WHERE t > 80 GROUP BY serial, cooler HAVING count(*) >= 3""")

HEALTH_TABLE_LOAD_SQL = _health_sql("""
SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS record_date, key, event, factory, serial, type,
       status, "lastStartedAt", temperature, "ipAddress"
FROM valid""")

RUN_BOTH_JOBS_SQL = (
    "SELECT 'uptimes' AS topic, key, value FROM (" + UPTIME_JOB_SQL + ")\nUNION ALL\n"
    "SELECT 'aggregate' AS topic, key, value FROM (" + WINDOW_COUNT_JOB_SQL + ")")

EVENT_PUBLISH_JOB_SQL = """
WITH t AS (SELECT DISTINCT ON (tick_id) tick_id,
                  (epoch_us(sent_at) - ((epoch_us(sent_at) % 1000) + 1000) % 1000) // 1000 AS s,
                  (epoch_us(event_at) - ((epoch_us(event_at) % 1000) + 1000) % 1000) // 1000 AS e
           FROM tick_rows WHERE event_at IS NOT NULL)
SELECT CAST(e AS VARCHAR) AS key,
       CAST(e - e % 10000 AS VARCHAR) || ', ' || CAST((((e - e % 1000) // 1000) % 60 + 60) % 60 AS VARCHAR)
         || ', ' || CASE WHEN s - e > 1000 THEN 'late' ELSE 'on time' END AS value,
       make_timestamp(s * 1000) AS "timestamp"
FROM t
"""
