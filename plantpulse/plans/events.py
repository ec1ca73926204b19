"""Jobs over the raw event topic (``event_log``) and the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.times import epoch_ms, floor_multiple, ntz_as_utc, numeric_key
from plantpulse.operators import events as ops
from plantpulse.operators.windows import as_records, window_counts
from plantpulse.sources.topics import RECORD_ID, distinct_records, read_table, read_topic, table_path

TOLERANCE_MS = 1000

#: DuckDB: the key as epoch ms when it is an optional minus and digits.
KEY_MS_SQL = "CASE WHEN regexp_full_match(key, '-?[0-9]+') THEN TRY_CAST(key AS BIGINT) END"


def _floor(x: str, n: int) -> str:
    return f"({x} - ((({x}) % {n}) + {n}) % {n})"


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event topic of a data folder."""
    return read_topic(spark, table_path(data_dir, "event_log"))


def _timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once with its time and the event time in its key, read before the records are exchanged."""
    return distinct_records(event_log(spark, data_dir).select(*RECORD_ID, "timestamp", numeric_key("key").alias("key_ms")))


BUCKET_TIMES_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", {KEY_MS_SQL} AS key_ms FROM event_log)
SELECT partition, "offset", key_ms, key_ms - key_ms % 10000 AS bucket_ms FROM r
"""


def bucket_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time in each key rounded toward zero to 10 seconds.

    Copies of a record give equal rows, so the fixed-width results are
    computed first and deduplicated after: the exchange carries no key text.
    """
    return distinct_records(ops.bucket_times(event_log(spark, data_dir)))


SECOND_OF_MINUTE_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", {KEY_MS_SQL} AS key_ms FROM event_log)
SELECT partition, "offset", key_ms,
       CAST((((key_ms - key_ms % 1000) // 1000) % 60 + 60) % 60 AS INT) AS second FROM r
"""


def second_of_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second of the minute (0-59) of the event time in each key.

    Computed before the record dedupe, as in :func:`bucket_times`.
    """
    return distinct_records(ops.key_seconds(event_log(spark, data_dir)))


DECODE_EVENTS_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", key, value FROM event_log),
s AS (SELECT partition, "offset", {KEY_MS_SQL} AS key_ms, string_split(value, ', ') AS parts FROM r),
d AS (SELECT partition, "offset", key_ms,
             (len(parts) = 3 AND regexp_full_match(parts[1], '-?[0-9]+') AND regexp_full_match(parts[2], '-?[0-9]+')
              AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL AND TRY_CAST(parts[2] AS INT) IS NOT NULL) AS ok,
             parts FROM s)
SELECT partition, "offset",
       CASE WHEN ok THEN TRY_CAST(parts[1] AS BIGINT) END AS window_ms,
       CASE WHEN ok THEN TRY_CAST(parts[2] AS INT) END AS second,
       CASE WHEN ok THEN parts[3] END AS message,
       CASE WHEN ok AND key_ms IS NOT NULL THEN
            TRY_CAST(parts[1] AS BIGINT) = key_ms - key_ms % 10000
            AND TRY_CAST(parts[2] AS INT) = (((key_ms - key_ms % 1000) // 1000) % 60 + 60) % 60 END AS consistent
FROM d
"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event values split into window start, second and message, checked against the key."""
    return distinct_records(ops.decode_events(event_log(spark, data_dir)))


EVENT_LATENESS_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp", key FROM event_log),
l AS (SELECT partition, "offset", ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) - {KEY_MS_SQL} AS lateness_ms FROM r)
SELECT partition, "offset", lateness_ms,
       CASE WHEN lateness_ms IS NULL THEN NULL WHEN lateness_ms > {TOLERANCE_MS} THEN 'late' ELSE 'on time' END AS label
FROM l
"""


def event_lateness(spark: SparkSession, data_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Label each record late when its key time trails its record time by more than the tolerance."""
    return distinct_records(ops.event_lateness(event_log(spark, data_dir), tolerance_ms))


EVENT_TIME_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", {KEY_MS_SQL} AS key_ms FROM event_log)
SELECT {_floor('key_ms', 10000)} AS window_start_ms, count(*) AS count
FROM r WHERE key_ms IS NOT NULL GROUP BY 1
"""


def event_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 10-second window of the event time carried in the key."""
    return ops.event_time_windows(_timed_records(spark, data_dir), key_ms=F.col("key_ms"))


CLOCK_COMPARE_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) AS rec_ms, {KEY_MS_SQL} AS key_ms
           FROM event_log),
u AS (SELECT {_floor('rec_ms', 10000)} AS w, 1 AS rc, 0 AS ec FROM r
      UNION ALL
      SELECT {_floor('key_ms', 10000)} AS w, 0 AS rc, 1 AS ec FROM r WHERE key_ms IS NOT NULL)
SELECT w AS window_start_ms, CAST(sum(rc) AS BIGINT) AS record_count, CAST(sum(ec) AS BIGINT) AS event_count
FROM u GROUP BY w
"""


def clock_compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window counts by record time and by key time, side by side."""
    return ops.clock_compare(_timed_records(spark, data_dir), key_ms=F.col("key_ms"))


WINDOW_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) AS ms FROM event_log)
SELECT make_timestamp({_floor('ms', 10000)} * 1000) AS window_start,
       make_timestamp(({_floor('ms', 10000)} + 10000) * 1000) AS window_end, count(*) AS count
FROM r GROUP BY 1, 2
"""


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 10-second tumbling window of record time, one global group."""
    return window_counts(distinct_records(event_log(spark, data_dir)), "timestamp")


ENTRY_WINDOW_COUNT_SQL = """
SELECT CAST(epoch_us(ts) // 10000000 * 10000 AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value
FROM events WHERE ts IS NOT NULL GROUP BY 1
"""


def entry_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared events per 10-second window of their time, as string records.

    ``ts`` has no zone and is read as UTC; every row with a time counts,
    repeated rows included (a row without a time lies in no window).
    """
    events = read_table(spark, data_dir, "events").select(ntz_as_utc("ts").alias("ts"))
    counts = window_counts(events, "ts")
    return as_records(counts, F.unix_millis("window_start"))


LATE_SHARE_HOURLY_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset",
                  ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) AS rec_ms,
                  {KEY_MS_SQL} AS key_ms
           FROM event_log)
SELECT {_floor('rec_ms', 3600000)} AS hour_start_ms, count(*) AS records,
       count(*) FILTER (WHERE rec_ms - key_ms > {TOLERANCE_MS}) AS late,
       CAST(count(*) FILTER (WHERE rec_ms - key_ms > {TOLERANCE_MS}) AS DOUBLE) / count(*) AS late_share
FROM r WHERE key_ms IS NOT NULL GROUP BY 1
"""


def late_share_hourly(spark: SparkSession, data_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per hour of record time: records with an event time, how many are late, and the share.

    A record is late when its record time trails the event time in its key by
    more than the tolerance; records without a numeric key are left out.
    """
    recs = _timed_records(spark, data_dir).select(epoch_ms("timestamp").alias("rec_ms"), "key_ms")
    late = (F.col("key_ms") < F.col("rec_ms") - tolerance_ms).cast("long")
    return (recs.where(F.col("key_ms").isNotNull())
            .groupBy(floor_multiple("rec_ms", 3_600_000).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(late).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("records")))
