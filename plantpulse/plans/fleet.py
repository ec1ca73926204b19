"""Jobs that watch the fleet of machines and the topics they report to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import fleet as ops
from plantpulse.operators.arrival import audit_offsets, count_repairs
from plantpulse.operators.health import decode_health
from plantpulse.operators.windows import WINDOW_MS, as_records
from plantpulse.plans.health import HEALTH_DECODE_CTE, health_records
from plantpulse.session import new_run_folder
from plantpulse.sources.topics import read_table, read_topic, table_path
from plantpulse.streaming.sinks import append_new, replace_partitions

AS_OF = "2024-02-01T00:00:00Z"
REPORT_SCHEMA = ("factory STRING, checks BIGINT, machines BIGINT, min_temperature FLOAT, avg_temperature DOUBLE, "
                 "max_temperature FLOAT, report_date DATE")


def _checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_health(health_records(spark, data_dir), extra=("timestamp",))


def _sql(body: str) -> str:
    return "WITH " + HEALTH_DECODE_CTE.strip() + "\n" + body


#: The greatest timestamp so far, followed over a whole partition at once.
ARRIVAL_LAG_CTE = """
topics AS (SELECT 'healthchecks' AS topic, partition, "offset", "timestamp" FROM healthchecks
           UNION ALL SELECT 'events', partition, "offset", "timestamp" FROM event_log),
ms AS (SELECT topic, partition, "offset", count(*) AS n,
              CAST(floor(epoch_us(min("timestamp")) / 1000) AS BIGINT) AS t FROM topics GROUP BY 1, 2, 3),
lags AS (SELECT *, max(t) OVER (PARTITION BY topic, partition ORDER BY "offset") - t AS lag FROM ms)"""

TOPIC_AUDIT_SQL = f"""
WITH {ARRIVAL_LAG_CTE.strip()}
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, max("offset") - min("offset") + 1 - count(*) AS missing,
       max(lag) AS max_lag_ms, count(*) FILTER (lag > 86400000) AS expired
FROM lags GROUP BY 1, 2
"""


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets, copies and records too late for one-day windows, per topic and partition."""
    topics = {"healthchecks": "healthchecks", "events": "event_log"}
    dumps = [read_topic(spark, table_path(data_dir, table)).select(F.lit(topic).alias("topic"), "partition", "offset", "timestamp")
             for topic, table in topics.items()]
    return audit_offsets(reduce(DataFrame.unionByName, dumps), by=("topic",))


COUNT_REPAIR_SQL = f"""
WITH {ARRIVAL_LAG_CTE.strip()}
SELECT t - ((t % 10000) + 10000) % 10000 AS window_start_ms, count(*) FILTER (lag <= 86400000) AS published,
       count(*) AS corrected
FROM lags WHERE topic = 'events' GROUP BY 1 HAVING published < corrected
"""


def repair_counts(spark: SparkSession, data_dir: str, aggregate_dir: str) -> DataFrame:
    """Publish corrected totals to a folder of window counts, each once, and return what was repaired.

    A window's total only grows, so of several corrections the greatest is the newest.
    """
    repairs = count_repairs(read_topic(spark, table_path(data_dir, "event_log")), WINDOW_MS)
    totals = repairs.withColumnRenamed("corrected", "count")
    append_new(as_records(totals, F.col("window_start_ms")), aggregate_dir)
    return repairs


def count_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose count lacks records that came more than a day late, with the corrected totals published."""
    return repair_counts(spark, data_dir, f"{new_run_folder(spark, 'count-repair')}/aggregate")


RESTART_INTERVALS_SQL = _sql("""
, s AS (SELECT DISTINCT type, serial, "lastStartedAt" AS began FROM valid
        WHERE "lastStartedAt" <= timezone('UTC', "timestamp")),
g AS (SELECT type, serial, epoch_ms(began) - epoch_ms(lag(began) OVER (PARTITION BY type, serial ORDER BY began)) AS ms FROM s)
SELECT type, count(DISTINCT serial) AS machines, count(ms) AS restarts,
       avg(ms) / 3600000 AS mean_hours, median(ms) / 3600000 AS median_hours
FROM g GROUP BY type""")


def restart_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long machines of each type run from one start to the next."""
    return ops.restart_intervals(_checks(spark, data_dir))


SILENT_MACHINES_SQL = _sql(f"""
, m AS (SELECT upper(trim(serial)) AS serial, "timestamp" AS began,
               lead("timestamp") OVER (PARTITION BY upper(trim(serial)) ORDER BY "timestamp") AS back FROM valid),
d AS (SELECT *, epoch_us(coalesce(back, TIMESTAMPTZ '{AS_OF}')) - epoch_us(began) AS us FROM m)
SELECT serial, timezone('UTC', began) AS last_seen, timezone('UTC', back) AS back_at, us // 1000 AS silent_ms
FROM d WHERE us > 86400000000""")


def silent_machines(spark: SparkSession, data_dir: str, as_of: str | None = AS_OF) -> DataFrame:
    """Stretches of more than a day without a valid health check, also those that still last."""
    return ops.silences(_checks(spark, data_dir), as_of=as_of)


FLEET_STATUS_HOURLY_SQL = _sql("""
, m AS (SELECT upper(trim(serial)) AS serial, status, timezone('UTC', "timestamp") AS seen, partition, "offset" FROM valid),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(seen)) + INTERVAL 1 HOUR,
                                        date_trunc('hour', max(seen)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM m),
l AS (SELECT serial, date_trunc('hour', seen) + INTERVAL 1 HOUR AS since,
             arg_max(status, (seen, partition, "offset")) AS status FROM m GROUP BY 1, 2),
u AS (SELECT serial, status, since, lead(since) OVER (PARTITION BY serial ORDER BY since) AS until FROM l)
SELECT hour, status, count(*) AS machines
FROM hours JOIN u ON since <= hour AND (until IS NULL OR hour < until) GROUP BY 1, 2""")


def fleet_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many machines are in each status at every full hour, by their latest check before it."""
    return ops.hourly_status(_checks(spark, data_dir))


#: Every start against all starts of its factory in the ten minutes from it.
RESTART_STORMS_SQL = _sql("""
, s AS (SELECT DISTINCT lower(nfc_normalize(trim(factory))) AS factory, lower(nfc_normalize(trim(serial))) AS serial,
               "lastStartedAt" AS began
        FROM valid WHERE "lastStartedAt" <= timezone('UTC', "timestamp")),
b AS (SELECT DISTINCT factory, began FROM s),
n AS (SELECT b.factory, b.began, count(DISTINCT s.serial) AS machines FROM b JOIN s
      ON s.factory = b.factory AND s.began >= b.began AND s.began < b.began + INTERVAL 10 MINUTE GROUP BY 1, 2),
d AS (SELECT factory, CAST(began AS DATE) AS start_date, count(*) AS starts FROM s GROUP BY 1, 2)
SELECT factory, start_date, arg_max(began, (machines, -epoch_ms(began))) AS from_at, max(machines) AS machines,
       any_value(starts) AS starts
FROM (SELECT *, CAST(began AS DATE) AS start_date FROM n) JOIN d USING (factory, start_date) GROUP BY 1, 2""")


def restart_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely site outages: the ten minutes of each factory's day in which the most machines started."""
    return ops.restart_storms(_checks(spark, data_dir))


RECONCILE_CHECKS_SQL = _sql("""
, r AS (SELECT upper(trim(serial)) AS machine, epoch_us("timestamp") // 1000 AS ms, partition, "offset",
               epoch_ms("lastStartedAt") AS started FROM valid),
m AS (SELECT check_id, upper(trim(serial)) AS machine, epoch_us(checked_at) // 1000 AS ms,
             epoch_us("lastStartedAt") // 1000 AS started
      FROM machine_checks),
b AS (SELECT m.check_id, arg_max(r, (r.ms, r.partition, r."offset")) AS r
      FROM m JOIN r ON r.machine = m.machine AND r.ms <= m.ms GROUP BY 1)
SELECT check_id, b.r.partition AS partition, b.r."offset" AS "offset", m.ms - b.r.ms AS age_ms,
       CASE WHEN machine IS NULL OR started IS NULL THEN 'incomplete' WHEN b.r IS NULL THEN 'unseen'
            WHEN started = b.r.started THEN 'same' WHEN started > b.r.ms AND started <= m.ms THEN 'restarted'
            ELSE 'conflict' END AS verdict
FROM m LEFT JOIN b USING (check_id)""")


def reconcile_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed health checks against the last record that their machine had sent by then."""
    return ops.reconcile_checks(read_table(spark, data_dir, "machine_checks"), _checks(spark, data_dir))


FACTORY_DAILY_REPORT_SQL = _sql("""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS report_date, lower(nfc_normalize(trim(factory))) AS factory,
       count(*) AS checks, count(DISTINCT lower(nfc_normalize(trim(serial)))) AS machines,
       min(temperature) AS min_temperature, avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
       max(temperature) AS max_temperature
FROM valid GROUP BY 1, 2""")


def write_factory_report(checks: DataFrame, table_dir: str) -> None:
    """Write the daily report; days that the checks cover replace their earlier rows."""
    replace_partitions(ops.factory_days(checks), table_dir, "report_date")


def factory_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table of checks, machines and temperatures per factory, spellings merged."""
    table_dir = f"{new_run_folder(spark, 'factory-report')}/table"
    write_factory_report(_checks(spark, data_dir), table_dir)
    report = spark.read.schema(REPORT_SCHEMA).parquet(table_dir)
    return report.select("report_date", *[c for c in report.columns if c != "report_date"])
