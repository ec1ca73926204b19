"""Jobs over the typed health-check table (``machine_checks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.functions.times import format_wire_timestamp, local_date
from plantpulse.operators import health as ops
from plantpulse.sources.topics import read_table

AS_OF = "2024-02-01"
ZONE = "UTC"
DISPLAY_ZONE = "Europe/Madrid"


def period_days_sql(s: str, e: str) -> str:
    """DuckDB expression for the day component of the calendar period s..e."""
    m = f"((year({e}) - year({s})) * 12 + month({e}) - month({s}))"
    d = f"(day({e}) - day({s}))"
    return (f"CASE WHEN {m} > 0 AND {d} < 0 THEN {e} - CAST({s} + to_months(CAST({m} - 1 AS INT)) AS DATE) "
            f"WHEN {m} < 0 AND {d} > 0 THEN {d} - day(last_day({e})) ELSE {d} END")


def period_months_sql(s: str, e: str) -> str:
    """DuckDB expression for the whole months of the calendar period s..e."""
    m = f"((year({e}) - year({s})) * 12 + month({e}) - month({s}))"
    d = f"(day({e}) - day({s}))"
    return f"CASE WHEN {m} > 0 AND {d} < 0 THEN {m} - 1 WHEN {m} < 0 AND {d} > 0 THEN {m} + 1 ELSE {m} END"


def machine_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_checks")


UPTIME_PERIOD_SQL = f"""
WITH s AS (SELECT check_id, CAST(timezone('UTC', "lastStartedAt") AS DATE) AS sd, DATE '{AS_OF}' AS ed
           FROM machine_checks),
w AS (SELECT check_id, sd, ed, {period_months_sql('sd', 'ed')} AS wm, {period_days_sql('sd', 'ed')} AS dd FROM s)
SELECT check_id, sd AS start_date, CAST(trunc(wm / 12) AS INT) AS years,
       CAST(wm - 12 * trunc(wm / 12) AS INT) AS months, CAST(dd AS INT) AS days,
       CAST(ed - sd AS INT) AS total_days
FROM w
"""


def uptime_period(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  zone: str = ZONE) -> DataFrame:
    """Calendar period from each machine's start date to ``as_of``, plus total days."""
    checks = machine_checks(spark, data_dir).select("check_id", "lastStartedAt")
    return ops.with_uptime(checks, as_of, zone).select(
        "check_id", "start_date", "years", "months", "days", "total_days")


UPTIME_RECORDS_SQL = f"""
WITH s AS (SELECT check_id, serial, CAST(timezone('UTC', "lastStartedAt") AS DATE) AS sd,
                  DATE '{AS_OF}' AS ed
           FROM machine_checks WHERE serial IS NOT NULL AND "lastStartedAt" IS NOT NULL)
SELECT check_id, serial AS key, CAST({period_days_sql('sd', 'ed')} AS VARCHAR) AS value FROM s
"""


def uptime_records(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                   zone: str = ZONE) -> DataFrame:
    """Typed checks re-keyed by serial with the uptime day component as text."""
    return ops.uptime_records(machine_checks(spark, data_dir), as_of, zone, keep=("check_id",))


LOCAL_DATES_SQL = f"""
SELECT check_id, CAST(timezone('{DISPLAY_ZONE}', "lastStartedAt") AS DATE) AS local_date
FROM machine_checks
"""


def local_dates(spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Calendar date of each start instant on a clock in ``zone``."""
    checks = machine_checks(spark, data_dir)
    return checks.select("check_id", local_date("lastStartedAt", zone).alias("local_date"))


FORMAT_TIMESTAMPS_SQL = f"""
WITH l AS (SELECT check_id, "lastStartedAt" AS t,
                  timezone('{DISPLAY_ZONE}', "lastStartedAt") AS lt,
                  CAST(epoch(timezone('{DISPLAY_ZONE}', "lastStartedAt")) - epoch(timezone('UTC', "lastStartedAt")) AS BIGINT) AS off_s
           FROM machine_checks)
SELECT check_id,
       CASE WHEN t IS NULL THEN NULL
            ELSE strftime(lt, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST(CAST(floor(microsecond(lt) / 1000) AS INT) % 1000 AS VARCHAR), 3, '0')
                 || CASE WHEN off_s = 0 THEN 'Z'
                         ELSE (CASE WHEN off_s < 0 THEN '-' ELSE '+' END)
                              || lpad(CAST(abs(off_s) // 3600 AS VARCHAR), 2, '0') || ':'
                              || lpad(CAST(abs(off_s) % 3600 // 60 AS VARCHAR), 2, '0') END END AS text
FROM l
"""


def format_timestamps(spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Start instants as wire-format text in ``zone``."""
    checks = machine_checks(spark, data_dir)
    return checks.select("check_id", format_wire_timestamp("lastStartedAt", zone).alias("text"))


def encode_health(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """JSON text of each typed health check (null when a field is null)."""
    return ops.encode_health_values(machine_checks(spark, data_dir), zone)
