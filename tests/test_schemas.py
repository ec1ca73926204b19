"""Every job's output columns and types."""

import pytest

from plantpulse.plans import checks, events, health, jobs, ticks
from tests.support import data_dir

HEALTH_ROW = ("event STRING, factory STRING, serial STRING, type STRING, status STRING, "
              "lastStartedAt TIMESTAMP, temperature FLOAT, ipAddress STRING")

SCHEMAS = [
    (health.read_records, "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"),
    (health.validate_health, "partition INT, offset BIGINT, ok BOOLEAN"),
    (health.health_rejects, "partition INT, offset BIGINT, value STRING, reason STRING"),
    (health.decode_health, "partition INT, offset BIGINT, key STRING, " + HEALTH_ROW),
    (health.parse_timestamps, "partition INT, offset BIGINT, text STRING, instant TIMESTAMP"),
    (health.restart_log, "serial STRING, started_at TIMESTAMP, first_seen TIMESTAMP, last_seen TIMESTAMP, records BIGINT"),
    (health.health_window_count, "window_start_ms BIGINT, count BIGINT"),
    (health.serial_window_count, "serial STRING, window_start_ms BIGINT, count BIGINT"),
    (health.approx_serials_per_hour, "window_start_ms BIGINT, serials DOUBLE, records BIGINT"),
    (health.approx_uptime_quantiles, "type STRING, records BIGINT, p50 INT, p90 INT, p99 INT"),
    (health.reject_reasons_daily, "record_date DATE, reason STRING, records BIGINT"),
    (checks.uptime_period, "check_id BIGINT, start_date DATE, years INT, months INT, days INT, total_days INT"),
    (checks.uptime_records, "check_id BIGINT, key STRING, value STRING"),
    (checks.local_dates, "check_id BIGINT, local_date DATE"),
    (checks.format_timestamps, "check_id BIGINT, text STRING"),
    (checks.encode_health, "check_id BIGINT, value STRING"),
    (events.bucket_times, "partition INT, offset BIGINT, key_ms BIGINT, bucket_ms BIGINT"),
    (events.second_of_minute, "partition INT, offset BIGINT, key_ms BIGINT, second INT"),
    (events.decode_events, "partition INT, offset BIGINT, window_ms BIGINT, second INT, message STRING, consistent BOOLEAN"),
    (events.event_lateness, "partition INT, offset BIGINT, lateness_ms BIGINT, label STRING"),
    (events.event_time_count, "window_start_ms BIGINT, count BIGINT"),
    (events.clock_compare_counts, "window_start_ms BIGINT, record_count BIGINT, event_count BIGINT"),
    (events.window_count, "window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"),
    (events.entry_window_count, "key STRING, value STRING"),
    (events.late_share_hourly, "hour_start_ms BIGINT, records BIGINT, late BIGINT, late_share DOUBLE"),
    (ticks.label_lateness, "tick_id BIGINT, lateness_ms BIGINT, label STRING"),
    (ticks.tumbling_windows, "tick_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"),
    (ticks.keyed_window_count, "source STRING, window_start TIMESTAMP, count BIGINT"),
    (jobs.uptime_job, "key STRING, value STRING"),
    (jobs.window_count_job, "key STRING, value STRING"),
    (jobs.count_changelog, "window_start_ms BIGINT, count BIGINT"),
    (jobs.latest_only_start, "key STRING, value STRING"),
    (jobs.write_records, "key STRING, value STRING, timestamp TIMESTAMP"),
    (jobs.replay_dedupe, "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"),
    (jobs.uptime_latest, "serial STRING, timestamp TIMESTAMP, lastStartedAt TIMESTAMP, days INT"),
    (jobs.health_table_load, "partition INT, offset BIGINT, timestamp TIMESTAMP, record_date DATE, key STRING, "
                             + HEALTH_ROW),
    (jobs.run_both_jobs, "topic STRING, key STRING, value STRING"),
    (jobs.health_publish_job, "key STRING, value STRING, timestamp TIMESTAMP"),
    (jobs.event_publish_job, "key STRING, value STRING, timestamp TIMESTAMP"),
]


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


@pytest.mark.parametrize("job,ddl", SCHEMAS, ids=[j.__name__ for j, _ in SCHEMAS])
def test_output_schema(spark, job, ddl):
    got = _ddl(job(spark, data_dir("sf0.001")).schema)
    assert got == ddl
