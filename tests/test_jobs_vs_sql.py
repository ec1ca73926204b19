"""Each job equals its expected-result SQL (DuckDB) on the small and the dirty tables."""

import pytest

from plantpulse.plans import checks, events, health, jobs, ticks
from tests.support import assert_same, data_dir, duck

BATCH = [
    (health.read_records, health.READ_RECORDS_SQL),
    (health.validate_health, health.VALIDATE_HEALTH_SQL),
    (health.health_rejects, health.HEALTH_REJECTS_SQL),
    (health.decode_health, health.DECODE_HEALTH_SQL),
    (health.parse_timestamps, health.PARSE_TIMESTAMPS_SQL),
    (health.health_window_count, health.HEALTH_WINDOW_COUNT_SQL),
    (health.serial_window_count, health.SERIAL_WINDOW_COUNT_SQL),
    (health.restart_log, health.RESTART_LOG_SQL),
    (health.serial_status_changes, health.SERIAL_STATUS_CHANGES_SQL),
    (checks.uptime_period, checks.UPTIME_PERIOD_SQL),
    (checks.uptime_records, checks.UPTIME_RECORDS_SQL),
    (checks.local_dates, checks.LOCAL_DATES_SQL),
    (checks.format_timestamps, checks.FORMAT_TIMESTAMPS_SQL),
    (events.bucket_times, events.BUCKET_TIMES_SQL),
    (events.second_of_minute, events.SECOND_OF_MINUTE_SQL),
    (events.decode_events, events.DECODE_EVENTS_SQL),
    (events.event_lateness, events.EVENT_LATENESS_SQL),
    (events.event_time_count, events.EVENT_TIME_COUNT_SQL),
    (events.clock_compare_counts, events.CLOCK_COMPARE_COUNTS_SQL),
    (events.window_count, events.WINDOW_COUNT_SQL),
    (events.entry_window_count, events.ENTRY_WINDOW_COUNT_SQL),
    (ticks.label_lateness, ticks.LABEL_LATENESS_SQL),
    (ticks.tumbling_windows, ticks.TUMBLING_WINDOWS_SQL),
    (ticks.keyed_window_count, ticks.KEYED_WINDOW_COUNT_SQL),
    (health.reject_reasons_daily, health.REJECT_REASONS_DAILY_SQL),
    (events.late_share_hourly, events.LATE_SHARE_HOURLY_SQL),
]

STREAMING = [
    (jobs.uptime_job, jobs.UPTIME_JOB_SQL),
    (jobs.window_count_job, jobs.WINDOW_COUNT_JOB_SQL),
    (jobs.count_changelog, jobs.COUNT_CHANGELOG_SQL),
    (jobs.latest_only_start, jobs.LATEST_ONLY_START_SQL),
    (jobs.write_records, jobs.WRITE_RECORDS_SQL),
    (jobs.replay_dedupe, jobs.REPLAY_DEDUPE_SQL),
    (jobs.uptime_latest, jobs.UPTIME_LATEST_SQL),
    (jobs.health_table_load, jobs.HEALTH_TABLE_LOAD_SQL),
    (jobs.run_both_jobs, jobs.RUN_BOTH_JOBS_SQL),
    (jobs.event_publish_job, jobs.EVENT_PUBLISH_JOB_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", BATCH, ids=[f.__name__ for f, _ in BATCH])
def test_batch_job_matches_sql(spark, dataset, job, sql):
    folder = data_dir(dataset)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STREAMING, ids=[f.__name__ for f, _ in STREAMING])
def test_streaming_job_matches_sql(spark, dataset, job, sql):
    folder = data_dir(dataset)
    assert_same(job(spark, folder), duck(folder), sql)


def test_entry_sizes(spark):
    assert events.entry_window_count(spark, data_dir("sf0.001")).count() == 999


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_serials_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    got = {r[0]: (r[1], r[2]) for r in health.approx_serials_per_hour(spark, folder).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(folder).execute(health.SERIALS_PER_HOUR_SQL).fetchall()}
    assert got.keys() == want.keys()
    for hour, (serials, records) in want.items():
        assert got[hour][1] == records
        assert abs(got[hour][0] - serials) <= 0.05 * serials


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_rank(spark, dataset):
    folder = data_dir(dataset)
    con = duck(folder)
    got = {r["type"]: r for r in health.approx_uptime_quantiles(spark, folder).collect()}
    want = {r[0]: r for r in con.execute(health.UPTIME_QUANTILES_SQL).fetchall()}
    assert got.keys() == want.keys()
    days = {}
    for t, d in con.execute(health.UPTIME_QUANTILES_SQL.split("SELECT type, max(n)")[0]
                            + "SELECT type, total_days FROM d").fetchall():
        days.setdefault(t, []).append(d)
    for t, (_, n, *_rest) in want.items():
        assert got[t]["records"] == n
        ordered = sorted(days[t])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import math
            exact = math.ceil(q * n)
            lo, hi = max(1, exact - int(0.01 * n)), min(n, exact + int(0.01 * n))
            assert got[t][col] in ordered[lo - 1:hi], (t, col)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_batch_latest_per_serial_matches_the_upsert(spark, dataset):
    from plantpulse.operators.health import decode_health, latest_per_serial
    from plantpulse.sources.topics import read_topic, table_path
    folder = data_dir(dataset)
    decoded = decode_health(read_topic(spark, table_path(folder, "healthchecks")),
                            extra=("timestamp",))
    assert_same(latest_per_serial(decoded, "2024-02-01"), duck(folder), jobs.UPTIME_LATEST_SQL)
