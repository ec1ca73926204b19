"""Fleet reports, topic audit and reject recovery against plain-Python versions and their SQL."""

import datetime as dt
import json
import random
import re
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from plantpulse.functions.text import compare_form
from plantpulse.functions.times import parse_rolling_timestamp
from plantpulse.operators import arrival
from plantpulse.operators import fleet as ops
from plantpulse.operators.arrival import arrival_lags, audit_offsets, count_repairs
from plantpulse.operators.health import health_rejects
from plantpulse.plans import fleet, jobs
from plantpulse.sources.topics import read_topic_stream
from plantpulse.streaming.sinks import read_batches
from tests.support import assert_same, data_dir, duck

JOBS = [
    (fleet.topic_audit, fleet.TOPIC_AUDIT_SQL),
    (fleet.restart_intervals, fleet.RESTART_INTERVALS_SQL),
    (fleet.silent_machines, fleet.SILENT_MACHINES_SQL),
    (fleet.factory_daily_report, fleet.FACTORY_DAILY_REPORT_SQL),
    (jobs.reject_recovery_job, jobs.REJECT_RECOVERY_SQL),
    (fleet.count_repair_job, fleet.COUNT_REPAIR_SQL),
    (fleet.fleet_status_hourly, fleet.FLEET_STATUS_HOURLY_SQL),
    (fleet.restart_storms, fleet.RESTART_STORMS_SQL),
    (fleet.reconcile_checks, fleet.RECONCILE_CHECKS_SQL),
    (jobs.overheating_alerts, jobs.OVERHEATING_ALERTS_SQL),
]
UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 5, tzinfo=UTC)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_job_matches_sql(spark, dataset, job, sql):
    folder = data_dir(dataset)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_lags_follow_offsets_when_one_partition_holds_most_records(spark, span):
    r = random.Random(3)
    rows = [(0 if r.random() < 0.9 else 1, o, r.randrange(0, 4 * 86_400_000)) for o in r.sample(range(-50, 900), 600)]
    copies = r.choices(rows, k=60)
    records = spark.createDataFrame([(p, o, START + dt.timedelta(milliseconds=t)) for p, o, t in rows + copies],
                                    "partition int, offset long, timestamp timestamp")
    want, greatest = {}, {}
    for p, o, t in sorted(rows):
        greatest[p] = max(t, greatest.get(p, t))
        want[p, o] = (greatest[p] - t, 1 + copies.count((p, o, t)))
    got = {(x["partition"], x["offset"]): (x["lag_ms"], x["rows"]) for x in arrival_lags(records, span=span).collect()}
    assert got == want
    audit = {x["partition"]: x for x in audit_offsets(records).collect()}
    for p in (0, 1):
        own = [o for q, o, _ in rows if q == p]
        assert audit[p]["records"] + audit[p]["missing"] == max(own) - min(own) + 1
        assert audit[p]["expired"] == sum(lag > 86_400_000 for (q, _), (lag, _) in want.items() if q == p)
    repairs = count_repairs(records, 3_600_000).agg(F.sum(F.col("corrected") - F.col("published"))).first()[0]
    assert repairs == sum(x["expired"] for x in audit.values())


def test_more_records_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(arrival, "TASK_RECORDS", 100, raising=False)
    records = spark.createDataFrame([(0, o, START) for o in range(2000)], "partition int, offset long, timestamp timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a join of so few rows would send them all to one task
    try:
        tasks = arrival_lags(records, span=10).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(t["count"] for t in tasks) == 2000 and max(t["count"] for t in tasks) <= 400


def test_a_lag_of_exactly_the_retention_is_not_expired(spark):
    rows = [(0, 0, START), (0, 1, START - dt.timedelta(days=1)), (0, 2, START - dt.timedelta(days=1, milliseconds=1))]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    assert audit_offsets(records).first()["expired"] == 1


def checks(spark, rows):
    """Decoded checks ``(type, serial, timestamp, lastStartedAt)``, with the columns that reports read."""
    return spark.createDataFrame(rows, "type string, serial string, timestamp timestamp, lastStartedAt timestamp")


def test_restart_intervals_with_one_type_and_machine_holding_most_starts(spark):
    r = random.Random(5)
    rows = []
    for _ in range(900):
        kind, serial = ("WIND", "A1") if r.random() < 0.7 else (r.choice(["WIND", "SOLAR"]), r.choice("bcd"))
        started = START + dt.timedelta(milliseconds=r.randrange(0, 20 * 86_400_000))
        rows += [(kind, serial, started + dt.timedelta(hours=1), started)] * r.randint(1, 2)
    rows += [("NUCLEAR", "only", START, START), ("GEOTHERMAL", "future", START, START + dt.timedelta(seconds=1))]
    starts = defaultdict(set)
    for kind, serial, at, started in rows:
        if started <= at:
            starts[kind, serial].add(started)
    gaps = defaultdict(list)
    for (kind, _), own in starts.items():
        own = sorted(own)
        gaps[kind] += [(b - a).total_seconds() / 3600 for a, b in zip(own, own[1:])]
    got = {x["type"]: x for x in ops.restart_intervals(checks(spark, rows)).collect()}
    assert got.keys() == gaps.keys()
    for kind, hours in gaps.items():
        assert got[kind]["machines"] == sum(k == kind for k, _ in starts)
        assert got[kind]["restarts"] == len(hours)
        if hours:
            assert got[kind]["mean_hours"] == pytest.approx(mean(hours))
            assert got[kind]["median_hours"] == pytest.approx(median(hours))
        else:
            assert got[kind]["mean_hours"] is got[kind]["median_hours"] is None


def test_silences_end_at_the_limit_and_last_until_the_clock(spark):
    day, ms = dt.timedelta(days=1), dt.timedelta(milliseconds=1)
    times = {"a": [START, START + day, START + 2 * day + ms], " A ": [START + 4 * day + 2 * ms], "b": [START + 6 * day]}
    rows = [("WIND", s, t, START) for s, own in times.items() for t in own] * 2
    got = {(x["serial"], x["last_seen"], x["back_at"], x["silent_ms"])
           for x in ops.silences(checks(spark, rows), as_of=(START + 7 * day).isoformat()).collect()}
    plain = lambda t: t.replace(tzinfo=None)
    assert got == {("A", plain(START + day), plain(START + 2 * day + ms), 86_400_001),
                   ("A", plain(START + 2 * day + ms), plain(START + 4 * day + 2 * ms), 2 * 86_400_000 + 1),
                   ("A", plain(START + 4 * day + 2 * ms), None, 3 * 86_400_000 - 2)}
    # without a clock time, silences last until now
    open_ = ops.silences(checks(spark, rows)).where("back_at is null and serial = 'B'").first()
    assert abs(open_["silent_ms"] / 1000 - (dt.datetime.now(UTC) - START - 6 * day).total_seconds()) < 600


def test_names_are_compared_without_case_outer_blanks_and_stored_accents(spark):
    names = [" Café ", "café", "CAFÉ", "caf é", "cafe", "", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(compare_form("n")).collect()
    assert [r[0] for r in rows] == ["café"] * 3 + ["caf é", "cafe", "", None]


def test_a_rerun_of_the_daily_report_replaces_its_days_only(spark, tmp_path):
    row = lambda day, factory, serial, t: (START + dt.timedelta(days=day), factory, serial, t)
    schema = "timestamp timestamp, factory string, serial string, temperature float"
    table = str(tmp_path / "report")
    days = [row(0, "Oslo", "a", 1.0), row(0, "OSLO ", "A", 4.0), row(1, "Rome", "b", 7.0)]
    for part in (days, days, days[2:] + [row(1, "rome", "c", 9.0)]):
        fleet.write_factory_report(spark.createDataFrame(part, schema), table)
    got = {(str(r["report_date"]), r["factory"]): tuple(r)[1:6] for r in spark.read.parquet(table).collect()}
    assert got == {("2024-01-05", "oslo"): (2, 1, 1.0, 2.5, 4.0), ("2024-01-06", "rome"): (2, 2, 7.0, 8.0, 9.0)}


def rolled(text):
    """Year to offset of a wire-like text, added up in plain Python."""
    m = re.match(r"[ \t]*(\d{4})-[ \t]*(\d{1,4})-[ \t]*(\d{1,4})T[ \t]*(\d{1,4}):[ \t]*(\d{1,4}):[ \t]*(\d{1,4})"
                 r"\.[ \t]*(\d{1,9})[ \t]*(Z|[+-]([01]\d|2[0-3]):[0-5]\d)", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, f = map(int, m.groups()[:7])
    y, mo = y + (mo - 1) // 12, (mo - 1) % 12 + 1
    zone = m[8]
    ahead = 0 if zone == "Z" else int(zone[0] + "1") * (int(zone[1:3]) * 60 + int(zone[4:6]))
    return dt.datetime(y, mo, 1) + dt.timedelta(days=d - 1, hours=h, minutes=mi - ahead, seconds=s, milliseconds=f)


def test_out_of_range_numbers_roll_over(spark):
    r = random.Random(9)
    n = lambda: r.choice(["0", "1", "7", "30", "31", "59", "99", "0012", "4321", " 5", "12345", "-1", ""])
    texts = ["2024-02-30T00:00:00.5Z", "2024-01-00T00:00:00.1500+23:59", "2024-1-1T1:1:1.000Z and more",
             "2024-01-01T00:00:00Z", "2024-01-01T00:00:00.000", "2024-01-01T00:00:00.000+24:00", "x", "", None,
             *[f"{r.choice(['2024', ' 1999', '24', '20245'])}-{n()}-{n()}T{n()}:{n()}:{n()}.{n()}"
               f"{r.choice(['Z', ' Z', '+05:30', '-11:00', '', '+5:30'])}" for _ in range(3000)]]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [x[0] for x in frame.select(parse_rolling_timestamp("t")).collect()]
    assert got == [rolled(t) for t in texts] and sum(x is not None for x in got) > 100
    assert got[0] == dt.datetime(2024, 3, 1, 0, 0, 0, 5000)


@pytest.fixture
def rejects(spark):
    """Health checks made up for the test; only the first and last can be recovered."""
    good = {"event": "HEALTH_CHECK", "factory": "f", "serial": "s", "type": "WIND", "status": "RUNNING",
            "lastStartedAt": "2024-01-32T00:00:00.0Z", "temperature": 1, "ipAddress": "1.2.3.4"}
    values = [good, good | {"lastStartedAt": "soon"}, good | {"lastStartedAt": 2024}, good | {"temperature": "hot"},
              good | {"lastStartedAt": "2024-01-01T00:00:00.000Z"}, None, good | {"serial": 12}]
    rows = [(0, i, START, None, v and json.dumps(v)) for i, v in enumerate(values)]
    return health_rejects(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key string, value string"))


def test_a_second_recovery_publishes_nothing_again(spark, rejects, tmp_path):
    folder, run = str(tmp_path / "rejects"), str(tmp_path / "run")
    uptimes = lambda: sorted(map(tuple, jobs.read_uptimes(spark, run).collect()))
    rejects.write.parquet(folder)
    jobs.recover_rejects(spark, folder, run)
    first = uptimes()
    assert first == [("12", "0"), ("s", "0")]
    jobs.recover_rejects(spark, folder, run)
    assert uptimes() == first
    # the same rejects come again in new files, as after a replay of their topic
    rejects.write.mode("append").parquet(folder)
    jobs.recover_rejects(spark, folder, run)
    assert uptimes() == first
    unreadable = read_batches(spark, f"{run}/unreadable").select("offset").collect()
    assert sorted(r[0] for r in unreadable) == [1, 2]


def test_recovery_measures_to_today_without_a_date(spark, rejects, tmp_path):
    rejects.write.parquet(str(tmp_path / "rejects"))
    jobs.recover_rejects(spark, str(tmp_path / "rejects"), str(tmp_path), as_of=None, zone="UTC")
    # started on the first of a month, so the day component is today's day less one
    days = {r["value"] for r in jobs.read_uptimes(spark, str(tmp_path)).collect()}
    assert days <= {str((dt.datetime.now(UTC) - dt.timedelta(minutes=m)).day - 1) for m in (0, 10)}


def test_a_second_repair_publishes_no_correction_again(spark, tmp_path):
    folder, table = data_dir("odd"), str(tmp_path / "aggregate")
    for _ in range(2):
        repairs = {(str(r["window_start_ms"]), str(r["corrected"])) for r in fleet.repair_counts(spark, folder, table).collect()}
        published = [tuple(r) for r in spark.read.parquet(table).collect()]
        assert len(published) == len(repairs) > 0 and set(published) == repairs


def test_fleet_status_counts_every_machine_at_every_hour(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", "RUNNING", START, 0), ("A ", "SHUT_DOWN", START + hour / 2, 1), ("b", "RUNNING", START + 3 * hour, 2),
            ("a", "RUNNING", START + 5 * hour - hour / 60, 3)]
    table = spark.createDataFrame([(s, st, t, 0, o) for s, st, t, o in rows],
                                  "serial string, status string, timestamp timestamp, partition int, offset long")
    got = {((r["hour"].hour), r["status"]): r["machines"] for r in ops.hourly_status(table).collect()}
    assert got == {(1, "SHUT_DOWN"): 1, (2, "SHUT_DOWN"): 1, (3, "SHUT_DOWN"): 1, (4, "SHUT_DOWN"): 1, (4, "RUNNING"): 1,
                   (5, "RUNNING"): 2}


def test_restart_storms_count_each_machine_once_in_every_window(spark):
    r = random.Random(11)
    minute = dt.timedelta(minutes=1)
    starts = {(r.choice(["Oslo", " oslo", "Rome"]), r.choice("abcdefgh"), START + 0.5 * minute * r.randrange(-60, 60))
              for _ in range(120)}
    starts |= {("Edge", "a", START), ("Edge", "b", START + 10 * minute), ("Edge", "c", START - minute), ("Edge", "A", START + minute)}
    rows = [(f, s, t, t) for f, s, t in starts] * 2 + [("Oslo", "late", START, START + minute)]
    table = spark.createDataFrame(rows, "factory string, serial string, timestamp timestamp, lastStartedAt timestamp")
    named = {(f.strip().lower(), s.lower(), t.replace(tzinfo=None)) for f, s, t in starts}
    best, count = {}, defaultdict(int)
    for f, _, t in named:
        count[f, t.date()] += 1
        machines = len({s for g, s, u in named if g == f and t <= u < t + 10 * minute})
        best[f, t.date()] = max(best.get((f, t.date()), (0, 0)), (machines, -t.timestamp()))
    got = {(x["factory"], x["start_date"]): (x["machines"], -x["from_at"].timestamp(), x["starts"])
           for x in ops.restart_storms(table).collect()}
    assert got == {k: (*v, count[k]) for k, v in best.items()}


def test_checks_meet_the_last_record_before_them(spark):
    hour, ms = dt.timedelta(hours=1), dt.timedelta(milliseconds=1)
    sent = [("a", START, 0, 7, START - hour), (" A", START, 1, 2, START - 2 * hour), ("a", START + 30 * hour, 0, 9, START)]
    asked = [(1, "A ", START - ms, START), (2, "a", START, START - 2 * hour), (3, "a", START + 29 * hour, START + hour),
             (4, "a", START + 29 * hour, START + 30 * hour), (5, None, START, START), (6, "a", START + hour, None),
             (7, "b", START, START), (8, "a", START + 30 * hour + 0.5 * ms, START + 0.5 * ms)]
    decoded = spark.createDataFrame(sent * 2, "serial string, timestamp timestamp, partition int, offset long, lastStartedAt timestamp")
    checks_ = spark.createDataFrame(asked, "check_id long, serial string, checked_at timestamp, lastStartedAt timestamp")
    got = {x[0]: tuple(x)[1:] for x in ops.reconcile_checks(checks_, decoded).collect()}
    h = 3_600_000
    assert got == {1: (None, None, None, "unseen"), 2: (1, 2, 0, "same"), 3: (1, 2, 29 * h, "restarted"),
                   4: (1, 2, 29 * h, "conflict"), 5: (None, None, None, "incomplete"), 6: (1, 2, h, "incomplete"),
                   7: (None, None, None, "unseen"), 8: (0, 9, 0, "same")}


def hot_runs(temperatures):
    """Alerts of ``{(serial, time): temperature}``, one check after the other."""
    alerts = set()
    for serial in {s for s, _ in temperatures}:
        times = sorted(t for s, t in temperatures if s == serial)
        run = []
        for t in [*times, None]:
            if t is not None and temperatures[serial, t] > 80:
                run.append(t)
                continue
            if len(run) >= 3:
                alerts.add((serial, run[0], run[2], t, len(run), max(temperatures[serial, x] for x in run)))
            run = []
    return alerts


def test_late_checks_correct_alerts_over_restarts(spark, tmp_path):
    r = random.Random(2)
    folder, run = str(tmp_path / "topic"), str(tmp_path / "run")
    seen, offset = {}, 0
    for batch in range(4):
        rows = []
        for _ in range(60):
            # few checks a day, so that stretches last for several days
            serial, at = r.choice(["a", "A ", "b"]), START + dt.timedelta(hours=8 * r.randrange(40))
            temperature = r.choice([20, 80, 80.25, 90, 95, 95, 99])
            value = {"event": "HEALTH_CHECK", "factory": "f", "serial": serial, "type": "WIND", "status": "RUNNING",
                     "lastStartedAt": "2024-01-01T00:00:00.000Z", "temperature": temperature, "ipAddress": "1.2.3.4"}
            rows += [(0, offset, at, None, json.dumps(value))] * r.randint(1, 2)
            key = serial.strip().upper(), at.replace(tzinfo=None)
            seen[key] = max(temperature, seen.get(key, 0))
            offset += 1
        rows.append((0, offset, START, None, "no health check"))
        offset += 1
        schema = "partition int, offset long, timestamp timestamp, key string, value string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        # every run starts the job again on its checkpoint
        jobs.run_overheating_alerts(spark, read_topic_stream(spark, folder), run)
        alerts = [tuple(x) for x in jobs.read_alerts(spark, run).collect()]
        assert len(alerts) == len(set(alerts)) and set(alerts) == hot_runs(seen)
    assert any(a[2].date() > a[1].date() for a in alerts)
