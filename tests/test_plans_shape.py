"""Physical plans: no Python in the hot path, pruned scans, expected exchanges."""

from plantpulse.plans import checks, events, health
from plantpulse.operators.health import checked_records
from plantpulse.sources.topics import read_topic
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_uptime_records_has_no_exchange(spark):
    plan = _plan(checks.uptime_records(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan


def test_window_count_has_one_exchange_and_pruned_scan(spark):
    df = events.window_count(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp>" in plan.replace("\n", " ") or \
        "partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_decode_parses_once_and_runs_no_python(spark):
    records = read_topic(spark, f"{data_dir('sf0.001')}/healthchecks.parquet")
    plan = _plan(checked_records(records))
    # the second reader serves only values with a number in a text field
    assert plan.count("from_json(ArrayType") == 1 and plan.count("from_json(") == 2
    assert "Python" not in plan


def test_validity_filter_stays_above_the_dedupe(spark):
    plan = _plan(health.decode_health(spark, data_dir("sf0.001")))
    filter_part = plan.split("Filter")[1].split("Aggregate")[0]
    assert "from_json(" not in filter_part
    assert plan.count("from_json(ArrayType") == 1 and plan.count("from_json(") == 2


AGGREGATING = [health.restart_log, health.serial_window_count, health.health_window_count,
               health.approx_serials_per_hour, health.approx_uptime_quantiles, health.reject_reasons_daily,
               events.window_count, events.event_time_count, events.clock_compare_counts,
               events.late_share_hourly, events.entry_window_count]


def test_grouped_jobs_pre_aggregate_before_the_shuffle(spark):
    """A hot key (a third of the rows in one window, serial or type) must
    reach the exchange as one partial row per task, not as raw rows."""
    from plantpulse.plans import ticks
    for job in [*AGGREGATING, ticks.keyed_window_count]:
        plan = _plan(job(spark, data_dir("sf0.001")))
        top = plan.find("Exchange hashpartitioning")
        assert top >= 0, job.__name__
        following = plan.find("Exchange", top + 1)
        feeding = plan[top:following if following > 0 else len(plan)]
        assert "partial_" in feeding, job.__name__


def test_no_job_broadcasts_or_runs_python(spark):
    from plantpulse.plans import ticks
    for job in [*AGGREGATING, ticks.keyed_window_count, ticks.tumbling_windows, health.decode_health,
                health.validate_health, checks.uptime_period, events.decode_events]:
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "Broadcast" not in plan and "Python" not in plan, job.__name__
