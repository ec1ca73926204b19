"""Properties: the period agrees with the JVM's calendar period, window counts
add up to the input, and a stream split into many batches ends at the batch
counts."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from plantpulse.functions.times import uptime_period
from plantpulse.plans import events, health, jobs as plan_jobs
from plantpulse.sources.topics import read_topic, read_topic_stream, table_path
from plantpulse.streaming import jobs
from tests.support import data_dir, duck


def test_period_agrees_with_java_time(spark):
    rng = random.Random(7)
    base = dt.date(1960, 1, 1)
    pairs = [(base + dt.timedelta(days=rng.randrange(0, 30000)), base + dt.timedelta(days=rng.randrange(0, 30000)))
             for _ in range(1500)]
    ends = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2023, 2, 28), dt.date(2024, 1, 31)]
    pairs += [(dt.date(2023, m, d), e) for m in range(1, 13) for d in (1, 15, 28, 29, 30, 31)
              if not (m == 2 and d > 28) and not (m in (4, 6, 9, 11) and d == 31) for e in ends]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = df.select("s", "e", uptime_period(F.col("s"), F.col("e")).alias("p")).collect()
    jt = spark.sparkContext._jvm.java.time
    for r in got:
        js = jt.LocalDate.of(r["s"].year, r["s"].month, r["s"].day)
        je = jt.LocalDate.of(r["e"].year, r["e"].month, r["e"].day)
        period = jt.Period.between(js, je)
        assert (r["p"]["years"], r["p"]["months"], r["p"]["days"]) == (
            period.getYears(), period.getMonths(), period.getDays()), (r["s"], r["e"])
        assert r["p"]["total_days"] == (r["e"] - r["s"]).days


def test_window_counts_add_up_to_the_records(spark):
    folder = data_dir("odd")
    con = duck(folder)
    distinct_events = con.execute('SELECT count(*) FROM (SELECT DISTINCT partition, "offset" FROM event_log)').fetchone()[0]
    distinct_checks = con.execute('SELECT count(*) FROM (SELECT DISTINCT partition, "offset" FROM healthchecks)').fetchone()[0]
    assert events.window_count(spark, folder).agg(F.sum("count")).first()[0] == distinct_events
    assert health.health_window_count(spark, folder).agg(F.sum("count")).first()[0] == distinct_checks
    compare = events.clock_compare_counts(spark, folder).agg(F.sum("record_count"), F.sum("event_count")).first()
    numeric = con.execute("""SELECT count(*) FROM (SELECT DISTINCT partition, "offset", key FROM event_log)
                             WHERE regexp_full_match(key, '-?[0-9]+') AND TRY_CAST(key AS BIGINT) IS NOT NULL""").fetchone()[0]
    assert tuple(compare) == (distinct_events, numeric)


def test_stream_in_many_batches_ends_at_batch_counts(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="many-batches-")
    # The file source reads files in modification order, so time slices are
    # written one after another; then no row falls behind the 1-day watermark.
    topic = read_topic(spark, table_path(folder, "event_log"))
    cuts = topic.select(F.unix_micros("timestamp").alias("us")).approxQuantile("us", [i / 6 for i in range(1, 6)], 0.0)
    bounds = [None, *cuts, None]
    us = F.unix_micros("timestamp")
    for lo, hi in zip(bounds, bounds[1:]):
        part = topic
        if lo is not None:
            part = part.where(us >= lo)
        if hi is not None:
            part = part.where(us < hi)
        part.write.mode("append").parquet(f"{run}/source")
    q = jobs.start_window_count_job(read_topic_stream(spark, f"{run}/source", single_file=False,
                                                      max_files_per_trigger=1),
                                    f"{run}/aggregate", f"{run}/checkpoint")
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 6
    got = {tuple(r) for r in plan_jobs.read_latest_counts(spark, run).collect()}
    want = {tuple(r) for r in plan_jobs.window_count_job(spark, folder).collect()}
    assert got == want
