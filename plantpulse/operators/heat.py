"""Stretches in which machines keep reporting too high a temperature.

A stretch can last for days and a machine can send very many checks, so each
machine's day is first reduced to its runs of hot and of other checks. Only
the first and last run of a day are then compared with the days around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.times import local_date
from plantpulse.operators.fleet import machine_id

#: Alerts of one machine that begin on one day; none are left where a late check removed them.
ALERT_SCHEMA = ("serial STRING, day DATE, alerts ARRAY<STRUCT<started_at: TIMESTAMP, alert_at: TIMESTAMP, "
                "ended_at: TIMESTAMP, checks: BIGINT, max_temperature: FLOAT>>")


def machine_days(checked: DataFrame) -> DataFrame:
    """``serial, day, checks``: the distinct times and temperatures of each machine's UTC day.

    Works on streams too, where it keeps these days as state. Invalid records
    have no serial, and fall into days without one.
    """
    check = F.when(F.col("serial").isNotNull(), F.struct("timestamp", "temperature"))
    return (checked.groupBy(machine_id("serial").alias("serial"), local_date("timestamp", "UTC").alias("day"))
            .agg(F.collect_set(check).alias("checks")))


def day_runs(days: DataFrame, limit: float, least: int) -> DataFrame:
    """``serial, day, runs``: the checks of :func:`machine_days` as runs above ``limit`` and runs that are not.

    Of several checks with one time, the hottest counts. A run has the times
    of its first ``least`` checks, and in ``ended_at`` the day's next check
    after it.
    """
    own = ["serial", "day"]
    # one exchange serves all steps below
    checks = (days.repartition(*own).select(*own, F.explode("checks").alias("_c"))
              .groupBy(*own, F.col("_c.timestamp").alias("timestamp")).agg(F.max("_c.temperature").alias("temperature")))
    in_time = Window.partitionBy(*own).orderBy("timestamp")
    hot = checks.withColumn("hot", F.col("temperature") > limit)
    turns = hot.withColumn("_turn", F.coalesce(F.col("hot") != F.lag("hot").over(in_time), F.lit(False)).cast("int"))
    runs = (turns.withColumn("_run", F.sum("_turn").over(in_time)).groupBy(*own, "_run", "hot")
            .agg(F.min("timestamp").alias("started_at"), F.count(F.lit(1)).alias("checks"),
                 F.max("temperature").alias("max_temperature"),
                 F.slice(F.array_sort(F.collect_list("timestamp")), 1, least).alias("first"))
            .withColumn("ended_at", F.lead("started_at").over(Window.partitionBy(*own).orderBy("_run"))))
    run = F.struct("started_at", "ended_at", "hot", "checks", "max_temperature", "first")
    return runs.groupBy(*own).agg(F.array_sort(F.collect_list(run)).alias("runs"))


def hot_stretches(runs: DataFrame, least: int) -> DataFrame:
    """Alerts from :func:`day_runs`: one row per stretch of at least ``least`` hot checks.

    ``alert_at`` is the time of the check that makes the stretch long enough,
    ``ended_at`` that of the machine's next check after it, null while there
    is none.
    """
    pieces = (runs.select("serial", "day", F.size("runs").alias("_n"), F.posexplode("runs").alias("_i", "_r"))
              .select("serial", "day", ((F.col("_i") == 0) | (F.col("_i") == F.col("_n") - 1)).alias("_edge"), "_r.*"))
    in_time = Window.partitionBy("serial").orderBy("started_at")
    goes_on = F.col("hot") & F.lag("hot").over(in_time) & (F.col("day") != F.lag("day").over(in_time))
    edges = (pieces.where("_edge")
             .withColumn("_new", F.when(goes_on, 0).otherwise(1))
             .withColumn("ended_at", F.coalesce("ended_at", F.lead("started_at").over(in_time)))
             .withColumn("_stretch", F.sum("_new").over(in_time)))
    across = (edges.where("hot").groupBy("serial", "_stretch")
              .agg(F.min("started_at").alias("_from"), F.max_by("ended_at", "started_at").alias("ended_at"),
                   F.sum("checks").alias("checks"), F.max("max_temperature").alias("max_temperature"),
                   F.flatten(F.array_sort(F.collect_list("first"))).alias("first"))
              .withColumnRenamed("_from", "started_at"))
    columns = ["serial", "started_at", F.get("first", F.lit(least - 1)).alias("alert_at"), "ended_at", "checks",
               "max_temperature"]
    within = pieces.where("hot and not _edge")
    return within.select(*columns).unionByName(across.select(*columns)).where(F.col("checks") >= least)


def alerts_by_day(runs: DataFrame, least: int) -> DataFrame:
    """:func:`hot_stretches` as one row per machine and day (:data:`ALERT_SCHEMA`), also for days without any."""
    alert = F.struct("started_at", "alert_at", "ended_at", "checks", "max_temperature")
    found = (hot_stretches(runs, least).groupBy("serial", local_date("started_at", "UTC").alias("day"))
             .agg(F.collect_list(alert).alias("alerts")))
    return runs.select("serial", "day").join(found, ["serial", "day"], "left")
