"""What the health checks of all machines say about their fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.text import compare_form
from plantpulse.functions.times import epoch_ms, floor_multiple, local_date

HOUR_MS = 3_600_000


def machine_id(serial: Column | str) -> Column:
    """Serial in upper case without blanks at the ends: how people write one machine differs."""
    return F.upper(F.trim(serial))


def silences(decoded: DataFrame, limit_hours: int = 24, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stretches of more than ``limit_hours`` in which a machine sent no valid check.

    ``back_at`` is null while a silence lasts; it is then measured to
    ``as_of``, by default the current time.

    Two checks in one period of ``limit_hours`` are never that far apart. So
    each machine's periods are reduced to their first and last check before
    anything is sorted, and a machine costs as many rows as it has periods.
    """
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    limit = limit_hours * HOUR_MS * 1000
    periods = (decoded.groupBy(machine_id("serial").alias("serial"),
                               floor_multiple(epoch_ms("timestamp"), limit_hours * HOUR_MS).alias("_period"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("last_seen")))
    following = F.lead("_first").over(Window.partitionBy("serial").orderBy("_period"))
    gaps = periods.select("serial", "last_seen", following.alias("back_at"))
    silent = F.unix_micros(F.coalesce("back_at", now)) - F.unix_micros("last_seen")
    return (gaps.withColumn("_silent", silent).where(F.col("_silent") > limit)
            .select("serial", "last_seen", "back_at", F.floor(F.col("_silent") / 1000).cast("long").alias("silent_ms")))


def with_previous(rows: DataFrame, keys: list[str], ms: str) -> DataFrame:
    """Add ``previous``, the next smaller ``ms`` of the same keys, to distinct rows.

    Each day is sorted on its own, and its first row takes the last one of the
    day before, so keys with very many rows are worked on in many places.
    Keys must not be null.
    """
    day = [*keys, "_day"]
    daily = rows.withColumn("_day", floor_multiple(ms, 24 * HOUR_MS))
    ends = (daily.groupBy(*day).agg(F.max(ms).alias("_last"))
            .select(*day, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("_before")))
    within = F.lag(ms).over(Window.partitionBy(*day).orderBy(ms))
    return (daily.withColumn("_within", within).join(ends, day)
            .select(*rows.columns, F.coalesce("_within", "_before").alias("previous")))


def exact_medians(values: DataFrame, keys: list[str], value: str, count: str, step: int) -> DataFrame:
    """``keys..., median`` of whole numbers given as distinct values with their counts.

    Counts are first added up for every ``step`` numbers. That shows in which
    one or two steps the middle lies, and only their values are sorted. Keys
    must not be null.
    """
    stepped = values.withColumn("_step", floor_multiple(value, step))
    own = Window.partitionBy(*keys)
    steps = (stepped.groupBy(*keys, "_step").agg(F.sum(count).alias("_n"))
             .withColumn("_to", F.sum("_n").over(own.orderBy("_step"))).withColumn("_all", F.sum("_n").over(own))
             .withColumns({"_low": F.expr("(_all - 1) div 2"), "_high": F.expr("_all div 2")})
             .where("_to > _low and _to - _n <= _high")
             .select(*keys, "_step", (F.col("_to") - F.col("_n")).alias("_from"), "_low", "_high"))
    upto = F.col("_from") + F.sum(count).over(Window.partitionBy(*keys, "_step").orderBy(value))
    middle = stepped.join(steps, [*keys, "_step"]).withColumn("_upto", upto)
    hits = sum((((F.col("_upto") > F.col(rank)) & (F.col("_upto") - F.col(count) <= F.col(rank))).cast("int")
                for rank in ("_low", "_high")), F.lit(0))
    return middle.withColumn("_hits", hits).groupBy(*keys).agg((F.sum(F.col(value) * F.col("_hits")) / 2).alias("median"))


def restart_intervals(decoded: DataFrame) -> DataFrame:
    """Per machine type: machines, restarts, and mean and median hours from one start to the next.

    A start reported from the future is a clock fault and does not count.
    """
    machine = ["type", "serial"]
    starts = (decoded.where(F.col("lastStartedAt") <= F.col("timestamp"))
              .select(*machine, epoch_ms("lastStartedAt").alias("started_ms")).distinct())
    spaced = (with_previous(starts, machine, "started_ms")
              .groupBy("type", (F.col("started_ms") - F.col("previous")).alias("ms")).agg(F.count(F.lit(1)).alias("n")))
    # a machine's first start has none before it
    totals = spaced.groupBy("type").agg(
        F.sum(F.when(F.col("ms").isNull(), F.col("n"))).alias("machines"),
        F.coalesce(F.sum(F.when(F.col("ms").isNotNull(), F.col("n"))), F.lit(0)).alias("restarts"),
        F.sum(F.col("ms").cast("decimal(38,0)") * F.col("n")).cast("double").alias("_ms"))
    medians = exact_medians(spaced.where("ms is not null"), ["type"], "ms", "n", HOUR_MS)
    return totals.join(medians, "type", "left").select(
        "type", "machines", "restarts",
        (F.col("_ms") / F.nullif("restarts", F.lit(0)) / HOUR_MS).alias("mean_hours"),
        (F.col("median") / HOUR_MS).alias("median_hours"))


def hourly_status(decoded: DataFrame) -> DataFrame:
    """``hour, status, machines`` at every full UTC hour, also those in which nothing was sent.

    A machine is in the status of its latest check before the hour. It joins a
    status, and leaves the one before, only in hours after a check. So changes
    are counted per hour and added up over time, and no machine is repeated
    for the hours in which it was silent.
    """
    order = F.struct("timestamp", "partition", "offset")
    after = F.timestamp_millis(floor_multiple(epoch_ms("timestamp"), HOUR_MS) + HOUR_MS)
    latest = (decoded.groupBy(machine_id("serial").alias("serial"), after.alias("hour"))
              .agg(F.max_by("status", order).alias("status")))
    before = F.lag("status").over(Window.partitionBy("serial").orderBy("hour"))
    changes = (latest.withColumn("_before", before)
               .select("hour", F.explode(F.array(F.struct("status", F.lit(1).alias("n")),
                                                 F.struct(F.col("_before").alias("status"), F.lit(-1).alias("n")))).alias("_c"))
               .where("_c.status is not null").groupBy("hour", "_c.status").agg(F.sum("_c.n").alias("n")))
    span = Window.partitionBy("status").orderBy("hour")
    totals = changes.select("hour", "status", F.sum("n").over(span).alias("machines"), F.lead("hour").over(span).alias("_next"))
    last = latest.agg(F.max("hour").alias("_last"))  # one row
    one_hour = F.expr("interval 1 hour")
    # a total holds until the status changes again, or to the end of the report
    hours = F.sequence("hour", F.coalesce(F.col("_next") - one_hour, "_last"), one_hour)
    return (totals.where("machines > 0").join(F.broadcast(last))
            .select(F.explode(hours).alias("hour"), "status", "machines"))


def restart_storms(decoded: DataFrame, minutes: int = 10) -> DataFrame:
    """Per factory and UTC day, the ``minutes`` in which the most machines started.

    Returns ``factory, start_date, from_at, machines, starts``. Windows begin
    at a start and may reach into the next day; of equal ones the earliest is
    given. Names are compared as in :func:`factory_days`, and a start reported
    from the future is a clock fault and does not count.

    A machine counts in every window that begins up to ``minutes`` before one
    of its starts, but after its start before that. Those times never overlap
    for one machine, so adding up where they begin and end counts machines
    without comparing starts with each other. Sums are carried from day to
    day, and a factory's day has no more rows than milliseconds.
    """
    span = minutes * 60_000
    names = [compare_form("factory").alias("factory"), compare_form("serial").alias("serial")]
    reported = (decoded.where(F.col("lastStartedAt") <= F.col("timestamp"))
                .select("factory", "serial", epoch_ms("lastStartedAt").alias("ms")).distinct())
    starts = with_previous(reported.select(*names, "ms").distinct(), ["factory", "serial"], "ms")
    begins = F.greatest(F.col("ms") - span, "previous") + 1
    change = lambda ms, machines, start: F.struct(ms.alias("ms"), F.lit(machines).alias("machines"), F.lit(start).alias("starts"))
    changes = (starts.select("factory", F.explode(F.array(change(begins, 1, 0), change(F.col("ms"), 0, 1),
                                                          change(F.col("ms") + 1, -1, 0))).alias("_c"))
               .groupBy("factory", "_c.ms").agg(F.sum("_c.machines").alias("change"), F.sum("_c.starts").alias("starts"))
               .withColumn("_day", floor_multiple("ms", 24 * HOUR_MS)))
    own = ["factory", "_day"]
    before = Window.partitionBy("factory").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy(*own).agg(F.sum("change").alias("_sum"))
               .select(*own, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    upto = F.sum("change").over(Window.partitionBy(*own).orderBy("ms"))
    counted = (changes.withColumn("_upto", upto).join(carried, own).where("starts > 0")
               .withColumn("machines", F.col("_upto") + F.col("_before")))
    best = F.max(F.struct("machines", (-F.col("ms")).alias("_ms")))
    return (counted.groupBy(*own).agg(best.alias("_b"), F.sum("starts").alias("starts"))
            .select("factory", local_date(F.timestamp_millis("_day"), "UTC").alias("start_date"),
                    F.timestamp_millis(-F.col("_b._ms")).alias("from_at"), "_b.machines", "starts"))


def reconcile_checks(checks: DataFrame, decoded: DataFrame) -> DataFrame:
    """Compare each typed check with the last record that its machine had sent by then.

    Returns ``check_id, partition, offset, age_ms, verdict``; the middle three
    describe that record and are null without one. Times are compared in
    milliseconds. ``verdict`` is the first that applies:

    - ``incomplete``: the check has no serial or no start time
    - ``unseen``: there is no such record
    - ``same``: both give the same start time
    - ``restarted``: the machine started after the record and by the time of the check
    - ``conflict``: the start times disagree in another way

    Checks and records are put in one order within each machine and hour, and
    an hour takes the last record of the hours before it. So a machine with
    very many checks is worked on in many places.
    """
    record = F.struct(epoch_ms("timestamp").alias("ms"), "partition", "offset", epoch_ms("lastStartedAt").alias("started"))
    sent = decoded.select(machine_id("serial").alias("machine"), record.alias("record"))
    asked = checks.select(machine_id("serial").alias("machine"), "check_id", epoch_ms("checked_at").alias("ms"),
                          epoch_ms("lastStartedAt").alias("started"))
    both = (sent.withColumn("ms", F.col("record.ms")).unionByName(asked, allowMissingColumns=True)
            # checks without a machine match nothing and are spread by their id
            .withColumn("_hour", F.when(F.col("machine").isNull(), F.col("check_id")).otherwise(floor_multiple("ms", HOUR_MS))))
    own = ["machine", "_hour"]
    before = Window.partitionBy("machine").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.where("machine is not null").groupBy(*own).agg(F.max("record").alias("_last"))
               .select(*own, F.max("_last").over(before).alias("_earlier")))
    # all records of a millisecond come before its checks
    within = F.max("record").over(Window.partitionBy(*own).orderBy("ms"))
    matched = (both.withColumn("_within", within).where("check_id is not null").join(earlier, own, "left")
               .withColumn("_match", F.when(F.col("machine").isNotNull(), F.coalesce("_within", "_earlier"))))
    match, started = F.col("_match"), F.col("started")
    verdict = (F.when(F.col("machine").isNull() | started.isNull(), "incomplete").when(match.isNull(), "unseen")
               .when(started == match["started"], "same")
               .when((started > match["ms"]) & (started <= F.col("ms")), "restarted").otherwise("conflict"))
    return matched.select("check_id", match["partition"].alias("partition"), match["offset"].alias("offset"),
                          (F.col("ms") - match["ms"]).alias("age_ms"), verdict.alias("verdict"))


def factory_days(decoded: DataFrame) -> DataFrame:
    """Per UTC day and factory: checks, distinct machines and the range of temperatures.

    Spellings of one name are merged (:func:`~plantpulse.functions.text.compare_form`).
    Checks are first added up by the names as written, so names are compared
    once for each day and not once for each check.
    """
    written = (decoded.groupBy(local_date("timestamp", "UTC").alias("report_date"), "factory", "serial")
               .agg(F.count(F.lit(1)).alias("checks"), F.min("temperature").alias("low"),
                    F.sum(F.col("temperature").cast("double")).alias("total"), F.max("temperature").alias("high")))
    machines = (written.groupBy("report_date", compare_form("factory").alias("factory"), compare_form("serial").alias("serial"))
                .agg(F.sum("checks").alias("checks"), F.min("low").alias("low"), F.sum("total").alias("total"),
                     F.max("high").alias("high")))
    return machines.groupBy("report_date", "factory").agg(
        F.sum("checks").alias("checks"), F.count(F.lit(1)).alias("machines"), F.min("low").alias("min_temperature"),
        (F.sum("total") / F.sum("checks")).alias("avg_temperature"), F.max("high").alias("max_temperature"))
