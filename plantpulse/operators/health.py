"""Health-check transforms: validate, decode, reject, encode and uptime.

Input records carry the envelope columns (see :mod:`plantpulse.sources.topics`).
Each value is parsed once; the parsed fields live in their own projection so
that the optimizer does not copy the parse into every derived column.
Deduplication of replayed records happens *after* decoding, on the small
typed columns, so the shuffle never carries the raw JSON of valid records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.health import (HEALTH_FIELDS, closed_value, encode_health, field_types,
                                         object_fields, parse_wrapped, valid_fields, verdict)
from plantpulse.functions.times import as_date, local_date, parse_rolling_timestamp, uptime_period
from plantpulse.sources.topics import RECORD_ID

ENVELOPE_KEYS = ("partition", "offset", "timestamp", "key")


def judged_records(records: DataFrame) -> DataFrame:
    """Records with their parsed fields and ``reason``, ahead of the choice of what to keep."""
    keys = [c for c in ENVELOPE_KEYS if c in records.columns]
    parsed = records.select(*keys, "value", parse_wrapped("value").alias("_wrapped"),
                            closed_value("value").alias("_closed"))
    fields = parsed.select(*keys, "value", *object_fields("_wrapped", "_closed"))
    typed = fields.select(*keys, "value", *field_types("_doc"))
    return typed.select(*keys, "value", "text", *[f"_v_{f}" for f in HEALTH_FIELDS], *verdict("value"))


def checked_records(records: DataFrame, keep_rejected_value: bool = False) -> DataFrame:
    """Envelope columns plus ``reason``, ``text`` and the eight decoded fields.

    ``reason`` is null for valid records. With ``keep_rejected_value`` the raw
    ``value`` is kept for rejected records only (null for valid ones).
    """
    keys = [c for c in ENVELOPE_KEYS if c in records.columns]
    judged = judged_records(records)
    checked = judged.select(*keys, "value", "text", "reason", *valid_fields())
    out = [*keys, "reason", "text", *HEALTH_FIELDS]
    if keep_rejected_value:
        out.append(F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    return checked.select(*out)


def unique_checked(records: DataFrame, cols: list, keep_rejected_value: bool = False) -> DataFrame:
    """:func:`checked_records` projected to ``cols``, one row per record.

    Records are decoded where they are read. Only the projected typed columns
    cross the one hash exchange on ``(partition, offset)``, a key without skew.

    ``dropDuplicates`` keeps its non-key columns as aggregate results, so a
    filter on them stays above the dedupe and the decode is not copied into
    it.
    """
    checked = checked_records(records, keep_rejected_value).select(*cols)
    return checked.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


def validate_health(records: DataFrame) -> DataFrame:
    """``partition, offset, ok``: one row per record, ``ok`` when it decodes in full."""
    return unique_checked(records, [*RECORD_ID, F.col("reason").isNull().alias("ok")])


def health_rejects(records: DataFrame) -> DataFrame:
    """Invalid records with their value and the first reason that rejects them."""
    rejected = unique_checked(records, [*RECORD_ID, "value", "reason"], keep_rejected_value=True)
    return rejected.where(F.col("reason").isNotNull())


def recovered_checks(rejects: DataFrame) -> DataFrame:
    """Rejects whose only fault is their start time, read again leniently.

    Takes ``partition, offset, value, reason`` as :func:`health_rejects` gives
    them. Returns ``partition, offset, value, serial, lastStartedAt`` of those
    with reason ``bad_time``; ``lastStartedAt`` is null where lenient reading
    (:func:`~plantpulse.functions.times.parse_rolling_timestamp`) fails too.
    """
    judged = judged_records(rejects.where(F.col("reason") == "bad_time"))
    return judged.select(*RECORD_ID, "value", F.coalesce("_exact.serial", "_v_serial").alias("serial"),
                         parse_rolling_timestamp("text").alias("lastStartedAt"))


def decode_health(records: DataFrame, extra: tuple[str, ...] = ("key",)) -> DataFrame:
    """Typed rows of valid records, one per record, keeping envelope columns."""
    decoded = unique_checked(records, [*RECORD_ID, *extra, "reason", *HEALTH_FIELDS])
    return decoded.where(F.col("reason").isNull()).drop("reason")


def wire_times(records: DataFrame) -> DataFrame:
    """``partition, offset, text`` of records whose value is one JSON object with
    a string ``lastStartedAt``; the text is kept verbatim."""
    times = unique_checked(records, [*RECORD_ID, "text"])
    return times.where(F.col("text").isNotNull())


def encode_health_values(checks: DataFrame, zone: str = "UTC",
                         id_col: str = "check_id") -> DataFrame:
    """``check_id, value``: JSON text of each typed row (null if a field is null)."""
    return checks.select(id_col, encode_health(zone=zone).alias("value"))


def with_uptime(df: DataFrame, as_of: dt.date | str, zone: str = "UTC",
                started: str = "lastStartedAt") -> DataFrame:
    """Add ``start_date`` (local date of the start in ``zone``) and the period
    columns ``years, months, days, total_days`` up to ``as_of``."""
    start = local_date(F.col(started), zone)
    period = uptime_period(F.col("start_date"), as_date(as_of))
    return (df.withColumn("start_date", start)
              .withColumn("_period", period)
              .select("*", "_period.years", "_period.months", "_period.days", "_period.total_days")
              .drop("_period"))


def uptime_records(checks: DataFrame, as_of: dt.date | str, zone: str = "UTC",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Uptime records: key is the serial, value the period's day component as text.

    Rows without a serial or start give no record; there is no deduplication
    by serial.
    """
    usable = checks.where(F.col("serial").isNotNull() & F.col("lastStartedAt").isNotNull())
    return (with_uptime(usable, as_of, zone)
            .select(*keep, F.col("serial").alias("key"), F.col("days").cast("string").alias("value")))


def latest_per_serial(decoded: DataFrame, as_of: dt.date | str, zone: str = "UTC") -> DataFrame:
    """Latest record per serial by (timestamp, partition, offset), with its uptime days.

    ``max_by`` is an algebraic aggregate, so each task pre-aggregates before
    the shuffle and a serial holding a large share of the records costs no
    more than any other. Replayed copies are identical and need no dedupe.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = (decoded.groupBy("serial")
              .agg(F.max_by(F.struct("timestamp", "lastStartedAt"), order).alias("_l"))
              .select("serial", "_l.timestamp", "_l.lastStartedAt"))
    return with_uptime(latest, as_of, zone).select("serial", "timestamp", "lastStartedAt", "days")


def restart_log(decoded: DataFrame) -> DataFrame:
    """Distinct start instants per serial with first and last report times."""
    return (decoded.groupBy("serial", F.col("lastStartedAt").alias("started_at"))
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("records")))


def status_changes(decoded: DataFrame) -> DataFrame:
    """One row per record whose status differs from its serial's record before it.

    Records are compared within each serial and hour, and an hour's first
    record with the last one of the serial's previous hour that has any. So a
    serial with very many records is worked on in many places.
    """
    order = ("timestamp", "partition", "offset")
    hourly = decoded.select("serial", "status", *order, F.date_trunc("hour", "timestamp").alias("_hour"))
    ends = (hourly.groupBy("serial", "_hour").agg(F.max_by("status", F.struct(*order)).alias("_last"))
            .withColumn("_before", F.lag("_last").over(Window.partitionBy("serial").orderBy("_hour")))
            .drop("_last"))
    previous = F.lag("status").over(Window.partitionBy("serial", "_hour").orderBy(*order))
    compared = (hourly.withColumn("_previous", previous).join(ends, ["serial", "_hour"])
                .withColumn("from_status", F.coalesce("_previous", "_before")))
    return (compared.where(F.col("from_status") != F.col("status"))
            .select("serial", F.col("timestamp").alias("changed_at"), "from_status",
                    F.col("status").alias("to_status"), "partition", "offset"))
