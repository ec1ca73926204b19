"""Event-record transforms: keys as event times, lateness and both clocks.

An event record carries its event time in the key (epoch ms as text) and is
stamped with its record (send) time. Keys that are not an optional minus and
decimal digits count as missing event times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.events import (WINDOW_MS, decode_event_value, encode_event_value,
                                         lateness_label)
from plantpulse.functions.times import (epoch_ms, floor_multiple, numeric_key, second_of_minute,
                                        trunc_multiple)
from plantpulse.operators.windows import ms_window_counts
from plantpulse.sources.topics import RECORD_ID


def keyed_times(records: DataFrame) -> DataFrame:
    """``partition, offset, key_ms`` with the key parsed as epoch ms."""
    return records.select(*RECORD_ID, numeric_key("key").alias("key_ms"))


def bucket_times(records: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Key time rounded toward zero to ``size_ms``, per record."""
    t = keyed_times(records)
    return t.select(*RECORD_ID, "key_ms", trunc_multiple("key_ms", size_ms).alias("bucket_ms"))


def key_seconds(records: DataFrame) -> DataFrame:
    """Second of the minute of the key time, per record."""
    t = keyed_times(records)
    return t.select(*RECORD_ID, "key_ms", second_of_minute("key_ms").alias("second"))


def decode_events(records: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Event values split into parts and checked against the key time.

    ``consistent`` is null when the value does not decode or the key is not
    numeric; else true exactly when the window start and second in the value
    match the key's.
    """
    d = records.select(*RECORD_ID, numeric_key("key").alias("key_ms"),
                       decode_event_value("value").alias("_v"))
    k = F.col("key_ms")
    consistent = F.when(
        F.col("_v.window_ms").isNotNull() & k.isNotNull(),
        (F.col("_v.window_ms") == trunc_multiple(k, size_ms)) & (F.col("_v.second") == second_of_minute(k)))
    return d.select(*RECORD_ID, "_v.window_ms", "_v.second", "_v.message", consistent.alias("consistent"))


def event_lateness(records: DataFrame, tolerance_ms: int = 1000) -> DataFrame:
    """Record time minus key time, labelled ``late`` beyond the tolerance.

    Both are null when the key is not numeric or the difference exceeds BIGINT.
    """
    lateness = F.try_subtract(epoch_ms("timestamp"), numeric_key("key"))
    d = records.select(*RECORD_ID, lateness.alias("lateness_ms"))
    return d.select(*RECORD_ID, "lateness_ms", lateness_label("lateness_ms", tolerance_ms).alias("label"))


def label_lateness(rows: DataFrame, sent: str = "sent_at", event: str = "event_at",
                   tolerance_ms: int = 1000, keep: tuple[str, ...] = ("tick_id",)) -> DataFrame:
    """Send time minus event time of timestamped rows, labelled by tolerance."""
    d = rows.select(*keep, (epoch_ms(sent) - epoch_ms(event)).alias("lateness_ms"))
    return d.select(*keep, "lateness_ms", lateness_label("lateness_ms", tolerance_ms).alias("label"))


def event_records(rows: DataFrame, sent: str = "sent_at", event: str = "event_at",
                  tolerance_ms: int = 1000, size_ms: int = WINDOW_MS) -> DataFrame:
    """Timestamped rows as event records: ``key, value, timestamp``.

    The key is the event time in epoch ms; the value holds the window start
    (truncated toward zero), the second of the minute and the lateness label;
    the record timestamp is the send time truncated to the millisecond. Rows
    without an event time give no record.
    """
    e, s = epoch_ms(event), epoch_ms(sent)
    d = rows.where(F.col(event).isNotNull()).select(e.alias("e"), s.alias("s"))
    label = lateness_label(F.col("s") - F.col("e"), tolerance_ms)
    return d.select(F.col("e").cast("string").alias("key"),
                    encode_event_value("e", label, size_ms).alias("value"),
                    F.timestamp_millis("s").alias("timestamp"))


def event_time_windows(records: DataFrame, size_ms: int = WINDOW_MS, key_ms: Column | None = None) -> DataFrame:
    """``window_start_ms, count`` by the event time in the key (numeric keys only).

    ``key_ms`` is the column with that time where the key was read before.
    """
    keyed = records.select((numeric_key("key") if key_ms is None else key_ms).alias("key_ms")).where(F.col("key_ms").isNotNull())
    return ms_window_counts(keyed, F.col("key_ms"), size_ms).where(F.col("window_start_ms").isNotNull())


def clock_compare(records: DataFrame, size_ms: int = WINDOW_MS, key_ms: Column | None = None) -> DataFrame:
    """Per window, the count by record time beside the count by key time.

    Each record is expanded into (record window, 1, 0) and, when its key is
    numeric, (event window, 0, 1); one aggregation then sums both, so there is
    a single shuffle with map-side pre-aggregation and no join. ``key_ms``: see
    :func:`event_time_windows`.
    """
    rec = floor_multiple(epoch_ms("timestamp"), size_ms)
    evt = floor_multiple(numeric_key("key") if key_ms is None else key_ms, size_ms)
    both = records.select(F.explode(F.array(
        F.struct(rec.alias("w"), F.lit(1).alias("r"), F.lit(0).alias("e")),
        F.struct(evt.alias("w"), F.lit(0).alias("r"), F.lit(1).alias("e")))).alias("_c"))
    return (both.where(F.col("_c.w").isNotNull())
            .groupBy(F.col("_c.w").alias("window_start_ms"))
            .agg(F.sum("_c.r").cast("long").alias("record_count"),
                 F.sum("_c.e").cast("long").alias("event_count")))
