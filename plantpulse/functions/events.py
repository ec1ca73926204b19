"""Event-record text: ``<window start ms>, <second>, <message>``.

An event record is keyed by its event time in epoch milliseconds (decimal
text); its value repeats the event time floored to the 10-second window, the
second of the minute, and a label (``on time`` or ``late``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.functions.times import NUMERIC_TEXT, second_of_minute, trunc_multiple

#: Separator between the parts of an event value: a comma and one blank.
EVENT_SEPARATOR = ", "

#: Labels of event records.
LATE, ON_TIME = "late", "on time"

#: Default width of an event window in milliseconds.
WINDOW_MS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_event_value(value: Column | str) -> Column:
    """Split an event value into ``window_ms``, ``second`` and ``message``.

    The value decodes when splitting on comma-blank gives exactly three parts
    and the first two are integers (optional minus and digits). Otherwise all
    three fields are null.
    """
    parts = F.split(_col(value), EVENT_SEPARATOR, -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    window_ms = first.try_cast("long")
    sec = second.try_cast("int")
    ok = ((F.size(parts) == 3) & first.rlike(NUMERIC_TEXT) & second.rlike(NUMERIC_TEXT)
          & window_ms.isNotNull() & sec.isNotNull())
    return F.struct(F.when(ok, window_ms).alias("window_ms"),
                    F.when(ok, sec).alias("second"),
                    F.when(ok, F.get(parts, 2)).alias("message"))


def lateness_label(lateness_ms: Column | str, tolerance_ms: int = 0) -> Column:
    """``late`` when lateness exceeds the tolerance, ``on time`` otherwise."""
    c = _col(lateness_ms)
    return F.when(c.isNotNull(), F.when(c > tolerance_ms, F.lit(LATE)).otherwise(F.lit(ON_TIME)))


def encode_event_value(event_ms: Column | str, label: Column | str,
                       window_ms: int = WINDOW_MS) -> Column:
    """Event value for an event time: window start, second and label.

    The window start truncates toward zero, as integer division does.
    """
    e = _col(event_ms)
    return F.concat_ws(EVENT_SEPARATOR, trunc_multiple(e, window_ms).cast("string"),
                       second_of_minute(e).cast("string"), _col(label))
