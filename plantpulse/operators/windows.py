"""Tumbling-window assignment and counts.

Windows are epoch-aligned and half-open, ``[start, start + size)``. On a
TIMESTAMP column the built-in ``window()`` is used, which Spark plans as a
plain projection for tumbling windows and which carries watermark metadata on
streams (so state for closed windows is dropped). On epoch milliseconds the
start is ``ms - pmod(ms, size)``, which rounds toward the past also before 1970.

Counts are ``groupBy(...).count()``: every task pre-aggregates before the one
shuffle, so a window holding a large share of the rows (a backlog flush) only
sends one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.times import epoch_ms, floor_multiple

WINDOW = "10 seconds"
WINDOW_MS = 10_000


def window_of(ts: Column | str, size: str = WINDOW) -> Column:
    """The window struct (``start``, ``end``) holding a timestamp."""
    return F.window(ts, size)


def assign_windows(df: DataFrame, ts: str, size: str = WINDOW,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row with its ``window_start`` and ``window_end``."""
    w = window_of(ts, size)
    return df.select(*keep, w.start.alias("window_start"), w.end.alias("window_end"))


def window_counts(df: DataFrame, ts: str, size: str = WINDOW,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., window_start, window_end, count`` per group and window.

    With no keys there is one global group, as in a count over a whole topic.
    """
    w = window_of(ts, size)
    return (df.groupBy(*keys, w.alias("_w")).count()
            .select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "count"))


def window_start_ms(ts: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """Epoch ms of the window start holding a timestamp."""
    return floor_multiple(epoch_ms(ts), size_ms)


def ms_window_counts(df: DataFrame, ms: Column, size_ms: int = WINDOW_MS,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., window_start_ms, count`` for epoch-millisecond times."""
    return (df.select(*keys, floor_multiple(ms, size_ms).alias("window_start_ms"))
            .groupBy(*keys, "window_start_ms").count())


def as_records(counts: DataFrame, start: Column) -> DataFrame:
    """Window counts as string records: key is the window start in epoch ms,
    value the count, both decimal text."""
    return counts.select(start.cast("string").alias("key"), F.col("count").cast("string").alias("value"))


def counts_by_clock(df: DataFrame, clocks: dict[str, Column], size_ms: int = WINDOW_MS) -> DataFrame:
    """``clock, window_start_ms, count`` for several time columns at once.

    ``clocks`` maps a clock name to an epoch-ms column. Each row is expanded
    into one (clock, window) pair per non-null time and counted in a single
    aggregation, so all clocks share one shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("clock"), ms.cast("long").alias("ms"))
                      for name, ms in clocks.items()])
    times = df.select(F.explode(pairs).alias("_t")).select("_t.clock", "_t.ms")
    return (times.where(F.col("ms").isNotNull())
            .select("clock", floor_multiple("ms", size_ms).alias("window_start_ms"))
            .groupBy("clock", "window_start_ms").count())
