"""Jobs over typed timestamped events (``tick_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import events as ops
from plantpulse.operators.windows import assign_windows, window_counts
from plantpulse.sources.topics import read_table

TOLERANCE_MS = 1000


def distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tick_rows`` with repeated rows (equal ``tick_id``) once."""
    ticks = read_table(spark, data_dir, "tick_rows")
    return ticks.repartition("tick_id").dropDuplicates(["tick_id"])


LABEL_LATENESS_SQL = f"""
WITH t AS (SELECT DISTINCT tick_id, ((epoch_us(sent_at) - ((epoch_us(sent_at) % 1000) + 1000) % 1000) // 1000) - ((epoch_us(event_at) - ((epoch_us(event_at) % 1000) + 1000) % 1000) // 1000) AS lateness_ms FROM tick_rows)
SELECT tick_id, lateness_ms,
       CASE WHEN lateness_ms IS NULL THEN NULL WHEN lateness_ms > {TOLERANCE_MS} THEN 'late' ELSE 'on time' END AS label
FROM t
"""


def label_lateness(spark: SparkSession, data_dir: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Label each row late when its event time trails its send time beyond the tolerance."""
    return ops.label_lateness(distinct_ticks(spark, data_dir), tolerance_ms=tolerance_ms)


TUMBLING_WINDOWS_SQL = """
WITH t AS (SELECT DISTINCT tick_id, epoch_us(sent_at) AS us FROM tick_rows),
w AS (SELECT tick_id, us - ((us % 10000000) + 10000000) % 10000000 AS ws FROM t)
SELECT tick_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end FROM w
"""


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's 10-second tumbling window of send time."""
    return assign_windows(distinct_ticks(spark, data_dir), "sent_at", keep=("tick_id",))


KEYED_WINDOW_COUNT_SQL = """
WITH t AS (SELECT DISTINCT tick_id, source, epoch_us(sent_at) AS us FROM tick_rows)
SELECT source, make_timestamp(us - ((us % 10000000) + 10000000) % 10000000) AS window_start, count(*) AS count
FROM t GROUP BY 1, 2
"""


def keyed_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sending source and 10-second window of send time."""
    counts = window_counts(distinct_ticks(spark, data_dir), "sent_at", keys=("source",))
    return counts.select("source", "window_start", "count")
