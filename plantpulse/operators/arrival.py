"""Order of arrival in a topic: offsets tell which record came before which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.times import epoch_ms, trunc_div
from plantpulse.sources.topics import RECORD_ID

#: A record more than this far behind an earlier one is lost to a count that keeps windows for a day.
RETENTION_MS = 86_400_000
#: Records that one task sorts, about; a task holds them in memory.
TASK_RECORDS = 250_000


def arrival_lags(records: DataFrame, by: tuple[str, ...] = (), span: int = 100_000) -> DataFrame:
    """``by..., partition, offset, timestamp_ms, rows, lag_ms``: one row per record.

    ``lag_ms`` is how far a record's time trails the greatest one in its
    partition up to then, and ``rows`` counts the record and its copies.

    Topics can have few partitions with very many records. So the greatest
    time is first found for every ``span`` offsets, then carried from one
    span to the next, and only then followed within each span, which never
    holds more than ``span`` records. All steps on records share one exchange,
    to as many tasks as the number of records needs, which is counted first.
    """
    part, place = [*by, "partition"], [*by, "partition", "_span"]
    rows = records.select(*by, *RECORD_ID, epoch_ms("timestamp").alias("timestamp_ms"),
                          trunc_div("offset", span).alias("_span"))
    before = Window.partitionBy(*part).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*place).agg(F.max("timestamp_ms").alias("_greatest"))
               .select(*place, F.max("_greatest").over(before).alias("_earlier")))
    # a number of tasks that is given is kept; Spark would merge others until few are left, however many records they get
    tasks = max(1, -(-records.count() // TASK_RECORDS))
    unique = (rows.repartition(tasks, *place).groupBy(*place, "offset")
              .agg(F.min("timestamp_ms").alias("timestamp_ms"), F.count(F.lit(1)).alias("rows")))
    within = Window.partitionBy(*place).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = unique.withColumn("_within", F.max("timestamp_ms").over(within)).join(earlier, place)
    return followed.select(*part, "offset", "timestamp_ms", "rows",
                           (F.greatest("_within", "_earlier") - F.col("timestamp_ms")).alias("lag_ms"))


def audit_offsets(records: DataFrame, by: tuple[str, ...] = (), retention_ms: int = RETENTION_MS) -> DataFrame:
    """Per partition: range of offsets, records, copies, missing offsets, greatest lag and expired records."""
    records_ = F.count(F.lit(1))
    return (arrival_lags(records, by).groupBy(*by, "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), records_.alias("records"),
                 (F.sum("rows") - records_).alias("copies"),
                 (F.max("offset") - F.min("offset") + 1 - records_).alias("missing"),
                 F.max("lag_ms").alias("max_lag_ms"), F.count_if(F.col("lag_ms") > retention_ms).alias("expired")))


def count_repairs(records: DataFrame, size_ms: int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Windows that lost records: ``window_start_ms``, the count ``published`` without them, and the ``corrected`` one."""
    lags = arrival_lags(records)
    start = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(size_ms))
    return (lags.groupBy(start.alias("window_start_ms"))
            .agg(F.count_if(F.col("lag_ms") <= retention_ms).alias("published"), F.count(F.lit(1)).alias("corrected"))
            .where("published < corrected"))
