"""The streaming pipelines: uptime, window count, record copy and upserts.

Every ``start_*`` function takes a streaming DataFrame of envelope records
(see :mod:`plantpulse.sources.topics`), output folders and a checkpoint
folder, and returns the started :class:`StreamingQuery`. The same functions
run continuously (``trigger=COMMIT_INTERVAL``, a 30-second commit interval)
or over the available input and then stop (``trigger=AVAILABLE_NOW``, the
default).

Replayed copies of a record (same partition and offset) are removed with the
streaming dedupe, whose seen keys live in the checkpointed state store, so a
restart keeps them. Output goes through :mod:`plantpulse.streaming.sinks` or
Spark's file sink, both exactly-once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions.health import HEALTH_FIELDS
from plantpulse.functions.times import as_date, epoch_ms, local_date, numeric_key, uptime_period
from plantpulse.operators.health import checked_records, recovered_checks
from plantpulse.operators.heat import alerts_by_day, day_runs, machine_days
from plantpulse.sources.topics import RECORD_COLUMNS, RECORD_ID, drop_replays
from plantpulse.streaming.sinks import BatchSink, as_sink, batch_path, read_upserted, upsert_sink, write_batch

WINDOW = "10 seconds"
WATERMARK = "1 day"
#: Last millisecond of the year 9999. A later event time is a key in another
#: unit; it would push the watermark past every real record.
LAST_MS = 253_402_300_799_999
AVAILABLE_NOW = {"availableNow": True}
COMMIT_INTERVAL = {"processingTime": "30 seconds"}


def _start(df_writer, checkpoint: str, trigger: dict | None, name: str | None,
           state_partitions: int | None = None, session=None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes the number of shuffle and
    state partitions of a new checkpoint (an existing one keeps its own).

    A streaming query works on a copy of the session taken at start, so the
    setting is applied around ``start()`` only and the caller's session is
    left as it was.
    """
    w = df_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        w = w.queryName(name)
    if not state_partitions or session is None:
        return w.start()
    key = "spark.sql.shuffle.partitions"
    before = session.conf.get(key)
    session.conf.set(key, str(state_partitions))
    try:
        return w.start()
    finally:
        session.conf.set(key, before)


def _today(zone: str):
    return local_date(F.current_timestamp(), zone)


def uptime_days(started: str, as_of: dt.date | str | None, zone: str):
    """Day component of the uptime period from the start's local date to ``as_of``.

    Without ``as_of`` the period ends today in ``zone``, evaluated per batch.
    """
    end = as_date(as_of) if as_of is not None else _today(zone)
    return uptime_period(local_date(started, zone), end).days


def spread_records(records: DataFrame, spread: bool) -> DataFrame:
    """Hash-partition raw records by record id ahead of decoding.

    Off by default: records are decoded where they are read and only typed
    columns are shuffled. It helps when the source has far fewer partitions
    than the cluster has cores.
    """
    return records.repartition(*RECORD_ID) if spread else records


def start_uptime_job(records: DataFrame, uptimes_dir: str | BatchSink, rejects_dir: str | BatchSink,
                     checkpoint: str,
                     as_of: dt.date | str | None = None, zone: str = "UTC",
                     trigger: dict | None = None, name: str | None = None,
                     fail_fast: bool = False, spread: bool = False,
                     replays: str = "exact",
                     state_partitions: int | None = None) -> StreamingQuery:
    """Validate health checks and publish one uptime record per valid record.

    Output: ``uptimes_dir`` gets ``key`` (serial) and ``value`` (uptime day
    component as text); ``rejects_dir`` gets ``partition, offset, value,
    reason`` of invalid records. Folders are written per batch, so a replayed
    batch is not duplicated; either may instead be a ``foreachBatch``
    function such as :func:`plantpulse.streaming.sinks.kafka_sink`. Each value
    is parsed once; the batch is cached while its two outputs are written.

    With ``fail_fast`` the job instead stops with an error at the first
    record that does not decode in full, and writes nothing for that batch.
    The check is a projected column, not a filter: a filter would be pushed
    below the decode and repeat it. Caching the batch evaluates it for every
    record before anything is written. ``spread``: see
    :func:`spread_records`; ``replays``: see
    :func:`plantpulse.sources.topics.drop_replays`.
    """
    checked = checked_records(spread_records(records, spread), keep_rejected_value=True)
    days = uptime_days("lastStartedAt", as_of, zone)
    guard = []
    if fail_fast:
        error = F.concat(F.lit("health check does not decode: "), F.coalesce("reason", F.lit("")))
        guard = [F.assert_true(F.col("reason").isNull(), error).alias("_guard")]
    rows = (drop_replays(checked, replays)
            .select(*RECORD_ID, "value", "reason", F.col("serial").alias("key"),
                    days.cast("string").alias("days"), *guard))

    uptimes, rejects = as_sink(uptimes_dir), as_sink(rejects_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where(F.col("reason").isNull())
            uptimes(valid.select("key", F.col("days").alias("value")), batch_id)
            if not fail_fast:
                rejects(batch.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason"),
                        batch_id)
        finally:
            batch.unpersist()

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger, name,
                  state_partitions, records.sparkSession)


def start_reject_recovery(rejects: DataFrame, recovered_dir: str, uptimes_dir: str | BatchSink, rejects_dir: str,
                          checkpoint: str, as_of: dt.date | str | None = None, zone: str = "UTC",
                          trigger: dict | None = None, name: str | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Publish the uptime of rejected health checks whose start time can be read leniently.

    ``rejects`` is a stream over the reject output of :func:`start_uptime_job`
    (``partition, offset, value, reason``). Recovered records go to
    ``recovered_dir`` as ``partition, offset, serial, lastStartedAt, days``,
    and their uptime records to ``uptimes_dir``, which may be the folder of
    the uptime job: batches are numbered from -1 down there. Records that
    stay unreadable go to ``rejects_dir``.

    A rerun on the same checkpoint takes only new rejects. A record that
    comes again in another reject file is known by its id, and is not
    published twice.
    """
    days = uptime_days("lastStartedAt", as_of, zone)
    rows = drop_replays(recovered_checks(rejects)).select(*RECORD_ID, "value", "serial", "lastStartedAt", days.alias("days"))
    recovered, uptimes, unreadable = as_sink(recovered_dir), as_sink(uptimes_dir), as_sink(rejects_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            readable = batch.where(F.col("lastStartedAt").isNotNull())
            recovered(readable.drop("value"), batch_id)
            uptimes(readable.select(F.col("serial").alias("key"), F.col("days").cast("string").alias("value")), -1 - batch_id)
            unreadable(batch.where(F.col("lastStartedAt").isNull()).select(*RECORD_ID, "value"), batch_id)
        finally:
            batch.unpersist()

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger, name,
                  state_partitions, rejects.sparkSession)


def window_count_updates(records: DataFrame, size: str = WINDOW,
                         watermark: str | None = WATERMARK,
                         since: dt.datetime | str | None = None,
                         clock: str = "record") -> DataFrame:
    """Streaming counts per tumbling window, one global group.

    ``clock="record"`` windows records by their record timestamp (every
    record counts). ``clock="event"`` windows them by the event time carried
    in the key, epoch ms as text; records whose key is not numeric or lies
    beyond the year 9999 are skipped, and a back-dated event lands in its own window for as long as
    the watermark keeps it open. The watermark follows the chosen clock.

    Copies are removed by ``(partition, offset, <clock time>)``: copies agree
    in every column, and with the clock time in the key the dedupe state of a
    record is dropped once the watermark passes it, so state stays bounded.
    With ``since`` only records stamped at or after it are counted (a job
    that starts at the latest point and skips the backlog).
    """
    if clock not in ("record", "event"):
        raise ValueError(f"clock must be 'record' or 'event', not {clock!r}")
    src = records
    if since is not None:
        src = src.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    time_col = "timestamp"
    if clock == "event":
        time_col = "event_time"
        key_ms = numeric_key("key")
        src = (src.withColumn(time_col, F.timestamp_millis(F.when(F.abs(F.col("key").try_cast("double")) <= LAST_MS, key_ms)))
               .where(F.col(time_col).isNotNull()))
    if watermark:
        src = src.withWatermark(time_col, watermark)
    uniq = src.dropDuplicates([*RECORD_ID, time_col])
    counts = uniq.groupBy(F.window(time_col, size).alias("window")).count()
    return counts.select(epoch_ms("window.start").alias("window_start_ms"), "count")


def start_window_count_job(records: DataFrame, aggregate_dir: str | BatchSink, checkpoint: str,
                           size: str = WINDOW, watermark: str | None = WATERMARK,
                           since: dt.datetime | str | None = None,
                           trigger: dict | None = None, name: str | None = None,
                           clock: str = "record",
                           state_partitions: int | None = None) -> StreamingQuery:
    """Publish a changelog of running window totals as string records.

    Update mode: every batch writes each window whose total changed, with its
    new total, to ``aggregate_dir/batch_id=<n>`` as ``key`` (window start in
    epoch ms) and ``value`` (count). The latest value per key is the table.
    ``aggregate_dir`` may instead be a ``foreachBatch`` function: a Kafka
    sink, or :func:`plantpulse.streaming.sinks.upsert_sink`, which keeps that
    table. ``clock``:
    see :func:`window_count_updates`.
    """
    updates = window_count_updates(records, size, watermark, since, clock).select(
        F.col("window_start_ms").cast("string").alias("key"),
        F.col("count").cast("string").alias("value"))
    return _start(updates.writeStream.outputMode("update").foreachBatch(as_sink(aggregate_dir)),
                  checkpoint, trigger, name, state_partitions, records.sparkSession)


def start_record_copy(records: DataFrame, topic_dir: str | BatchSink, checkpoint: str,
                      columns: tuple[str, ...] = RECORD_COLUMNS,
                      trigger: dict | None = None, name: str | None = None,
                      replays: str = "exact",
                      state_partitions: int | None = None) -> StreamingQuery:
    """Copy each record once to a topic folder with Spark's file sink.

    The file sink commits every batch in its metadata log, so readers of the
    folder see each batch once even when it is replayed. ``topic_dir`` may
    instead be a ``foreachBatch`` function, such as
    :func:`plantpulse.streaming.sinks.kafka_sink` (at-least-once). With the
    default ``replays="exact"`` the dedupe state keeps every seen record id,
    so copies that arrive much later are still recognised.
    """
    out = drop_replays(records, replays).select(*columns)
    writer = (out.writeStream.foreachBatch(topic_dir) if callable(topic_dir)
              else out.writeStream.format("parquet").option("path", topic_dir))
    return _start(writer, checkpoint, trigger, name, state_partitions, records.sparkSession)


def start_uptime_latest(records: DataFrame, changelog_dir: str | BatchSink, checkpoint: str,
                        as_of: dt.date | str | None = None, zone: str = "UTC",
                        trigger: dict | None = None, name: str | None = None,
                        spread: bool = False,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Upsert the latest uptime per serial as health checks arrive.

    A streaming ``max_by`` per serial, ordered by (timestamp, partition,
    offset), keeps the newest record in the state store, so a record that
    arrives late with an older timestamp never replaces a newer one. Each
    batch writes the serials whose latest record changed to
    ``changelog_dir/batch_id=<n>``. Invalid records have no serial and fall
    into a null group that is not written. ``spread`` (see
    :func:`spread_records`) adds an exchange of the raw records so that the
    decode uses every core; turn it off when the source already has at least
    as many partitions as the cluster has cores.
    """
    checked = checked_records(spread_records(records, spread))
    order = F.struct("timestamp", "partition", "offset")
    latest = (checked.groupBy("serial")
              .agg(F.max_by(F.struct("timestamp", "lastStartedAt"), order).alias("_l"))
              .select("serial", "_l.timestamp", "_l.lastStartedAt"))
    out = latest.select("serial", "timestamp", "lastStartedAt",
                        uptime_days("lastStartedAt", as_of, zone).alias("days"))

    sink = as_sink(changelog_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(batch.where(F.col("serial").isNotNull()), batch_id)

    return _start(out.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, name,
                  state_partitions, records.sparkSession)


def start_overheating_alerts(records: DataFrame, runs_dir: str, alerts_dir: str, checkpoint: str,
                             limit: float = 80, least: int = 3,
                             trigger: dict | None = None, name: str | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Raise an alert for each stretch in which a machine sends ``least`` or more checks above ``limit``.

    Checks count in the order of their own time, however late they arrive.
    The job keeps two tables of latest rows (see
    :func:`plantpulse.streaming.sinks.upsert_sink`): ``runs_dir`` has the hot
    and other runs of each machine and day, and ``alerts_dir`` the alerts that
    begin on it. A batch renews the runs of the days it has checks of, and
    then the alerts of their machines, since a late check can join, split or
    remove stretches that reach over several days.

    Copies of a record add nothing to a day. A batch that is replayed writes
    the same rows again to its own folders, so no alert is lost or repeated.
    """
    keys = ["serial", "day"]
    keep_runs, keep_alerts = upsert_sink(runs_dir, keys), upsert_sink(alerts_dir, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keep_runs(day_runs(batch.where(F.col("serial").isNotNull()), limit, least), batch_id)
        machines = spark.read.parquet(batch_path(runs_dir, batch_id)).select("serial").distinct()
        runs = read_upserted(spark, runs_dir, keys).join(machines, "serial", "left_semi")
        keep_alerts(alerts_by_day(runs, least), batch_id)

    return _start(machine_days(checked_records(records)).writeStream.outputMode("update").foreachBatch(write),
                  checkpoint, trigger, name, state_partitions, records.sparkSession)


def spread_dates(rows: DataFrame, files_per_date: int, rows_per_file: int) -> DataFrame:
    """Deal rows to tasks by ``record_date``, a date to ``files_per_date`` tasks or as many as its rows need.

    A task gets about ``rows_per_file`` rows when there are many; few rows go
    to the session's usual number of tasks or fewer.
    """
    session, count = rows.sparkSession, rows.count()
    # only dates with many rows are listed, so the list is short
    large = (rows.groupBy("record_date").count().where(F.col("count") > files_per_date * rows_per_file)
             .select("record_date", F.ceil(F.col("count") / rows_per_file).alias("_files")).collect())
    files = F.lit(files_per_date)
    columns = rows.columns
    if large:
        sizes = session.createDataFrame(large, "record_date date, _files long")
        rows, files = rows.join(F.broadcast(sizes), "record_date", "left"), F.coalesce("_files", files)
    tasks = -(-count // rows_per_file)
    more = [tasks] if tasks > int(session.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.repartition(*more, "record_date", F.pmod(F.xxhash64(*RECORD_ID), files)).select(*columns)


def start_health_load(records: DataFrame, table_dir: str, rejects_dir: str, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      spread: bool = False, replays: str = "exact", files_per_date: int = 4,
                      state_partitions: int | None = None, rows_per_file: int = 1_000_000) -> StreamingQuery:
    """Land health checks in a typed table partitioned by record date.

    Valid records go to ``table_dir/batch_id=<n>/record_date=<d>/``: each
    batch overwrites only its own folder, so reruns and restarts add no
    duplicates, and readers prune on ``record_date`` like any partition
    column. Invalid records go to ``rejects_dir`` with partition, offset,
    value and reason. A batch writes at most ``files_per_date`` files for
    each date, and more only where a file would have over ``rows_per_file``
    rows. ``spread``: see :func:`spread_records`.
    """
    checked = checked_records(spread_records(records, spread), keep_rejected_value=True)
    rows = (drop_replays(checked, replays)
            .withColumn("record_date", local_date("timestamp", "UTC")))
    table_cols = ["partition", "offset", "timestamp", "record_date", "key", *HEALTH_FIELDS]
    rejects = as_sink(rejects_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where(F.col("reason").isNull()).select(*table_cols)
            write_batch(spread_dates(valid, files_per_date, rows_per_file),
                        table_dir, batch_id, partition_by=("record_date",), rows_per_file=rows_per_file)
            rejects(batch.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason"), batch_id)
        finally:
            batch.unpersist()

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger, name,
                  state_partitions, records.sparkSession)
