"""Sinks that make micro-batch output exactly-once and tables of latest values.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite,
so a batch that is replayed after a failure replaces its earlier output
instead of adding to it. A *changelog* folder written that way holds every
update of a keyed table; :func:`latest_rows` reads the current table back
(the update of the greatest batch per key).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: Sequence[str] = (), rows_per_file: int = 0) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt.

    A file has at most ``rows_per_file`` rows; 0 sets no limit.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(folder, batch_id))


def batch_writer(folder: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch with :func:`write_batch`."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, folder, batch_id, partition_by)
    return write


def replace_partitions(df: DataFrame, folder: str, column: str) -> None:
    """Write a table by the values of ``column``; those in ``df`` replace what the table has of them.

    Other values keep their rows, so a rerun over some days leaves all others
    as they are. Every value is written by one task.
    """
    (df.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(folder))


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All batches of a folder, with the ``batch_id`` column.

    With ``schema``, a folder that holds no batch yet (a job that has not
    committed one) reads as an empty table instead of failing.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    try:
        return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}=*")
    except AnalysisException as exc:
        if not schema or exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} BIGINT")


def latest_rows(changelog: DataFrame, keys: Sequence[str], order: str = BATCH_COLUMN) -> DataFrame:
    """Current table of a changelog: per key, the row of the greatest ``order``.

    ``max_by`` pre-aggregates in every task, so a key updated in many batches
    costs one partial row per task before the shuffle.
    """
    values = [c for c in changelog.columns if c not in keys and c != order]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def _completed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern that Spark has written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def _newer_batches(spark: SparkSession, folder: str, table: DataFrame) -> DataFrame:
    """Batches written after the newest one in ``table``, found by their numbers, without a list of all."""
    paths, batch = [], _last_batch(table) + 1
    while _completed(spark, batch_path(folder, batch)):
        paths.append(batch_path(folder, batch))
        batch += 1
    if not paths:
        return table.limit(0)
    return spark.read.schema(table.schema).option("basePath", folder).parquet(*paths)


BatchSink = Callable[[DataFrame, int], None]


def kafka_sink(servers: str, topic: str) -> BatchSink:
    """A ``foreachBatch`` function sending ``key``/``value`` records to Kafka.

    Needs the Spark Kafka connector. Kafka has no idempotent overwrite, so a
    batch replayed after a failure is sent again (at-least-once); consumers
    of a changelog keep the latest value per key, which makes that harmless.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    return write


def as_sink(target: str | BatchSink) -> BatchSink:
    """A folder path becomes :func:`batch_writer`; a function is used as is."""
    return batch_writer(target) if isinstance(target, str) else target


def _last_batch(table: DataFrame) -> int:
    """Newest batch id in a table; -1, which comes before every batch, if it is empty."""
    return table.agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(-1))).first()[0]


def _log(spark: SparkSession, folder: str, snapshot_dir: str | None, schema: str | None) -> DataFrame:
    """A snapshot and the batches after it, or all batches without one."""
    if not snapshot_dir:
        return read_batches(spark, folder, schema)
    base = spark.read.parquet(snapshot_dir)
    return base.unionByName(_newer_batches(spark, folder, base))


def snapshot_latest(spark: SparkSession, folder: str, keys: Sequence[str], snapshot_dir: str,
                    schema: str | None = None, previous: str | None = None) -> int:
    """Write the current table of a changelog folder as a snapshot.

    The snapshot holds, per key, the latest row and the batch it came from,
    up to the newest batch present when it is taken; that batch id is
    returned. With ``previous`` (an earlier snapshot) only batches after it
    are read. Later readers combine the snapshot with newer batches through
    :func:`read_latest`, so the number of folders read stays small however
    long the job runs. Nothing is deleted: old batch folders can be removed
    by whoever owns them once a snapshot covers them.
    """
    log = _log(spark, folder, previous, schema)
    upto = _last_batch(log)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, BATCH_COLUMN), F.col(BATCH_COLUMN)).alias("_latest"))
    (latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*values, BATCH_COLUMN]])
     .write.mode("overwrite").parquet(snapshot_dir))
    return upto


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str], snapshot_dir: str | None = None,
                schema: str | None = None) -> DataFrame:
    """Current table of a changelog folder, starting from a snapshot if given."""
    return latest_rows(_log(spark, folder, snapshot_dir, schema), keys)


def append_new(df: DataFrame, folder: str) -> None:
    """Append those rows to a folder that it does not have yet, so that a rerun adds nothing.

    Rows are compared in all columns, which must not be null.
    """
    if _completed(df.sparkSession, folder):
        df = df.join(df.sparkSession.read.schema(df.schema).parquet(folder), df.columns, "left_anti")
    df.write.mode("append").parquet(folder)


def _newest_snapshot(spark: SparkSession, folder: str) -> str | None:
    snapshots = _completed(spark, f"{folder.rstrip('/')}/snapshots/upto=*")
    return max(snapshots, key=lambda path: int(path.rpartition("=")[2]), default=None)


def upsert_sink(folder: str, keys: Sequence[str], every: int = 50) -> BatchSink:
    """A ``foreachBatch`` function that keeps a table of the latest row per key.

    Each batch is written to its own folder, and every ``every`` batches the
    table so far goes to a new snapshot. Readers (:func:`read_upserted`) turn
    to a snapshot once it is complete, so they never see half of one. A batch
    that is replayed replaces its own rows only, and a complete snapshot is
    not written again.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch(df, folder, batch_id)
        snapshot = f"{folder.rstrip('/')}/snapshots/upto={batch_id}"
        if (batch_id + 1) % every == 0 and not _completed(spark, snapshot):
            snapshot_latest(spark, folder, keys, snapshot, previous=_newest_snapshot(spark, folder))
    return write


def read_upserted(spark: SparkSession, folder: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The table that :func:`upsert_sink` keeps: its newest snapshot and the few batches after it."""
    return read_latest(spark, folder, keys, _newest_snapshot(spark, folder), schema)
