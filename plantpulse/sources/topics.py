"""Topics as Parquet folders (offline) or Kafka (online).

A topic record travels in an *envelope*: ``partition``, ``offset``, record
``timestamp`` and string ``key`` and ``value``. A record is identified by
``(partition, offset)``; a replayed copy of a record is identical in every
column, so removing copies is a dedupe on that pair.

Paths may name a folder of Parquet files or a single Parquet file. Streaming
reads of a single file go through its folder with a file-name filter, since
the file stream source only lists folders.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Envelope schema of a topic dump, fixed: nothing is inferred.
ENVELOPE_DDL = "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"

#: Columns of a record as written to a topic folder by a producer.
RECORD_COLUMNS = ("key", "value", "timestamp")

RECORD_ID = ["partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a typed table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_DDL).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, *, single_file: bool | None = None,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                      schema: str = ENVELOPE_DDL) -> DataFrame:
    """Streaming read of a topic folder (or a single Parquet file).

    New files added to the folder are picked up as new input; the checkpoint
    of the consuming query records which files were read.
    """
    if single_file is None:
        single_file = _is_file(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if single_file:
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder of files.

    Asks the Hadoop file system the session uses; where that is not
    reachable (Spark Connect), a ``.parquet`` suffix is taken to mean a file.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isFile())
    except Exception:
        return path.rstrip("/").endswith(".parquet")


def read_kafka(spark: SparkSession, servers: str, topic: str, *, streaming: bool = True,
               starting_offsets: str = "latest") -> DataFrame:
    """Read a Kafka topic into the envelope schema (needs the Kafka connector).

    ``starting_offsets='latest'`` makes a new query skip the backlog; a
    restarted query resumes from its checkpoint whatever this option says.
    """
    reader = spark.readStream if streaming else spark.read
    try:
        raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    except AnalysisException as exc:
        if "kafka" not in str(exc).lower():
            raise
        raise RuntimeError(
            "the Kafka source needs the Spark Kafka connector on the classpath "
            "(package org.apache.spark:spark-sql-kafka-0-10 matching the Spark version)") from exc
    return raw.select(F.col("partition"), F.col("offset"), F.col("timestamp"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def kafka_records(df: DataFrame) -> DataFrame:
    """Shape string records for the Kafka sink (key and value as text)."""
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record ``(partition, offset)``; replayed copies removed.

    Copies are identical in every column, so any of them is the record. The
    records are hash-partitioned on the record id and deduplicated after the
    exchange: one shuffle on a unique key, which spreads evenly whatever the
    skew of the payload, and no map-side partial aggregate (on a unique key
    it would not reduce anything). On a stream the seen keys are kept in the
    state store across batches and restarts.
    """
    return df.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


def drop_replays(records: DataFrame, mode: str = "exact") -> DataFrame:
    """Remove replayed copies from a stream of records.

    ``"exact"`` keeps every seen record id in the state store (exact, state
    grows with the topic). ``"none"`` trusts the source to deliver each
    offset once per query, as the Kafka source does with checkpointed
    offsets. Any other value is a duration such as ``"7 days"``: copies
    arriving within that time after the record time are removed, state older
    than that is dropped, and records stamped further behind the newest
    record time than that are dropped as late.
    """
    if mode == "none":
        return records
    if mode == "exact":
        return records.dropDuplicates(RECORD_ID)
    return records.withWatermark("timestamp", mode).dropDuplicatesWithinWatermark(RECORD_ID)


def stamped(df: DataFrame, ts: Column | None = None) -> DataFrame:
    """Records with a ``timestamp``: the given one, else the current time."""
    if "timestamp" in df.columns and ts is None:
        return df
    return df.withColumn("timestamp", ts if ts is not None else F.current_timestamp())


def write_by_day(records: DataFrame, folder: str) -> None:
    """Write records to a folder one UTC day after the other.

    A stream takes files in the order in which they were written, so it reads
    the folder in the order of record time, to the day. Each day reads only
    those parts of the source that hold its records.
    """
    day = F.window("timestamp", "1 day")
    days = records.groupBy(day.alias("day")).count().select(F.unix_millis("day.start").alias("start")).collect()
    for start in sorted(row["start"] for row in days):
        begin, end = (F.timestamp_millis(F.lit(start + after)) for after in (0, 86_400_000))
        records.where((F.col("timestamp") >= begin) & (F.col("timestamp") < end)).write.mode("append").parquet(folder)


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append records (``key``, ``value``, ``timestamp``) to a topic folder."""
    (stamped(df).select(*[F.col(c) for c in RECORD_COLUMNS])
     .write.mode(mode).parquet(path))
