"""Jobs over the raw health-check topic (``healthchecks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.times import as_date, local_date, parse_wire_timestamp
from plantpulse.operators import health as ops
from plantpulse.operators.windows import window_start_ms
from plantpulse.sources.topics import distinct_records, read_topic, table_path

AS_OF = "2024-02-01"
ZONE = "UTC"

#: DuckDB statement of a strict health-check decode: one row per record with
#: the first reject reason (null when valid), the lastStartedAt text and the
#: decoded fields. Shared by the statements below.
HEALTH_DECODE_CTE = r"""
rec AS (SELECT DISTINCT partition, "offset", "timestamp", key, value FROM healthchecks),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                  AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc
  FROM rec),
t AS (
  SELECT *,
    json_type(doc, '$.event') AS t_event, json_type(doc, '$.factory') AS t_factory,
    json_type(doc, '$.serial') AS t_serial, json_type(doc, '$.type') AS t_type,
    json_type(doc, '$.status') AS t_status, json_type(doc, '$.lastStartedAt') AS t_started,
    json_type(doc, '$.temperature') AS t_temp, json_type(doc, '$.ipAddress') AS t_ip,
    CASE WHEN json_type(doc, '$.lastStartedAt') = 'VARCHAR'
         THEN json_extract_string(doc, '$.lastStartedAt') END AS txt
  FROM j),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
          AND (substr(txt, 24) = 'Z'
               OR (CAST(substr(txt, 28, 2) AS INT) <= 59
                   AND CAST(substr(txt, 25, 2) AS INT) * 60 + CAST(substr(txt, 28, 2) AS INT) <= 1080))
         THEN try_strptime(substr(txt, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS local_ts,
    CASE WHEN substr(txt, 24) = 'Z' THEN 0
         ELSE (CASE WHEN substr(txt, 24, 1) = '-' THEN -1 ELSE 1 END)
              * (TRY_CAST(substr(txt, 25, 2) AS INT) * 60 + TRY_CAST(substr(txt, 28, 2) AS INT)) END AS off_min
  FROM t),
c AS (
  SELECT partition, "offset", "timestamp", key, value, txt,
    CASE
      WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
      WHEN doc IS NULL THEN 'not_object'
      WHEN coalesce(t_event, 'NULL') = 'NULL' OR coalesce(t_factory, 'NULL') = 'NULL'
        OR coalesce(t_serial, 'NULL') = 'NULL' OR coalesce(t_type, 'NULL') = 'NULL'
        OR coalesce(t_status, 'NULL') = 'NULL' OR coalesce(t_started, 'NULL') = 'NULL'
        OR coalesce(t_temp, 'NULL') = 'NULL' OR coalesce(t_ip, 'NULL') = 'NULL' THEN 'missing'
      WHEN t_temp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_event NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_factory NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_serial NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_status NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_ip NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_type'
      WHEN local_ts IS NULL THEN 'bad_time'
    END AS reason,
    json_extract_string(doc, '$.event') AS event, json_extract_string(doc, '$.factory') AS factory,
    json_extract_string(doc, '$.serial') AS serial, json_extract_string(doc, '$.type') AS type,
    json_extract_string(doc, '$.status') AS status,
    local_ts - to_minutes(off_min) AS "lastStartedAt",
    CAST(TRY_CAST(json_extract_string(doc, '$.temperature') AS DOUBLE) AS FLOAT) AS temperature,
    json_extract_string(doc, '$.ipAddress') AS "ipAddress"
  FROM p),
valid AS (SELECT * FROM c WHERE reason IS NULL)
"""


def _sql(body: str) -> str:
    return "WITH " + HEALTH_DECODE_CTE.strip() + "\n" + body


def health_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw health-check topic of a data folder."""
    return read_topic(spark, table_path(data_dir, "healthchecks"))


#: Distinct records of the topic, columns as stored.
READ_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", key, value
FROM healthchecks
"""


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic dump with the envelope schema, each record once."""
    return distinct_records(health_records(spark, data_dir))


VALIDATE_HEALTH_SQL = _sql('SELECT partition, "offset", reason IS NULL AS ok FROM c')


def validate_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each record valid when its value decodes in full."""
    return ops.validate_health(health_records(spark, data_dir))


HEALTH_REJECTS_SQL = _sql('SELECT partition, "offset", value, reason FROM c WHERE reason IS NOT NULL')


def health_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records with the first reason that rejects each."""
    return ops.health_rejects(health_records(spark, data_dir))


DECODE_HEALTH_SQL = _sql("""
SELECT partition, "offset", key, event, factory, serial, type, status,
       "lastStartedAt", temperature, "ipAddress"
FROM valid""")


def decode_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of valid records, keeping the record key."""
    return ops.decode_health(health_records(spark, data_dir))


PARSE_TIMESTAMPS_SQL = _sql("""
SELECT partition, "offset", txt AS text, local_ts - to_minutes(off_min) AS instant
FROM p WHERE txt IS NOT NULL""")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lastStartedAt`` texts read strictly as instants (null when malformed)."""
    times = ops.wire_times(health_records(spark, data_dir))
    return times.select("partition", "offset", "text", parse_wire_timestamp("text").alias("instant"))


HEALTH_WINDOW_COUNT_SQL = """
SELECT ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) - ((((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) % 10000) + 10000) % 10000 AS window_start_ms,
       count(*) AS count
FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM healthchecks)
GROUP BY 1
"""


def health_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 10-second window of record time, valid or not."""
    recs = distinct_records(health_records(spark, data_dir))
    return recs.groupBy(window_start_ms("timestamp").alias("window_start_ms")).count()


SERIAL_WINDOW_COUNT_SQL = _sql("""
SELECT serial, ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) - ((((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) % 10000) + 10000) % 10000 AS window_start_ms,
       count(*) AS count
FROM valid GROUP BY 1, 2""")


def serial_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid health checks per serial and 10-second window of record time."""
    decoded = ops.decode_health(health_records(spark, data_dir), extra=("timestamp",))
    return decoded.groupBy("serial", window_start_ms("timestamp").alias("window_start_ms")).count()


RESTART_LOG_SQL = _sql("""
SELECT serial, "lastStartedAt" AS started_at,
       timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen,
       count(*) AS records
FROM valid GROUP BY 1, 2""")


def restart_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's distinct start instants with first and last report."""
    decoded = ops.decode_health(health_records(spark, data_dir), extra=("timestamp",))
    return ops.restart_log(decoded)


SERIAL_STATUS_CHANGES_SQL = _sql("""
, o AS (SELECT serial, status, "timestamp", partition, "offset",
               lag(status) OVER (PARTITION BY serial ORDER BY "timestamp", partition, "offset") AS before
        FROM valid)
SELECT serial, timezone('UTC', "timestamp") AS changed_at, before AS from_status, status AS to_status,
       partition, "offset"
FROM o WHERE before <> status""")


def serial_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's status changes in record-time order, to see start and stop cycles."""
    return ops.status_changes(ops.decode_health(health_records(spark, data_dir), extra=("timestamp",)))


def approx_serials_per_hour(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct serials and exact valid records per hour of record time.

    Each task builds a DataSketches HLL sketch per hour and the sketches are
    merged after the shuffle, so an hour's state is a few KB whatever its
    size. Serials are hashed first, since the sketch skips empty text. For small hours the sketch keeps exact coupons (no register
    collisions); with ``lg_config_k=14`` the relative standard error of large
    estimates is about 0.8%.
    """
    decoded = ops.decode_health(health_records(spark, data_dir), extra=("timestamp",))
    return (decoded.groupBy(window_start_ms("timestamp", 3_600_000).alias("window_start_ms"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("serial"), lg_config_k)).cast("double").alias("serials"),
                 F.count(F.lit(1)).alias("records")))


#: Exact distinct serials per hour; the estimate must lie within 5% of it.
SERIALS_PER_HOUR_SQL = _sql("""
SELECT ((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) - ((((epoch_us("timestamp") - ((epoch_us("timestamp") % 1000) + 1000) % 1000) // 1000) % 3600000) + 3600000) % 3600000 AS window_start_ms,
       CAST(count(DISTINCT serial) AS DOUBLE) AS serials, count(*) AS records
FROM valid GROUP BY 1""")


def approx_uptime_quantiles(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                            zone: str = ZONE, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90 and p99 of total uptime days per machine type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; its
    rank error is at most ``records / accuracy`` (0.1% by default). There
    are only a few machine types, so each type's final merge combines one
    partial sketch per task; the sketch size grows with ``accuracy``, which
    is therefore kept no larger than the bound needs.
    """
    decoded = ops.decode_health(health_records(spark, data_dir), extra=())
    days = F.datediff(as_date(as_of), local_date("lastStartedAt", zone))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (decoded.groupBy("type").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("type", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


#: Exact quantiles at rank ceil(q * records); estimates must lie within 1% rank.
UPTIME_QUANTILES_SQL = _sql("""
, d AS (SELECT type, DATE '2024-02-01' - CAST("lastStartedAt" AS DATE) AS total_days FROM valid),
r AS (SELECT type, total_days, row_number() OVER (PARTITION BY type ORDER BY total_days) AS rk,
             count(*) OVER (PARTITION BY type) AS n FROM d)
SELECT type, max(n) AS records,
       max(CASE WHEN rk = CAST(ceil(0.5 * n) AS BIGINT) THEN total_days END) AS p50,
       max(CASE WHEN rk = CAST(ceil(0.9 * n) AS BIGINT) THEN total_days END) AS p90,
       max(CASE WHEN rk = CAST(ceil(0.99 * n) AS BIGINT) THEN total_days END) AS p99
FROM r GROUP BY type""")


#: Rejected records per UTC day of record time and first reject reason.
REJECT_REASONS_DAILY_SQL = _sql("""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS record_date, reason, count(*) AS records
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2""")


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected health checks per UTC day and first reason, to watch producer quality.

    Each task pre-aggregates its (day, reason) counts, so only a few rows per
    task cross the shuffle after the record dedupe.
    """
    records = health_records(spark, data_dir)
    rejected = ops.unique_checked(records, ["partition", "offset", "timestamp", "reason"])
    return (rejected.where(F.col("reason").isNotNull())
            .groupBy(local_date("timestamp", "UTC").alias("record_date"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))
