"""Encoding typed health checks gives records that validate and decode back."""

import datetime as dt

from pyspark.sql import functions as F

from plantpulse.functions.health import HEALTH_FIELDS
from plantpulse.operators.health import checked_records, encode_health_values
from tests.support import data_dir


def test_encode_round_trip(spark):
    checks = spark.read.parquet(f"{data_dir('odd')}/machine_checks.parquet")
    encoded = encode_health_values(checks, "UTC")
    complete = checks.where(" AND ".join(f"`{f}` IS NOT NULL" for f in HEALTH_FIELDS))
    assert encoded.where("value IS NULL").count() == checks.count() - complete.count()
    records = encoded.where("value IS NOT NULL").select(
        F.lit(0).alias("partition"), F.col("check_id").alias("offset"), "value")
    back = checked_records(records)
    assert back.where("reason IS NOT NULL").count() == 0
    original = complete.select("check_id", *[F.col(f) for f in HEALTH_FIELDS if f != "lastStartedAt"],
                               F.timestamp_millis(F.unix_millis("lastStartedAt")).alias("lastStartedAt"))
    decoded = back.select(F.col("offset").alias("check_id"), *HEALTH_FIELDS)
    diff = original.select(*decoded.columns).exceptAll(decoded)
    assert diff.count() == 0


def test_encoded_json_read_by_python_gives_the_row(spark):
    import json
    import math
    checks = spark.read.parquet(f"{data_dir('odd')}/machine_checks.parquet")
    rows = encode_health_values(checks, "UTC").join(
        checks.select("check_id", *HEALTH_FIELDS, F.unix_millis("lastStartedAt").alias("ms")), "check_id").collect()
    for r in rows:
        if r["value"] is None:
            assert any(r[f] is None for f in HEALTH_FIELDS)
            continue
        doc = json.loads(r["value"])
        assert sorted(doc) == sorted(HEALTH_FIELDS)
        for f in ("event", "factory", "serial", "type", "status", "ipAddress"):
            assert doc[f] == r[f]
        assert math.isclose(doc["temperature"], r["temperature"], rel_tol=1e-7)
        ms = r["ms"]
        stamp = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        assert doc["lastStartedAt"] == stamp.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}Z"
