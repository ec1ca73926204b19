"""Session settings and the shared work folder for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE coalesces small shuffles and splits
#: skewed partitions; the session zone is pinned so that timestamps render the
#: same everywhere (the column functions themselves do not depend on it).
#: State lives in RocksDB (on local disk, checkpointed as changelogs) so that
#: dedupe and window state can outgrow memory. No-data micro-batches stay on:
#: they carry an advanced watermark into the checkpoint, so a job stopped
#: right after a batch still drops expired rows when it restarts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "plantpulse",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sink tables and lineage cuts.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set to a
    folder every executor can reach; only a local-mode session without it gets
    a folder of its own, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_cores(spark: SparkSession) -> int | None:
    """Cores the session can run tasks on (None when not available).

    Used as the number of state partitions of the runs in
    :mod:`plantpulse.plans.jobs`: state partitions should follow the
    cluster's parallelism rather than the shuffle default of 200.
    """
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None
