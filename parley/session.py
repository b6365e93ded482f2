"""Session settings and the shared working folder.

Jobs that write intermediate tables, outputs or streaming checkpoints place them
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every moderation job benefits from: adaptive execution re-plans joins
# and partition counts from measured sizes, and splits skewed join partitions
# (one author may write a large share of all messages).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The ban table is measured at run time; broadcast it up to this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Ban and retry state can outgrow executor memory; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Let Spark remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "parley",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that all "
            "executors can reach before running jobs that write work tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/parley-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to ``spark.checkpoint.dir`` and continue from the written copy.

    The rows are persisted first so that computing them and writing the
    checkpoint share one pass (a reliable checkpoint otherwise computes them a
    second time); the persisted copy is released once the checkpoint exists.
    Losing an executor later costs nothing: the checkpoint is on shared storage.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
