"""Session settings and the shared work folder used for written results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects; callers may add their own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, driver_memory: str | None = None, **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    What isn't given stays as spark-submit or the cluster set it. Size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName("relgate")
    if master:
        builder = builder.master(master)
    given = {"spark.sql.shuffle.partitions": shuffle_partitions, "spark.driver.memory": driver_memory}
    settings = DEFAULT_CONF | {k: str(v) for k, v in given.items() if v is not None} | conf
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor must be able to reach it, so a machine-local folder is wrong.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/relgate/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` the work root when the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/relgate/rdd-checkpoints")
