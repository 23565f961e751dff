"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC everywhere (stored timestamps are UTC) and
# adaptive execution, which re-plans joins and shuffles from runtime sizes
# (broadcasting a side only when its measured size is under the threshold,
# splitting skewed partitions and coalescing small ones).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for large clusters (hundreds of executors, tens of terabytes per scan).
# Scans split files into 256 MiB tasks; shuffles start wide and adaptive execution
# coalesces them towards 256 MiB partitions, so the same jobs run small inputs in
# few tasks and 100 TB inputs without oversized partitions; a skewed partition is
# split once it is 4x the median and over 512 MiB; broadcasts stay under 64 MiB
# of measured size.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "optlake",
                  shuffle_partitions: int | None = None, cluster: bool = False, **extra: str) -> SparkSession:
    """Create or reuse a session with the package's defaults.

    ``cluster=True`` adds the large-cluster sizing of ``CLUSTER_SETTINGS``;
    ``shuffle_partitions`` and ``extra`` settings override both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if cluster:
        settings.update(CLUSTER_SETTINGS)
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only when
    neither is set and the session runs in local mode, as in tests, a private
    folder is created and registered; on a cluster that is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="optlake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder below the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/optlake/{name}-{uuid.uuid4().hex[:12]}"
