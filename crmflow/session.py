"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Variant parsing must accept repeated JSON keys
# (the last one wins), and AQE re-plans joins and splits skewed partitions.
JOB_CONF: dict[str, str] = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}

def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in JOB_CONF to the session and point checkpoints at
    the shared folder (see ``shared_dir``)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a private folder of its own; on a cluster the setting must be
    given, since a machine-local folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="crmflow-")
    sc.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/crmflow/{name}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
