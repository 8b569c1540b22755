"""Session settings and shared working folders.

Jobs that persist intermediate results (stream checkpoints, stored batch views, bucketed tables,
rewritten files) put them under the cluster's shared checkpoint folder, which the session names
in ``spark.checkpoint.dir`` or through ``SparkContext.setCheckpointDir``. Nothing here falls back
to a machine-local temporary folder: on a cluster that folder would not be visible to executors
or survive the loss of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Times in the inputs are UTC; text times are read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC session zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder. Raises when neither is
    set, since a job cannot pick a safe shared location by itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/brook/{job}/{uuid.uuid4().hex}"
