"""Where jobs keep the tables and files they write.

Jobs write only under the shared folder that the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so reruns and
concurrent jobs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the named job."""
    return f"{shared_dir(spark)}/trafficlens/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/trafficlens/rdd-checkpoints")
