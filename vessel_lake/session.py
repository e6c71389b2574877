"""Session settings the jobs rely on and the shared folder they write scratch tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All report and arrival times are UTC; calendar functions follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and a job refuses to start
    without it. Only a local session, where one machine does all the work, gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="vessel-lake-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/vessel_lake/{name}-{uuid.uuid4().hex[:12]}"


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are tuned for: adaptive execution with skew handling, UTC."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
