"""Where jobs put the tables they write.

Written tables go below the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster names for every executor. Each run
takes a fresh sub-folder, so a job never overwrites or removes a path it did
not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would not be visible to other executors,
    so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stilecount-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/stilecount-runs/{job}-{uuid.uuid4().hex[:12]}"
