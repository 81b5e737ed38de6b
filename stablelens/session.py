"""Where jobs keep the tables they write: the cluster's shared checkpoint folder.

Jobs that publish marts, stage tables, export files or keep stream state write
below ``spark.checkpoint.dir``, which a cluster points at shared storage. The
folder is read from the session; only a local-mode session without one gets a
folder of its own, so no cluster job writes to a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FOLDERS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, also set as the context's checkpoint directory.

    The folder is ``spark.checkpoint.dir``. On a cluster it must be set to a
    shared folder; none is invented there. A local-mode session runs every
    task on this machine, so when it has none, one folder is made for the
    application and used for its whole life.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = _LOCAL_FOLDERS.get(sc.applicationId)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
            )
        found = tempfile.mkdtemp(prefix="stablelens-checkpoint-")
        _LOCAL_FOLDERS[sc.applicationId] = found
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one job, below the checkpoint folder.

    A job reuses its folder across runs, so published tables and stream state
    survive restarts.
    """
    return f"{checkpoint_dir(spark)}/stablelens/{job}"


def run_id() -> str:
    """A new, time-sortable id for one run: UTC time, then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
