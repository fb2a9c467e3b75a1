"""Where jobs keep what they write: stored tables, reports and stream checkpoints.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
so a lost executor or a restarted driver finds the same files.  The setting is read
from the session.  Only a local-mode session without the setting gets a fresh
folder of its own (as in tests); a cluster session without it is refused, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's stored tables and checkpoints."""
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; point it at a folder shared by all executors "
            "(for example an object-store or HDFS path)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: it needs the context's checkpoint dir."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def job_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable location for one job over one set of inputs.

    Re-running the job on the same inputs lands on the same path, which is what makes
    the stored tables overwrite rather than pile up and lets streams resume.
    """
    keys = [p if "://" in p else os.path.abspath(p) for p in inputs]
    digest = hashlib.sha1("\0".join(keys).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/forumlens/{job}/{digest}"
