"""Shared scratch space for jobs that write intermediate or output tables.

On a cluster, every executor must see the same folder, so jobs write under the
session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). Only a local-mode session without that
setting gets a private temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; local sessions without one get a temporary one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearcopy-checkpoints-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared scratch space."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
