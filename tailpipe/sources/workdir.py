"""Where jobs put the tables they write when the caller names no location.

Stage tables must live on storage every executor and the driver share.  The
cluster names such a folder in ``spark.checkpoint.dir``; jobs read it from the
session.  Only a local-mode session without that setting gets a fresh
temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailpipe-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/tailpipe/{name}-{uuid.uuid4().hex[:12]}"
