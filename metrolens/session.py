"""Helpers that read cluster settings from an existing SparkSession.

Operators never create a session. Jobs that must store intermediate tables or
cut lineage use the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Raises ``ValueError`` when the setting is missing: a folder picked here
    could be local to one machine, and other executors would not see its files.
    """
    value = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs store their tables and models."""
    return f"{shared_root(spark)}/metrolens-store"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
