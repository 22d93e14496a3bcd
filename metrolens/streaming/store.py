"""Keyed Parquet stores that streaming jobs keep current.

A store is a log: every micro-batch adds the full new rows of the keys it
changed, in a folder named by its batch id, and the newest batch of a key
holds its present rows. Nothing stored is ever changed in place, so a job can
be stopped at any point: the micro-batch at work runs again under the same id
and writes its own folder anew.

``compact`` writes the present rows to a new folder and notes it last; readers
then start from there and read later batches only.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.sources.tables import exists

BATCH = "batch_id"


def add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the new rows of every key that a micro-batch changed."""
    rows.write.mode("overwrite").parquet(f"{path}/batches/{BATCH}={batch_id}")


def _newest(spark: SparkSession, path: str, key: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Newest rows of every key, of those stored ``before`` a batch, with their batch; None when nothing was stored."""
    if not exists(spark, f"{path}/batches"):
        return None
    rows = spark.read.parquet(f"{path}/batches").withColumn(BATCH, F.col(BATCH).cast("long"))
    if exists(spark, f"{path}/compacted"):
        last = spark.read.parquet(f"{path}/compacted").agg(F.max_by(F.struct("upto", "folder"), "upto")).first()[0]
        rows = spark.read.parquet(f"{path}/{last['folder']}").unionByName(rows.where(F.col(BATCH) > last["upto"]))
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    newest = F.max(BATCH).over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest")


def read_store(spark: SparkSession, path: str, key: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Present rows of every key, or None when nothing was stored yet; a null in a key is a value like any other.

    With ``before``, the rows as they were when that micro-batch began.
    """
    rows = _newest(spark, path, key, before)
    return None if rows is None else rows.drop(BATCH)


def compact(spark: SparkSession, path: str, key: Sequence[str]) -> None:
    """Gather the present rows in one new folder, from which readers start.

    Run it between micro-batches. Folders of earlier batches are no longer read
    afterwards and may be removed by whoever runs the store.
    """
    rows = _newest(spark, path, key)
    if rows is None:
        return
    folder = f"compact-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    upto = spark.read.parquet(f"{path}/{folder}").agg(F.max(BATCH)).first()[0]
    if upto is not None:
        noted = spark.createDataFrame([(upto, folder)], "upto long, folder string")
        noted.coalesce(1).write.mode("append").parquet(f"{path}/compacted")
