"""Stored tables of which single parts, such as the rows of a date, are replaced at once.

Every change writes the new rows of its parts to a folder of its own and then
notes, in one file, which parts these are. Readers take each part from the
newest change noted for it. A change that is stopped halfway is not noted, so
readers keep the version before it, and parts that no change names keep their
files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.sources.tables import exists


class PartTable:
    """A table at ``path`` whose parts are told apart by column ``part``.

    ``schema`` lists its columns. With ``folders``, each part has a folder of
    its own, which suits a moderate number of parts. One job writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, part: str, schema: str, folders: bool = True):
        self.spark, self.path, self.part, self.schema, self.folders = spark, path, part, schema, folders
        self.columns = spark.createDataFrame([], schema).columns

    def notes(self) -> DataFrame:
        """Which parts each change replaced: the part, ``change``, its ``number`` from 1, ``covers`` and the change ``before``."""
        if exists(self.spark, f"{self.path}/notes"):
            notes = self.spark.read.parquet(f"{self.path}/notes")
        else:
            kind = self.spark.createDataFrame([], self.schema).schema[self.part].dataType.simpleString()
            notes = self.spark.createDataFrame([], f"{self.part} {kind}, change string, number long, covers long")
        return notes.withColumn("before", F.lag("change").over(Window.partitionBy(self.part).orderBy("number")))

    def newest(self, column: str = "number") -> int:
        """The largest ``number`` or ``covers`` noted so far, 0 without any."""
        return self.notes().agg(F.max(column)).first()[0] or 0

    def versions(self) -> DataFrame:
        """Rows of all changes with their ``change``, replaced ones included."""
        if not exists(self.spark, f"{self.path}/notes"):
            return self.spark.createDataFrame([], f"{self.schema}, change string")
        return self.spark.read.schema(f"{self.schema}, change string").parquet(f"{self.path}/rows")

    def rows(self, upto: int | None = None) -> DataFrame:
        """Present rows, or those after change ``upto``."""
        notes = self.notes() if upto is None else self.notes().where(F.col("number") <= upto)
        present = notes.groupBy(self.part).agg(F.max_by("change", "number").alias("change"))
        return self.versions().join(present, [self.part, "change"], "left_semi").select(*self.columns)

    def replace(self, rows: DataFrame, parts: DataFrame, covers: int | None = None) -> None:
        """Put ``rows`` in place of all present rows of ``parts``; a part without new rows becomes empty.

        ``covers`` is noted with the change: how far it takes in some source.
        """
        change, number = f"change-{uuid.uuid4().hex}", self.newest() + 1
        writer = rows.select(*self.columns).hint("rebalance", self.part).write
        (writer.partitionBy(self.part) if self.folders else writer).parquet(f"{self.path}/rows/change={change}")
        noted = parts.select(self.part).distinct().select(
            self.part, F.lit(change).alias("change"), F.lit(number).cast("long").alias("number"), F.lit(covers).cast("long").alias("covers")
        )
        noted.coalesce(1).write.mode("append").parquet(f"{self.path}/notes")
