"""Ledger of landed monthly trip files: what each holds, without reading old files again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.footers import file_layouts
from metrolens.sources.tables import exists, group_by_layout

#: A monthly file, or the folder that Spark writes under its name; group 2 is its month.
MONTHLY_FILE = r"(yellow_tripdata_(\d{4}-\d{2})\.parquet)"
PICKUP = "tpep_pickup_datetime"
SCHEMA = (
    "file_name string, version int, month string, rows long, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
    "columns array<string>, mark long"
)


def _file_name(path: str) -> Column:
    return F.regexp_extract(path, MONTHLY_FILE, 1).alias("file_name")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], SCHEMA)


def extend_ledger(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Add the monthly files under ``folder`` that the ledger at ``path`` lacks, and return the whole ledger.

    A file is told from the one published before under its name by location,
    size and time; only new ones are opened. Each gives one row: its
    ``version`` from 1, ``month``, ``rows``, least and greatest pickup, and
    ``columns`` as spelled in the file, in ascending order. All rows of a run
    are added at once, so a stopped run adds none.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    found = listing.load(folder).select("path", F.xxhash64("path", "length", "modificationTime").alias("mark"))
    marked = found.groupBy(_file_name("path")).agg(F.bit_xor("mark").alias("mark"), F.collect_list("path").alias("paths"))
    known = _stored(spark, path).groupBy("file_name").agg(F.max_by("mark", "version").alias("known"), F.max("version").alias("last"))
    fresh = marked.where("file_name != ''").join(known, "file_name", "left").where(~F.col("mark").eqNullSafe(F.col("known")))
    news = fresh.collect()
    if news:
        files = spark.read.parquet(*(p for row in news for p in row["paths"])).inputFiles()
        footers = file_layouts(spark, files)
        pickups = [
            spark.read.parquet(*paths).select(_file_name("_metadata.file_path"), F.col(PICKUP).cast("timestamp_ntz").alias("pickup"))
            for paths in group_by_layout(footers)
        ]
        spans = reduce(DataFrame.union, pickups).groupBy("file_name").agg(F.min("pickup").alias("first_pickup"), F.max("pickup").alias("last_pickup"))
        held = footers.groupBy(_file_name("file")).agg(F.sum("rows").alias("rows"), F.sort_array(F.max("columns")).alias("columns"))
        versions = [(row["file_name"], (row["last"] or 0) + 1, row["mark"]) for row in news]
        added = (
            spark.createDataFrame(versions, "file_name string, version int, mark long")
            .join(held, "file_name")
            .join(spans, "file_name", "left")
            .withColumn("month", F.regexp_extract("file_name", MONTHLY_FILE, 2))
        )
        added.select(*_stored(spark, path).columns).coalesce(1).write.mode("append").parquet(path)
    return _stored(spark, path).drop("mark")
