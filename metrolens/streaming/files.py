"""File-stream readers for table paths that may be a folder of files or one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(
    spark: SparkSession,
    path: str,
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``.

    A folder (or glob) is watched for new files. A single file cannot be a
    stream source by itself, so its folder is watched with a filter on the
    file's name. The schema defaults to the one in the present files' footers.
    """
    bare = path.rstrip("/")
    present = spark.read.parquet(bare)
    if schema is None:
        schema = present.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = bare.rsplit("/", 1)[-1]
    files = present.inputFiles()
    if "*" not in bare and len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(bare.rsplit("/", 1)[0] or "/")
    return reader.parquet(bare)
