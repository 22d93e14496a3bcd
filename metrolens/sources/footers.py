"""Layouts of Parquet files, read from their footers in parallel tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

#: Footers that one task reads.
FILES_PER_TASK = 200


def _footer(uri: str) -> tuple[str, int, list[str], str]:
    """Location, rows, column names and layout of a file; ``s3a`` is the cluster's name for ``s3``."""
    system, inner = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    footer = pq.read_metadata(inner, filesystem=system)
    leaves = (footer.schema.column(i) for i in range(len(footer.schema)))
    layout = "; ".join(f"{leaf.path} {leaf.physical_type} {leaf.logical_type}" for leaf in leaves)
    return uri, footer.num_rows, footer.schema.to_arrow_schema().names, layout


def file_layouts(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``file``, ``rows``, ``columns`` and ``layout`` of every file; only footers are read.

    ``files`` are locations as ``DataFrame.inputFiles`` gives them, in a file
    system that ``pyarrow`` knows. Files of equal ``layout`` have the same
    columns, spelled alike, of the same types.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(_footer, batch["file"]), columns=["file", "rows", "columns", "layout"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
    return listed.mapInPandas(read, "file string, rows long, columns array<string>, layout string")
