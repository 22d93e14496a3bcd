"""Ingest planning: which monthly trip files exist, which are wanted, which are still missing.

Months are read from crawled listing pages as the links
``yellow_tripdata_YYYY-MM.parquet`` they contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A monthly yellow-taxi file link; group 1 is the YYYY-MM month.
MONTH_FILE_PATTERN = r"yellow_tripdata_(\d{4}-\d{2})\.parquet"
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def available_months(pages: DataFrame, html: str = "html", pattern: str = MONTH_FILE_PATTERN) -> DataFrame:
    """Distinct ``month`` ('YYYY-MM') linked from any page, with its first day ``month_start``.

    Matching is exact and case-sensitive; months outside 01..12 are left out.
    An empty result is valid.
    """
    found = pages.select(F.explode(F.regexp_extract_all(F.col(html), F.lit(pattern), 1)).alias("month"))
    valid = found.filter(F.substring("month", 6, 2).cast("int").between(1, 12))
    return valid.distinct().select(
        "month", F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("month_start")
    )


def latest_months(months: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` greatest months (all if fewer), numbered 1 .. n from oldest to newest."""
    top = months.select("month").orderBy(F.col("month").desc()).limit(n)
    return top.select("month", F.row_number().over(Window.orderBy("month")).cast("int").alias("position"))


def pending_files(chosen: DataFrame, trips: DataFrame, base_url: str, landed_column: str = "source_month") -> DataFrame:
    """Chosen months with no trips row landed yet, with the file name and download address.

    The trips side is reduced to its distinct months (partial aggregation per
    task) before the anti join, so only a handful of rows shuffle.
    """
    landed = trips.select(F.col(landed_column).alias("month")).filter(F.col("month").isNotNull()).distinct()
    missing = chosen.select("month").join(landed, "month", "left_anti")
    file_name = F.concat(F.lit(FILE_PREFIX), F.col("month"), F.lit(FILE_SUFFIX))
    return missing.select("month", file_name.alias("file_name"), F.concat(F.lit(base_url), file_name).alias("url"))
