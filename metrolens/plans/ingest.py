"""Ingest planning reports over the crawled ``listing_pages`` and the landed ``trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import ingest
from metrolens.sources import schemas, tables

BASE_URL = "https://files.example.net/trip-data/"


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, "listing_pages")
    return tables.conform(tables.read_parquet(spark, path), schemas.LISTING_COLUMNS)


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.available_months(load_pages(spark, data_dir))


def latest_months(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return ingest.latest_months(available_months(spark, data_dir), n)


def pending_month_files(spark: SparkSession, data_dir: str, n: int = 6, base_url: str = BASE_URL) -> DataFrame:
    trips = tables.read_parquet(spark, tables.table_path(data_dir, "trips"))
    return ingest.pending_files(latest_months(spark, data_dir, n), trips, base_url)


def load_reference_files(spark: SparkSession, zone_lookup: str, zone_centroids: str, store: str) -> DataFrame:
    """Load the zone lookup and the centroids from their CSV files and store what was read.

    Malformed lines go to a folder of their own under ``store``. Returns all
    records by ``file``; a malformed line has nulls in all other columns.
    """
    zones = tables.read_zone_lookup(spark, zone_lookup).withColumn("file", F.lit("zone_lookup"))
    places = tables.read_centroids(spark, zone_centroids).withColumn("file", F.lit("zone_centroids"))
    read = zones.unionByName(places.withColumnRenamed("PU_zone", "Zone"), allowMissingColumns=True)
    columns = ["file", "LocationID", "Borough", "Zone", "service_zone", "lat", "lon", tables.BAD_LINE]
    split = read.select(*columns, F.col(tables.BAD_LINE).isNotNull().alias("malformed"))
    tables.write_parquet(split, store, partition_by=["malformed"])
    return spark.read.schema(split.schema).parquet(store).select(*columns)


_MONTHS = (
    "SELECT DISTINCT m AS month FROM (SELECT unnest(regexp_extract_all(html, 'yellow_tripdata_(\\d{4}-\\d{2})\\.parquet', 1)) AS m "
    "FROM listing_pages) WHERE CAST(substr(m, 6, 2) AS INTEGER) BETWEEN 1 AND 12"
)

# Distinct linked months.
AVAILABLE_MONTHS_SQL = f"SELECT month, CAST(month || '-01' AS DATE) AS month_start FROM ({_MONTHS})"

# The six latest months, oldest first.
LATEST_MONTHS_SQL = (
    f"SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position FROM "
    f"(SELECT month FROM ({_MONTHS}) ORDER BY month DESC LIMIT 6)"
)

# Chosen months not yet landed.
PENDING_MONTH_FILES_SQL = (
    f"SELECT month, 'yellow_tripdata_' || month || '.parquet' AS file_name, "
    f"'{BASE_URL}' || 'yellow_tripdata_' || month || '.parquet' AS url FROM ({LATEST_MONTHS_SQL}) "
    "WHERE month NOT IN (SELECT source_month FROM trips WHERE source_month IS NOT NULL)"
)
