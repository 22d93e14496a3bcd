"""Daily ETL: trip features, hourly fact mart and training mart.

Each report function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per table (``trips.parquet``, ``zones.parquet``, ...), and
returns a lazy DataFrame over the whole tables. ``daily_etl_run`` stores the
three datasets in order, each replacing its previous version.

The ``*_SQL`` constants state the same results in plain SQL over tables
named ``trips`` and ``zones`` (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import __version__
from metrolens.operators import marts, trips as trip_ops
from metrolens.session import work_root
from metrolens.sources import tables


def load_trips(spark: SparkSession, data_dir: str, positions: bool = False) -> DataFrame:
    return tables.read_trips(spark, tables.table_path(data_dir, "trips"), positions)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zones(spark, tables.table_path(data_dir, "zones"))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enriched trips: one row per kept raw trip."""
    return trip_ops.build_trip_features(load_trips(spark, data_dir), load_zones(spark, data_dir))


def hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone-level fact mart over all clean trips."""
    return marts.build_hourly_fact(trip_ops.describe_trips(load_trips(spark, data_dir), load_zones(spark, data_dir)))


def training_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly training mart with lag features, full-history rows only."""
    return marts.build_training_mart(hourly_fact(spark, data_dir))


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of the raw trips, as the debug run takes before cleaning."""
    return trip_ops.sample_trips(load_trips(spark, data_dir, positions=True), fraction, seed)


def store_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable storage folder of a job's datasets for one input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/{job}/{digest}"


def trip_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each monthly file by the cleaning rule that rejects them; stores the rejected trips.

    ``share`` is taken of all trips of the file, kept ones included.
    """
    judged = trip_ops.add_rejection_reason(load_trips(spark, data_dir))
    tables.write_parquet(judged.where("reason != 'kept'"), f"{store_folder(spark, 'rejections', data_dir)}/rejected_trips")
    counts = judged.groupBy("source_month", "reason").agg(F.count("*").alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("source_month")))


def write_features(features: DataFrame, path: str) -> DataFrame:
    """Replace the stored features, a folder per pickup date, and read them back.

    Rows of a date are brought together first, in as many tasks as their size
    asks for, so that a date has few files.
    """
    tables.write_parquet(features.hint("rebalance", "pickup_date"), path, partition_by=["pickup_date"])
    stored = features.sparkSession.read.schema(features.schema).parquet(path)
    return stored.select(*features.columns)


def refresh_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the features dataset from all trip files; returns what was stored."""
    return write_features(trip_features(spark, data_dir), f"{store_folder(spark, 'features', data_dir)}/features")


def refresh_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly fact mart from all trip files; returns what was stored."""
    return tables.store(hourly_fact(spark, data_dir), f"{store_folder(spark, 'fact', data_dir)}/fact_trips_agg")


def refresh_training_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the training mart from all trip files; returns what was stored."""
    return tables.store(training_mart(spark, data_dir), f"{store_folder(spark, 'training', data_dir)}/ml_trips_hourly")


def _version_of(spark: SparkSession, *paths: str) -> int:
    """A number that changes with any file at ``paths``; files are listed, not opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return found.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def _current_mart(spark: SparkSession, data_dir: str, name: str, build: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The stored mart ``name`` while it covers the present trip and zone files; built and stored first if not.

    Each version has a folder of its own, noted once it is complete, so a
    stopped build is never read.
    """
    store = f"{store_folder(spark, 'reports', data_dir)}/{__version__}/{name}"
    version = _version_of(spark, tables.table_path(data_dir, "trips"), tables.table_path(data_dir, "zones"))
    noted = None
    if tables.exists(spark, f"{store}/notes"):
        noted = spark.read.parquet(f"{store}/notes").where(F.col("version") == version).agg(F.max("folder")).first()[0]
    if noted is None:
        noted = f"version-{uuid.uuid4().hex}"
        build(spark, data_dir).write.parquet(f"{store}/{noted}")
        note = spark.createDataFrame([(version, noted)], "version long, folder string")
        note.coalesce(1).write.mode("append").parquet(f"{store}/notes")
    return spark.read.parquet(f"{store}/{noted}")


def current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact mart from storage, built anew only after a trip or zone file came, changed or went."""
    return _current_mart(spark, data_dir, "fact_trips_agg", hourly_fact)


def current_training_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mart from storage, kept like ``current_fact`` and built from it."""
    return _current_mart(spark, data_dir, "ml_trips_hourly", lambda *of: marts.build_training_mart(current_fact(*of)))


def run_daily_etl(spark: SparkSession, trips: DataFrame, zones: DataFrame, store: str) -> DataFrame:
    """Rebuild and store features, fact and training mart in order.

    Features are written partitioned by ``pickup_date``; each later step reads
    what the earlier one stored. Every write replaces its dataset whole, so a
    rerun after a stop ends with the same three datasets. Missing input
    columns fail before anything is written.
    """
    features = trip_ops.build_trip_features(trips, zones)
    paths = {name: f"{store}/{name}" for name in ("features", "fact_trips_agg", "ml_trips_hourly")}

    stored_features = write_features(features, paths["features"])
    stored_fact = tables.store(marts.build_hourly_fact(stored_features), paths["fact_trips_agg"])
    tables.write_parquet(marts.build_training_mart(stored_fact), paths["ml_trips_hourly"])

    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled daily refresh over the whole trips table; one row per stored dataset."""
    store = store_folder(spark, "daily-etl", data_dir)
    return run_daily_etl(spark, load_trips(spark, data_dir), load_zones(spark, data_dir), store)


# Clean, enriched trips (one row per kept trip).
TRIP_FEATURES_SQL = """
WITH timed AS (
    SELECT t.*,
           CAST(epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS DOUBLE)
               / 60.0 AS trip_duration_min
    FROM trips t
    WHERE tpep_dropoff_datetime >= tpep_pickup_datetime
), measured AS (
    SELECT *, CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60.0) END AS trip_speed_mph
    FROM timed
), kept AS (
    SELECT * FROM measured
    WHERE trip_duration_min BETWEEN 1 AND 180 AND trip_distance BETWEEN 0.1 AND 80
      AND total_amount BETWEEN 0 AND 500 AND trip_speed_mph BETWEEN 1 AND 80
), named AS (
    SELECT k.*, pz.Borough AS PU_borough, pz.Zone AS PU_zone, pz.service_zone AS PU_service_zone,
           dz.Borough AS DO_borough, dz.Zone AS DO_zone, dz.service_zone AS DO_service_zone
    FROM kept k
    LEFT JOIN zones pz ON k.PULocationID = pz.LocationID
    LEFT JOIN zones dz ON k.DOLocationID = dz.LocationID
), dated AS (
    SELECT *, tpep_pickup_datetime AS pickup_ts, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
           strftime(tpep_pickup_datetime, '%a') AS pickup_dow_str,
           CAST(weekofyear(tpep_pickup_datetime) AS INTEGER) AS pickup_week,
           CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
           CAST(contains(lower(PU_zone), 'airport') AS INTEGER) AS is_airport_pickup,
           CAST(contains(lower(DO_zone), 'airport') AS INTEGER) AS is_airport_dropoff
    FROM named
)
SELECT *,
       count(*) OVER (PARTITION BY PULocationID, pickup_date, pickup_hour) AS loc_hourly_pickups,
       avg(trip_speed_mph) OVER (PARTITION BY PULocationID, pickup_date, pickup_hour) AS loc_avg_speed_hour,
       avg(trip_duration_min) OVER (PARTITION BY PULocationID, pickup_date, pickup_hour) AS loc_avg_duration_hour,
       sin(2 * pi() * pickup_hour / 24) AS hour_sin,
       cos(2 * pi() * pickup_hour / 24) AS hour_cos
FROM dated
"""

# Trips of each monthly file by the first cleaning rule they fail.
TRIP_REJECTIONS_SQL = """
WITH timed AS (
    SELECT *, CAST(epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS DOUBLE)
                  / 60.0 AS minutes
    FROM trips
), judged AS (
    SELECT source_month,
           CASE WHEN NOT coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, FALSE) THEN 'reversed'
                WHEN minutes NOT BETWEEN 1 AND 180 THEN 'duration'
                WHEN NOT coalesce(trip_distance BETWEEN 0.1 AND 80, FALSE) THEN 'distance'
                WHEN NOT coalesce(total_amount BETWEEN 0 AND 500, FALSE) THEN 'amount'
                WHEN trip_distance / (minutes / 60.0) NOT BETWEEN 1 AND 80 THEN 'speed'
                ELSE 'kept' END AS reason
    FROM timed
)
SELECT source_month, reason, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM judged GROUP BY source_month, reason
"""

# Hourly zone-level fact mart over the clean trips.
HOURLY_FACT_SQL = f"""
WITH features AS ({TRIP_FEATURES_SQL})
SELECT pickup_date, pickup_hour, pickup_dow, PU_borough, PU_zone, is_weekend,
       CAST(count(*) AS BIGINT) AS trips_count,
       round(avg(trip_duration_min) + 1e-9, 2) AS avg_duration_min,
       round(avg(trip_speed_mph) + 1e-9, 2) AS avg_speed_mph,
       round(avg(total_amount) + 1e-9, 2) AS avg_total_amount,
       round(sum(total_amount) + 1e-9, 2) AS sum_revenue,
       round(avg(trip_distance) + 1e-9, 2) AS avg_trip_distance,
       CAST(sum(is_airport_pickup) AS BIGINT) AS airport_pickups_count,
       CAST(sum(is_airport_dropoff) AS BIGINT) AS airport_dropoffs_count
FROM features
GROUP BY pickup_date, pickup_hour, pickup_dow, PU_borough, PU_zone, is_weekend
"""

# Training mart: lags and trailing mean per series, rows with full history.
TRAINING_MART_SQL = f"""
WITH fact AS ({HOURLY_FACT_SQL}), lagged AS (
    SELECT *,
           lag(trips_count, 1) OVER (PARTITION BY PU_borough, PU_zone, pickup_hour ORDER BY pickup_date) AS trips_lag_1d,
           lag(trips_count, 7) OVER (PARTITION BY PU_borough, PU_zone, pickup_hour ORDER BY pickup_date) AS trips_lag_7d,
           avg(trips_count) OVER (PARTITION BY PU_borough, PU_zone, pickup_hour ORDER BY pickup_date
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trips_ma_7d
    FROM fact
)
SELECT CAST(pickup_date AS TIMESTAMP) + INTERVAL 1 HOUR * pickup_hour AS pickup_ts,
       pickup_date, pickup_hour, pickup_dow, is_weekend, PU_borough, PU_zone, trips_count,
       trips_lag_1d, trips_lag_7d, trips_ma_7d,
       sin(2 * pi() * pickup_hour / 24) AS hour_sin, cos(2 * pi() * pickup_hour / 24) AS hour_cos
FROM lagged
WHERE trips_lag_1d IS NOT NULL AND trips_lag_7d IS NOT NULL AND trips_ma_7d IS NOT NULL
"""
