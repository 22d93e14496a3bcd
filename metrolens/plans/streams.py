"""Streaming forms of the fact mart, of forecast errors and of person-box validation, run over a data folder.

Each function runs its stream with an available-now trigger over the table
files of ``data_dir``, then returns what the stream stored. Progress and
state live in a store folder under the session's checkpoint folder, keyed by
``data_dir``: calling a function again resumes from the saved progress, reads
only files that arrived since, and returns the same stored result when none
did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.plans.etl import load_zones, store_folder
from metrolens.plans.evaluation import load_forecasts
from metrolens.sources.tables import table_path
from metrolens.streaming import error_metrics as error_stream
from metrolens.streaming import hourly_fact as fact_stream
from metrolens.streaming import person_boxes as box_stream


def streaming_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact mart as kept by the trip stream; equals ``hourly_fact`` once all files are read."""
    store = store_folder(spark, "streaming-hourly-fact", data_dir)
    query = fact_stream.start_hourly_fact_stream(
        spark,
        table_path(data_dir, "trips"),
        load_zones(spark, data_dir),
        store,
    )
    query.awaitTermination()
    return fact_stream.read_mart(spark, store)


def streaming_person_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept person boxes as kept by the box and pose streams; equals ``validate_with_pose``."""
    store = store_folder(spark, "streaming-person-boxes", data_dir)
    query = box_stream.start_person_boxes_stream(
        spark,
        table_path(data_dir, "boxes"),
        table_path(data_dir, "poses"),
        store,
    )
    query.awaitTermination()
    return box_stream.read_kept(spark, store)


def streaming_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of every stored forecast run as kept by the trip stream; equals ``run_error_metrics``."""
    store = store_folder(spark, "streaming-error-metrics", data_dir)
    query = error_stream.start_error_metrics_stream(
        spark, table_path(data_dir, "trips"), load_zones(spark, data_dir), load_forecasts(spark, data_dir), store
    )
    query.awaitTermination()
    return error_stream.read_error_metrics(spark, store)
