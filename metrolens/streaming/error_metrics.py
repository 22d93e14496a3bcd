"""Error metrics of stored forecast runs, kept current while actual trips arrive as a stream.

The stream counts trips per date, hour and zone. Where a micro-batch changes a
count, the errors of its forecasts are added to their run's sums, and those of
the count before are taken back. A late trip so corrects a pair and adds none,
and a batch costs as much as the counts it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators import evaluation as ev
from metrolens.operators import marts
from metrolens.operators.trips import describe_trips
from metrolens.sources import schemas
from metrolens.sources.tables import conform
from metrolens.streaming.files import file_stream
from metrolens.streaming.store import BATCH, add_batch, read_store

RUN = ["prediction_run_ts", "model_name"]


def _counts(store: str) -> str:
    return f"{store}/hourly_counts"


def _sums(store: str) -> str:
    return f"{store}/error_sums"


def error_sums(pairs: DataFrame) -> DataFrame:
    """Sums behind the metrics of each run; ``pairs`` count as often as their ``weight`` says."""
    weight, real = F.col("weight"), F.col("trips_count") != 0
    return pairs.groupBy(*RUN).agg(
        F.sum("weight").alias("n"),
        F.sum(weight * F.col("abs_error")).alias("abs_error"),
        F.sum(weight * F.col("sq_error")).alias("sq_error"),
        F.sum(F.when(real, weight)).alias("n_real"),
        F.sum(F.when(real, weight * F.col("abs_error") / F.col("trips_count"))).alias("share"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )


def correct_errors(forecasts: DataFrame, store: str):
    """The ``foreachBatch`` function: store the changed counts, then what they change in each run's sums."""

    def correct(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        add_batch(batch, _counts(store), batch_id)
        counts = spark.read.parquet(f"{_counts(store)}/batches/{BATCH}={batch_id}")
        before = read_store(spark, _counts(store), marts.FACT_KEY, before=batch_id).join(counts, marts.FACT_KEY, "left_semi")
        added = ev.match_forecasts(counts, forecasts).withColumn("weight", F.lit(1))
        taken_back = ev.match_forecasts(before, forecasts).withColumn("weight", F.lit(-1))
        add_batch(error_sums(added.union(taken_back)), _sums(store), batch_id)

    return correct


def read_error_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Metrics of every run with at least one pair, as ``run_error_metrics`` gives them."""
    sums = spark.read.parquet(f"{_sums(store)}/batches").groupBy(*RUN).agg(
        *(F.sum(c).alias(c) for c in ("n", "abs_error", "sq_error", "n_real", "share")),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return sums.where("n > 0").select(
        *RUN,
        "n",
        (F.col("abs_error") / F.col("n")).alias("mae"),
        F.sqrt(F.greatest(F.col("sq_error"), F.lit(0.0)) / F.col("n")).alias("rmse"),
        F.try_divide(100 * F.col("share"), F.col("n_real")).alias("mape"),
        "first_date",
        "last_date",
    )


def start_error_metrics_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    forecasts: DataFrame,
    store: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over the trip files at ``source``.

    It reads every file present and stops, or polls every ``processing_time``.
    Progress is kept under ``store``: started again, it goes on where it stopped.
    """
    trips = conform(file_stream(spark, source, None, max_files_per_trigger), schemas.TRIP_COLUMNS, schemas.TRIP_REQUIRED)
    counts = describe_trips(trips, zones).groupBy(*marts.FACT_KEY, "pickup_dow").agg(F.count("*").alias("trips_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(correct_errors(forecasts, store))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.option("checkpointLocation", f"{store}/_checkpoint").trigger(**trigger).start()
