"""The hourly fact mart kept current while monthly trip files arrive as a stream.

Files may land in any order, late ones included. Each micro-batch cleans
and enriches its new trips row by row (the zone lookup is a static,
broadcast side), and Spark's streaming aggregation adds them to the running
sums and counts of their (date, hour, zone) groups. The aggregation state
lives in the query's checkpoint, so a restart resumes exactly where the last
committed batch ended. There is no watermark: a trip years outside the main
span still updates its own group, and the state is bounded by the number of
groups (dates x hours x zones), not by the number of trips.

In update mode every batch emits the full new value of each group it
changed; ``foreachBatch`` adds those rows to the store, where the newest value
of a group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators import marts
from metrolens.operators import trips as trip_ops
from metrolens.sources import schemas
from metrolens.sources.tables import conform
from metrolens.streaming.files import file_stream
from metrolens.streaming.store import add_batch, read_store

GROUP_COLUMNS = ["pickup_date", "pickup_hour", "pickup_dow", "PU_borough", "PU_zone", "is_weekend"]


def hourly_fact_updates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact-mart aggregation over a stream of raw trips (also valid on a static table).

    Uses only row-level steps of the features job (the location-hour window
    statistics are not needed by the mart), so it runs inside one streaming
    stage before the stateful aggregation.
    """
    trips = conform(trips, schemas.TRIP_COLUMNS, schemas.TRIP_REQUIRED)
    return trip_ops.describe_trips(trips, zones).groupBy(*GROUP_COLUMNS).agg(*marts.fact_measures()).select(*marts.FACT_COLUMNS)


def mart_path(store: str) -> str:
    return f"{store}/fact_trips_agg"


def read_mart(spark: SparkSession, store: str) -> DataFrame:
    """The stored mart in the columns and types of the batch fact mart (empty before the first batch)."""
    stored = read_store(spark, mart_path(store), marts.FACT_KEY)
    if stored is None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in marts.FACT_TYPES.items())
        return spark.createDataFrame([], schema)
    return stored.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in marts.FACT_TYPES.items()])


def merge_changed_groups(store: str):
    """The ``foreachBatch`` function: store the full new value of the batch's changed groups."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, mart_path(store), batch_id)

    return merge


def start_hourly_fact_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    store: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    schema=None,
) -> StreamingQuery:
    """Start the stream over the trip files at ``source``; returns the running query.

    ``store`` receives the mart (``fact_trips_agg``);
    ``checkpoint`` (default ``<store>/_checkpoint``) keeps offsets and the
    aggregation state. With ``available_now`` the query reads every file
    present and stops; otherwise it polls every ``processing_time``.
    """
    updates = hourly_fact_updates(file_stream(spark, source, schema, max_files_per_trigger), zones)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(merge_changed_groups(store))
        .option("checkpointLocation", checkpoint or f"{store}/_checkpoint")
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
