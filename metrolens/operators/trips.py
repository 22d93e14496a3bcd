"""Trip cleaning and enrichment: the daily features job, step by step.

Order matters and follows the scheduled job: optional sample, location-hour
statistics, drop reversed trips, duration and speed, range filters, zone names,
calendar, airport flags, cyclic hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.calendar import add_calendar
from metrolens.functions.numeric import add_cyclic_hour
from metrolens.sources.schemas import TRIP_REQUIRED
from metrolens.sources.tables import ROW_POSITION, require_columns


def sample_trips(trips: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row, each copy of a repeated row included, kept with probability ``fraction``.

    Counts are not scaled back. Rows are drawn by a hash of the seed and their
    ``ROW_POSITION``, which is dropped: the same seed over the same files gives
    the same rows however the files are split into tasks.
    """
    require_columns(trips, [ROW_POSITION])
    drawn = F.pmod(F.xxhash64(F.lit(seed), ROW_POSITION), F.lit(1 << 31)) < fraction * (1 << 31)
    return trips.where(drawn).drop(ROW_POSITION)


def drop_reversed_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is not before pickup; null times drop out."""
    return trips.filter(F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))


def add_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min`` (whole epoch seconds apart / 60) and ``trip_speed_mph``.

    Speed is null unless the duration is positive. Wall-clock values are used
    as they are, so a daylight-saving change does not shorten a trip.
    """
    seconds = F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")
    duration = seconds.cast("double") / F.lit(60.0)
    speed = F.when(
        F.col("trip_duration_min") > 0,
        F.try_divide(F.col("trip_distance"), F.col("trip_duration_min") / F.lit(60.0)),
    )
    return trips.withColumn("trip_duration_min", duration).withColumn("trip_speed_mph", speed)


@dataclass(frozen=True)
class TripBounds:
    """Inclusive validity ranges of the cleaning step."""

    min_duration_min: float = 1.0
    max_duration_min: float = 180.0
    min_distance: float = 0.1
    max_distance: float = 80.0
    min_total: float = 0.0
    max_total: float = 500.0
    min_speed: float = 1.0
    max_speed: float = 80.0


def clean_trips(trips: DataFrame, bounds: TripBounds = TripBounds()) -> DataFrame:
    """Keep trips inside every inclusive range; a null in any checked column drops the row."""
    b = bounds
    return trips.filter(
        F.col("trip_duration_min").between(b.min_duration_min, b.max_duration_min)
        & F.col("trip_distance").between(b.min_distance, b.max_distance)
        & F.col("total_amount").between(b.min_total, b.max_total)
        & F.col("trip_speed_mph").between(b.min_speed, b.max_speed)
    )


def add_rejection_reason(trips: DataFrame, bounds: TripBounds = TripBounds()) -> DataFrame:
    """Add ``reason``: the first cleaning rule that a raw trip fails, or 'kept'.

    The rules are those of ``drop_reversed_trips`` and ``clean_trips``, in
    order: 'reversed', 'duration', 'distance', 'amount', 'speed'. A null or NaN
    fails the rule that reads it.
    """
    b = bounds
    rules = {
        "reversed": F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"),
        "duration": F.col("trip_duration_min").between(b.min_duration_min, b.max_duration_min),
        "distance": F.col("trip_distance").between(b.min_distance, b.max_distance),
        "amount": F.col("total_amount").between(b.min_total, b.max_total),
        "speed": F.col("trip_speed_mph").between(b.min_speed, b.max_speed),
    }
    failed = [F.when(~F.coalesce(holds, F.lit(False)), name) for name, holds in rules.items()]
    measured = add_trip_metrics(trips).withColumn("reason", F.coalesce(*failed, F.lit("kept")))
    return measured.drop("trip_duration_min", "trip_speed_mph")


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``PU_`` and ``DO_`` borough, zone and service zone by location id.

    Two left joins to the lookup; unknown ids give nulls.
    """

    def side(prefix: str) -> DataFrame:
        return zones.select(
            F.col("LocationID").alias(f"_{prefix}_id"),
            F.col("Borough").alias(f"{prefix}_borough"),
            F.col("Zone").alias(f"{prefix}_zone"),
            F.col("service_zone").alias(f"{prefix}_service_zone"),
        )

    pu, do = side("PU"), side("DO")
    out = trips.join(pu, trips["PULocationID"] == pu["_PU_id"], "left").drop("_PU_id")
    return out.join(do, out["DOLocationID"] == do["_DO_id"], "left").drop("_DO_id")


def add_airport_flags(df: DataFrame) -> DataFrame:
    """``is_airport_pickup`` / ``_dropoff``: 1 when the zone name contains 'airport' (any case), null for a null zone."""
    return df.withColumns(
        {
            "is_airport_pickup": F.lower("PU_zone").contains("airport").cast("int"),
            "is_airport_dropoff": F.lower("DO_zone").contains("airport").cast("int"),
        }
    )


def add_location_hour_stats(trips: DataFrame, described: DataFrame) -> DataFrame:
    """Per PULocationID, pickup date and hour: pickups and mean speed and duration of ``described`` trips, on every trip.

    The figures are aggregated per task first and joined to ``trips``, so a
    busy zone's trips never meet in one task. Trips without a location id are a
    group of their own.
    """
    stats = described.groupBy(
        F.col("PULocationID").alias("_zone"), F.col("pickup_date").alias("_date"), F.col("pickup_hour").alias("_hour")
    ).agg(
        F.count(F.lit(1)).alias("loc_hourly_pickups"),
        F.avg("trip_speed_mph").alias("loc_avg_speed_hour"),
        F.avg("trip_duration_min").alias("loc_avg_duration_hour"),
    )
    same = (
        F.col("PULocationID").eqNullSafe(F.col("_zone"))
        & (F.to_date("tpep_pickup_datetime") == F.col("_date"))
        & (F.hour("tpep_pickup_datetime") == F.col("_hour"))
    )
    return trips.join(stats, same, "left").drop("_zone", "_date", "_hour")


FEATURE_COLUMNS = [
    "trip_duration_min",
    "trip_speed_mph",
    "PU_borough",
    "PU_zone",
    "PU_service_zone",
    "DO_borough",
    "DO_zone",
    "DO_service_zone",
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "pickup_dow_str",
    "pickup_week",
    "is_weekend",
    "is_airport_pickup",
    "is_airport_dropoff",
    "loc_hourly_pickups",
    "loc_avg_speed_hour",
    "loc_avg_duration_hour",
    "hour_sin",
    "hour_cos",
]


def describe_trips(trips: DataFrame, zones: DataFrame, bounds: TripBounds = TripBounds()) -> DataFrame:
    """Clean trips with zone names, calendar and airport flags: all that the marts need."""
    trips = require_columns(trips, TRIP_REQUIRED)
    df = clean_trips(add_trip_metrics(drop_reversed_trips(trips)), bounds)
    return add_airport_flags(add_calendar(enrich_zones(df, zones)))


def build_trip_features(
    trips: DataFrame,
    zones: DataFrame,
    sample_fraction: float | None = None,
    seed: int = 42,
    bounds: TripBounds = TripBounds(),
) -> DataFrame:
    """Clean and enrich raw trips: one row per kept trip, raw columns first, then the derived ones.

    Sampling needs trips read with their positions. Trips get their location-hour
    figures first and are described afterwards, so that the join of the figures
    moves raw columns only.
    """
    if sample_fraction is not None:
        trips = sample_trips(trips, sample_fraction, seed)
    trips = require_columns(trips, TRIP_REQUIRED)
    raw_cols = [c for c in trips.columns if c not in FEATURE_COLUMNS]
    counted = add_location_hour_stats(trips, describe_trips(trips, zones, bounds))
    df = add_cyclic_hour(describe_trips(counted, zones, bounds))
    return df.select(*raw_cols, *FEATURE_COLUMNS)
