"""Hourly zone-level marts built from clean trip features.

``build_hourly_fact`` is the fact mart behind the revenue dashboard;
``build_training_mart`` adds per-series lag features for the demand model.
A series is (PU_borough, PU_zone, pickup_hour) with at most one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.calendar import hour_timestamp
from metrolens.functions.numeric import add_cyclic_hour, round_money
from metrolens.sources.tables import require_columns

FACT_KEY = ["pickup_date", "pickup_hour", "PU_borough", "PU_zone"]
SERIES_KEY = ["PU_borough", "PU_zone", "pickup_hour"]

FACT_INPUT_COLUMNS = [
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "is_weekend",
    "PU_borough",
    "PU_zone",
    "trip_duration_min",
    "trip_speed_mph",
    "total_amount",
    "trip_distance",
    "is_airport_pickup",
    "is_airport_dropoff",
]

FACT_TYPES = {
    "pickup_date": "date",
    "pickup_hour": "int",
    "pickup_dow": "int",
    "PU_borough": "string",
    "PU_zone": "string",
    "is_weekend": "int",
    "trips_count": "bigint",
    "avg_duration_min": "double",
    "avg_speed_mph": "double",
    "avg_total_amount": "double",
    "sum_revenue": "double",
    "avg_trip_distance": "double",
    "airport_pickups_count": "bigint",
    "airport_dropoffs_count": "bigint",
}
FACT_COLUMNS = list(FACT_TYPES)

MART_COLUMNS = [
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "is_weekend",
    "PU_borough",
    "PU_zone",
    "trips_count",
    "trips_lag_1d",
    "trips_lag_7d",
    "trips_ma_7d",
    "hour_sin",
    "hour_cos",
]


def fact_measures() -> list:
    """Aggregate expressions of the fact mart (shared with the streaming form)."""
    return [
        F.count(F.lit(1)).alias("trips_count"),
        round_money(F.avg("trip_duration_min")).alias("avg_duration_min"),
        round_money(F.avg("trip_speed_mph")).alias("avg_speed_mph"),
        round_money(F.avg("total_amount")).alias("avg_total_amount"),
        round_money(F.sum("total_amount")).alias("sum_revenue"),
        round_money(F.avg("trip_distance")).alias("avg_trip_distance"),
        F.sum("is_airport_pickup").cast("bigint").alias("airport_pickups_count"),
        F.sum("is_airport_dropoff").cast("bigint").alias("airport_dropoffs_count"),
    ]


def build_hourly_fact(features: DataFrame) -> DataFrame:
    """One row per (pickup_date, pickup_hour, PU_borough, PU_zone); null names are groups of their own.

    Zones group by name, so ids sharing a name merge. Weekday and weekend flag
    depend on the date only and ride along as grouping columns. Aggregation
    is partial per task before the shuffle.
    """
    features = require_columns(features, FACT_INPUT_COLUMNS)
    return (
        features.groupBy("pickup_date", "pickup_hour", "pickup_dow", "PU_borough", "PU_zone", "is_weekend")
        .agg(*fact_measures())
        .select(*FACT_COLUMNS)
    )


#: Columns that tell the groups of the fact mart apart; the last two follow from the date.
FACT_GROUP = [*FACT_KEY, "pickup_dow", "is_weekend"]
SUMMED = ["trip_duration_min", "trip_speed_mph", "total_amount", "trip_distance"]


def sum_trips(features: DataFrame, *parts: str) -> DataFrame:
    """Trip counts and sums per group of the fact mart, kept apart by ``parts``.

    ``merge_sums`` makes the mart from them, so that a part can be added or
    replaced without reading the trips of all others again.
    """
    return features.groupBy(*parts, *FACT_GROUP).agg(
        F.count("*").alias("trips_count"),
        *(F.sum(c).alias(c) for c in SUMMED),
        F.sum("is_airport_pickup").alias("airport_pickups_count"),
        F.sum("is_airport_dropoff").alias("airport_dropoffs_count"),
    )


def merge_sums(sums: DataFrame) -> DataFrame:
    """The fact mart of all trips behind some ``sum_trips``."""
    counts = ["trips_count", "airport_pickups_count", "airport_dropoffs_count"]
    merged = sums.groupBy(*FACT_GROUP).agg(*(F.sum(c).alias(c) for c in (*counts, *SUMMED)))

    def mean(name: str) -> Column:
        return round_money(F.col(name) / F.col("trips_count"))

    return merged.withColumns(
        {
            "avg_duration_min": mean("trip_duration_min"),
            "avg_speed_mph": mean("trip_speed_mph"),
            "avg_total_amount": mean("total_amount"),
            "sum_revenue": round_money(F.col("total_amount")),
            "avg_trip_distance": mean("trip_distance"),
        }
    ).select(*FACT_COLUMNS)


def add_lags(fact: DataFrame, offsets: tuple[int, ...] = (1, 7), value: str = "trips_count") -> DataFrame:
    """``trips_lag_<n>d``: the count ``n`` rows earlier in the series, whatever the gap in days."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("pickup_date")
    return fact.withColumns({f"trips_lag_{n}d": F.lag(value, n).over(w) for n in offsets})


def add_moving_average(fact: DataFrame, n: int = 7, value: str = "trips_count") -> DataFrame:
    """``trips_ma_<n>d``: mean of the ``n`` previous rows of the series, the current row excluded.

    The frame may be partial; ``training_rows`` keeps only full-history rows.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("pickup_date").rowsBetween(-n, -1)
    return fact.withColumn(f"trips_ma_{n}d", F.avg(value).over(w))


def training_rows(mart: DataFrame) -> DataFrame:
    """Rows whose two lags and moving average are all present, in the mart's columns."""
    return mart.dropna(subset=["trips_lag_1d", "trips_lag_7d", "trips_ma_7d"]).select(*MART_COLUMNS)


def build_training_mart(fact: DataFrame) -> DataFrame:
    """Per series, lag and trailing-mean features; rows from the 8th of each series on.

    The lags and the moving average share one window partitioning, so the
    fact rows shuffle once by series key.
    """
    df = add_moving_average(add_lags(fact.select(*FACT_KEY, "pickup_dow", "is_weekend", "trips_count")))
    df = df.withColumn("pickup_ts", hour_timestamp("pickup_date", "pickup_hour"))
    df = add_cyclic_hour(df)
    return training_rows(df)
