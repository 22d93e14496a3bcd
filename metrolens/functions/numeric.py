"""Numeric helpers shared by marts, features and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Added before rounding to cents so that a mean computed in a different
# summation order cannot fall on the other side of a half cent.
HALF_CENT_NUDGE = 1e-9


def round_money(c: Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals, robust to last-bit noise."""
    return F.round(c + F.lit(HALF_CENT_NUDGE), places)


def cyclic_hour(hour: Column | str) -> tuple[Column, Column]:
    """(sin, cos) of 2 pi hour / 24, with exact pi."""
    h = F.col(hour) if isinstance(hour, str) else hour
    angle = F.lit(2.0 * math.pi) * h / F.lit(24.0)
    return F.sin(angle), F.cos(angle)


def add_cyclic_hour(df: DataFrame, hour: str = "pickup_hour") -> DataFrame:
    """Add ``hour_sin`` and ``hour_cos`` for an hour-of-day column."""
    s, c = cyclic_hour(hour)
    return df.withColumns({"hour_sin": s, "hour_cos": c})


def add_residuals(pairs: DataFrame, actual: str = "trips_count", forecast: str = "predicted_trips_count") -> DataFrame:
    """Add ``error`` = actual - forecast, ``abs_error`` and ``sq_error``."""
    err = F.col(actual).cast("double") - F.col(forecast)
    return pairs.withColumn("error", err).withColumns(
        {"abs_error": F.abs(F.col("error")), "sq_error": F.col("error") * F.col("error")}
    )
