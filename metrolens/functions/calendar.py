"""Calendar columns on wall-clock (timestamp_ntz) values.

Weekdays follow Spark's ``dayofweek``: 1 = Sunday .. 7 = Saturday. Charts
order weekdays from Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short weekday names for dayofweek 1..7 (Sunday first).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(dow: Column | str) -> Column:
    """'Sun'..'Sat' for 1..7, null otherwise."""
    d = _col(dow)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(d.between(1, 7), F.element_at(names, d.cast("int")))


def weekday_order(dow: Column | str) -> Column:
    """Chart position of a weekday: 1 for Monday .. 7 for Sunday, null outside 1..7."""
    d = _col(dow)
    return F.when(d.between(1, 7), (F.pmod(d.cast("int") + 5, F.lit(7)) + 1).cast("int"))


def is_weekend(dow: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return _col(dow).isin(1, 7).cast("int")


def hour_timestamp(date: Column | str, hour: Column | str, day_offset: Column | int = 0) -> Column:
    """Wall-clock timestamp of ``date`` (plus ``day_offset`` days) at ``hour``:00."""
    d = _col(date)
    if not (isinstance(day_offset, int) and day_offset == 0):
        d = F.date_add(d, day_offset if isinstance(day_offset, Column) else F.lit(day_offset))
    return F.timestamp_add("HOUR", _col(hour), d.cast("timestamp_ntz"))


def add_calendar(df: DataFrame, ts: str = "tpep_pickup_datetime", prefix: str = "pickup") -> DataFrame:
    """Add ``<prefix>_ts, _date, _hour, _dow, _dow_str, _week`` and ``is_weekend`` from ``ts``.

    ``_week`` is the ISO week number; ``_dow`` runs 1 = Sunday .. 7.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}_ts": t,
            f"{prefix}_date": F.to_date(t),
            f"{prefix}_hour": F.hour(t),
            f"{prefix}_dow": F.dayofweek(t),
            f"{prefix}_dow_str": F.date_format(t, "E"),
            f"{prefix}_week": F.weekofyear(t),
            "is_weekend": is_weekend(F.dayofweek(t)),
        }
    )
