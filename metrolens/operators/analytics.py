"""Dashboard queries over the fact mart and the demand history (training mart).

All aggregate first and rank afterwards, so any window or sort runs over the
aggregated rows (one per borough, zone, hour or weekday), never over trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.calendar import weekday_name, weekday_order


def _date(value: str | dt.date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def slice_fact(
    fact: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    boroughs: Sequence[str] = (),
    weekend: Sequence[int] = (),
) -> DataFrame:
    """Fact rows with start <= pickup_date <= end, borough and weekend flag in their lists.

    An empty list means no filter on that column; a null borough never
    matches a non-empty list. The filters reach the scan when the fact is
    stored as Parquet.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("pickup_date") >= _date(start))
    if end is not None:
        cond = cond & (F.col("pickup_date") <= _date(end))
    if boroughs:
        cond = cond & F.col("PU_borough").isin(list(boroughs))
    if weekend:
        cond = cond & F.col("is_weekend").isin(list(weekend))
    return fact.filter(cond)


def revenue_kpis(fact: DataFrame) -> DataFrame:
    """Total trips, total revenue, the plain mean of per-row average checks, and revenue per trip."""
    return fact.agg(
        F.coalesce(F.sum("trips_count"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.sum("sum_revenue").alias("total_revenue"),
        F.avg("avg_total_amount").alias("avg_check"),
    ).withColumn("avg_check_weighted", F.try_divide(F.col("total_revenue"), F.col("total_trips")))


def trips_by_hour(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour present, null zones included."""
    return fact.groupBy("pickup_hour").agg(F.sum("trips_count").cast("bigint").alias("trips"))


def _ranked(df: DataFrame, value: str, key: str) -> DataFrame:
    # Runs over the aggregated rows only (one per key).
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def revenue_by_borough(fact: DataFrame) -> DataFrame:
    """Revenue per non-null pickup borough; rank 1 is the largest, ties by borough name."""
    per = (
        fact.filter(F.col("PU_borough").isNotNull())
        .groupBy("PU_borough")
        .agg(F.sum("sum_revenue").alias("revenue"))
    )
    return _ranked(per, "revenue", "PU_borough")


def top_zones_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the largest revenue across boroughs, ties by name.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k`` and only those are merged.
    """
    per = (
        fact.filter(F.col("PU_zone").isNotNull())
        .groupBy("PU_zone")
        .agg(F.sum("sum_revenue").alias("revenue"))
    )
    top = per.orderBy(F.col("revenue").desc(), F.col("PU_zone").asc()).limit(k)
    return _ranked(top, "revenue", "PU_zone")


def revenue_dashboard(fact: DataFrame, k: int = 10) -> DataFrame:
    """All reports of the revenue dashboard in long form: ``report``, ``item``, ``trips``, ``revenue``, ``avg_check``.

    'total' has the item 'all', also without trips; 'hour' has the hours
    present, 'borough' the named boroughs and 'zone' the ``k`` zone names of
    largest revenue. ``avg_check`` is the plain mean over fact rows. The fact
    is read once for all reports.
    """
    keys = {"hour": "pickup_hour", "borough": "PU_borough", "zone": "PU_zone"}
    rows = fact.select(*keys.values(), "trips_count", "sum_revenue", "avg_total_amount")
    # A row of nulls adds nothing to a sum or mean, but gives 'total' its row when there are no trips.
    blank = fact.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema))
    grouped = rows.union(blank).groupingSets([[], *([key] for key in keys.values())], *keys.values()).agg(
        F.coalesce(*(F.when(F.grouping(key) == 0, name) for name, key in keys.items()), F.lit("total")).alias("report"),
        F.coalesce(F.sum("trips_count"), F.lit(0)).alias("trips"),
        F.sum("sum_revenue").alias("revenue"),
        F.avg("avg_total_amount").alias("avg_check"),
    )
    item = F.when(F.col("report") == "total", "all").otherwise(F.coalesce(*(F.col(key).cast("string") for key in keys.values())))
    named = grouped.withColumn("item", item).where(F.col("item").isNotNull())
    place = F.row_number().over(Window.partitionBy("report").orderBy(F.desc("revenue"), "item"))
    best = named.withColumn("place", place).where((F.col("report") != "zone") | (F.col("place") <= k))
    return best.select("report", "item", "trips", "revenue", "avg_check")


def demand_kpis(hist: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """Total trips, mean trips per observed (date, hour) slot, and distinct non-null zones.

    The mean over slots of per-slot sums is total / number of slots, so one
    aggregation answers all three.
    """
    sliced = slice_fact(hist, start, end)
    out = sliced.agg(
        F.coalesce(F.sum("trips_count"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.count_distinct("pickup_date", "pickup_hour").alias("_slots"),
        F.count_distinct("PU_zone").cast("bigint").alias("zones"),
    )
    return out.select(
        "total_trips",
        F.try_divide(F.col("total_trips").cast("double"), F.col("_slots").cast("double")).alias(
            "avg_trips_per_hour"
        ),
        "zones",
    )


def daily_demand(hist: DataFrame) -> DataFrame:
    """Trips per pickup date present."""
    return hist.groupBy("pickup_date").agg(F.sum("trips_count").cast("bigint").alias("trips"))


def weekday_demand(hist: DataFrame) -> DataFrame:
    """Trips per weekday name, with its Monday-first position; invalid weekdays are left out."""
    per = hist.groupBy("pickup_dow").agg(F.sum("trips_count").alias("trips"))
    return per.filter(F.col("pickup_dow").between(1, 7)).select(
        weekday_name("pickup_dow").alias("weekday"),
        weekday_order("pickup_dow").alias("weekday_order"),
        F.col("trips").cast("bigint").alias("trips"),
    )


def demand_heatmap(hist: DataFrame) -> DataFrame:
    """Trips per (weekday, hour), with weekday name and Monday-first position."""
    per = hist.groupBy("pickup_dow", "pickup_hour").agg(F.sum("trips_count").cast("bigint").alias("trips"))
    return per.select(
        "pickup_dow",
        "pickup_hour",
        weekday_name("pickup_dow").alias("weekday"),
        weekday_order("pickup_dow").alias("weekday_order"),
        "trips",
    )


def filter_domains(hist: DataFrame, borough: str | None = None) -> DataFrame:
    """Values offered by the dashboard filters, in long form ``(kind, value, position)``.

    Kinds: 'min_date', 'max_date', 'borough', 'zone' (zones of ``borough``) and
    'hour'. One scan emits (kind, value) pairs, which aggregate to their
    distinct values before anything is ordered.
    """
    pairs = F.array(
        F.struct(F.lit("date").alias("kind"), F.date_format("pickup_date", "yyyy-MM-dd").alias("value"), F.lit(None).cast("int").alias("num")),
        F.struct(F.lit("borough").alias("kind"), F.col("PU_borough").alias("value"), F.lit(None).cast("int").alias("num")),
        F.struct(
            F.lit("zone").alias("kind"),
            F.when(F.col("PU_borough") == F.lit(borough), F.col("PU_zone")).alias("value"),
            F.lit(None).cast("int").alias("num"),
        ),
        F.struct(F.lit("hour").alias("kind"), F.col("pickup_hour").cast("string").alias("value"), F.col("pickup_hour").cast("int").alias("num")),
    )
    distinct = (
        hist.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.min("num").alias("num"))
    )
    dates = distinct.filter(F.col("kind") == "date").agg(
        F.min("value").alias("min_date"), F.max("value").alias("max_date")
    )
    bounds = dates.select(
        F.explode(F.array(
            F.struct(F.lit("min_date").alias("kind"), F.col("min_date").alias("value")),
            F.struct(F.lit("max_date").alias("kind"), F.col("max_date").alias("value")),
        )).alias("b")
    ).select("b.*").filter(F.col("value").isNotNull()).withColumn("position", F.lit(1))
    w = Window.partitionBy("kind").orderBy(F.col("num").asc_nulls_first(), F.col("value").asc())
    listed = (
        distinct.filter(F.col("kind") != "date")
        .withColumn("position", F.row_number().over(w))
        .select("kind", "value", "position")
    )
    return bounds.unionByName(listed).withColumn("position", F.col("position").cast("int"))


def zone_demand(hist: DataFrame) -> DataFrame:
    """Trips per non-null zone name over the history."""
    return (
        hist.filter(F.col("PU_zone").isNotNull())
        .groupBy("PU_zone")
        .agg(F.sum("trips_count").cast("bigint").alias("trips"))
    )


def slice_series(
    hist: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    borough: str | None = None,
    zone: str | None = None,
    hour: int | None = None,
) -> DataFrame:
    """History rows in the inclusive date range; each non-null parameter is an exact equality filter."""
    out = slice_fact(hist, start, end)
    for column, value in (("PU_borough", borough), ("PU_zone", zone), ("pickup_hour", hour)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out
