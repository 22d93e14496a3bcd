"""Forecast evaluation: pick runs, pair forecasts with actuals, and score them.

Pairs are an inner equi-join on (borough, zone, hour, date); null keys never
match. All metrics are single aggregations with partial (map-side) combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.calendar import weekday_name, weekday_order
from metrolens.functions.numeric import add_residuals

ERROR_COLUMNS = [
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "PU_borough",
    "PU_zone",
    "trips_count",
    "predicted_trips_count",
    "prediction_run_ts",
    "model_name",
    "error",
    "abs_error",
    "sq_error",
]


def latest_run(preds: DataFrame, run: str = "prediction_run_ts") -> DataFrame:
    """Rows of the greatest run stamp in the whole table; repeated rows stay repeated."""
    newest = preds.select(F.max(run)).scalar()
    return preds.filter(F.col(run) == newest)


def match_forecasts(actuals: DataFrame, preds: DataFrame) -> DataFrame:
    """Pair each forecast with each actual of the same borough, zone, hour and date, with residuals."""
    a = actuals.select(
        F.col("pickup_date").alias("_a_date"),
        F.col("pickup_hour").alias("_a_hour"),
        F.col("PU_borough").alias("_a_borough"),
        F.col("PU_zone").alias("_a_zone"),
        "pickup_dow",
        "trips_count",
    )
    p = preds.select(
        "predict_for_ts",
        "predict_for_date",
        "predict_for_hour",
        "PU_borough",
        "PU_zone",
        "predicted_trips_count",
        "prediction_run_ts",
        "model_name",
    )
    cond = (
        (p["PU_borough"] == a["_a_borough"])
        & (p["PU_zone"] == a["_a_zone"])
        & (p["predict_for_hour"] == a["_a_hour"])
        & (p["predict_for_date"] == a["_a_date"])
    )
    pairs = p.join(a, cond, "inner").select(
        F.col("predict_for_ts").alias("pickup_ts"),
        F.col("_a_date").alias("pickup_date"),
        F.col("_a_hour").alias("pickup_hour"),
        "pickup_dow",
        F.col("_a_borough").alias("PU_borough"),
        F.col("_a_zone").alias("PU_zone"),
        "trips_count",
        "predicted_trips_count",
        "prediction_run_ts",
        "model_name",
    )
    return add_residuals(pairs).select(*ERROR_COLUMNS)


def _metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("sq_error")).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col("trips_count") != 0, F.col("abs_error") / F.col("trips_count")))).alias(
            "mape"
        ),
    ]


def error_metrics(errors: DataFrame) -> DataFrame:
    """Pair count, MAE, RMSE and MAPE (over non-zero actuals, null if none)."""
    return errors.agg(*_metrics())


def run_error_metrics(errors: DataFrame) -> DataFrame:
    """Metrics per (run, model name) with the span of paired dates."""
    return errors.groupBy("prediction_run_ts", "model_name").agg(
        *_metrics(), F.min("pickup_date").alias("first_date"), F.max("pickup_date").alias("last_date")
    )


def zone_errors(errors: DataFrame) -> DataFrame:
    """Per named (borough, zone): MAE, RMSE, mean actual trips and pair count."""
    named = errors.filter(F.col("PU_borough").isNotNull() & F.col("PU_zone").isNotNull())
    return named.groupBy("PU_borough", "PU_zone").agg(
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg("sq_error")).alias("rmse"),
        F.avg("trips_count").alias("mean_trips"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def worst_zones(zone_err: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones of greatest RMSE, ties by borough then zone; rank 1 .. k (distributed top-k)."""
    order = [F.col("rmse").desc(), F.col("PU_borough").asc(), F.col("PU_zone").asc()]
    top = zone_err.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("PU_borough", "PU_zone", "rmse", "mae", "mean_trips", "n", "rank")


def error_report(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Overall error as rank 0 and the ``k`` zones of greatest RMSE as ranks from 1.

    Zones go by borough and name, compared exactly; equal errors are ordered by
    them. Without pairs there are no rows.
    """
    measures = [F.count("*").alias("n"), F.avg("abs_error").alias("mae"), F.sqrt(F.avg("sq_error")).alias("rmse")]
    zones = pairs.groupBy("PU_borough", "PU_zone").agg(*measures).orderBy(F.desc("rmse"), "PU_borough", "PU_zone").limit(k)
    ranked = zones.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rmse"), "PU_borough", "PU_zone")))
    columns = ["rank", "PU_borough", "PU_zone", "n", "mae", "rmse"]
    name = F.lit(None).cast("string")
    whole = pairs.agg(*measures).where("n > 0").select(F.lit(0).alias("rank"), name.alias("PU_borough"), name.alias("PU_zone"), "n", "mae", "rmse")
    return whole.unionByName(ranked.select(*columns))


def error_heatmap(errors: DataFrame) -> DataFrame:
    """Mean absolute error per (weekday, hour), weekday named and ordered Monday first."""
    per = (
        errors.filter(F.col("pickup_dow").between(1, 7))
        .groupBy("pickup_dow", "pickup_hour")
        .agg(F.avg("abs_error").alias("mae"))
    )
    return per.select(
        weekday_name("pickup_dow").alias("weekday"),
        weekday_order("pickup_dow").alias("weekday_order"),
        "pickup_hour",
        "mae",
    )


def error_histogram(errors: DataFrame, bins: int = 50, column: str = "error") -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins over [min, max]; the last bin holds the max.

    The bounds enter as scalar subqueries; each row then maps to its bin
    with arithmetic, and only (bin, count) pairs shuffle.
    """
    vals = errors.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("v") - lo, width)) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        "count",
    )


def unpivot_errors(errors: DataFrame) -> DataFrame:
    """Two long-form rows per pair: kind 'fact' (actual trips) and kind 'forecast'."""
    wide = errors.select(
        "pickup_ts",
        "PU_borough",
        "PU_zone",
        "prediction_run_ts",
        F.col("trips_count").cast("double").alias("fact"),
        F.col("predicted_trips_count").cast("double").alias("forecast"),
    )
    return wide.unpivot(
        ["pickup_ts", "PU_borough", "PU_zone", "prediction_run_ts"], ["fact", "forecast"], "kind", "value"
    )


def _date(value: str | dt.date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def select_run(
    pairs: DataFrame,
    borough: str | None = None,
    zone: str | None = None,
    hour: int | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    run: dt.datetime | None = None,
) -> DataFrame:
    """Pairs of one series filter, then one run: the given one, or the latest left after filtering."""
    out = pairs
    for column, value in (("PU_borough", borough), ("PU_zone", zone), ("pickup_hour", hour)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    if start is not None:
        out = out.filter(F.col("pickup_date") >= _date(start))
    if end is not None:
        out = out.filter(F.col("pickup_date") <= _date(end))
    if run is not None:
        return out.filter(F.col("prediction_run_ts") == F.lit(run).cast("timestamp_ntz"))
    newest = out.select(F.max("prediction_run_ts")).scalar()
    return out.filter(F.col("prediction_run_ts") == newest)


def filter_forecasts(
    preds: DataFrame, borough: str | None = None, zone: str | None = None, hour: int | None = None
) -> DataFrame:
    """Forecast rows of a series filter; a null parameter means all."""
    out = preds
    for column, value in (("PU_borough", borough), ("PU_zone", zone), ("predict_for_hour", hour)):
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def forecast_summary(preds: DataFrame) -> DataFrame:
    """Total forecast, date span, distinct dates, mean per date, latest run, and the earliest row's model."""
    out = preds.agg(
        F.sum("predicted_trips_count").alias("total_forecast"),
        F.min("predict_for_date").alias("first_date"),
        F.max("predict_for_date").alias("last_date"),
        F.count_distinct("predict_for_date").cast("bigint").alias("days"),
        F.max("prediction_run_ts").alias("latest_run"),
        F.min_by("model_name", F.struct("predict_for_ts", "model_name")).alias("model_name"),
    )
    return out.select(
        "total_forecast",
        "first_date",
        "last_date",
        "days",
        F.try_divide(F.col("total_forecast"), F.col("days").cast("double")).alias("avg_per_day"),
        "latest_run",
        "model_name",
    )


def actual_vs_forecast(hist: DataFrame, preds: DataFrame) -> DataFrame:
    """History and forecasts stacked as (ts, PU_zone, value, kind); nothing summed or deduplicated."""
    facts = hist.select(
        F.col("pickup_ts").alias("ts"),
        "PU_zone",
        F.col("trips_count").cast("double").alias("value"),
        F.lit("fact").alias("kind"),
    )
    fcs = preds.select(
        F.col("predict_for_ts").alias("ts"),
        "PU_zone",
        F.col("predicted_trips_count").cast("double").alias("value"),
        F.lit("forecast").alias("kind"),
    )
    return facts.unionByName(fcs)
