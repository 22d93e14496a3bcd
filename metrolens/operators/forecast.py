"""Recursive multi-day forecasts: each prediction feeds the next step's lags.

State is one row per series holding its last seven values (oldest first) and
the outputs so far. The loop runs over the horizon, never over series: each
step scores all series at once, and the plan is checkpointed every few steps
so its lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.functions.calendar import hour_timestamp, is_weekend
from metrolens.functions.numeric import cyclic_hour
from metrolens.session import ensure_checkpoint_dir

SERIES = ["PU_borough", "PU_zone", "pickup_hour"]

STEP_FIELDS = [
    ("predict_for_date", T.DateType()),
    ("predict_for_ts", T.TimestampNTZType()),
    ("pickup_dow", T.IntegerType()),
    ("is_weekend", T.IntegerType()),
    ("predicted_trips_count", T.DoubleType()),
    ("trips_lag_1d", T.DoubleType()),
    ("trips_lag_7d", T.DoubleType()),
    ("trips_ma_7d", T.DoubleType()),
    ("hour_sin", T.DoubleType()),
    ("hour_cos", T.DoubleType()),
]
STEP_TYPE = T.StructType([T.StructField(n, t) for n, t in STEP_FIELDS])

Predictor = Callable[[DataFrame], DataFrame]


def state_mean_predictor(df: DataFrame) -> DataFrame:
    """Fixed predictor: the mean of the buffer (``trips_ma_7d``)."""
    return df.withColumn("prediction", F.col("trips_ma_7d"))


def step_features(state: DataFrame, day: int | Column) -> DataFrame:
    """Model features of forecast step ``day`` (1-based) from each series' buffer ``_buf``."""
    date = F.date_add(F.col("last_date"), day)
    s, c = cyclic_hour("pickup_hour")
    buf = F.col("_buf")
    return state.withColumns(
        {
            "predict_for_date": date,
            "predict_for_ts": hour_timestamp(date, F.col("pickup_hour")),
            "pickup_dow": F.dayofweek(date),
            "is_weekend": is_weekend(F.dayofweek(date)),
            "trips_lag_1d": F.element_at(buf, -1),
            "trips_lag_7d": F.element_at(buf, 1),
            "trips_ma_7d": F.aggregate(buf, F.lit(0.0), lambda acc, v: acc + v) / F.size(buf),
            "hour_sin": s,
            "hour_cos": c,
        }
    )


def recursive_forecast(
    state: DataFrame,
    predict: Predictor = state_mean_predictor,
    horizon: int = 30,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Forecast ``horizon`` days after each series' own last date.

    ``state`` has the series key, ``last_date`` and ``state`` (last values,
    oldest first). ``predict`` adds a ``prediction`` column to a DataFrame of
    step features. Each prediction is clamped at 0, emitted, and pushed into
    the buffer unrounded while the oldest value leaves.
    """
    spark = state.sparkSession
    ensure_checkpoint_dir(spark)
    cur = state.select(
        *SERIES,
        "last_date",
        F.col("state").cast("array<double>").alias("_buf"),
        F.array().cast(T.ArrayType(STEP_TYPE)).alias("_out"),
    )
    for day in range(1, horizon + 1):
        scored = predict(step_features(cur, day))
        pred = F.greatest(F.col("prediction").cast("double"), F.lit(0.0))
        step = F.struct(
            *[(pred if name == "predicted_trips_count" else F.col(name)).cast(t).alias(name) for name, t in STEP_FIELDS]
        )
        cur = scored.select(
            *SERIES,
            "last_date",
            F.concat(F.slice("_buf", 2, F.size("_buf") - 1), F.array(pred)).alias("_buf"),
            F.concat(F.col("_out"), F.array(step)).alias("_out"),
        )
        if day % checkpoint_every == 0 and day < horizon:
            cur = cur.checkpoint(eager=True)
    # ``_out`` always holds ``horizon`` steps. explode_outer gives the same rows
    # as explode without the inferred non-empty filter, which the optimizer
    # would push below every step with each step's expression inlined.
    rows = cur.select(*SERIES, F.explode_outer("_out").alias("s"))
    return rows.select(
        "PU_borough",
        "PU_zone",
        F.col("pickup_hour").alias("predict_for_hour"),
        *[F.col(f"s.{name}").alias(name) for name, _ in STEP_FIELDS],
    )


def mean_forecast(state: DataFrame, horizon: int = 30) -> DataFrame:
    """What ``recursive_forecast`` gives for ``state_mean_predictor``, in one pass over the series.

    Such a forecast depends on the series' values alone, so a fold appends all
    days to them and each step reads its own stretch.
    """
    length = F.size("state")

    def append_mean(values: Column, _: Column) -> Column:
        last = F.slice(values, F.size(values) - length + 1, length)
        mean = F.aggregate(last, F.lit(0.0), lambda acc, v: acc + v) / length
        return F.concat(values, F.array(F.greatest(mean, F.lit(0.0))))

    days = F.sequence(F.lit(1), F.lit(horizon))
    values = F.aggregate(days, F.col("state").cast("array<double>"), append_mean)
    folded = state.select(*SERIES, "last_date", length.alias("_length"), values.alias("_values"))
    # Explode in a step of its own: the fold then runs once per series, not once per day.
    steps = folded.select("*", F.explode(days).alias("_day"))
    steps = steps.withColumn("_buf", F.slice("_values", F.col("_day"), F.col("_length")))
    found = step_features(steps, F.col("_day")).withColumn("predicted_trips_count", F.element_at("_values", F.col("_length") + F.col("_day")))
    return found.select(
        "PU_borough", "PU_zone", F.col("pickup_hour").alias("predict_for_hour"), *[F.col(name).cast(t).alias(name) for name, t in STEP_FIELDS]
    )


def stamp_run(preds: DataFrame, model_name: str, run_ts) -> DataFrame:
    """Add one ``prediction_run_ts`` (naive UTC) and a ``model_name`` to every row of a run."""
    return preds.withColumns(
        {
            "prediction_run_ts": F.lit(run_ts).cast("timestamp_ntz"),
            "model_name": F.lit(model_name),
        }
    )
