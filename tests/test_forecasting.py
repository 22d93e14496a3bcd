"""Recursive forecasts, the demand model and the monthly jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metrolens.operators import forecast as fc
from metrolens.plans.etl import training_mart

STATE_SCHEMA = "PU_borough string, PU_zone string, pickup_hour int, last_date date, state array<double>"


def test_state_mean_recursion(spark):
    state = spark.createDataFrame([("B", "Z", 5, dt.date(2024, 1, 31), [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0])], STATE_SCHEMA)
    out = fc.recursive_forecast(state, horizon=3).orderBy("predict_for_date").collect()
    assert [r.predicted_trips_count for r in out[:2]] == [pytest.approx(4.0), pytest.approx(31 / 7)]
    assert out[0].predict_for_date == dt.date(2024, 2, 1) and out[0].predict_for_ts == dt.datetime(2024, 2, 1, 5)
    assert out[1].trips_lag_1d == pytest.approx(4.0) and out[1].trips_lag_7d == 2.0


def test_negative_predictions_clamp_and_feed_back(spark):
    state = spark.createDataFrame([("B", "Z", 0, dt.date(2024, 1, 31), [3.0] * 7)], STATE_SCHEMA)
    out = fc.recursive_forecast(state, lambda df: df.withColumn("prediction", F.lit(-1.0)), horizon=2)
    rows = out.orderBy("predict_for_date").collect()
    assert [r.predicted_trips_count for r in rows] == [0.0, 0.0] and rows[1].trips_lag_1d == 0.0
