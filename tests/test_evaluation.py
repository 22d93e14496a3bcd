"""Forecast-quality reports against their SQL statements, plus hand-worked metric cases."""

from __future__ import annotations

import math

import pytest

from metrolens.operators import evaluation as ev
from metrolens.plans import evaluation as e
from tests.compare import assert_same_rows
from tests.conftest import duck_for

REPORTS = [
    (e.latest_forecast_run, e.LATEST_FORECAST_RUN_SQL),
    (e.forecast_errors, e.FORECAST_ERRORS_SQL),
    (e.error_metrics, e.ERROR_METRICS_SQL),
    (e.run_error_metrics, e.RUN_ERROR_METRICS_SQL),
    (e.zone_errors, e.ZONE_ERRORS_SQL),
    (e.worst_zones, e.WORST_ZONES_SQL),
    (e.error_heatmap, e.ERROR_HEATMAP_SQL),
    (e.error_histogram, e.ERROR_HISTOGRAM_SQL),
    (e.unpivot_errors, e.UNPIVOT_ERRORS_SQL),
    (e.select_run, e.SELECT_RUN_SQL),
    (e.forecast_summary, e.FORECAST_SUMMARY_SQL),
    (e.actual_vs_forecast, e.ACTUAL_VS_FORECAST_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, sf001, report, sql):
    assert_same_rows(report(spark, sf001), duck_for(sf001).sql(sql), rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("report,sql", REPORTS[:4], ids=[r.__name__ for r, _ in REPORTS[:4]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_same_rows(report(spark, odd_dir), duck_for(odd_dir).sql(sql), rel=1e-9, abs_=1e-6)


def test_metrics_hand_worked(spark):
    pairs = spark.createDataFrame([(10, 8.0), (0, 1.0)], "trips_count long, predicted_trips_count double")
    from metrolens.functions.numeric import add_residuals

    row = ev.error_metrics(add_residuals(pairs)).first()
    assert row.n == 2 and row.mae == pytest.approx(1.5)
    assert row.rmse == pytest.approx(math.sqrt(2.5)) and row.mape == pytest.approx(20.0)


def test_metrics_without_pairs(spark):
    pairs = spark.createDataFrame([], "trips_count long, abs_error double, sq_error double")
    row = ev.error_metrics(pairs).first()
    assert row.n == 0 and row.mae is None and row.rmse is None and row.mape is None


def test_histogram_single_value_and_max_bin(spark):
    one = spark.createDataFrame([(2.0,), (2.0,)], "error double")
    assert [tuple(r) for r in ev.error_histogram(one, 50).collect()] == [(1, 2.0, 2.0, 2)]
    spread = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "error double")
    got = {r.bin: r["count"] for r in ev.error_histogram(spread, 2).collect()}
    assert got == {1: 1, 2: 2}


def test_error_report_ranks_zones(spark):
    from metrolens.operators import evaluation as ev

    rows = [("A", "x", 3.0), ("A", "x", 1.0), ("B", "x", 5.0), ("A", "y", 5.0)]
    pairs = spark.createDataFrame([(b, z, e, e * e) for b, z, e in rows], "PU_borough string, PU_zone string, abs_error double, sq_error double")
    got = [tuple(r)[:5] for r in ev.error_report(pairs, k=2).orderBy("rank").collect()]
    assert got == [(0, None, None, 4, 3.5), (1, "A", "y", 1, 5.0), (2, "B", "x", 1, 5.0)]
    assert ev.error_report(pairs.limit(0)).count() == 0
