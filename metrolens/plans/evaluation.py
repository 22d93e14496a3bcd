"""Forecast-quality reports: stored forecast runs scored against actual hourly trips.

Forecasts come from the ``trip_forecasts`` table; actuals are the hourly fact
mart built from ``trips`` and ``zones``. ``evaluate_latest_run`` is the
scheduled evaluation job that stores the pairs. Each ``*_SQL`` constant
states a report in SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import evaluation as ev
from metrolens.operators.analytics import slice_series
from metrolens.plans.etl import HOURLY_FACT_SQL, TRAINING_MART_SQL, current_fact, current_training_mart, store_folder
from metrolens.session import fresh_path
from metrolens.sources import schemas, tables

QUALITY_SLICE = {"borough": "Northbank", "zone": None, "hour": 18, "start": "2024-04-01", "end": "2024-06-30", "run": None}
SUMMARY_FILTER = {"borough": "Southgate", "zone": None, "hour": 8}
CHART_FILTER = {"borough": "Eastmoor", "hour": 17, "start": "2024-04-15", "end": "2024-06-15"}


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, "trip_forecasts")
    return tables.conform(tables.read_parquet(spark, path), schemas.FORECAST_COLUMNS)


def latest_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_run(load_forecasts(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the latest run's forecasts with actual hourly trips, with residuals."""
    return ev.match_forecasts(current_fact(spark, data_dir), latest_forecast_run(spark, data_dir))


def all_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs from every stored run."""
    return ev.match_forecasts(current_fact(spark, data_dir), load_forecasts(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_metrics(forecast_errors(spark, data_dir))


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.run_error_metrics(all_run_errors(spark, data_dir))


def zone_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.zone_errors(forecast_errors(spark, data_dir))


def worst_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ev.worst_zones(zone_errors(spark, data_dir), k)


def error_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_heatmap(forecast_errors(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return ev.error_histogram(forecast_errors(spark, data_dir), bins)


def unpivot_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.unpivot_errors(forecast_errors(spark, data_dir))


def select_run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return ev.select_run(all_run_errors(spark, data_dir), **{**QUALITY_SLICE, **params})


def forecast_summary(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    p = {**SUMMARY_FILTER, **params}
    return ev.forecast_summary(ev.filter_forecasts(load_forecasts(spark, data_dir), **p))


def actual_vs_forecast(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    p = {**CHART_FILTER, **params}
    hist = slice_series(current_training_mart(spark, data_dir), p["start"], p["end"], p["borough"], None, p["hour"])
    preds = ev.filter_forecasts(load_forecasts(spark, data_dir), p["borough"], None, p["hour"])
    return ev.actual_vs_forecast(hist, preds)


def evaluate_latest_run(spark: SparkSession, forecasts: DataFrame, actuals: DataFrame, store: str, k: int = 10) -> dict:
    """The scheduled evaluation: store the latest run's pairs, then report metrics and worst zones.

    ``model_errors_hourly`` under ``store`` is replaced whole. The report is
    read back from the stored pairs.
    """
    path = f"{store}/model_errors_hourly"
    tables.write_parquet(ev.match_forecasts(actuals, ev.latest_run(forecasts)), path)
    stored = spark.read.parquet(path)
    return {
        "metrics": ev.error_metrics(stored).first().asDict(),
        "worst_zones": [r.asDict() for r in ev.worst_zones(ev.zone_errors(stored), k).collect()],
        "path": path,
    }


def refresh_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest stored forecast run; returns the pairs as stored."""
    store = store_folder(spark, "forecast-errors", data_dir)
    actuals = tables.store(current_fact(spark, data_dir), f"{store}/fact_trips_agg")
    report = evaluate_latest_run(spark, load_forecasts(spark, data_dir), actuals, store)
    return spark.read.parquet(report["path"])


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the latest stored run, overall and in its ten worst zones; replaces the stored pairs.

    Without any pair the stored ones stay and the report is empty.
    """
    pairs = tables.store(forecast_errors(spark, data_dir), fresh_path(spark, "forecast-errors"))
    if not pairs.isEmpty():
        tables.write_parquet(pairs, f"{store_folder(spark, 'forecast-errors', data_dir)}/model_errors_hourly")
    return ev.error_report(pairs)


def _with_pairs(body: str, latest_only: bool = True) -> str:
    runs = "WHERE prediction_run_ts = (SELECT max(prediction_run_ts) FROM trip_forecasts)" if latest_only else ""
    return (
        f"WITH fact AS ({HOURLY_FACT_SQL}), f AS (SELECT * FROM trip_forecasts {runs}), pairs AS ("
        "SELECT f.predict_for_ts AS pickup_ts, a.pickup_date, a.pickup_hour, a.pickup_dow, a.PU_borough, a.PU_zone, "
        "a.trips_count, f.predicted_trips_count, f.prediction_run_ts, f.model_name, "
        "a.trips_count - f.predicted_trips_count AS error, abs(a.trips_count - f.predicted_trips_count) AS abs_error, "
        "(a.trips_count - f.predicted_trips_count) * (a.trips_count - f.predicted_trips_count) AS sq_error "
        "FROM f JOIN fact a ON f.PU_borough = a.PU_borough AND f.PU_zone = a.PU_zone "
        "AND f.predict_for_hour = a.pickup_hour AND f.predict_for_date = a.pickup_date) "
        f"{body}"
    )


_METRICS_SQL = (
    "CAST(count(*) AS BIGINT) AS n, avg(abs_error) AS mae, sqrt(avg(sq_error)) AS rmse, "
    "100 * avg(CASE WHEN trips_count <> 0 THEN abs_error / trips_count END) AS mape"
)

# Rows of the most recent forecast run.
LATEST_FORECAST_RUN_SQL = "SELECT * FROM trip_forecasts WHERE prediction_run_ts = (SELECT max(prediction_run_ts) FROM trip_forecasts)"

# Latest run paired with actual hourly trips.
FORECAST_ERRORS_SQL = _with_pairs("SELECT * FROM pairs")

# Overall metrics of the latest run.
ERROR_METRICS_SQL = _with_pairs(f"SELECT {_METRICS_SQL} FROM pairs")

# Metrics of every run.
RUN_ERROR_METRICS_SQL = _with_pairs(
    f"SELECT prediction_run_ts, model_name, {_METRICS_SQL}, min(pickup_date) AS first_date, max(pickup_date) AS last_date "
    "FROM pairs GROUP BY prediction_run_ts, model_name",
    latest_only=False,
)

_ZONE_ERRORS_BODY = (
    "SELECT PU_borough, PU_zone, avg(abs_error) AS mae, sqrt(avg(sq_error)) AS rmse, avg(trips_count) AS mean_trips, "
    "CAST(count(*) AS BIGINT) AS n FROM pairs WHERE PU_borough IS NOT NULL AND PU_zone IS NOT NULL GROUP BY PU_borough, PU_zone"
)

# Per-zone errors of the latest run.
ZONE_ERRORS_SQL = _with_pairs(_ZONE_ERRORS_BODY)

# Ten zones of highest RMSE.
WORST_ZONES_SQL = _with_pairs(
    f"SELECT PU_borough, PU_zone, rmse, mae, mean_trips, n, "
    f"CAST(row_number() OVER (ORDER BY rmse DESC, PU_borough, PU_zone) AS INTEGER) AS rank FROM ({_ZONE_ERRORS_BODY}) "
    "QUALIFY rank <= 10"
)

# Mean absolute error per weekday and hour.
ERROR_HEATMAP_SQL = _with_pairs(
    "SELECT CASE pickup_dow WHEN 1 THEN 'Sun' WHEN 2 THEN 'Mon' WHEN 3 THEN 'Tue' WHEN 4 THEN 'Wed' WHEN 5 THEN 'Thu' "
    "WHEN 6 THEN 'Fri' WHEN 7 THEN 'Sat' END AS weekday, CAST((pickup_dow + 5) % 7 + 1 AS INTEGER) AS weekday_order, "
    "pickup_hour, avg(abs_error) AS mae FROM pairs WHERE pickup_dow BETWEEN 1 AND 7 GROUP BY pickup_dow, pickup_hour"
)

# Fifty equal-width bins of signed error.
ERROR_HISTOGRAM_SQL = _with_pairs(
    ", v AS (SELECT error FROM pairs WHERE error IS NOT NULL), b AS (SELECT min(error) AS lo, max(error) AS hi FROM v), "
    "binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(CAST(floor((error - lo) / ((hi - lo) / 50.0)) AS BIGINT) + 1, 1), 50) END AS bin, lo, hi FROM v, b) "
    "SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 50.0) AS lower, lo + bin * ((hi - lo) / 50.0) AS upper, "
    "CAST(count(*) AS BIGINT) AS count FROM binned GROUP BY bin, lo, hi"
)

# Actual and forecast of each pair as two rows.
UNPIVOT_ERRORS_SQL = _with_pairs(
    "SELECT pickup_ts, PU_borough, PU_zone, prediction_run_ts, 'fact' AS kind, CAST(trips_count AS DOUBLE) AS value FROM pairs "
    "UNION ALL SELECT pickup_ts, PU_borough, PU_zone, prediction_run_ts, 'forecast', predicted_trips_count FROM pairs"
)

# Quality slice: Northbank at 18:00 in April to June, latest run left.
SELECT_RUN_SQL = _with_pairs(
    ", s AS (SELECT * FROM pairs WHERE PU_borough = 'Northbank' AND pickup_hour = 18 "
    "AND pickup_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') "
    "SELECT * FROM s WHERE prediction_run_ts = (SELECT max(prediction_run_ts) FROM s)",
    latest_only=False,
)

# Forecast headline for Southgate at 08:00.
FORECAST_SUMMARY_SQL = (
    "WITH f AS (SELECT * FROM trip_forecasts WHERE PU_borough = 'Southgate' AND predict_for_hour = 8) "
    "SELECT sum(predicted_trips_count) AS total_forecast, min(predict_for_date) AS first_date, max(predict_for_date) AS last_date, "
    "CAST(count(DISTINCT predict_for_date) AS BIGINT) AS days, "
    "sum(predicted_trips_count) / nullif(count(DISTINCT predict_for_date), 0) AS avg_per_day, "
    "max(prediction_run_ts) AS latest_run, "
    "(SELECT min(model_name) FROM f WHERE predict_for_ts = (SELECT min(predict_for_ts) FROM f)) AS model_name FROM f"
)

# History and forecasts of Eastmoor at 17:00.
ACTUAL_VS_FORECAST_SQL = (
    f"WITH mart AS ({TRAINING_MART_SQL}) "
    "SELECT pickup_ts AS ts, PU_zone, CAST(trips_count AS DOUBLE) AS value, 'fact' AS kind FROM mart "
    "WHERE PU_borough = 'Eastmoor' AND pickup_hour = 17 AND pickup_date BETWEEN DATE '2024-04-15' AND DATE '2024-06-15' "
    "UNION ALL SELECT predict_for_ts, PU_zone, predicted_trips_count, 'forecast' FROM trip_forecasts "
    "WHERE PU_borough = 'Eastmoor' AND predict_for_hour = 17"
)
