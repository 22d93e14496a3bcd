"""Revenue and demand dashboard reports, and the per-series views behind training.

Revenue reports read the hourly fact mart; demand reports read the training
mart (the demand history). Parameters default to the dashboards' own
defaults. Each ``*_SQL`` constant states the same report in SQL over the raw
``trips`` and ``zones`` tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import analytics, series
from metrolens.plans.etl import HOURLY_FACT_SQL, TRAINING_MART_SQL, current_fact, current_training_mart

REVENUE_SLICE = {"start": "2024-02-01", "end": "2024-04-30", "boroughs": ("Northbank", "Eastmoor"), "weekend": (0, 1)}
DEMAND_WINDOW = {"start": "2024-05-01", "end": "2024-06-30"}
SERIES_SLICE = {"start": "2024-04-15", "end": "2024-06-15", "borough": "Eastmoor", "zone": None, "hour": 17}


def slice_fact(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Revenue dashboard slice of the fact mart."""
    return analytics.slice_fact(current_fact(spark, data_dir), **{**REVENUE_SLICE, **params})


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_kpis(current_fact(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trips_by_hour(current_fact(spark, data_dir))


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_borough(current_fact(spark, data_dir))


def top_zones_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_zones_by_revenue(current_fact(spark, data_dir), k)


def demand_kpis(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return analytics.demand_kpis(current_training_mart(spark, data_dir), **{**DEMAND_WINDOW, **params})


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_demand(current_training_mart(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_demand(current_training_mart(spark, data_dir))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.demand_heatmap(current_training_mart(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str, borough: str = "Kelvale") -> DataFrame:
    return analytics.filter_domains(current_training_mart(spark, data_dir), borough)


def trailing_days(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return series.trailing_days(current_training_mart(spark, data_dir), days)


def holdout_split(spark: SparkSession, data_dir: str, val_days: int = 7) -> DataFrame:
    marked = series.holdout_split(current_training_mart(spark, data_dir), val_days)
    return marked.select("PU_borough", "PU_zone", "pickup_hour", "pickup_date", "trips_count", "is_validation")


def slice_series(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Forecast dashboard history slice of the training mart."""
    p = {**SERIES_SLICE, **params}
    return analytics.slice_series(current_training_mart(spark, data_dir), **p)


def series_state(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return series.series_state(current_training_mart(spark, data_dir), n)


def forecast_coverage(spark: SparkSession, data_dir: str, min_history: int = 7) -> DataFrame:
    return series.forecast_coverage(current_training_mart(spark, data_dir), min_history)


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    folds = series.time_series_folds(current_training_mart(spark, data_dir), k)
    return folds.select("fold", "PU_borough", "PU_zone", "pickup_hour", "pickup_date", "position", "role")


def _with_fact(body: str) -> str:
    return f"WITH fact AS ({HOURLY_FACT_SQL}) {body}"


def _with_mart(body: str) -> str:
    return f"WITH mart AS ({TRAINING_MART_SQL}) {body}"


# Fact rows of the revenue dashboard's default slice.
SLICE_FACT_SQL = _with_fact(
    "SELECT * FROM fact WHERE pickup_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30' "
    "AND PU_borough IN ('Northbank', 'Eastmoor') AND is_weekend IN (0, 1)"
)

# Headline revenue figures.
REVENUE_KPIS_SQL = _with_fact(
    "SELECT CAST(coalesce(sum(trips_count), 0) AS BIGINT) AS total_trips, sum(sum_revenue) AS total_revenue, "
    "avg(avg_total_amount) AS avg_check, sum(sum_revenue) / nullif(sum(trips_count), 0) AS avg_check_weighted FROM fact"
)

# Trips per hour of day.
TRIPS_BY_HOUR_SQL = _with_fact("SELECT pickup_hour, CAST(sum(trips_count) AS BIGINT) AS trips FROM fact GROUP BY pickup_hour")

# Revenue per borough with its rank.
REVENUE_BY_BOROUGH_SQL = _with_fact(
    "SELECT PU_borough, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, PU_borough) AS INTEGER) AS rank "
    "FROM (SELECT PU_borough, sum(sum_revenue) AS revenue FROM fact WHERE PU_borough IS NOT NULL GROUP BY PU_borough)"
)

# The ten zone names with the most revenue.
TOP_ZONES_BY_REVENUE_SQL = _with_fact(
    "SELECT PU_zone, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, PU_zone) AS INTEGER) AS rank "
    "FROM (SELECT PU_zone, sum(sum_revenue) AS revenue FROM fact WHERE PU_zone IS NOT NULL GROUP BY PU_zone) "
    "QUALIFY rank <= 10"
)

# Demand headline over May and June.
DEMAND_KPIS_SQL = _with_mart(
    ", w AS (SELECT * FROM mart WHERE pickup_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'), "
    "slots AS (SELECT pickup_date, pickup_hour, sum(trips_count) AS s FROM w GROUP BY ALL) "
    "SELECT CAST(coalesce((SELECT sum(trips_count) FROM w), 0) AS BIGINT) AS total_trips, "
    "(SELECT avg(s) FROM slots) AS avg_trips_per_hour, "
    "CAST((SELECT count(DISTINCT PU_zone) FROM w) AS BIGINT) AS zones"
)

# Trips per date.
DAILY_DEMAND_SQL = _with_mart("SELECT pickup_date, CAST(sum(trips_count) AS BIGINT) AS trips FROM mart GROUP BY pickup_date")

_WEEKDAY_SQL = (
    "CASE pickup_dow WHEN 1 THEN 'Sun' WHEN 2 THEN 'Mon' WHEN 3 THEN 'Tue' WHEN 4 THEN 'Wed' "
    "WHEN 5 THEN 'Thu' WHEN 6 THEN 'Fri' WHEN 7 THEN 'Sat' END"
)
_WEEKDAY_ORDER_SQL = "CAST(CASE WHEN pickup_dow BETWEEN 1 AND 7 THEN (pickup_dow + 5) % 7 + 1 END AS INTEGER)"

# Trips per weekday, Monday first.
WEEKDAY_DEMAND_SQL = _with_mart(
    f"SELECT {_WEEKDAY_SQL} AS weekday, {_WEEKDAY_ORDER_SQL} AS weekday_order, CAST(sum(trips_count) AS BIGINT) AS trips "
    "FROM mart WHERE pickup_dow BETWEEN 1 AND 7 GROUP BY pickup_dow"
)

# Trips per weekday and hour.
DEMAND_HEATMAP_SQL = _with_mart(
    f"SELECT pickup_dow, pickup_hour, {_WEEKDAY_SQL} AS weekday, {_WEEKDAY_ORDER_SQL} AS weekday_order, "
    "CAST(sum(trips_count) AS BIGINT) AS trips FROM mart GROUP BY pickup_dow, pickup_hour"
)

# Filter values of the demand dashboard, borough 'Kelvale' chosen.
FILTER_DOMAINS_SQL = _with_mart(
    "SELECT 'min_date' AS kind, strftime(min(pickup_date), '%Y-%m-%d') AS value, 1 AS position FROM mart HAVING min(pickup_date) IS NOT NULL "
    "UNION ALL SELECT 'max_date', strftime(max(pickup_date), '%Y-%m-%d'), 1 FROM mart HAVING max(pickup_date) IS NOT NULL "
    "UNION ALL SELECT 'borough', b, row_number() OVER (ORDER BY b) FROM (SELECT DISTINCT PU_borough AS b FROM mart WHERE PU_borough IS NOT NULL) "
    "UNION ALL SELECT 'zone', z, row_number() OVER (ORDER BY z) FROM (SELECT DISTINCT PU_zone AS z FROM mart WHERE PU_borough = 'Kelvale' AND PU_zone IS NOT NULL) "
    "UNION ALL SELECT 'hour', CAST(h AS VARCHAR), row_number() OVER (ORDER BY h) FROM (SELECT DISTINCT pickup_hour AS h FROM mart WHERE pickup_hour IS NOT NULL)"
)

# The 90-day training window.
TRAILING_DAYS_SQL = _with_mart("SELECT * FROM mart WHERE pickup_date >= (SELECT max(pickup_date) FROM mart) - INTERVAL 90 DAY")

# Seven-day holdout flags.
HOLDOUT_SPLIT_SQL = _with_mart(
    "SELECT PU_borough, PU_zone, pickup_hour, pickup_date, trips_count, "
    "coalesce(pickup_date > (SELECT max(pickup_date) FROM mart) - INTERVAL 7 DAY, false) AS is_validation FROM mart"
)

# History slice of the forecast dashboard.
SLICE_SERIES_SQL = _with_mart(
    "SELECT * FROM mart WHERE pickup_date BETWEEN DATE '2024-04-15' AND DATE '2024-06-15' "
    "AND PU_borough = 'Eastmoor' AND pickup_hour = 17"
)

# Forecast seeds: last date and last seven counts per named series.
SERIES_STATE_SQL = _with_mart(
    ", r AS (SELECT *, row_number() OVER (PARTITION BY PU_borough, PU_zone, pickup_hour ORDER BY pickup_date DESC) AS rn "
    "FROM mart WHERE PU_borough IS NOT NULL AND PU_zone IS NOT NULL) "
    "SELECT PU_borough, PU_zone, pickup_hour, max(pickup_date) AS last_date, "
    "list(CAST(trips_count AS DOUBLE) ORDER BY pickup_date) AS state FROM r WHERE rn <= 7 "
    "GROUP BY PU_borough, PU_zone, pickup_hour HAVING count(*) >= 7"
)

# Series and forecastable series.
FORECAST_COVERAGE_SQL = _with_mart(
    ", per AS (SELECT count(*) AS n FROM mart WHERE PU_borough IS NOT NULL AND PU_zone IS NOT NULL "
    "GROUP BY PU_borough, PU_zone, pickup_hour) "
    "SELECT CAST(count(*) AS BIGINT) AS series, CAST(count(*) FILTER (WHERE n >= 7) AS BIGINT) AS forecastable FROM per"
)

# Three expanding-window folds.
TIME_SERIES_FOLDS_SQL = _with_mart(
    ", pos AS (SELECT *, row_number() OVER (ORDER BY pickup_ts, PU_borough NULLS FIRST, PU_zone NULLS FIRST) - 1 AS position FROM mart), "
    "cnt AS (SELECT count(*) AS n FROM mart), folds AS (SELECT range AS fold FROM range(3)) "
    "SELECT CAST(fold AS INTEGER) AS fold, PU_borough, PU_zone, pickup_hour, pickup_date, CAST(position AS BIGINT) AS position, "
    "CASE WHEN position < n - (3 - fold) * (n // 4) THEN 'train' ELSE 'validate' END AS role "
    "FROM pos, cnt, folds WHERE position < n - (3 - fold) * (n // 4) + (n // 4)"
)
