"""Dashboard and series reports against their SQL statements."""

from __future__ import annotations

import pytest

from metrolens.plans import dashboards as d
from metrolens.plans import etl
from tests.compare import assert_same_rows
from tests.conftest import duck_for

REPORTS = [
    (d.slice_fact, d.SLICE_FACT_SQL),
    (d.revenue_kpis, d.REVENUE_KPIS_SQL),
    (d.trips_by_hour, d.TRIPS_BY_HOUR_SQL),
    (d.revenue_by_borough, d.REVENUE_BY_BOROUGH_SQL),
    (d.top_zones_by_revenue, d.TOP_ZONES_BY_REVENUE_SQL),
    (d.demand_kpis, d.DEMAND_KPIS_SQL),
    (d.daily_demand, d.DAILY_DEMAND_SQL),
    (d.weekday_demand, d.WEEKDAY_DEMAND_SQL),
    (d.demand_heatmap, d.DEMAND_HEATMAP_SQL),
    (d.filter_domains, d.FILTER_DOMAINS_SQL),
    (d.trailing_days, d.TRAILING_DAYS_SQL),
    (d.holdout_split, d.HOLDOUT_SPLIT_SQL),
    (d.slice_series, d.SLICE_SERIES_SQL),
    (d.series_state, d.SERIES_STATE_SQL),
    (d.forecast_coverage, d.FORECAST_COVERAGE_SQL),
    (d.time_series_folds, d.TIME_SERIES_FOLDS_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, sf001, report, sql):
    assert_same_rows(report(spark, sf001), duck_for(sf001).sql(sql), rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("report,sql", REPORTS[:6], ids=[r.__name__ for r, _ in REPORTS[:6]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_same_rows(report(spark, odd_dir), duck_for(odd_dir).sql(sql), rel=1e-9, abs_=1e-6)


def test_reports_share_a_stored_mart_until_files_change(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    folder = f"{tmp_path}/data"
    spark.read.parquet(f"{sf0001}/zones.parquet").write.parquet(f"{folder}/zones.parquet")
    trips.where("source_month < '2024-03'").write.parquet(f"{folder}/trips.parquet")
    total = lambda: d.revenue_kpis(spark, folder).first()["total_trips"]
    files = lambda: set(etl.current_fact(spark, folder).inputFiles())
    first, stored = total(), files()
    assert sum(r["trips"] for r in d.trips_by_hour(spark, folder).collect()) == first and files() == stored
    trips.where("source_month = '2024-03'").write.mode("append").parquet(f"{folder}/trips.parquet")
    assert total() == etl.hourly_fact(spark, folder).agg({"trips_count": "sum"}).first()[0] > first
    assert not files() & stored
