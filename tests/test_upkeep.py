"""Stored marts, the file ledger and forecast errors while trip files land, against full rebuilds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrolens.operators.analytics import revenue_dashboard, revenue_kpis, top_zones_by_revenue
from metrolens.plans import etl, evaluation
from metrolens.plans.upkeep import TripMarts
from metrolens.session import fresh_path
from metrolens.sources import tables
from metrolens.sources.ledger import extend_ledger
from metrolens.sources.parts import PartTable
from metrolens.streaming.error_metrics import read_error_metrics, start_error_metrics_stream
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def month_of(trips, *months):
    return trips.where(F.col("source_month").isin(*months))


def files_by_date(spark, table):
    versions = table.versions().select("pickup_date", F.col("_metadata.file_path").alias("file"))
    return {(r[0], r[1]) for r in versions.distinct().collect()}


def test_a_corrected_month_changes_its_own_dates_only(spark, sf0001):
    trips, zones = etl.load_trips(spark, sf0001), etl.load_zones(spark, sf0001)
    marts = TripMarts(spark, fresh_path(spark, "marts"), zones)
    marts.land(trips)
    assert_same_rows(marts.fact(), etl.hourly_fact(spark, sf0001).toPandas())
    before = files_by_date(spark, marts.fact_table)

    corrected = month_of(trips, "2024-03").where("passenger_count > 1").distinct()
    marts.land(corrected)
    others = trips.where("source_month != '2024-03'")
    rebuilt = etl.marts.build_hourly_fact(etl.trip_ops.describe_trips(others.unionByName(corrected), zones)).toPandas()
    assert_same_rows(marts.fact(), rebuilt)

    touched = {r[0] for r in month_of(trips, "2024-03").select(F.to_date("tpep_pickup_datetime")).distinct().collect()}
    added = files_by_date(spark, marts.fact_table) - before
    assert added and {date for date, _ in added} <= touched
    covered = marts.fact_table.newest()
    assert_same_rows(marts.fact(), rebuilt)
    assert marts.fact_table.newest() == covered
    marts.land(corrected)
    assert_same_rows(marts.fact(), rebuilt)


def test_training_rows_name_the_file_that_last_changed_them(spark, sf0001):
    trips, zones = etl.load_trips(spark, sf0001), etl.load_zones(spark, sf0001)
    marts, con, seen = TripMarts(spark, fresh_path(spark, "marts"), zones), duck_for(sf0001), {}
    for month in ("2024-01", "2024-02", "2024-03", "2024-03"):
        marts.land(month_of(trips, month))
        stored = marts.training()
        landed = etl.TRAINING_MART_SQL.replace("FROM trips t", f"FROM (SELECT * FROM trips WHERE source_month <= '{month}') t")
        assert_same_rows(stored.drop("last_change"), con.sql(landed))
        for row in stored.collect():
            key = (row.PU_borough, row.PU_zone, row.pickup_hour, row.pickup_date)
            values = (row.trips_count, row.trips_lag_1d, row.trips_lag_7d, row.trips_ma_7d)
            if seen.get(key, (None,))[0] != values:
                seen[key] = (values, month)
            assert row.last_change == seen[key][1]


def test_a_change_that_is_not_noted_stays_unread(spark):
    table = PartTable(spark, fresh_path(spark, "parts"), "day", "day string, n int")
    assert table.rows().count() == 0
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "day string, n int")
    table.replace(rows, rows)
    rows.write.partitionBy("day").parquet(f"{table.path}/rows/change=change-stopped")
    assert sorted(map(tuple, table.rows().collect())) == [("a", 1), ("a", 2), ("b", 3)]
    table.replace(rows.limit(0), rows.where("day = 'a'"))
    assert list(map(tuple, table.rows().collect())) == [("b", 3)]
    assert table.rows(upto=1).count() == 3


def test_dashboard_agrees_with_the_single_reports(spark, sf0001):
    fact = etl.hourly_fact(spark, sf0001).cache()
    found = {(r.report, r["item"]): r for r in revenue_dashboard(fact).collect()}
    total = revenue_kpis(fact).first()
    assert found["total", "all"].trips == total.total_trips == sum(r.trips for (report, _), r in found.items() if report == "hour")
    assert found["total", "all"].avg_check == pytest.approx(total.avg_check)
    top = {r.PU_zone: r.revenue for r in top_zones_by_revenue(fact).collect()}
    assert {item: pytest.approx(r.revenue) for (report, item), r in found.items() if report == "zone"} == top
    nothing = revenue_dashboard(fact.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [("total", "all", 0, None, None)]


def test_dashboard_reads_the_fact_once_and_leaves_out_null_names(spark, tmp_path):
    """Fact rows made up for the test: two unnamed zones, one of them without a borough, and zones of equal revenue."""
    schema = "pickup_hour int, PU_borough string, PU_zone string, trips_count long, sum_revenue double, avg_total_amount double"
    rows = [
        (0, "Queens", "B", 2, 10.0, 5.0),
        (0, "Queens", "A", 1, 10.0, 10.0),
        (5, "Queens", None, 4, 80.0, 20.0),
        (5, None, None, 1, 7.0, None),
        (5, "Bronx", "C", 1, 3.0, 3.0),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fact")
    dashboard = revenue_dashboard(spark.read.parquet(f"{tmp_path}/fact"), k=2)
    assert dashboard._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert sorted(map(tuple, dashboard.collect())) == [
        ("borough", "Bronx", 1, 3.0, 3.0),
        ("borough", "Queens", 7, 100.0, pytest.approx(35 / 3)),
        ("hour", "0", 3, 20.0, 7.5),
        ("hour", "5", 6, 90.0, 11.5),
        ("total", "all", 9, 110.0, 9.5),
        ("zone", "A", 1, 10.0, 10.0),
        ("zone", "B", 2, 10.0, 5.0),
    ]


def test_ledger_opens_new_files_only(spark, sf0001, tmp_path):
    trips = etl.load_trips(spark, sf0001)
    folder, path = f"{tmp_path}/landed files", fresh_path(spark, "ledger")
    for month in ("2024-01", "2024-02"):
        month_of(trips, month).write.parquet(f"{folder}/yellow_tripdata_{month}.parquet")
    first = extend_ledger(spark, folder, path).collect()
    assert {(r.month, r.version, r.rows) for r in first} == {(m, 1, month_of(trips, m).count()) for m in ("2024-01", "2024-02")}
    assert extend_ledger(spark, folder, path).count() == 2
    again = month_of(trips, "2024-02").withColumn("toll_fee", F.col("tolls_amount")).withColumn("VendorID", F.col("VendorID").cast("long"))
    again.write.mode("overwrite").parquet(f"{folder}/yellow_tripdata_2024-02.parquet")
    added = extend_ledger(spark, folder, path).where("version = 2").collect()
    assert [r.month for r in added] == ["2024-02"] and added[0]["columns"] == sorted(again.columns)


@pytest.mark.parametrize("months", [["2024-03", "2024-05", "2024-04"], ["2024-05", "2024-04", "2024-03"]])
def test_streamed_errors_equal_the_batch_for_any_order(spark, sf0001, tmp_path, months):
    """Each month lands in two halves, so that late trips correct pairs of earlier batches."""
    trips, zones = etl.load_trips(spark, sf0001), etl.load_zones(spark, sf0001)
    forecasts, source, store = evaluation.load_forecasts(spark, sf0001), f"{tmp_path}/trips", f"{tmp_path}/store"
    half = F.pmod(F.xxhash64("tpep_dropoff_datetime"), F.lit(2))
    for turn in (0, 1):
        for month in months:
            month_of(trips, month).where(half == turn).coalesce(1).write.mode("append").parquet(source)
        start_error_metrics_stream(spark, source, zones, forecasts, store, max_files_per_trigger=2).awaitTermination()
    fact = etl.marts.build_hourly_fact(etl.trip_ops.describe_trips(month_of(trips, *months), zones))
    expected = evaluation.ev.run_error_metrics(evaluation.ev.match_forecasts(fact, forecasts)).toPandas()
    assert assert_same_rows(read_error_metrics(spark, store), expected) > 0
