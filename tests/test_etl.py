"""Features, fact mart and training mart against their SQL statements."""

from __future__ import annotations

import duckdb
import pytest

from metrolens.plans import etl
from tests.conftest import duck_for
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_marts_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_for(data_dir)
    n_feat = assert_same_rows(etl.trip_features(spark, data_dir), con.sql(etl.TRIP_FEATURES_SQL))
    n_fact = assert_same_rows(etl.hourly_fact(spark, data_dir), con.sql(etl.HOURLY_FACT_SQL))
    n_mart = assert_same_rows(etl.training_mart(spark, data_dir), con.sql(etl.TRAINING_MART_SQL))
    assert n_feat > n_fact > n_mart > 0


def plan_nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from plan_nodes(plan.children().apply(i))


def test_location_hour_figures_join_raw_columns_of_kept_trips(spark, sf0001):
    plan = etl.trip_features(spark, sf0001)._jdf.queryExecution().optimizedPlan()
    join = next(n for n in plan_nodes(plan) if n.nodeName() == "Join" and "_hour" in n.condition().toString())
    moved = {join.left().output().apply(i).name() for i in range(join.left().output().size())}
    assert moved <= set(etl.load_trips(spark, sf0001).columns)
    assert any(n.nodeName() == "Filter" and "total_amount" in n.condition().toString() for n in plan_nodes(join.left()))


def test_features_of_repeated_zones_and_missing_locations(spark, sf0001, tmp_path):
    """Made-up faults: one zone is listed twice, and some trips have no pickup or no dropoff location."""
    from pyspark.sql import functions as F

    trips, zones = etl.load_trips(spark, sf0001), etl.load_zones(spark, sf0001)
    busiest = trips.groupBy("PULocationID").count().orderBy(F.desc("count")).first()[0]
    faulty = trips.withColumns(
        {
            "PULocationID": F.when(F.hour("tpep_pickup_datetime") != 9, F.col("PULocationID")),
            "DOLocationID": F.when(F.hour("tpep_pickup_datetime") != 10, F.col("DOLocationID")),
        }
    )
    faulty.write.parquet(f"{tmp_path}/trips.parquet")
    zones.union(zones.where(F.col("LocationID") == busiest)).coalesce(1).write.parquet(f"{tmp_path}/zones.parquet")
    con = duckdb.connect()
    for name in ("trips", "zones"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    found = etl.trip_features(spark, str(tmp_path))
    assert_same_rows(found, con.sql(etl.TRIP_FEATURES_SQL))
    assert found.where("PULocationID is null").agg(F.max("loc_hourly_pickups")).first()[0] > 1


def test_fact_counts_sum_to_features(spark, sf001):
    from pyspark.sql import functions as F

    feats = etl.trip_features(spark, sf001).count()
    total = etl.hourly_fact(spark, sf001).agg(F.sum("trips_count")).first()[0]
    assert total == feats


def test_monthly_files_of_differing_layouts_read_together(spark, sf0001, tmp_path):
    """Two monthly files made for the test: other types, another spelling and an extra column."""
    from pyspark.sql import functions as F

    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    first = trips.where("source_month = '2024-01'")
    second = (
        trips.where("source_month = '2024-02'")
        .withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
        .withColumnRenamed("Airport_fee", "airport_fee")
        .withColumn("night_fee", F.col("extra"))
    )
    first.coalesce(1).write.parquet(f"{tmp_path}/trips.parquet/2024-01")
    second.coalesce(1).write.parquet(f"{tmp_path}/trips.parquet/2024-02")
    read = etl.tables.read_trips(spark, f"{tmp_path}/trips.parquet/*")
    assert read.count() == first.count() + second.count()
    assert read.where("night_fee is not null").count() == second.count()
    assert dict(read.dtypes)["passenger_count"] == "double" and read.columns.count("Airport_fee") == 1
    assert read.agg(F.sum("Airport_fee")).first()[0] == pytest.approx(
        trips.where("source_month in ('2024-01', '2024-02')").agg(F.sum("Airport_fee")).first()[0]
    )


def test_sample_is_the_same_however_files_are_split(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        picked = []
        for size in ("128m", "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            picked.append(sorted(map(str, etl.sample_trips(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    total = etl.load_trips(spark, sf001).count()
    assert picked[0] == picked[1]
    assert abs(len(picked[0]) - total / 10) < 5 * (total * 0.09) ** 0.5


def test_refreshed_datasets_equal_the_daily_run(spark, sf0001):
    stored = {
        "features": etl.refresh_trip_features(spark, sf0001),
        "fact_trips_agg": etl.refresh_hourly_fact(spark, sf0001),
        "ml_trips_hourly": etl.refresh_training_mart(spark, sf0001),
    }
    assert_same_rows(stored["features"], duck_for(sf0001).sql(etl.TRIP_FEATURES_SQL))
    assert {r["dataset"]: r["rows"] for r in etl.daily_etl_run(spark, sf0001).collect()} == {n: df.count() for n, df in stored.items()}


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_rejections_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = etl.trip_rejections(spark, data_dir)
    assert_same_rows(found, duck_for(data_dir).sql(etl.TRIP_REJECTIONS_SQL))
    kept = sum(r.trips for r in found.collect() if r.reason == "kept")
    assert kept == etl.trip_features(spark, data_dir).count()
