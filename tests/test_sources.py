"""Readers of trip files of several layouts and of CSV lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrolens.operators.trips import sample_trips
from metrolens.plans import etl
from metrolens.sources import tables


def test_partition_columns_and_spaces_survive_two_layouts(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    folder = f"{tmp_path}/monthly trips/trips.parquet"
    older, newer = trips.where("source_month < '2024-03'"), trips.where("source_month >= '2024-03'")
    older.write.partitionBy("source_month").parquet(folder)
    newer.withColumn("VendorID", F.col("VendorID").cast("long")).write.mode("append").partitionBy("source_month").parquet(folder)
    read = tables.read_trips(spark, folder)
    count = lambda df: {tuple(r) for r in df.groupBy("source_month").count().collect()}
    assert count(read) == count(trips)
    assert count(tables.read_trips(spark, f"{folder}/source_month=*")) == count(trips)
    assert read.exceptAll(etl.load_trips(spark, sf0001).select(*read.columns)).count() == 0


def test_equally_named_files_are_sampled_independently(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/trips.parquet").coalesce(1).write.parquet(f"{tmp_path}/trips.parquet/a")
    first = next((tmp_path / "trips.parquet" / "a").glob("*.parquet"))
    (tmp_path / "trips.parquet" / "b").mkdir()
    (tmp_path / "trips.parquet" / "b" / first.name).write_bytes(first.read_bytes())
    read = tables.read_trips(spark, f"{tmp_path}/trips.parquet/*", positions=True)
    rows = read.count()
    assert read.select(tables.ROW_POSITION).distinct().count() == rows
    assert abs(sample_trips(read).count() - rows / 10) < 5 * (rows * 0.09) ** 0.5


def test_missing_trip_columns_are_named(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    trips.drop("total_amount", "PULocationID").write.parquet(f"{tmp_path}/trips.parquet")
    with pytest.raises(ValueError, match="total_amount, PULocationID"):
        tables.read_trips(spark, f"{tmp_path}/trips.parquet")


def test_csv_lookup_returns_texts_unchanged(spark, tmp_path):
    """Names and malformed lines are made up for the test."""
    rows = [(1, "a, b", ' "quoted" ', ""), (2, None, "line\nbreak", "back\\slash"), (None, "Zürich", " ", None), (1, "a, b", ' "quoted" ', "")]
    df = spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")
    df.withColumnRenamed("LocationID", "location_id").write.options(**tables.CSV_FORMAT).csv(f"{tmp_path}/zones")
    (tmp_path / "zones" / "more.csv").write_text("location_id,Borough,Zone,service_zone\nx,b,c,d\n3,b\n4,b,c,d,e\n,b,c,d\n")
    read = tables.read_zone_lookup(spark, f"{tmp_path}/zones").collect()
    good = [tuple(r)[:4] for r in read if r.bad_line is None]
    assert sorted(good, key=repr) == sorted([*rows, (None, "b", "c", "d")], key=repr)
    bad = {tuple(r) for r in read if r.bad_line is not None}
    assert bad == {(None, None, None, None, line) for line in ("3,b", "4,b,c,d,e", "x,b,c,d")}


def test_centroids_go_by_several_names_and_missing_columns_fail(spark, tmp_path):
    (tmp_path / "centroids.csv").write_text("Zone,LATITUDE,Lng\nOld Mill,47.2,8.5\nOld Mill,north,8.5\n")
    read = tables.read_centroids(spark, f"{tmp_path}/centroids.csv").collect()
    assert [tuple(r) for r in read] == [("Old Mill", 47.2, 8.5, None), (None, None, None, "Old Mill,north,8.5")]
    (tmp_path / "other.csv").write_text("Zone,x\na,1\n")
    with pytest.raises(ValueError, match="lat, lon"):
        tables.read_centroids(spark, f"{tmp_path}/other.csv")
