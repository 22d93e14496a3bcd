"""Streaming fact mart and person-box validation against their batch forms.

Files are fed out of order, one per micro-batch, with a restart between two
runs; a replayed micro-batch must not change the stored result.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from metrolens.operators import detections as det
from metrolens.plans import detection, etl, streams
from metrolens.streaming import hourly_fact as fact_stream
from metrolens.streaming import person_boxes as box_stream
from metrolens.streaming.store import add_batch, compact, read_store


def _same(got, want) -> int:
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    return want.count()


def _land(df, folder: str, part: int) -> None:
    df.coalesce(1).write.parquet(f"{folder}/part={part}")


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_fact_stream_out_of_order_with_restart(spark, request, which):
    data_dir = request.getfixturevalue(which)
    work = tempfile.mkdtemp(prefix="fact-stream-")
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    months = sorted(r[0] for r in trips.select("source_month").distinct().collect())
    newest_first = months[::-1]
    zones = etl.load_zones(spark, data_dir)
    landing, store = f"{work}/landing", f"{work}/store"

    for i, month in enumerate(newest_first[:2]):
        _land(trips.filter(F.col("source_month") == month), landing, i)
    first = fact_stream.start_hourly_fact_stream(
        spark, f"{landing}/*", zones, store, schema=trips.schema, max_files_per_trigger=1
    )
    first.awaitTermination()
    partial = fact_stream.read_mart(spark, store)
    assert partial.count() > 0

    for i, month in enumerate(newest_first[2:], start=2):
        _land(trips.filter(F.col("source_month") == month), landing, i)
    second = fact_stream.start_hourly_fact_stream(spark, f"{landing}/*", zones, store, schema=trips.schema)
    second.awaitTermination()

    want = etl.hourly_fact(spark, data_dir)
    n = _same(fact_stream.read_mart(spark, store), want)
    assert n > 0
    total = fact_stream.read_mart(spark, store).agg(F.sum("trips_count")).first()[0]
    assert total == etl.trip_features(spark, data_dir).count()


def test_fact_stream_keeps_every_pickup_year(spark, odd_dir):
    mart = streams.streaming_hourly_fact(spark, odd_dir)
    years = {r[0] for r in mart.select(F.year("pickup_date")).distinct().collect()}
    batch_years = {r[0] for r in etl.hourly_fact(spark, odd_dir).select(F.year("pickup_date")).distinct().collect()}
    assert years == batch_years


def test_replayed_fact_batch_counts_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fact-replay-")
    store = f"{work}/store"
    updates = fact_stream.hourly_fact_updates(etl.load_trips(spark, sf0001), etl.load_zones(spark, sf0001))
    merge = fact_stream.merge_changed_groups(store)
    merge(updates, 0)
    merge(updates, 0)
    _same(fact_stream.read_mart(spark, store), etl.hourly_fact(spark, sf0001))


def test_registered_stream_resumes_without_new_rows(spark, sf0001):
    first = streams.streaming_hourly_fact(spark, sf0001).count()
    again = streams.streaming_hourly_fact(spark, sf0001)
    assert again.count() == first
    _same(again, etl.hourly_fact(spark, sf0001))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_person_box_stream_with_split_frames(spark, request, which):
    data_dir = request.getfixturevalue(which)
    work = tempfile.mkdtemp(prefix="box-stream-")
    boxes = spark.read.parquet(f"{data_dir}/boxes.parquet")
    poses = spark.read.parquet(f"{data_dir}/poses.parquet")
    landing, store = f"{work}/landing", f"{work}/store"
    # Rows of one frame spread over different files; poses land in the opposite order to boxes.
    box_part = F.pmod(F.xxhash64("video_id", "frame_idx", "box_idx"), F.lit(3))
    pose_part = F.pmod(F.xxhash64("video_id", "frame_idx", "pose_idx"), F.lit(3))
    for i in range(2):
        _land(boxes.filter(box_part == i), f"{landing}/boxes", i)
        _land(poses.filter(pose_part == 2 - i), f"{landing}/poses", i)
    box_stream.start_person_boxes_stream(
        spark, f"{landing}/boxes/*", f"{landing}/poses/*", store,
        max_files_per_trigger=1, boxes_schema=boxes.schema, poses_schema=poses.schema,
    ).awaitTermination()
    _land(boxes.filter(box_part == 2), f"{landing}/boxes", 2)
    _land(poses.filter(pose_part == 0), f"{landing}/poses", 2)
    box_stream.start_person_boxes_stream(
        spark, f"{landing}/boxes/*", f"{landing}/poses/*", store,
        boxes_schema=boxes.schema, poses_schema=poses.schema,
    ).awaitTermination()

    kept = box_stream.read_kept(spark, store)
    assert _same(kept, detection.validate_with_pose(spark, data_dir)) > 0
    assert kept.groupBy(*det.FRAME_KEY, "box_idx").count().filter("count > 1").count() == 0


BOX_FIELDS = "video_id bigint, frame_idx bigint, box_idx int, cls int, x1 double, y1 double, x2 double, y2 double, conf double"
POSE_FIELDS = BOX_FIELDS.replace("box_idx", "pose_idx") + ", keypoints array<struct<x:double,y:double,conf:double>>"


def test_late_pose_changes_an_earlier_outcome(spark, tmp_path):
    store = f"{tmp_path}/store"
    boxes, poses = f"{tmp_path}/boxes", f"{tmp_path}/poses"

    def outcomes() -> dict:
        box_stream.start_person_boxes_stream(spark, f"{boxes}/*", f"{poses}/*", store).awaitTermination()
        return {r.frame_idx: r.outcome for r in box_stream.read_classified(spark, store).collect()}

    weak_box = (10.0, 10.0, 50.0, 90.0, 0.4)
    _land(spark.createDataFrame([(1, 0, 0, 0, *weak_box), (1, 1, 0, 0, *weak_box)], BOX_FIELDS), boxes, 0)
    _land(spark.createDataFrame([], POSE_FIELDS), poses, 0)
    assert outcomes() == {0: "no_pose", 1: "no_pose"}

    # A pose far from the box arrives later: the weak box is now dropped for low overlap.
    far_pose = (1, 0, 0, 0, 200.0, 200.0, 260.0, 300.0, 0.9, [(210.0, 210.0, 0.9)] * 17)
    _land(spark.createDataFrame([far_pose], POSE_FIELDS), poses, 1)
    assert outcomes() == {0: "low_iou", 1: "no_pose"}
    assert [r.frame_idx for r in box_stream.read_kept(spark, store).collect()] == [1]
    # Only the frame that the pose touched was validated again.
    newest = spark.read.parquet(f"{box_stream.results_path(store)}/batches").where("batch_id = 1")
    assert [r.frame_idx for r in newest.collect()] == [0]


def test_replayed_box_batch_counts_once(spark, sf0001, tmp_path):
    boxes, poses = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("boxes", "poses"))
    add = box_stream.store_touched_frames(str(tmp_path), box_stream.DetectionParams())
    frames = box_stream.gather_frames(box_stream.arrivals(boxes, poses))
    add(frames, 0)
    add(frames, 0)
    _same(box_stream.read_kept(spark, str(tmp_path)), detection.validate_with_pose(spark, sf0001))


def test_frame_that_loses_its_boxes_shows_none(spark, tmp_path):
    frames = "video_id long, frame_idx long, outcome string"
    path = f"{tmp_path}/boxes"
    add_batch(spark.createDataFrame([(1, 0, "confident"), (1, 0, "no_pose"), (1, 1, "confident")], frames), path, 0)
    add_batch(spark.createDataFrame([(1, 0, None)], frames), path, 1)
    rows = {tuple(r) for r in read_store(spark, path, det.FRAME_KEY).collect()}
    assert rows == {(1, 0, None), (1, 1, "confident")}


def test_stop_at_any_point_keeps_every_row(spark, tmp_path):
    path, key = f"{tmp_path}/store", ["k", "zone"]
    rows = lambda *r: spark.createDataFrame(r, "k int, zone string, v double")
    present = lambda: {(r.k, r.zone): r.v for r in read_store(spark, path, key).collect()}
    assert read_store(spark, path, key) is None
    add_batch(rows((1, "a", 1.0), (2, None, 2.0)), path, 0)
    compact(spark, path, key)
    # A batch that was stopped half-way leaves part of its rows, and runs again under its id.
    add_batch(rows((2, None, 20.0)), path, 1)
    add_batch(rows((2, None, 20.0), (3, "c", 3.0)), path, 1)
    expected = {(1, "a"): 1.0, (2, None): 20.0, (3, "c"): 3.0}
    assert present() == expected
    # A compaction that was stopped before it was noted is not read.
    rows((9, "z", 9.0)).write.parquet(f"{path}/compact-stopped")
    assert present() == expected
    compact(spark, path, key)
    assert present() == expected
    add_batch(rows((1, "a", 10.0)), path, 2)
    assert present() == expected | {(1, "a"): 10.0}
