"""Detection operators: hand-worked cases, laws, and the whole chain against a plain-Python statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrolens.operators import detections as det
from metrolens.plans import detection as plan
from tests import detection_reference as ref
from tests.compare import assert_same_rows
from tests.conftest import duck_for

BOX_SCHEMA = "video_id long, frame_idx long, box_idx int, cls int, x1 double, y1 double, x2 double, y2 double, conf double"


def test_nms_hand_worked(spark):
    rows = [(1, 0, 0, 0, 0.0, 0.0, 10.0, 10.0, 0.9), (1, 0, 1, 0, 2.0, 0.0, 12.0, 10.0, 0.8), (1, 0, 2, 0, 4.0, 0.0, 14.0, 10.0, 0.7)]
    out = det.non_max_suppression(spark.createDataFrame(rows, BOX_SCHEMA), 0.55, 1000)
    assert sorted(r.box_idx for r in out.collect()) == [0, 2]


def test_nms_other_class_and_cap(spark):
    rows = [(1, 0, 0, 0, 0.0, 0.0, 10.0, 10.0, 0.9), (1, 0, 1, 5, 0.0, 0.0, 10.0, 10.0, 0.95), (1, 0, 2, 0, 50.0, 0.0, 60.0, 10.0, 0.5)]
    df = spark.createDataFrame(rows, BOX_SCHEMA)
    assert sorted(r.box_idx for r in det.non_max_suppression(df, 0.55, 1000).collect()) == [0, 1, 2]
    assert sorted(r.box_idx for r in det.non_max_suppression(df, 0.55, 2).collect()) == [0, 1]


def test_iou_cases(spark):
    from metrolens.functions.boxes import box_iou

    df = spark.createDataFrame([(0, 0, 10, 10, 5, 0, 15, 10), (0, 0, 10, 10, 10, 0, 20, 10)], "a int, b int, c int, d int, e int, f int, g int, h int")
    got = [r.v for r in df.select(box_iou(tuple(F.col(c) for c in "abcd"), tuple(F.col(c) for c in "efgh")).alias("v")).collect()]
    assert got[0] == pytest.approx(1 / 3) and got[1] == 0.0


def test_person_boxes_truncation(spark):
    rows = [(1, 0, 0, 0, 1.1, 0.0, 1.9, 50.0, 0.9), (1, 0, 1, 0, 1.9, 0.0, 2.1, 50.0, 0.9), (1, 0, 2, 0, -3.7, 0.0, 5.0, 5.0, 0.9)]
    out = {r.box_idx: r for r in det.person_boxes(spark.createDataFrame(rows, BOX_SCHEMA), 1).collect()}
    assert set(out) == {1, 2} and out[2].x1 == -3


def test_score_colour_and_label(spark):
    from metrolens.functions.boxes import score_color

    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (None,)], "s double")
    got = [tuple(r) for r in df.select(*score_color(F.col("s"))).collect()]
    assert got == [(0, 0, 255), (18, 128, 134), (36, 255, 12), (36, 255, 12)]
    kept = spark.createDataFrame([(1, 0, 0, 5, 3, 20, 30, 0.125)], "video_id long, frame_idx long, box_idx int, x1 int, y1 int, x2 int, y2 int, conf double")
    ann = det.box_annotations(kept).first()
    assert ann.label == "person 0.12" and ann.plate_y1 == 0 and ann.text_y == 15


def test_keypoint_counts_and_points(spark):
    poses = spark.createDataFrame(
        [(1, 0, 0, 0, 0.0, 0.0, 9.0, 9.0, 0.9, [(0.4, 0.9, 0.2), (-3.0, 5.0, 0.21), (4.0, 4.0, 0.9)])],
        "video_id long, frame_idx long, pose_idx int, cls int, x1 double, y1 double, x2 double, y2 double, conf double, "
        "keypoints array<struct<x double, y double, conf double>>",
    )
    assert det.pose_keypoint_counts(poses).first().good_kpts == 2
    matches = spark.createDataFrame([(1, 0, 7, 0, 0.9)], "video_id long, frame_idx long, box_idx int, pose_idx int, iou double")
    assert [(r.kpt_idx, r.x, r.y) for r in det.visible_keypoints(matches, poses).collect()] == [(2, 4, 4)]
    segs = det.skeleton_segments(matches, poses).collect()
    # only edge (1, 2) has both ends in range and away from the origin
    assert [(r.edge, r.ax, r.ay, r.bx, r.by) for r in segs] == [(12, -3, 5, 4, 4)]


@pytest.fixture(scope="module")
def chain(spark, sf001):
    boxes = plan.load_boxes(spark, sf001).toPandas()
    poses = plan.load_poses(spark, sf001).toPandas()
    kept = ref.nms(boxes[boxes.conf > 0.10])
    persons = ref.persons(kept)
    counts = ref.pose_counts(poses)
    return {"nms": kept, "persons": persons, "counts": counts, "outcomes": ref.classify(persons, counts)}


def test_nms_matches_reference(spark, sf001, chain):
    assert_same_rows(plan.non_max_suppression(spark, sf001), chain["nms"])


def test_nms_is_idempotent(spark, sf001):
    once = plan.non_max_suppression(spark, sf001)
    assert once.exceptAll(det.non_max_suppression(once, 0.55, 1000)).count() == 0


def test_person_boxes_match_reference(spark, sf001, chain):
    assert_same_rows(plan.person_boxes(spark, sf001), chain["persons"])


def test_outcomes_match_reference(spark, sf001, chain):
    got = {(r.video_id, r.frame_idx, r.box_idx): r.outcome for r in det.classify_boxes(
        plan.person_boxes(spark, sf001), plan.pose_keypoint_counts(spark, sf001)).collect()}
    assert got == chain["outcomes"]
    assert set(got.values()) == {"confident", "no_pose", "confirmed", "low_iou", "few_keypoints"}
    kept = {(r.video_id, r.frame_idx, r.box_idx) for r in plan.validate_with_pose(spark, sf001).collect()}
    assert kept == {k for k, v in got.items() if v in det.OUTCOMES_KEPT}
    totals = plan.pose_validation_outcomes(spark, sf001).filter(F.col("video_id").isNull()).collect()
    assert sum(r.boxes for r in totals) == len(got)


def test_match_with_a_tie_and_a_shared_pose(spark):
    persons = spark.createDataFrame(
        [(1, 0, 0, 0, 0, 10, 10, 0.9), (1, 0, 1, 0, 0, 10, 10, 0.8), (1, 0, 2, 90, 90, 99, 99, 0.9), (1, 1, 0, 0, 0, 10, 10, 0.9)],
        "video_id long, frame_idx long, box_idx int, x1 int, y1 int, x2 int, y2 int, conf double",
    )
    counts = spark.createDataFrame(
        [(1, 0, 5, 0, 0, 10, 8, 4), (1, 0, 3, 0, 2, 10, 10, 0)],
        "video_id long, frame_idx long, pose_idx int, x1 int, y1 int, x2 int, y2 int, good_kpts int",
    )
    got = {(r.frame_idx, r.box_idx): (r.pose_idx, r.iou) for r in det.match_poses(det.matched_boxes(persons, counts)).collect()}
    assert got == {(0, 0): (3, 0.8), (0, 1): (3, 0.8), (0, 2): (None, None), (1, 0): (None, None)}


def test_frame_counts_equal_the_overlay_tables(spark, sf0001):
    out = plan.run_detection(plan.load_videos(spark, sf0001), plan.load_boxes(spark, sf0001), plan.load_poses(spark, sf0001))
    totals = out["frames"].agg(F.sum("n_boxes"), F.sum("n_segments"), F.sum("n_points")).first()
    assert tuple(totals) == (out["annotations"].count(), out["segments"].count(), out["points"].count())
    assert out["overlays"].count() == out["kept"].count() and totals[1] > 0


def test_crowd_timeline_hand_worked(spark):
    frames = spark.createDataFrame([(1, i, 2.0) for i in range(4)] + [(2, 0, -1.0)], "video_id long, frame_idx long, fps double")
    kept = spark.createDataFrame([(1, 0)] * 3 + [(1, 2)] * 4 + [(1, 3)] * 4, "video_id long, frame_idx long")
    got = {tuple(r) for r in det.crowd_timeline(frames, kept).collect()}
    assert got == {(1, 0, 2, 1.5, 3, 0), (1, 1, 2, 4.0, 4, 2), (2, 0, 1, 0.0, 0, 0)}


def test_iou_laws(spark, sf001):
    pairs = plan.box_pose_iou(spark, sf001)
    assert pairs.filter((F.col("iou") < 0) | (F.col("iou") > 1) | F.col("iou").isNull()).count() == 0


def test_every_frame_annotated(spark, sf001):
    frames = plan.annotate_frames(spark, sf001, stride=2)
    assert frames.count() == plan.frame_table(spark, sf001).count()
    assert frames.filter(~F.col("sampled") & (F.col("n_boxes") > 0)).count() == 0


@pytest.mark.parametrize(
    "report,sql",
    [
        (plan.frame_table, plan.FRAME_TABLE_SQL),
        (plan.sample_frames, plan.SAMPLE_FRAMES_SQL),
        (plan.confident_boxes, plan.CONFIDENT_BOXES_SQL),
        (plan.pose_keypoint_counts, plan.POSE_KEYPOINT_COUNTS_SQL),
    ],
)
def test_simple_reports_match_sql(spark, sf001, report, sql):
    assert_same_rows(report(spark, sf001), duck_for(sf001).sql(sql))


def test_detection_settings_add_up(spark, sf0001):
    rows = plan.compare_detection_settings(spark, sf0001).collect()
    found = {(r.setting, r.video_id): r for r in rows}
    videos = {r.video_id for r in plan.load_boxes(spark, sf0001).select("video_id").distinct().collect()}
    assert len(found) == len(rows) == 3 * len(videos)
    outcomes = {}
    for r in plan.pose_validation_outcomes(spark, sf0001).where("video_id is not null").collect():
        outcomes.setdefault(r.video_id, {})[r.outcome] = r["boxes"]
    kept_frames = {r.video_id: r.n for r in plan.validate_with_pose(spark, sf0001).groupBy("video_id").agg(F.countDistinct("frame_idx").alias("n")).collect()}
    for video in videos:
        default, own = found["default", video], outcomes.get(video, {})
        assert default.people == sum(own.get(o, 0) for o in det.OUTCOMES_KEPT)
        assert default.rejected == sum(own.get(o, 0) for o in det.OUTCOMES_DROPPED)
        assert default.confirmed == own.get("confirmed", 0) and default.frames == kept_frames.get(video, 0)
        assert found["crowd", video].people <= default.people


def test_threshold_scores_equal_separate_runs(spark, sf0001):
    """Each setting is run on its own here, from the raw boxes on."""
    boxes, poses = plan.load_boxes(spark, sf0001), plan.pose_keypoint_counts(spark, sf0001)
    people = poses.where("good_kpts >= 2").cache()
    frames = people.select(*det.FRAME_KEY).distinct()
    found = plan.tune_detection_thresholds(spark, sf0001).collect()
    assert len(found) == 12
    assert [r.best for r in sorted(found, key=lambda r: (-r.f1, r.conf, r.iou, r.min_box))] == [True] + [False] * 11
    for row in found[::3]:
        kept = det.person_boxes(det.non_max_suppression(det.confident_boxes(boxes, row.conf), row.iou), row.min_box)
        kept = kept.join(frames, det.FRAME_KEY, "left_semi")
        agree = det.box_pose_iou(kept, people).where("iou >= 0.3").cache()
        total = kept.count()
        assert (row.boxes, row.poses) == (total, people.count())
        assert row.precision == pytest.approx(agree.select(*det.FRAME_KEY, "box_idx").distinct().count() / total)
        assert row.recall == pytest.approx(agree.select(*det.FRAME_KEY, "pose_idx").distinct().count() / row.poses)
