"""Detection post-processing reports over the ``videos``, ``boxes`` and ``poses`` tables.

The chain follows the video job: threshold, suppress, keep persons, validate
weak boxes against poses, match poses for drawing, lay out overlays. Each
function takes ``(spark, data_dir)``; parameters default to the job's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import detections as det
from metrolens.sources import schemas, tables

# Default thresholds of the detection job.
CONF = 0.10
IOU = 0.55
MAX_DET = 1000
MIN_BOX = 1
KPT_CONF = 0.2
SKIP_CONF = 0.6
POSE_IOU = 0.3
MIN_KPTS = 2

# Detector settings offered to users: confidence, overlap and smallest box side.
SETTINGS = {"default": (0.10, 0.55, 1), "example": (0.35, 0.45, 16), "crowd": (0.15, 0.55, 1)}


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.conform(tables.read_parquet(spark, tables.table_path(data_dir, "videos")), schemas.VIDEO_COLUMNS)


def load_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.conform(tables.read_parquet(spark, tables.table_path(data_dir, "boxes")), schemas.BOX_COLUMNS)


def load_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.conform(tables.read_parquet(spark, tables.table_path(data_dir, "poses")), schemas.POSE_COLUMNS)


def frame_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.frame_table(load_videos(spark, data_dir))


def sample_frames(spark: SparkSession, data_dir: str, stride: int = 3) -> DataFrame:
    return det.sample_frames(frame_table(spark, data_dir), stride)


def confident_boxes(spark: SparkSession, data_dir: str, conf: float = CONF) -> DataFrame:
    return det.confident_boxes(load_boxes(spark, data_dir), conf)


def non_max_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.non_max_suppression(confident_boxes(spark, data_dir), IOU, MAX_DET)


def person_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.person_boxes(non_max_suppression(spark, data_dir), MIN_BOX)


def pose_keypoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.pose_keypoint_counts(load_poses(spark, data_dir), KPT_CONF)


def box_pose_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.box_pose_iou(person_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir))


def tune_detection_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of the documented thresholds, scored against the pose model's people."""
    confs, ious, min_boxes = (sorted(set(values)) for values in zip(*SETTINGS.values()))
    return det.score_thresholds(
        load_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir), confs, ious, min_boxes, POSE_IOU, MIN_KPTS, MAX_DET
    )


def validate_with_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.validate_with_pose(
        person_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir), SKIP_CONF, POSE_IOU, MIN_KPTS
    )


def crowd_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each video shows, second by second."""
    return det.crowd_timeline(frame_table(spark, data_dir), validate_with_pose(spark, data_dir))


def compare_detection_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """People kept, confirmed by a pose and rejected in every video under each of ``SETTINGS``."""
    boxes, poses = load_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir)
    videos = boxes.select("video_id").distinct()
    found = []
    for setting, (conf, iou, min_box) in SETTINGS.items():
        persons = det.person_boxes(det.non_max_suppression(det.confident_boxes(boxes, conf), iou, MAX_DET), min_box)
        people = det.people_per_video(det.classify_boxes(persons, poses, SKIP_CONF, POSE_IOU, MIN_KPTS))
        counted = videos.join(people, "video_id", "left").fillna(0, ["people", "confirmed", "rejected", "frames"])
        found.append(counted.select(F.lit(setting).alias("setting"), "*"))
    return reduce(DataFrame.unionAll, found)


def pose_validation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = det.classify_boxes(
        person_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir), SKIP_CONF, POSE_IOU, MIN_KPTS
    )
    return det.validation_outcomes(classified)


def match_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = det.matched_boxes(
        person_boxes(spark, data_dir), pose_keypoint_counts(spark, data_dir), SKIP_CONF, POSE_IOU, MIN_KPTS
    )
    return det.match_poses(matched)


def box_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.box_annotations(validate_with_pose(spark, data_dir))


def skeleton_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.skeleton_segments(match_poses(spark, data_dir), load_poses(spark, data_dir))


def visible_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.visible_keypoints(match_poses(spark, data_dir), load_poses(spark, data_dir))


def run_detection(
    videos: DataFrame,
    boxes: DataFrame,
    poses: DataFrame,
    stride: int = 1,
) -> dict[str, DataFrame]:
    """The whole post-processing job over many videos; returns its named outputs.

    Only frames the stride samples are processed; every frame still appears
    in ``frames`` with its overlay counts.
    """
    frames = det.frame_table(videos)
    sampled_boxes = boxes.filter(F.pmod(F.col("frame_idx"), F.lit(stride)) == 0)
    sampled_poses = poses.filter(F.pmod(F.col("frame_idx"), F.lit(stride)) == 0)
    persons = det.person_boxes(det.non_max_suppression(det.confident_boxes(sampled_boxes, CONF), IOU, MAX_DET), MIN_BOX)
    counts = det.pose_overlay_counts(sampled_poses, KPT_CONF)
    matched = det.matched_boxes(persons, counts, SKIP_CONF, POSE_IOU, MIN_KPTS)
    kept = matched.filter(F.col("outcome").isin(*det.OUTCOMES_KEPT)).drop("match")
    matches = det.match_poses(matched)
    annotations = det.box_annotations(kept)
    segments = det.skeleton_segments(matches, sampled_poses)
    points = det.visible_keypoints(matches, sampled_poses)
    overlays = (
        annotations.join(kept.select(*det.FRAME_KEY, "box_idx", "conf", "outcome"), [*det.FRAME_KEY, "box_idx"])
        .join(matches, [*det.FRAME_KEY, "box_idx"], "left")
    )
    return {
        "kept": kept,
        "matches": matches,
        "annotations": annotations,
        "segments": segments,
        "points": points,
        "overlays": overlays,
        "frames": det.annotate_frames(frames, matched, stride),
    }


def annotate_frames(spark: SparkSession, data_dir: str, stride: int = 1) -> DataFrame:
    out = run_detection(load_videos(spark, data_dir), load_boxes(spark, data_dir), load_poses(spark, data_dir), stride)
    return out["frames"]


def detect_people_job(spark: SparkSession, data_dir: str, stride: int = 1) -> DataFrame:
    """Kept person boxes of every video with outcome, matched pose and overlay geometry."""
    out = run_detection(load_videos(spark, data_dir), load_boxes(spark, data_dir), load_poses(spark, data_dir), stride)
    return out["overlays"]


# One row per video frame.
FRAME_TABLE_SQL = (
    "SELECT video_id, CAST(f AS BIGINT) AS frame_idx, CASE WHEN fps IS NULL OR fps = 0 THEN 25.0 ELSE fps END AS fps, "
    "width, height FROM videos, LATERAL (SELECT unnest(range(0, frame_count)) AS f) WHERE frame_count > 0"
)

# Frames of every third index.
SAMPLE_FRAMES_SQL = f"SELECT * FROM ({FRAME_TABLE_SQL}) WHERE frame_idx % 3 = 0"

# Boxes above the confidence threshold.
CONFIDENT_BOXES_SQL = "SELECT * FROM boxes WHERE conf > 0.10"

# Person poses with integer boxes and confident keypoint counts.
POSE_KEYPOINT_COUNTS_SQL = (
    "SELECT video_id, frame_idx, pose_idx, CAST(trunc(x1) AS INTEGER) AS x1, CAST(trunc(y1) AS INTEGER) AS y1, "
    "CAST(trunc(x2) AS INTEGER) AS x2, CAST(trunc(y2) AS INTEGER) AS y2, "
    "CAST(coalesce(len(list_filter(keypoints, lambda k: k.conf > 0.2)), 0) AS INTEGER) AS good_kpts FROM poses WHERE cls = 0"
)
