"""Person-box validation kept current while detector and pose rows arrive as streams.

A frame's boxes and poses may arrive in different micro-batches, and a late
pose can change the outcome of a box validated earlier. Every step of the
batch job works within one frame, so the stream keeps each frame's rows as
Spark's aggregation state. Each micro-batch:

1. adds its rows to the state of their frames, which hands on every frame it
   touched with all rows so far; earlier input is never read again;
2. runs the batch chain (threshold, suppression, person boxes, pose check) on
   those frames;
3. adds their new results to the store, where the newest ones of a frame
   count.

The result store keeps every classified person box with its outcome;
``read_kept`` returns the kept ones, the same rows as the batch
``validate_with_pose``.

Rows of any age count, so frames stay in the state for good. For long-running
streams let the session keep state on disk: set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metrolens.operators import detections as det
from metrolens.sources import schemas
from metrolens.sources.tables import conform
from metrolens.streaming.files import file_stream
from metrolens.streaming.store import add_batch, read_store

KEYPOINTS = T.ArrayType(
    T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("conf", T.DoubleType())])
)


@dataclass(frozen=True)
class DetectionParams:
    """Thresholds of the post-processing chain (the detection job's defaults)."""

    conf: float = 0.10
    iou: float = 0.55
    max_det: int = 1000
    min_box: int = 1
    kpt_conf: float = 0.2
    skip_conf: float = 0.6
    pose_iou: float = 0.3
    min_kpts: int = 2


def arrivals(boxes: DataFrame, poses: DataFrame) -> DataFrame:
    """Boxes and poses as one row stream tagged by ``kind``."""
    boxes = conform(boxes, schemas.BOX_COLUMNS)
    poses = conform(poses, schemas.POSE_COLUMNS)
    box_rows = boxes.select(
        F.lit("box").alias("kind"), "video_id", "frame_idx", F.col("box_idx").alias("idx"), "cls",
        "x1", "y1", "x2", "y2", "conf", F.lit(None).cast(KEYPOINTS).alias("keypoints"),
    )
    pose_rows = poses.select(
        F.lit("pose").alias("kind"), "video_id", "frame_idx", F.col("pose_idx").alias("idx"), "cls",
        "x1", "y1", "x2", "y2", "conf", F.col("keypoints").cast(KEYPOINTS).alias("keypoints"),
    )
    return box_rows.unionByName(pose_rows)


def gather_frames(rows: DataFrame) -> DataFrame:
    """One row per frame with all its boxes and poses in ``detections``.

    On a stream in update mode, a micro-batch gives the frames that it touched.
    """
    held = [c for c in rows.columns if c not in det.FRAME_KEY]
    return rows.groupBy(*det.FRAME_KEY).agg(F.collect_list(F.struct(*held)).alias("detections"))


def classify_frames(rows: DataFrame, params: DetectionParams) -> DataFrame:
    """The batch chain over the rows of whole frames: every person box with its validation outcome."""
    boxes = rows.filter(F.col("kind") == "box").select(
        "video_id", "frame_idx", F.col("idx").alias("box_idx"), "cls", "x1", "y1", "x2", "y2", "conf"
    )
    poses = rows.filter(F.col("kind") == "pose").select(
        "video_id", "frame_idx", F.col("idx").alias("pose_idx"), "cls", "x1", "y1", "x2", "y2", "conf", "keypoints"
    )
    p = params
    persons = det.person_boxes(det.non_max_suppression(det.confident_boxes(boxes, p.conf), p.iou, p.max_det), p.min_box)
    counts = det.pose_keypoint_counts(poses, p.kpt_conf)
    return det.classify_boxes(persons, counts, p.skip_conf, p.pose_iou, p.min_kpts)


def results_path(store: str) -> str:
    return f"{store}/person_boxes"


def store_touched_frames(store: str, params: DetectionParams):
    """The ``foreachBatch`` function: rerun the chain on the frames handed on, and store their results."""

    def add(frames: DataFrame, batch_id: int) -> None:
        # Boxes, poses and keys are taken from the frames; without this the state would be updated for each.
        frames.persist()
        try:
            classified = classify_frames(frames.select(*det.FRAME_KEY, F.inline("detections")), params)
            # A frame left without boxes gets a row without an outcome, which replaces its earlier ones.
            results = frames.select(*det.FRAME_KEY).join(classified, det.FRAME_KEY, "left")
            add_batch(results, results_path(store), batch_id)
        finally:
            frames.unpersist()

    return add


def start_person_boxes_stream(
    spark: SparkSession,
    boxes_source: str,
    poses_source: str,
    store: str,
    checkpoint: str | None = None,
    params: DetectionParams = DetectionParams(),
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    boxes_schema=None,
    poses_schema=None,
) -> StreamingQuery:
    """Start the stream over box and pose files; returns the running query."""
    stream = arrivals(
        file_stream(spark, boxes_source, boxes_schema, max_files_per_trigger),
        file_stream(spark, poses_source, poses_schema, max_files_per_trigger),
    )
    writer = (
        gather_frames(stream).writeStream.outputMode("update")
        .foreachBatch(store_touched_frames(store, params))
        .option("checkpointLocation", checkpoint or f"{store}/_checkpoint")
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_classified(spark: SparkSession, store: str) -> DataFrame:
    """Every stored person box with its outcome (kept and dropped)."""
    stored = read_store(spark, results_path(store), det.FRAME_KEY)
    cols = "video_id bigint, frame_idx bigint, box_idx int, x1 int, y1 int, x2 int, y2 int, conf double, outcome string"
    if stored is None:
        return spark.createDataFrame([], cols)
    return stored.where("outcome is not null").select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in cols.split(", ")])


def read_kept(spark: SparkSession, store: str) -> DataFrame:
    """Kept person boxes: the rows of the batch ``validate_with_pose``."""
    return read_classified(spark, store).filter(F.col("outcome").isin(*det.OUTCOMES_KEPT))
