"""Batch inference of a detector or pose model over decoded video frames.

Frames are rows ``(video_id, frame_idx, width, height, image)`` where
``image`` holds ``height x width x 3`` bytes (uint8, row-major, BGR). The
model comes from a factory called once per task, so weights load once per
Python worker rather than once per frame, and frames go to it in small
batches through Arrow (``mapInPandas``).

A model is a callable taking a list of ``H x W x 3`` uint8 arrays and
returning, per image, a mapping with ``"boxes"``: an ``(n, 6)`` array of
``x1, y1, x2, y2, conf, cls`` in pixels, and for pose models
``"keypoints"``: an ``(n, K, 3)`` array of ``x, y, conf``.

Large frames make large Arrow batches: set
``spark.sql.execution.arrow.maxRecordsPerBatch`` on the session so a batch
of frames fits a Python worker's memory (for 1920 x 1080 frames, tens of
rows rather than the default ten thousand).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOX_SCHEMA = (
    "video_id bigint, frame_idx bigint, box_idx int, cls int, "
    "x1 double, y1 double, x2 double, y2 double, conf double"
)
POSE_SCHEMA = (
    "video_id bigint, frame_idx bigint, pose_idx int, cls int, "
    "x1 double, y1 double, x2 double, y2 double, conf double, "
    "keypoints array<struct<x: double, y: double, conf: double>>"
)
FRAME_COLUMNS = ["video_id", "frame_idx", "width", "height", "image"]
BOX_COLUMNS = ["video_id", "frame_idx", "box_idx", "cls", "x1", "y1", "x2", "y2", "conf"]
POSE_COLUMNS = ["video_id", "frame_idx", "pose_idx", "cls", "x1", "y1", "x2", "y2", "conf", "keypoints"]

Model = Callable[[list[np.ndarray]], list[dict]]


def _decode(row) -> np.ndarray:
    return np.frombuffer(row.image, dtype=np.uint8).reshape(int(row.height), int(row.width), 3)


def _detections(
    frames: pd.DataFrame, model: Model, batch_frames: int, with_keypoints: bool, min_conf: float | None
) -> Iterator[pd.DataFrame]:
    for start in range(0, len(frames), batch_frames):
        chunk = frames.iloc[start : start + batch_frames]
        outputs = model([_decode(r) for r in chunk.itertuples(index=False)])
        records = []
        for row, out in zip(chunk.itertuples(index=False), outputs):
            boxes = np.asarray(out.get("boxes", np.zeros((0, 6))), dtype=float).reshape(-1, 6)
            kpts = out.get("keypoints") if with_keypoints else None
            for i, (x1, y1, x2, y2, conf, cls) in enumerate(boxes):
                if min_conf is not None and conf < min_conf:
                    continue
                rec = {
                    "video_id": int(row.video_id),
                    "frame_idx": int(row.frame_idx),
                    "pose_idx" if with_keypoints else "box_idx": i,
                    "cls": int(cls),
                    "x1": float(x1),
                    "y1": float(y1),
                    "x2": float(x2),
                    "y2": float(y2),
                    "conf": float(conf),
                }
                if with_keypoints:
                    points = np.asarray(kpts[i], dtype=float).reshape(-1, 3) if kpts is not None else np.zeros((0, 3))
                    rec["keypoints"] = [{"x": p[0], "y": p[1], "conf": p[2]} for p in points]
                records.append(rec)
        columns = POSE_COLUMNS if with_keypoints else BOX_COLUMNS
        yield pd.DataFrame.from_records(records, columns=columns)


def _run(
    frames: DataFrame,
    model_factory: Callable[[], Model],
    schema: str,
    with_keypoints: bool,
    batch_frames: int,
    min_conf: float | None,
    partitions: int | None,
) -> DataFrame:
    frames = frames.select(*FRAME_COLUMNS)
    if partitions:
        frames = frames.repartition(partitions, "video_id", "frame_idx")

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            yield from _detections(pdf, model, batch_frames, with_keypoints, min_conf)

    return frames.mapInPandas(infer, schema)


def infer_boxes(
    frames: DataFrame,
    model_factory: Callable[[], Model],
    batch_frames: int = 8,
    min_conf: float | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Raw detector boxes of every frame, all classes, numbered per frame in model order.

    ``partitions`` spreads frames by (video_id, frame_idx) hash first, for
    inputs where one file holds a long video.
    """
    return _run(frames, model_factory, BOX_SCHEMA, False, batch_frames, min_conf, partitions)


def infer_poses(
    frames: DataFrame,
    model_factory: Callable[[], Model],
    batch_frames: int = 8,
    min_conf: float | None = 0.25,
    partitions: int | None = None,
) -> DataFrame:
    """Raw pose-model output of every frame: box, class, score and keypoints (floor 0.25)."""
    return _run(frames, model_factory, POSE_SCHEMA, True, batch_frames, min_conf, partitions)


def raw_detection_table(boxes: DataFrame, poses: DataFrame) -> DataFrame:
    """Boxes and poses in one long table tagged by ``kind`` ('box' or 'pose'), index in ``idx``."""
    b = boxes.select(
        F.lit("box").alias("kind"), "video_id", "frame_idx", F.col("box_idx").alias("idx"), "cls",
        "x1", "y1", "x2", "y2", "conf", F.lit(None).cast(poses.schema["keypoints"].dataType).alias("keypoints"),
    )
    p = poses.select(
        F.lit("pose").alias("kind"), "video_id", "frame_idx", F.col("pose_idx").alias("idx"), "cls",
        "x1", "y1", "x2", "y2", "conf", "keypoints",
    )
    return b.unionByName(p)
