"""Batch inference step: the model sees decoded frames and its output becomes raw box and pose rows."""

from __future__ import annotations

import numpy as np

from metrolens.operators import inference

KPTS = 3


class BrightestSquare:
    """Made-up model for the test: one box around the brightest pixel, score = brightness / 255."""

    def __init__(self, poses: bool):
        self.poses = poses

    def __call__(self, images):
        out = []
        for img in images:
            level = img.max()
            if level == 0:
                out.append({"boxes": np.zeros((0, 6)), "keypoints": np.zeros((0, KPTS, 3))})
                continue
            y, x = np.unravel_index(np.argmax(img.max(axis=2)), img.shape[:2])
            conf = level / 255.0
            out.append(
                {
                    "boxes": np.array([[x, y, x + 1, y + 1, conf, 0]], dtype=float),
                    "keypoints": np.array([[[x, y, conf]] * KPTS], dtype=float),
                }
            )
        return out


def box_factory():
    return BrightestSquare(poses=False)


def pose_factory():
    return BrightestSquare(poses=True)


def _frames(spark):
    rows = []
    for frame_idx, (x, y, level) in enumerate([(1, 2, 255), (3, 0, 51), (0, 0, 0)]):
        img = np.zeros((4, 5, 3), dtype=np.uint8)
        img[y, x, 1] = level
        rows.append((7, frame_idx, 5, 4, bytearray(img.tobytes())))
    return spark.createDataFrame(rows, "video_id bigint, frame_idx bigint, width int, height int, image binary")


def test_boxes_and_poses_from_frames(spark):
    frames = _frames(spark)
    boxes = sorted(inference.infer_boxes(frames, box_factory, batch_frames=2).collect())
    assert [(b.frame_idx, b.box_idx, b.x1, b.y1, b.x2, b.y2, round(b.conf, 6)) for b in boxes] == [
        (0, 0, 1.0, 2.0, 2.0, 3.0, 1.0),
        (1, 0, 3.0, 0.0, 4.0, 1.0, 0.2),
    ]
    poses = inference.infer_poses(frames, pose_factory, partitions=2).collect()
    # The frame scoring 0.2 falls under the pose floor of 0.25; the empty frame gives nothing.
    assert [(p.frame_idx, p.pose_idx, len(p.keypoints)) for p in poses] == [(0, 0, KPTS)]
    raw = inference.raw_detection_table(
        inference.infer_boxes(frames, box_factory), inference.infer_poses(frames, pose_factory)
    )
    assert sorted(r.kind for r in raw.collect()) == ["box", "box", "pose"]
