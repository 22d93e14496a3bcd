"""Plain-Python statement of the detection chain, used to check the Spark operators.

Loops over each frame exactly as the per-video job does; only for test-sized tables.
"""

from __future__ import annotations

import math

import pandas as pd


def iou(a, b) -> float:
    iw = min(a[2], b[2]) - max(a[0], b[0])
    ih = min(a[3], b[3]) - max(a[1], b[1])
    if iw <= 0 or ih <= 0:
        return 0.0
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return 0.0 if union <= 0 else inter / union


def nms(boxes: pd.DataFrame, thr: float = 0.55, max_det: int = 1000) -> pd.DataFrame:
    keep = []
    for _, frame in boxes.groupby(["video_id", "frame_idx"]):
        order = frame.sort_values(["conf", "box_idx"], ascending=[False, True])
        kept = []
        for row in order.itertuples(index=False):
            box = (row.x1, row.y1, row.x2, row.y2)
            if any(k.cls == row.cls and iou((k.x1, k.y1, k.x2, k.y2), box) > thr for k in kept):
                continue
            kept.append(row)
        keep.extend(kept[:max_det])
    return pd.DataFrame(keep, columns=boxes.columns)


def trunc(v: float) -> int:
    return int(math.trunc(v))


def persons(boxes: pd.DataFrame, min_box: int = 1) -> pd.DataFrame:
    p = boxes[boxes.cls == 0].copy()
    for c in ("x1", "y1", "x2", "y2"):
        p[c] = p[c].map(trunc)
    side = (p.x2 - p.x1).where((p.x2 - p.x1) < (p.y2 - p.y1), p.y2 - p.y1)
    return p[side >= min_box].drop(columns=["cls"])


def pose_counts(poses: pd.DataFrame, kpt_conf: float = 0.2) -> pd.DataFrame:
    p = poses[poses.cls == 0].copy()
    for c in ("x1", "y1", "x2", "y2"):
        p[c] = p[c].map(trunc)
    p["good_kpts"] = p.keypoints.map(lambda ks: sum(1 for k in ks if k["conf"] is not None and k["conf"] > kpt_conf))
    return p[["video_id", "frame_idx", "pose_idx", "x1", "y1", "x2", "y2", "good_kpts"]]


def classify(persons_df: pd.DataFrame, counts: pd.DataFrame, skip=0.6, thr=0.3, min_kpts=2) -> dict:
    by_frame = {k: g for k, g in counts.groupby(["video_id", "frame_idx"])}
    out = {}
    for row in persons_df.itertuples(index=False):
        key = (row.video_id, row.frame_idx, row.box_idx)
        if row.conf >= skip:
            out[key] = "confident"
            continue
        frame = by_frame.get((row.video_id, row.frame_idx))
        if frame is None or len(frame) == 0:
            out[key] = "no_pose"
            continue
        best = None
        for p in frame.sort_values("pose_idx").itertuples(index=False):
            v = iou((row.x1, row.y1, row.x2, row.y2), (p.x1, p.y1, p.x2, p.y2))
            if v > 0 and (best is None or v > best[0]):
                best = (v, p.good_kpts)
        if best is None or best[0] < thr:
            out[key] = "low_iou"
        elif best[1] >= min_kpts:
            out[key] = "confirmed"
        else:
            out[key] = "few_keypoints"
    return out
