"""Person-detection post-processing over tables of frames, boxes and poses from many videos.

Every step works within one frame, so all joins and groupings key on
(video_id, frame_idx) and a frame's result depends on its own rows only.
Greedy suppression is a fold over each (frame, class) group's boxes in score
order, written with Spark's higher-order array functions (no Python worker).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.functions.boxes import box_iou, score_color, truncate_int

FRAME_KEY = ["video_id", "frame_idx"]
BOX_COLUMNS = ["video_id", "frame_idx", "box_idx", "cls", "x1", "y1", "x2", "y2", "conf"]
PERSON_COLUMNS = ["video_id", "frame_idx", "box_idx", "x1", "y1", "x2", "y2", "conf"]
PERSON_CLASS = 0
DEFAULT_FPS = 25.0

# Body skeleton as pairs of keypoint positions (COCO 17-keypoint layout), edges 0..16.
SKELETON_EDGES = [
    (15, 13), (13, 11), (16, 14), (14, 12), (11, 12), (5, 11), (6, 12), (5, 6), (5, 7),
    (6, 8), (7, 9), (8, 10), (1, 2), (0, 1), (0, 2), (1, 3), (2, 4),
]

# Line colours (B, G, R) of skeleton edges; edge e uses entry e mod 16.
SKELETON_PALETTE = [
    (255, 0, 0), (255, 85, 0), (255, 170, 0), (255, 255, 0), (170, 255, 0), (85, 255, 0),
    (0, 255, 0), (0, 255, 85), (0, 255, 170), (0, 255, 255), (0, 170, 255), (0, 85, 255),
    (0, 0, 255), (85, 0, 255), (170, 0, 255), (255, 0, 255),
]


def frame_table(videos: DataFrame) -> DataFrame:
    """One row per video frame 0 .. frame_count - 1 with fps (25 when null or 0), width and height."""
    fps = F.when(F.col("fps").isNull() | (F.col("fps") == 0), F.lit(DEFAULT_FPS)).otherwise(F.col("fps"))
    return videos.filter(F.col("frame_count") > 0).select(
        F.col("video_id").cast("bigint").alias("video_id"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("frame_count") - 1).cast("bigint"))).alias("frame_idx"),
        fps.cast("double").alias("fps"),
        "width",
        "height",
    )


def sample_frames(frames: DataFrame, stride: int = 1) -> DataFrame:
    """Frames with frame_idx mod stride = 0 (frame 0 of every video is always kept)."""
    return frames.filter(F.pmod(F.col("frame_idx"), F.lit(stride)) == 0)


def confident_boxes(boxes: DataFrame, conf: float = 0.10) -> DataFrame:
    """Boxes of every class scoring strictly above ``conf``."""
    return boxes.filter(F.col("conf") > F.lit(conf))


def _corners(s: Column) -> tuple[Column, Column, Column, Column]:
    return s["x1"], s["y1"], s["x2"], s["y2"]


def non_max_suppression(boxes: DataFrame, iou: float = 0.55, max_det: int = 1000) -> DataFrame:
    """Greedy per-class suppression in each frame, then the first ``max_det`` kept boxes of the frame.

    Boxes are visited by conf descending, ties by box_idx. A box is dropped
    when its IoU with an already kept box of its class is above ``iou``;
    dropped boxes suppress nothing. The fold runs per (frame, class) group;
    the cap is a window over the frame's kept boxes.
    """
    packed = F.struct(
        (-F.col("conf")).alias("neg_conf"), "box_idx", "x1", "y1", "x2", "y2", "conf"
    )
    groups = boxes.groupBy("video_id", "frame_idx", "cls").agg(F.sort_array(F.collect_list(packed)).alias("_b"))

    def step(kept: Column, b: Column) -> Column:
        overlaps = F.exists(kept, lambda k: box_iou(_corners(k), _corners(b)) > F.lit(iou))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(b)))

    empty = F.filter(F.col("_b"), lambda _: F.lit(False))
    kept = groups.select("video_id", "frame_idx", "cls", F.explode(F.aggregate("_b", empty, step)).alias("k"))
    out = kept.select("video_id", "frame_idx", "k.box_idx", "cls", "k.x1", "k.y1", "k.x2", "k.y2", "k.conf")
    w = Window.partitionBy(*FRAME_KEY).orderBy(F.col("conf").desc(), F.col("box_idx").asc())
    return out.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max_det).select(*BOX_COLUMNS)


def person_boxes(boxes: DataFrame, min_box: int = 1) -> DataFrame:
    """Class-0 boxes with corners truncated toward zero, then boxes with a side under ``min_box`` dropped."""
    ints = boxes.filter(F.col("cls") == PERSON_CLASS).select(
        "video_id",
        "frame_idx",
        "box_idx",
        *[truncate_int(F.col(c)).alias(c) for c in ("x1", "y1", "x2", "y2")],
        "conf",
    )
    return ints.filter(F.least(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) >= min_box)


def pose_keypoint_counts(poses: DataFrame, kpt_conf: float = 0.2) -> DataFrame:
    """Per person pose: integer box and the number of keypoints with conf strictly above ``kpt_conf``."""
    return pose_overlay_counts(poses, kpt_conf).drop("n_segments", "n_points")


def box_pose_pairs(boxes: DataFrame, pose_counts: DataFrame) -> DataFrame:
    """Every (box, pose) of the same frame with their IoU and the pose's good keypoints."""
    p = pose_counts.select(
        *FRAME_KEY,
        "pose_idx",
        *[F.col(c).alias(f"p_{c}") for c in ("x1", "y1", "x2", "y2")],
        "good_kpts",
    )
    b = boxes.select(*FRAME_KEY, "box_idx", "x1", "y1", "x2", "y2")
    joined = b.join(p, FRAME_KEY, "inner")
    iou = box_iou(
        tuple(F.col(c) for c in ("x1", "y1", "x2", "y2")),
        tuple(F.col(f"p_{c}") for c in ("x1", "y1", "x2", "y2")),
    )
    return joined.select(*FRAME_KEY, "box_idx", "pose_idx", iou.alias("iou"), "good_kpts")


def box_pose_iou(boxes: DataFrame, pose_counts: DataFrame) -> DataFrame:
    """IoU of every person box with every person pose of its frame, on integer corners."""
    return box_pose_pairs(boxes, pose_counts).select(*FRAME_KEY, "box_idx", "pose_idx", "iou")


def with_best_pose(boxes: DataFrame, pose_counts: DataFrame) -> DataFrame:
    """Boxes with ``n_poses``, the poses in their frame, and ``best``, the one they overlap most.

    ``best`` has the greatest IoU above 0, the lowest ``pose_idx`` on ties, and
    carries the other columns of ``pose_counts``. A frame's poses travel as one
    array, so the boxes meet them in one join on the frame and are read once.
    """
    measures = [c for c in pose_counts.columns if c not in (*FRAME_KEY, "pose_idx", "x1", "y1", "x2", "y2")]
    of_frame = pose_counts.groupBy(*FRAME_KEY).agg(
        F.collect_list(F.struct("pose_idx", "x1", "y1", "x2", "y2", *measures)).alias("_poses")
    )
    corners = tuple(F.col(c) for c in ("x1", "y1", "x2", "y2"))

    def overlap(pose: Column) -> Column:
        return F.struct(
            box_iou(corners, _corners(pose)).alias("iou"),
            (-pose["pose_idx"]).alias("neg_idx"),
            pose["pose_idx"].alias("pose_idx"),
            *(pose[m].alias(m) for m in measures),
        )

    overlaps = F.filter(F.transform("_poses", overlap), lambda o: o["iou"] > 0)
    joined = boxes.join(of_frame, FRAME_KEY, "left")
    return joined.withColumns({"n_poses": F.coalesce(F.size("_poses"), F.lit(0)), "best": F.array_max(overlaps)}).drop("_poses")


def score_thresholds(
    boxes: DataFrame,
    pose_counts: DataFrame,
    confs: Sequence[float],
    ious: Sequence[float],
    min_boxes: Sequence[int],
    agree_iou: float = 0.3,
    min_kpts: int = 2,
    max_det: int = 1000,
) -> DataFrame:
    """Score every combination of detector thresholds against the pose model's people.

    People are the poses with ``min_kpts`` good keypoints; only frames that show
    one take part. A person box and a pose agree from ``agree_iou`` on. Returns
    one row per setting: ``boxes``, ``poses``, ``precision`` (boxes that agree with
    any pose), ``recall`` (poses that agree with any box), ``f1``, and ``best``, true
    for the greatest f1, then the lowest ``conf``, ``iou`` and ``min_box``.

    A box can only be suppressed by boxes of higher score, so suppression runs
    once per overlap limit, at the lowest score; other settings filter its result.
    """
    people = pose_counts.where(F.col("good_kpts") >= min_kpts)
    of_frame = people.groupBy(*FRAME_KEY).agg(F.collect_list(F.struct("pose_idx", "x1", "y1", "x2", "y2")).alias("_poses"))
    confident = confident_boxes(boxes, min(confs))
    kept = [person_boxes(non_max_suppression(confident, iou, max_det), min(min_boxes)).withColumn("iou", F.lit(iou)) for iou in ious]
    corners = tuple(F.col(c) for c in ("x1", "y1", "x2", "y2"))
    agreeing = F.filter("_poses", lambda pose: box_iou(corners, _corners(pose)) >= agree_iou)
    settings = F.array(*(F.struct(F.lit(c).alias("conf"), F.lit(m).alias("min_box")) for c in confs for m in min_boxes))
    side = F.least(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    judged = reduce(DataFrame.union, kept).join(of_frame, FRAME_KEY).select(
        *FRAME_KEY,
        "iou",
        F.transform(agreeing, lambda pose: pose["pose_idx"]).alias("agrees"),
        F.explode(F.filter(settings, lambda s: (F.col("conf") > s["conf"]) & (side >= s["min_box"]))).alias("setting"),
    )
    key = ["conf", "iou", "min_box"]
    judged = judged.select(*FRAME_KEY, "iou", "agrees", "setting.*")
    found = judged.select(*FRAME_KEY, *key, F.explode("agrees")).distinct().groupBy(*key).agg(F.count("*").alias("found"))
    counts = judged.groupBy(*key).agg(F.count("*").alias("boxes"), F.count_if(F.size("agrees") > 0).alias("right"))
    every = boxes.sparkSession.createDataFrame([(c, i, m) for c in confs for i in ious for m in min_boxes], "conf double, iou double, min_box int")
    scored = every.join(counts, key, "left").join(found, key, "left").na.fill(0).crossJoin(people.agg(F.count("*").alias("poses")))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    scored = scored.withColumns({"precision": share(F.col("right"), F.col("boxes")), "recall": share(F.col("found"), F.col("poses"))})
    scored = scored.withColumn("f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    first = F.row_number().over(Window.orderBy(F.desc("f1"), *key)) == 1
    return scored.select(*key, "boxes", "poses", "precision", "recall", "f1", first.alias("best"))


OUTCOMES_KEPT = ("confident", "no_pose", "confirmed")
OUTCOMES_DROPPED = ("low_iou", "few_keypoints")


def matched_boxes(
    boxes: DataFrame,
    pose_counts: DataFrame,
    skip_conf: float = 0.6,
    iou_thresh: float = 0.3,
    min_kpts: int = 2,
) -> DataFrame:
    """Every person box with its validation outcome and, in ``match``, its pose when they overlap enough."""
    b = F.col("best")
    outcome = (
        F.when(F.col("conf") >= F.lit(skip_conf), "confident")
        .when(F.col("n_poses") <= 0, "no_pose")
        .when(b.isNull() | (b["iou"] < F.lit(iou_thresh)), "low_iou")
        .when(b["good_kpts"] >= F.lit(min_kpts), "confirmed")
        .otherwise("few_keypoints")
    )
    match = F.when(b["iou"] >= F.lit(iou_thresh), b)
    return with_best_pose(boxes, pose_counts).select(*PERSON_COLUMNS, outcome.alias("outcome"), match.alias("match"))


def classify_boxes(
    boxes: DataFrame,
    pose_counts: DataFrame,
    skip_conf: float = 0.6,
    iou_thresh: float = 0.3,
    min_kpts: int = 2,
) -> DataFrame:
    """Every person box with its validation outcome (kept or dropped)."""
    return matched_boxes(boxes, pose_counts, skip_conf, iou_thresh, min_kpts).drop("match")


def validate_with_pose(
    boxes: DataFrame,
    pose_counts: DataFrame,
    skip_conf: float = 0.6,
    iou_thresh: float = 0.3,
    min_kpts: int = 2,
) -> DataFrame:
    """Kept person boxes with their outcome: 'confident', 'no_pose' or 'confirmed'."""
    classified = classify_boxes(boxes, pose_counts, skip_conf, iou_thresh, min_kpts)
    return classified.filter(F.col("outcome").isin(*OUTCOMES_KEPT))


def people_per_video(classified: DataFrame) -> DataFrame:
    """Per video: boxes kept (``people``), those a pose ``confirmed``, boxes ``rejected``, and ``frames`` with a kept box."""
    kept = F.col("outcome").isin(*OUTCOMES_KEPT)
    of_frame = classified.groupBy(*FRAME_KEY).agg(
        F.count_if(kept).alias("people"),
        F.count_if(F.col("outcome") == "confirmed").alias("confirmed"),
        F.count_if(~kept).alias("rejected"),
    )
    totals = (F.sum(c).alias(c) for c in ("people", "confirmed", "rejected"))
    return of_frame.groupBy("video_id").agg(*totals, F.count_if(F.col("people") > 0).alias("frames"))


def validation_outcomes(classified: DataFrame) -> DataFrame:
    """Box counts per (video, outcome), plus rows with a null video_id holding totals per outcome."""
    rolled = classified.rollup("outcome", "video_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("boxes"), F.grouping_id().alias("_g")
    )
    return rolled.filter(F.col("outcome").isNotNull() & (F.col("_g") < 3)).select("video_id", "outcome", "boxes")


def match_poses(matched: DataFrame) -> DataFrame:
    """Pose and IoU of each kept box of ``matched_boxes``, nulls where no pose overlaps it enough."""
    return matched.filter(F.col("outcome").isin(*OUTCOMES_KEPT)).select(
        *FRAME_KEY, "box_idx", F.col("match.pose_idx").cast("int").alias("pose_idx"), F.col("match.iou").cast("double").alias("iou")
    )


def box_annotations(kept: DataFrame, tw: int = 84, th: int = 13, base: int = 5) -> DataFrame:
    """Drawing geometry of each kept box: rectangle, score colour, label, label plate and text origin."""
    b, g, r = score_color(F.col("conf"))
    y_text = F.greatest(F.col("y1") - 6, F.lit(th + 4))
    label = F.concat(F.lit("person "), F.format_string("%.2f", F.bround(F.col("conf"), 2)))
    return kept.select(
        *FRAME_KEY,
        "box_idx",
        "x1",
        "y1",
        "x2",
        "y2",
        b.alias("color_b"),
        g.alias("color_g"),
        r.alias("color_r"),
        label.alias("label"),
        F.col("x1").alias("plate_x1"),
        (y_text - th - 4).cast("int").alias("plate_y1"),
        (F.col("x1") + tw + 6).cast("int").alias("plate_x2"),
        (y_text + base).cast("int").alias("plate_y2"),
        (F.col("x1") + 3).cast("int").alias("text_x"),
        (y_text - 2).cast("int").alias("text_y"),
    )


def _matched_keypoints(matches: DataFrame, poses: DataFrame) -> DataFrame:
    kp = poses.filter(F.col("cls") == PERSON_CLASS).select(*FRAME_KEY, "pose_idx", "keypoints")
    return matches.filter(F.col("pose_idx").isNotNull()).select(*FRAME_KEY, "box_idx", "pose_idx").join(
        kp, [*FRAME_KEY, "pose_idx"], "inner"
    )


def skeleton_segments(matches: DataFrame, poses: DataFrame) -> DataFrame:
    """Line segments of the skeleton for each matched box, ends truncated toward zero.

    An edge is skipped when an end is beyond the keypoint list or lies at (0, 0).
    """
    edges = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(c[0]).alias("b"), F.lit(c[1]).alias("g"), F.lit(c[2]).alias("r"))
            for (i, j), c in zip(SKELETON_EDGES, [SKELETON_PALETTE[e % 16] for e in range(len(SKELETON_EDGES))])
        ]
    )
    rows = _matched_keypoints(matches, poses).select(
        *FRAME_KEY, "box_idx", "keypoints", F.posexplode(edges).alias("edge", "e")
    )
    n = F.size("keypoints")
    in_range = (F.col("e.i") < n) & (F.col("e.j") < n)
    rows = rows.filter(in_range)
    a = F.get(F.col("keypoints"), F.col("e.i"))
    z = F.get(F.col("keypoints"), F.col("e.j"))
    seg = rows.select(
        *FRAME_KEY,
        "box_idx",
        F.col("edge").cast("int").alias("edge"),
        truncate_int(a["x"]).alias("ax"),
        truncate_int(a["y"]).alias("ay"),
        truncate_int(z["x"]).alias("bx"),
        truncate_int(z["y"]).alias("by"),
        F.col("e.b").alias("color_b"),
        F.col("e.g").alias("color_g"),
        F.col("e.r").alias("color_r"),
    )
    origin_a = (F.col("ax") == 0) & (F.col("ay") == 0)
    origin_b = (F.col("bx") == 0) & (F.col("by") == 0)
    return seg.filter(~F.coalesce(origin_a | origin_b, F.lit(True)))


def visible_keypoints(matches: DataFrame, poses: DataFrame) -> DataFrame:
    """Keypoint dots of each matched box: truncated points that are not (0, 0) and not negative."""
    rows = _matched_keypoints(matches, poses).select(
        *FRAME_KEY, "box_idx", F.posexplode("keypoints").alias("kpt_idx", "k")
    )
    pts = rows.select(
        *FRAME_KEY,
        "box_idx",
        F.col("kpt_idx").cast("int").alias("kpt_idx"),
        truncate_int(F.col("k.x")).alias("x"),
        truncate_int(F.col("k.y")).alias("y"),
    )
    return pts.filter(~((F.col("x") == 0) & (F.col("y") == 0)) & (F.col("x") >= 0) & (F.col("y") >= 0))


def crowd_timeline(frames: DataFrame, kept: DataFrame) -> DataFrame:
    """People per video and second: frames, mean and greatest number, and the first frame that has it.

    Frames without boxes count with none; a frame rate that isn't above 0 counts as 25.
    """
    people = kept.groupBy(*FRAME_KEY).agg(F.count("*").alias("people"))
    fps = F.when((F.col("fps") > 0) & ~F.isnan("fps"), F.col("fps")).otherwise(25.0)
    counted = frames.join(people, FRAME_KEY, "left").select(
        "video_id", F.floor(F.col("frame_idx") / fps).alias("second"), "frame_idx", F.coalesce("people", F.lit(0)).alias("people")
    )
    return counted.groupBy("video_id", "second").agg(
        F.count("*").alias("frames"),
        F.avg("people").alias("people_mean"),
        F.max("people").alias("people_max"),
        F.max_by("frame_idx", F.struct(F.col("people"), -F.col("frame_idx"))).alias("peak_frame"),
    )


def pose_overlay_counts(poses: DataFrame, kpt_conf: float = 0.2) -> DataFrame:
    """``pose_keypoint_counts`` with the number of segments and dots that each pose is drawn with."""
    points = F.transform("keypoints", lambda k: F.struct(truncate_int(k["x"]).alias("x"), truncate_int(k["y"]).alias("y")))
    off_origin = lambda p: F.coalesce((p["x"] != 0) | (p["y"] != 0), F.lit(False))
    edges = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in SKELETON_EDGES))
    drawn = F.filter(edges, lambda e: off_origin(F.get("_points", e["i"])) & off_origin(F.get("_points", e["j"])))
    dots = F.filter("_points", lambda p: off_origin(p) & (p["x"] >= 0) & (p["y"] >= 0))
    counted = poses.withColumn("_points", points).filter(F.col("cls") == PERSON_CLASS)
    extra = {"n_segments": F.greatest(F.size(drawn), F.lit(0)), "n_points": F.greatest(F.size(dots), F.lit(0))}
    good = F.greatest(F.coalesce(F.size(F.filter("keypoints", lambda k: k["conf"] > F.lit(kpt_conf))), F.lit(0)), F.lit(0))
    return counted.select(
        *FRAME_KEY,
        "pose_idx",
        *[truncate_int(F.col(c)).alias(c) for c in ("x1", "y1", "x2", "y2")],
        good.cast("int").alias("good_kpts"),
        *(count.alias(name) for name, count in extra.items()),
    )


def annotate_frames(frames: DataFrame, matched: DataFrame, stride: int = 1) -> DataFrame:
    """Every frame with its overlay counts and annotated box ids; frames the stride skipped carry none.

    ``matched`` comes from ``matched_boxes`` over ``pose_overlay_counts``, so
    each box brings the counts of its pose and one aggregation per frame is enough.
    """
    per_frame = matched.filter(F.col("outcome").isin(*OUTCOMES_KEPT)).groupBy(*FRAME_KEY).agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.sum("match.n_segments").alias("n_segments"),
        F.sum("match.n_points").alias("n_points"),
        F.sort_array(F.collect_list("box_idx")).alias("box_ids"),
    )
    sampled = F.pmod(F.col("frame_idx"), F.lit(stride)) == 0
    joined = frames.select(*FRAME_KEY).join(per_frame, FRAME_KEY, "left")
    empty_ids = F.array().cast(T.ArrayType(T.IntegerType()))
    count = lambda name: F.when(sampled, F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint").alias(name)
    return joined.select(
        *FRAME_KEY,
        sampled.alias("sampled"),
        count("n_boxes"),
        count("n_segments"),
        count("n_points"),
        F.when(sampled, F.coalesce("box_ids", empty_ids)).otherwise(empty_ids).alias("box_ids"),
    )
