"""Column expressions for axis-aligned boxes given by corners (x1, y1, x2, y2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def box_iou(a: tuple[Column, Column, Column, Column], b: tuple[Column, Column, Column, Column]) -> Column:
    """Intersection over union of two boxes.

    Sides carry no +1. The result is 0 when the overlap has no positive width
    or height (disjoint, touching or empty boxes) and null when any corner is
    null.
    """
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    iw = F.least(ax2, bx2) - F.greatest(ax1, bx1)
    ih = F.least(ay2, by2) - F.greatest(ay1, by1)
    inter = iw * ih
    area_a = (ax2 - ax1) * (ay2 - ay1)
    area_b = (bx2 - bx1) * (by2 - by1)
    union = area_a + area_b - inter
    nulls = F.lit(False)
    for c in (*a, *b):
        nulls = nulls | c.isNull()
    return (
        F.when(nulls, F.lit(None).cast("double"))
        .when((iw <= 0) | (ih <= 0) | (union <= 0), F.lit(0.0))
        .otherwise(inter.cast("double") / union.cast("double"))
    )


def truncate_int(c: Column) -> Column:
    """Truncate toward zero to an integer (-3.7 becomes -3)."""
    return F.when(c.isNotNull(), F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))).cast("int")


def score_color(score: Column) -> tuple[Column, Column, Column]:
    """BGR colour from red (low score) to green (high score), rounding half to even.

    The score is clamped to [0, 1]; a null score gives the high end.
    """
    s = F.least(F.greatest(F.coalesce(score, F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    b = F.bround(F.lit(36.0) * s, 0).cast("int")
    g = F.bround(F.lit(255.0) * s, 0).cast("int")
    r = F.bround(F.lit(255.0) * (F.lit(1.0) - s) + F.lit(12.0) * s, 0).cast("int")
    return b, g, r
