"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        da, db = isinstance(a, datetime.datetime), isinstance(b, datetime.datetime)
        if da != db:
            return str(a)[:10] == str(b)[:10] and str(a if da else b)[11:19] in ("", "00:00:00")
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9, abs_: float = 1e-9, columns=None) -> int:
    """Assert the two results hold the same multiset of rows; returns the row count."""
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    cols = list(columns or left.columns)
    missing = [c for c in cols if c not in right.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(right, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(a)
