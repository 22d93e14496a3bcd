"""Month listing, pending files and zone centroids."""

from __future__ import annotations

import numpy as np
import pytest

from metrolens.operators import ingest
from metrolens.plans import ingest as plan
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize(
    "report,sql",
    [
        (plan.available_months, plan.AVAILABLE_MONTHS_SQL),
        (plan.latest_months, plan.LATEST_MONTHS_SQL),
        (plan.pending_month_files, plan.PENDING_MONTH_FILES_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_reports_match_sql(spark, request, which, report, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(report(spark, data_dir), duck_for(data_dir).sql(sql))


def test_month_links_hand_worked(spark):
    # made-up page text for the test
    html = (
        '<a href="yellow_tripdata_2024-01.parquet">x</a> <a href="Yellow_tripdata_2024-02.parquet">'
        '<a href="green_tripdata_2024-03.parquet"> yellow_tripdata_2024-13.parquet yellow_tripdata_2023-12.csv '
        "yellow_tripdata_2024-01.parquet"
    )
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.month for r in ingest.available_months(pages).collect()] == ["2024-01"]
    months = spark.createDataFrame([("2024-0%d" % i,) for i in range(1, 4)], "month string")
    assert [tuple(r) for r in ingest.latest_months(months, 6).orderBy("position").collect()] == [
        ("2024-01", 1), ("2024-02", 2), ("2024-03", 3)]


def _shape_df(spark, rows):
    return spark.createDataFrame(rows, "shape_id int, geometry array<array<array<struct<x double, y double>>>>")


def _numpy_centroid(geom):
    area = mx = my = 0.0
    x0, y0 = geom[0][0][0]["x"], geom[0][0][0]["y"]
    for poly in geom:
        for i, ring in enumerate(poly):
            pts = np.array([(p["x"] - x0, p["y"] - y0) for p in ring])
            x, y = pts[:, 0], pts[:, 1]
            xn, yn = np.roll(x, -1), np.roll(y, -1)
            cross = x * yn - xn * y
            a = cross.sum() / 2
            w = 1.0 if i == 0 else -1.0
            s = 1.0 if a >= 0 else -1.0
            area += w * abs(a)
            mx += w * s * ((x + xn) * cross).sum() / 6
            my += w * s * ((y + yn) * cross).sum() / 6
    return (None, None) if area == 0 else (x0 + mx / area, y0 + my / area)


def test_geojson_shapes(spark, tmp_path):
    import json

    from metrolens.sources import tables

    ring = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 0.0]]
    features = [
        {"type": "Feature", "properties": {"LocationID": 7}, "geometry": {"type": "Polygon", "coordinates": [ring]}},
        {"type": "Feature", "properties": {"LocationID": 8}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}},
    ]
    (tmp_path / "zones.geojsonl").write_text("\n".join(map(json.dumps, features)))
    rows = {r["LocationID"]: r for r in tables.read_geojson_shapes(spark, str(tmp_path / "zones.geojsonl")).collect()}
    assert len(rows[7]["geometry"]) == 1 and len(rows[8]["geometry"]) == 2
    assert rows[7]["geometry"][0][0][1]["x"] == 2.0 and rows[7]["shape_id"] >= 0
