"""Raw files: CSV cells, boundary names, census headers, and polygon sizes."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ortsblick.operators.cleaning import clean_census
from ortsblick.plans.spatial import polygons_km2
from ortsblick.sources.files import area_name


@pytest.mark.parametrize("properties, name", [
    ({"feature_id": 1, "GEN": " Süd ", "gml_id": "g"}, "Süd"),
    ({"name": "later", "OTEIL": "first"}, "first"),
    ({"OTEIL": " ", "name": "x"}, "x"),
    ({"id": "i", "attributes": {"GEN": "inner"}}, "inner"),
    ({"feature_id": 17, "label": "Nord", "gml_id": "g"}, "Nord"),
    ({"feature_id": 17, "label": None, "gml_id": "g"}, "g"),
    ({"feature_id": 17, "flag": True}, ""), ({}, ""), (None, ""),
])
def test_boundary_names(spark, properties, name):
    df = spark.createDataFrame([(properties and json.dumps(properties) or ("{}" if properties == {} else None),)], "p string")
    assert df.select(area_name(F.col("p"))).first()[0] == name


def test_census_headers_match_loosely(spark):
    raw = spark.createDataFrame([("1", " Süd ", "Ost", "12.0", "k.A."), ("1", " Süd ", "Ost", "12.0", "k.A."), ("2", "SÜD", "Ost", "x", "0.5")],
                                ["PLR-ID", " Area Name", "District", "Residents", "Senior Share"])
    names = {"plr id": "ortsteil_id", "area_name": "ortsteil", "district": "bezirk"}
    got = clean_census(raw, names, whole=("residents",), decimal=("senior-share",))
    assert got.columns == ["ortsteil_id", "ortsteil", "bezirk", "ortsteil_norm", "bezirk_norm", "residents", "senior_share"]
    assert {tuple(r) for r in got.collect()} == {(1, "Süd", "Ost", "sued", "ost", 12, None), (2, "SÜD", "Ost", "sued", "ost", None, 0.5)}
    with pytest.raises(KeyError, match="births"):
        clean_census(raw, names, whole=("births",))


def test_polygon_sizes(spark):
    outer = [[5.0, 45.0], [5.02, 45.0], [5.02, 45.015], [5.0, 45.015], [5.0, 45.0]]
    hole = [[5.0, 45.0], [5.01, 45.0], [5.01, 45.015], [5.0, 45.015], [5.0, 45.0]]
    df = spark.createDataFrame([(1, [[outer]]), (2, [[outer[::-1], hole]]), (3, [[outer], [outer]]), (4, [])],
                               "id int, c array<array<array<array<double>>>>")
    sizes = {r.id: r.km2 for r in df.select("id", polygons_km2(F.col("c")).alias("km2")).collect()}
    assert sizes[1] == pytest.approx(2.62, abs=0.01) and sizes[2] == pytest.approx(sizes[1] / 2)
    assert sizes[3] == pytest.approx(2 * sizes[1]) and sizes[4] == 0
