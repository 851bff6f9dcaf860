"""The district list and the GeoJSON export on the sample tables."""

from __future__ import annotations

import json

from ortsblick.plans.areas import district_register_clean
from ortsblick.plans.spatial import boundary_geojson_export
from ortsblick.sources.tables import Inputs


def test_one_row_per_district_name(spark, sf001):
    want = {}
    for r in sorted(Inputs(spark, sf001).area_register.collect(), key=lambda r: r.subdistrict_id):
        name = r.bezirk.strip()
        key = name.lower().replace("ä", "ae").replace("ö", "oe").replace("ü", "ue").replace("ß", "ss")
        want.setdefault(key, (name, r.district_id))
    assert {r.bezirk_norm: (r.bezirk, r.district_id) for r in district_register_clean(spark, sf001).collect()} == want


def test_geojson_lines_equal_their_columns(spark, sf001):
    rows = boundary_geojson_export(spark, sf001).collect()
    assert rows
    for r in rows:
        feature = json.loads(r.geojson)
        assert "\n" not in r.geojson and feature["geometry"] == {"type": "Point", "coordinates": [r.lon, r.lat]}
        assert all(feature["properties"].get(k) == r[k] for k in ("osm_type", "osm_id", "fetched_for", "name", "main_tag", "tag_value"))
