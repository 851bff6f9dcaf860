"""Statistics against NumPy/pandas and point-in-polygon against a brute-force scan."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from ortsblick.operators import stats as ST
from ortsblick.plans import spatial as SP
from ortsblick.sources.tables import SCHEMAS


def test_pearson_and_spearman_match_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"k": range(60), "a": rng.normal(size=60), "b": rng.integers(0, 5, 60).astype(float),
                        "c": rng.normal(size=60)})
    pdf.loc[3, "a"] = np.nan
    pdf.loc[10, "c"] = np.nan
    rows = [tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in rec)
            for rec in pdf.itertuples(index=False)]
    df = spark.createDataFrame([(int(r[0]), *[None if v is None else float(v) for v in r[1:]])
                                for r in rows], "k long, a double, b double, c double")
    pairs = ST.pair_long(df, ["k"], ["a", "b", "c"])
    pear = {(r.x, r.y): r.r for r in ST.mirror_pairs(ST.pearson_from_pairs(pairs)).collect()}
    rx = ST.average_ranks(pairs, ["x", "y"], "vx", rows_per_bucket=7).withColumnRenamed("rank", "rx")
    rxy = ST.average_ranks(rx, ["x", "y"], "vy", rows_per_bucket=7).withColumnRenamed("rank", "ry")
    spear = {(r.x, r.y): r.r for r in ST.mirror_pairs(ST.pearson_from_pairs(rxy, "rx", "ry")).collect()}
    for x in "abc":
        for y in "abc":
            sub = pdf[list(dict.fromkeys([x, y]))].dropna()
            sx, sy = sub[x], sub[y]
            assert pear[(x, y)] == pytest.approx(sx.corr(sy), abs=1e-9)
            assert spear[(x, y)] == pytest.approx(sx.rank().corr(sy.rank()), abs=1e-9)


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def brute_inside(x, y, polygons):
    n = 0
    for poly in polygons:
        for ring in poly:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    n += 1
    return n % 2 == 1


def test_point_in_polygon_matches_brute_force(spark, tmp_path):
    feats = [
        (1, {"OTEIL": "Ring", "spatial_alias": None, "BEZIRK": "B", "gml_id": None}, "Polygon",
         [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]),
        (2, {"OTEIL": None, "spatial_alias": "East", "BEZIRK": "B", "gml_id": None}, "MultiPolygon",
         [[square(4, 0, 8, 4)], [square(10, 10, 11, 11)]]),
        (3, {"OTEIL": "Hole", "spatial_alias": None, "BEZIRK": "B", "gml_id": None}, "Polygon",
         [[square(1, 1, 2, 2)]]),
    ]
    bdf = spark.createDataFrame(feats, SCHEMAS["boundaries"])
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(
        [(0.5, 0.5), (1.5, 1.5), (4.0, 2.0), (4.0, 4.0), (6, 2), (10.5, 10.5), (9, 9), (2, 3),
         (3.999, 0.001), (8, 2), (0, 2), (1, 1.5)])]
    rng = np.random.default_rng(3)
    pts += [(100 + i, float(a), float(b)) for i, (a, b) in enumerate(rng.uniform(-1, 12, (300, 2)))]
    points = spark.createDataFrame(pts, "osm_id long, lon double, lat double")
    cells = SP.boundary_cells(SP.boundary_edges(bdf), max_edges=1, max_splits=4).persist()
    assert cells.where("inside").count() > 0
    got = {(r.osm_id, r.feature_id) for r in SP.points_in_cells(points, cells).collect()}
    want = {(i, fid) for i, x, y in pts for fid, _, _, polys in feats if brute_inside(x, y, polys)}
    assert got == want
    shared = [fid for (i, fid) in got if i == 2]
    assert len(shared) == 1


def test_a_huge_detailed_boundary_among_small_ones_has_few_cells(spark):
    """A star of 2,000 edges over 100 degrees, a ring in it, and 50 squares of 0.001 degrees."""
    angles = np.linspace(0, 2 * np.pi, 2001)[:-1]
    radius = np.where(np.arange(2000) % 2, 50.0, 42.0)
    star = [[float(r * np.cos(t)), float(r * np.sin(t))] for r, t in zip(radius, angles)]
    shapes = [[[star + star[:1], square(-5, -5, 5, 5)]]] + [[[square(i / 10, 0.0, i / 10 + 0.001, 0.001)]] for i in range(50)]
    rows = [(i, {"OTEIL": str(i), "spatial_alias": None, "BEZIRK": "B", "gml_id": None}, "Polygon", s) for i, s in enumerate(shapes)]
    cells = SP.boundary_cells(SP.boundary_edges(spark.createDataFrame(rows, SCHEMAS["boundaries"]))).persist()
    assert cells.count() < 5000
    rng = np.random.default_rng(5)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(np.vstack([
        rng.uniform(-52, 52, (400, 2)), rng.uniform(0, 0.002, (50, 2)), [[i / 10, 0.0005] for i in range(50)]]))]
    points = spark.createDataFrame(pts, "osm_id long, lon double, lat double")
    want = {(i, n) for i, x, y in pts for n, s in enumerate(shapes) if brute_inside(x, y, s)}
    for broadcast_bytes in (2**20 * 64, 0):
        found = SP.points_in_cells(points, cells, broadcast_bytes)
        assert {(r.osm_id, r.feature_id) for r in found.collect()} == want
    inner = {r.osm_id for r in found.where("inside").collect()}
    assert len(inner) > 100


def test_pois_in_boundaries_on_sample_tables(spark, sf001):
    from ortsblick.operators import poi as P
    from ortsblick.sources.tables import Inputs
    got = {(r.osm_type, r.osm_id, r.feature_id) for r in SP.pois_in_boundaries(spark, sf001).collect()}
    b = Inputs(spark, sf001).boundaries.collect()
    pts = P.latest_fetch(Inputs(spark, sf001).poi_features, P.FEATURE_KEY).where(
        "lon IS NOT NULL AND lat IS NOT NULL").select("osm_type", "osm_id", "lon", "lat").collect()
    want = set()
    for f in b:
        xs = [p[0] for poly in f.coordinates for ring in poly for p in ring]
        ys = [p[1] for poly in f.coordinates for ring in poly for p in ring]
        for r in pts:
            if min(xs) <= r.lon <= max(xs) and min(ys) <= r.lat <= max(ys) and \
                    brute_inside(r.lon, r.lat, f.coordinates):
                want.add((r.osm_type, r.osm_id, f.feature_id))
    assert got == want


def test_far_parts_of_a_boundary_claim_little_of_the_land_between(spark):
    """Two squares of 0.1 degrees lie 4 degrees apart; points between them shouldn't need a ray test."""
    def square(x):
        return [[[x, 1.0], [x + 0.1, 1.0], [x + 0.1, 1.1], [x, 1.1], [x, 1.0]]]

    row = (1, ("part", None, "invented", "x"), "MultiPolygon", [square(1.0), square(5.0)])
    boundary = spark.createDataFrame([row], SCHEMAS["boundaries"])
    cells = SP.boundary_cells(SP.boundary_edges(boundary), max_splits=0, least_splits=SP.LEAST_SPLITS)
    assert sum(4.0 ** c.level for c in cells.collect()) <= 8
    points = spark.createDataFrame([(1, 1.05, 1.05), (2, 3.0, 1.05), (3, 5.05, 1.05), (4, 5.05, 1.2)], "osm_id long, lon double, lat double")
    assert {r.osm_id for r in SP.points_in_cells(points, cells).collect()} == {1, 3}


def test_cells_of_far_parts_are_as_small_as_the_parts(spark):
    """Invented squares of 0.1 degrees, 4 degrees apart: cells may only cover land near them."""
    far = [[square(1, 1, 1.1, 1.1)], [square(5, 3, 5.1, 3.1)]]
    boundary = spark.createDataFrame([(1, ("far", None, "B", "x"), "MultiPolygon", far)], SCHEMAS["boundaries"])
    cells = SP.boundary_cells(SP.boundary_edges(boundary), max_splits=0, least_splits=SP.LEAST_SPLITS).collect()
    assert 0.02 <= sum(4.0 ** c.level for c in cells) < 0.05


def test_points_meet_polygons_that_overlap_or_differ_in_size_once(spark):
    """Invented boundaries: overlapping and nested polygons, a tiny far one, an empty one, and a ring left open."""
    shapes = {
        1: [[square(0, 0, 4, 4)], [square(3, 3, 6, 6)], [square(1, 1, 1.2, 1.2)], [square(9, 9, 9.05, 9.05)], []],
        2: [[square(0, 5, 1, 6)[:-1]], [square(8, 5, 9, 8)]],
        3: [[]],
    }
    rows = [(i, (str(i), None, "B", "x"), "MultiPolygon", s) for i, s in shapes.items()]
    boundaries = spark.createDataFrame(rows + rows[:1], SCHEMAS["boundaries"])
    rng = np.random.default_rng(11)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(np.vstack([
        rng.uniform((0, 5), (9, 8), (300, 2)), rng.uniform(0, 9.05, (300, 2)), rng.uniform(9, 9.1, (20, 2)), [[4, 4], [1, 1]]]))]
    cells = SP.boundary_cells(SP.boundary_edges(boundaries), least_splits=SP.LEAST_SPLITS)
    found = SP.points_in_cells(spark.createDataFrame(pts, "osm_id long, lon double, lat double"), cells)
    box = {1: (0, 0, 9.05, 9.05), 2: (0, 5, 9, 8)}
    want = [(i, n) for i, x, y in pts for n, (x0, y0, x1, y1) in box.items()
            if x0 <= x <= x1 and y0 <= y <= y1 and brute_inside(x, y, shapes[n])]
    got = sorted((r.osm_id, r.feature_id) for r in found.collect() if box[r.feature_id][0] <= pts[r.osm_id][1] <= box[r.feature_id][2]
                 and box[r.feature_id][1] <= pts[r.osm_id][2] <= box[r.feature_id][3])
    assert got == sorted(want + [pair for pair in want if pair[1] == 1])
