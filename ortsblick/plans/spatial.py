"""Spatial jobs: point-in-polygon assignment of map features, boundary export,
register reconciliation and cluster colouring of boundaries.

Point-in-polygon is an equi-join on the cells of a quadtree that each boundary
gets for itself.  It starts with the few cells that hold its polygons, leaving out
the land between distant ones, and splits a cell while many edges are near it, so
small cells only lie along detailed borders, whatever the size of the boundary.
Cells without an edge are dropped or lie fully inside; points in the latter belong
to the boundary without a test.  Other points take the even-odd ray test over the
few edges kept with their cell.  Cells are broadcast only below a measured
size; above it the join shuffles on the cell and adaptive execution splits hot
cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.functions.keys import merge_key, slug, slug_norm, strip_ws
from ortsblick.functions.numbers import safe_div
from ortsblick.operators import poi as P
from ortsblick.plans.areas import final_area_master
from ortsblick.plans import sqlparts as Q
from ortsblick.plans.features import master_with_features
from ortsblick.session import output_root
from ortsblick.sources.files import read_named_geojson
from ortsblick.sources.store import publish, publish_and_read, stored
from ortsblick.sources.tables import Inputs

# Largest boundary-cell table (estimated bytes) shipped to every task.
CELL_BROADCAST_BYTES = 256 * 1024 * 1024
CELL_ROW_BYTES, EDGE_BYTES = 64, 40
# A cell splits while more edges than this are near it, at most so many times.
CELL_EDGES, CELL_SPLITS = 16, 8
# Cells with any edge near them split so often at least: most points then need no ray test, and the others a short one.
LEAST_SPLITS = 3
# Cells of 2^-20 degrees (10 cm) are the smallest to start with.
SMALLEST_LEVEL = -20
# Distance in degrees, far above rounding errors, at which an edge counts as near a cell.
CELL_MARGIN = 1e-9
# Map colours by segment (RGB); unmatched features are grey.
CLUSTER_COLORS = {0: [31, 119, 180], 1: [255, 127, 14], 2: [44, 160, 44], 3: [214, 39, 40]}
UNMATCHED_COLOR = [180, 180, 180]


def feature_name(boundaries: DataFrame) -> Column:
    """First non-blank of OTEIL and spatial_alias, else ''; fails if neither exists."""
    props = boundaries.schema["properties"].dataType.fieldNames()
    cands = [c for c in ("OTEIL", "spatial_alias") if c in props]
    if not cands:
        raise KeyError("boundaries carry neither OTEIL nor spatial_alias")
    picks = [F.when(strip_ws(F.col(f"properties.{c}")) != "", F.col(f"properties.{c}"))
             for c in cands]
    return F.coalesce(*picks, F.lit(""))


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """(feature_id, area, edges, boxes) with every ring edge of every polygon, and the box around each polygon.

    With a ring that isn't closed, a ray can cross an odd number of edges between the polygons too: one box then holds them all.
    """
    rings = F.flatten(F.col("coordinates"))
    edges = F.flatten(F.transform(rings, lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda i: F.struct(ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                           ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2")))))
    closed = F.forall(rings, lambda ring: F.get(ring, F.lit(0)) == F.try_element_at(ring, F.lit(-1)))

    def box(polygon: Column) -> Column:
        points = F.flatten(polygon)
        x, y = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
        return F.struct(F.array_min(x).alias("minx"), F.array_max(x).alias("maxx"),
                        F.array_min(y).alias("miny"), F.array_max(y).alias("maxy"))

    boxes = F.when(closed, F.transform("coordinates", box)).otherwise(F.array(box(rings)))
    return boundaries.select(
        "feature_id",
        F.coalesce(F.col("properties.OTEIL"), F.col("properties.spatial_alias")).alias("area"),
        edges.alias("edges"),
        F.filter(boxes, lambda b: b["minx"].isNotNull() & b["miny"].isNotNull()).alias("boxes"))


def at_height(edge: Column, side: Column, cy: Column) -> Column:
    """Whether an edge reaches into the row of cells at ``cy``."""
    return (F.greatest(edge["y1"], edge["y2"]) >= cy * side) & (F.least(edge["y1"], edge["y2"]) <= (cy + 1) * side)


def edges_for_cell(edges: Column, side: Column, cx: Column, cy: Column) -> Column:
    """Edges that can decide the ray test of a point in the cell: at its height, and not left of it."""
    return F.filter(edges, lambda e: at_height(e, side, cy) & (F.greatest(e["x1"], e["x2"]) >= cx * side - CELL_MARGIN))


def comes_near(edge: Column, left: Column, low: Column, side: Column) -> Column:
    """Whether an edge kept for a cell touches the cell: not right of it, nor with all four corners on one side."""
    dx, dy = edge["x2"] - edge["x1"], edge["y2"] - edge["y1"]
    corners = [dx * (y - edge["y1"]) - dy * (x - edge["x1"]) for x in (left, left + side) for y in (low, low + side)]
    margin = (F.abs(dx) + F.abs(dy)) * CELL_MARGIN
    return ((F.least(edge["x1"], edge["x2"]) <= left + side + CELL_MARGIN)
            & (F.least(*corners) <= margin) & (F.greatest(*corners) >= -margin))


def boundary_cells(edges: DataFrame, max_edges: int = CELL_EDGES, max_splits: int = CELL_SPLITS,
                   least_splits: int = 0) -> DataFrame:
    """Quadtree leaves per boundary: (feature_id, area, level, cx, cy, inside, edges).

    A cell of ``level`` k is 2^k degrees wide, so its borders are exact numbers.  If no edge comes
    near a cell, its lower left corner decides for all of it: the cell lies inside, or outside and goes.  Other cells split while more than
    ``max_edges`` edges are near, ``max_splits`` times at most; the first ``least_splits`` times one edge is enough.
    """
    extent = F.array_max(F.transform("boxes", lambda b: F.greatest(b["maxx"] - b["minx"], b["maxy"] - b["miny"])))
    level = F.when(extent > 0, F.greatest(F.ceil(F.log2(extent)), F.lit(SMALLEST_LEVEL))).otherwise(F.lit(SMALLEST_LEVEL))

    def reach(box: Column, axis: str) -> tuple[Column, Column]:
        """First and last cell that a box touches along an axis."""
        return F.floor(box[f"min{axis}"] / F.col("side")), F.floor(box[f"max{axis}"] / F.col("side"))

    def covered(boxes: Column, axis: str) -> Column:
        return F.explode(F.array_distinct(F.flatten(F.transform(boxes, lambda b: F.sequence(*reach(b, axis))))))

    def judged(cells: DataFrame) -> DataFrame:
        """Keep the edges that matter in each cell; mark cells fully inside and drop those outside."""
        side = F.pow(F.lit(2.0), "level")
        left, low = F.col("cx") * side, F.col("cy") * side
        near = F.size(F.filter("edges", lambda e: comes_near(e, left, low, side)))
        kept = cells.withColumn("edges", edges_for_cell(F.col("edges"), side, F.col("cx"), F.col("cy")))
        kept = kept.withColumn("near", near).where(F.col("inside") | (F.col("near") > 0) | contains(left, low, F.col("edges")))
        return kept.select("feature_id", "area", "level", "cx", "cy", "near", (F.col("near") == 0).alias("inside"),
                           F.when(F.col("near") > 0, F.col("edges")).otherwise(F.slice("edges", 1, 0)).alias("edges"))

    def parts(most: int) -> Column:
        """The four quarters of a cell with more than ``most`` edges near it, else the cell itself."""
        quarters = [F.struct((F.col("level") - 1).alias("level"), (F.col("cx") * 2 + i).alias("cx"),
                             (F.col("cy") * 2 + j).alias("cy")) for i in (0, 1) for j in (0, 1)]
        return F.explode(F.when(F.col("near") > most, F.array(*quarters)).otherwise(F.array(F.struct("level", "cx", "cy"))))

    cells = edges.select("*", level.cast("int").alias("level")).withColumn("side", F.pow(F.lit(2.0), "level"))
    rows = cells.select("*", covered(F.col("boxes"), "y").alias("cy")).withColumns({
        "edges": F.filter("edges", lambda e: at_height(e, F.col("side"), F.col("cy"))),
        "boxes": F.filter("boxes", lambda b: F.col("cy").between(*reach(b, "y")))})
    cells = rows.select("*", covered(F.col("boxes"), "x").alias("cx"))
    cells = judged(cells.withColumn("inside", F.lit(False)))
    for done in range(max(max_splits, least_splits)):
        most = 0 if done < least_splits else max_edges
        split = cells.select("feature_id", "area", "inside", "edges", parts(most).alias("part"))
        cells = judged(split.select("feature_id", "area", "inside", "edges", "part.*"))
    return cells.drop("near")


def splits_needed(edges: DataFrame) -> int:
    """How often cells should split at most: a split about halves the edges near a cell, dense spots need two more."""
    most = edges.agg(F.max(F.size("edges"))).first()[0] or 0
    return 0 if most <= CELL_EDGES else min(CELL_SPLITS, math.ceil(math.log2(most / CELL_EDGES)) + 2)


def points_in_cells(points: DataFrame, cells: DataFrame, broadcast_bytes: int = CELL_BROADCAST_BYTES) -> DataFrame:
    """Every pair of a point (``lon``, ``lat``) and a boundary of ``cells`` that holds it.

    A point looks up one cell per level in use, some 20 at most for boundaries of all sizes.
    Cells of more than ``broadcast_bytes`` are joined by a shuffle.
    """
    size = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("edges")).alias("e"), F.collect_set("level").alias("levels")).first()
    small = size["n"] * CELL_ROW_BYTES + (size["e"] or 0) * EDGE_BYTES <= broadcast_bytes
    levels = sorted(size["levels"])
    places = [F.struct(F.lit(k).alias("level"), F.floor(F.col("lon") / 2.0**k).alias("cx"),
                       F.floor(F.col("lat") / 2.0**k).alias("cy")) for k in levels]
    if not places:
        return points.join(cells.drop("level", "cx", "cy"), F.lit(False))
    placed = points.select("*", F.explode(F.array(*places)).alias("place")).select(*points.columns, "place.*")
    pairs = placed.join(F.broadcast(cells) if small else cells, ["level", "cx", "cy"])
    return pairs.where(F.when(F.col("inside"), True).otherwise(contains(F.col("lon"), F.col("lat"), F.col("edges"))))


def contains(x: Column, y: Column, edges: Column) -> Column:
    """Even-odd rule: odd number of edges crossed by the ray to +x."""
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(
        ((e["y1"] > y) != (e["y2"] > y))
        & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])), 1).otherwise(0))
    return crossings % 2 == 1


def latest_features(spark: SparkSession, base: str) -> DataFrame:
    """Newest fetch per feature (ties: smallest fetched_for), with coordinates."""
    poi = Inputs(spark, base).poi_features
    latest = P.latest_fetch(poi, P.FEATURE_KEY)
    return latest.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def pois_in_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Every (feature, boundary) pair where the boundary contains the feature's point."""
    edges = boundary_edges(Inputs(spark, base).boundaries)
    cells = stored(boundary_cells(edges, max_splits=splits_needed(edges), least_splits=LEAST_SPLITS), "boundary-cells")
    points = latest_features(spark, base).select("osm_type", "osm_id", "lon", "lat")
    return points_in_cells(points, cells).select("osm_type", "osm_id", "feature_id", "area")


def boundary_export_df(spark: SparkSession, base: str) -> DataFrame:
    b = Inputs(spark, base).boundaries
    name = feature_name(b)
    return b.select("feature_id", slug(name).alias("ortsteil_slug"), name.alias("display_name"),
                    "geometry_type", "coordinates")


def tagged_features_geojson(spark: SparkSession, base: str) -> DataFrame:
    """One GeoJSON feature per line for each newest, located, tagged feature."""
    f = latest_features(spark, base)
    flat = P.flatten_tags(f, ["osm_type", "osm_id", "fetched_for", "name", "lon", "lat"])
    feat = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
        .alias("geometry"),
        F.struct("osm_type", "osm_id", "fetched_for", "name", "main_tag", "tag_value")
        .alias("properties"))
    return flat.where(F.col("main_tag").isNotNull()).select(F.to_json(feat).alias("value"))


def boundary_geojson_export(spark: SparkSession, base: str) -> DataFrame:
    """Publish the newest located features with tags as GeoJSON, one per line; returns what was written."""
    newest = P.latest_fetch(Inputs(spark, base).poi_features, P.FEATURE_KEY)
    located = newest.where((F.abs("lon") < float("inf")) & (F.abs("lat") < float("inf")))
    columns = ["osm_type", "osm_id", "fetched_for", "name", "main_tag", "tag_value"]
    tagged = P.flatten_tags(located, ["osm_type", "osm_id", "fetched_for", "name", "lon", "lat"]).where("tag_value IS NOT NULL")
    point = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    written = tagged.select(*columns, "lon", "lat", F.to_json(F.struct(
        F.lit("Feature").alias("type"), point.alias("geometry"), F.struct(*columns).alias("properties"))).alias("geojson"))
    publish(written.select("geojson"), output_root(spark), "features_geojson", fmt="text")
    return written


def boundary_export(spark: SparkSession, base: str) -> DataFrame:
    """Publish boundaries keyed by slug (Parquet) and tagged features (GeoJSON lines)."""
    root = output_root(spark)
    publish(tagged_features_geojson(spark, base), root, "tagged_features_geojson", fmt="text")
    return publish_and_read(boundary_export_df(spark, base), root, "boundaries_export",
                            cluster_by=["ortsteil_slug"])


EARTH_RADIUS_KM = 6371.0


def ring_km2(ring: Column) -> Column:
    """Area inside one ring of [longitude, latitude] points on a sphere, whatever its direction."""
    points = F.transform(ring, lambda p: F.struct(F.radians(p[0]).alias("lon"), F.sin(F.radians(p[1])).alias("height")))
    following = F.concat(F.slice(points, 2, F.greatest(F.size(points) - 1, F.lit(0))), F.slice(points, 1, 1))
    strips = F.zip_with(points, following, lambda a, b: (b["lon"] - a["lon"]) * (a["height"] + b["height"]) / 2)
    return F.abs(F.aggregate(strips, F.lit(0.0), lambda total, strip: total + strip)) * EARTH_RADIUS_KM ** 2


def polygons_km2(coordinates: Column) -> Column:
    """Area of polygons: the first ring of each without its other rings, the holes."""
    def polygon(rings: Column) -> Column:
        sizes = F.transform(rings, ring_km2)
        return F.aggregate(sizes, 2 * F.coalesce(F.get(sizes, F.lit(0)), F.lit(0.0)), lambda left, size: left - size)

    return F.aggregate(F.transform(coordinates, polygon), F.lit(0.0), lambda total, size: total + size)


def area_density(spark: SparkSession, base: str) -> DataFrame:
    """Size of every area from its boundaries, with residents and amenities per square kilometre."""
    b = Inputs(spark, base).boundaries
    name = feature_name(b)
    sizes = b.where(name != "").groupBy(slug("properties.BEZIRK").alias("_b"), slug(name).alias("_o")) \
        .agg(F.sum(polygons_km2(F.col("coordinates"))).alias("area_km2"))
    m = master_with_features(spark, base).select("bezirk", "ortsteil", "total_population", "total_pois")
    return m.join(sizes, (slug("bezirk") == F.col("_b")) & (slug("ortsteil") == F.col("_o")), "left").select(
        "bezirk", "ortsteil", "area_km2", safe_div("total_population", "area_km2").alias("residents_per_km2"),
        safe_div("total_pois", "area_km2").alias("pois_per_km2"))


def load_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Publish the boundaries of GeoJSON files from various sources as one table keyed by feature id."""
    found = read_named_geojson(spark, path)
    return publish_and_read(found.select("feature_id", "name", slug("name").alias("slug"), "geometry_type", "coordinates"),
                            output_root(spark), "boundaries_loaded", cluster_by=["feature_id"])


def boundary_names(spark: SparkSession, base: str) -> DataFrame:
    b = Inputs(spark, base).boundaries
    return b.select("feature_id", feature_name(b).alias("name"))


def boundaries_in_register(spark: SparkSession, base: str) -> DataFrame:
    """Boundary features whose normalised name is a registered area (or alias)."""
    reg = Inputs(spark, base).area_register
    allowed = (reg.select(slug_norm("ortsteil").alias("k"))
               .unionByName(reg.select(slug_norm("ortsteil_alias").alias("k")))
               .where(F.col("k").isNotNull() & (F.col("k") != "")).distinct())
    names = boundary_names(spark, base).withColumn("matched_key", slug_norm("name"))
    return names.join(allowed, names["matched_key"] == allowed["k"], "left_semi").select(
        "feature_id", "name", "matched_key")


def boundary_register_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Normalised area names found only in the boundaries or only in the register."""
    b = (boundary_names(spark, base).select(slug_norm("name").alias("key"))
         .where(F.col("key") != "").distinct())
    r = Inputs(spark, base).area_register.select(slug_norm("ortsteil").alias("key")) \
        .where(F.col("key").isNotNull()).distinct()
    only_b = b.join(r, "key", "left_anti").select(F.lit("boundaries_only").alias("side"), "key")
    only_r = r.join(b, "key", "left_anti").select(F.lit("register_only").alias("side"), "key")
    return only_b.unionByName(only_r)


def boundaries_with_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Boundary features with cluster, district, population and map colour."""
    names = boundary_names(spark, base).withColumn("_k", merge_key("name"))
    m = final_area_master(spark, base).select(
        F.col("ortsteil").alias("_k"), "bezirk",
        (F.length("ortsteil") % 4).cast("int").alias("k4_cluster"), "total_population")
    j = names.join(m, "_k", "left")
    palette = F.create_map(*[x for k, v in CLUSTER_COLORS.items()
                             for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))])
    grey = F.array(*[F.lit(i) for i in UNMATCHED_COLOR])
    color = F.coalesce(F.try_element_at(palette, F.col("k4_cluster")), grey)
    return j.select("feature_id", "name", "bezirk", "k4_cluster", "total_population",
                    color.alias("color"))


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
BOUNDARIES_IN_REGISTER_SQL = f"""
SELECT feature_id, name, matched_key FROM (
  SELECT feature_id, name, {Q.slug_norm('name')} AS matched_key
  FROM (SELECT feature_id, {Q.feature_name_sql()} AS name FROM boundaries))
WHERE matched_key IN (SELECT {Q.slug_norm('ortsteil')} FROM area_register
                      UNION SELECT {Q.slug_norm('ortsteil_alias')} FROM area_register
                      WHERE ortsteil_alias IS NOT NULL) AND matched_key <> ''"""
BOUNDARY_REGISTER_MISMATCH_SQL = f"""
WITH b AS (SELECT DISTINCT {Q.slug_norm(Q.feature_name_sql())} AS key FROM boundaries),
     r AS (SELECT DISTINCT {Q.slug_norm('ortsteil')} AS key FROM area_register WHERE ortsteil IS NOT NULL)
SELECT 'boundaries_only' AS side, key FROM b WHERE key <> '' AND key NOT IN (SELECT key FROM r)
UNION ALL
SELECT 'register_only', key FROM r WHERE key NOT IN (SELECT key FROM b WHERE key <> '')"""
