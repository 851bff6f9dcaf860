"""Map-feature (POI) operators: latest fetch, tag flattening, counts and groups.

``poi_features`` is the largest table and one area can hold a large share of
its rows.  Every count here is a hash aggregation with a map-side partial
aggregate, so a hot area is reduced inside each input task before the
shuffle; no operator collects an area's rows into one task.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ortsblick.functions.keys import merge_key

TAG_COLUMNS = ["shop", "amenity", "leisure", "landuse", "natural"]

# Tag values merged into amenity groups (exact, case-sensitive match).
TAG_GROUPS: dict[str, list[str]] = {
    "cafes": ["cafe", "coffee", "tea"],
    "bakeries": ["bakery", "pastry", "bakery;pastry"],
    "green_space": ["park", "forest", "meadow", "wood", "grass"],
    "schools": ["school", "kindergarten", "university"],
    "medical": ["clinic", "hospital", "pharmacy"],
}

# The POI count columns of the area master, in table order.
POI_COLUMNS = """alcohol animal_training antiques art bar bathing_place books butcher childcare clothes
community_centre confectionery convenience deli dog_park electronics fitness_station florist
fountain games garden greenfield greengrocer hairdresser ice_cream kiosk marina nature_reserve
nightclub parking pitch playground restaurant second_hand stationery supermarket theatre
travel_agency vacant wine yes cafes bakeries green_space schools medical""".split()

FEATURE_KEY = ["osm_type", "osm_id"]


def latest_fetch(poi: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per ``keys``: newest ``fetched_at``, then smallest tags.

    Ties on ``fetched_at`` go to the smallest (shop, amenity, leisure, landuse,
    natural, name) with NULLs first, so the choice never depends on input
    order or partitioning.  The window is partitioned by a feature-level key,
    which no hot area can skew.  Rows are dealt out by that key before they are
    sorted, so a task never sorts a whole input file.
    """
    order = [F.col("fetched_at").desc()] + [F.col(c).asc_nulls_first()
                                           for c in keys_tiebreak(keys)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return poi.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keys_tiebreak(keys: list[str]) -> list[str]:
    extra = [] if "fetched_for" in keys else ["fetched_for"]
    return extra + TAG_COLUMNS + ["name"]


def main_tag() -> Column:
    """Name of the first non-null tag column."""
    return F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in TAG_COLUMNS])


def tag_parts() -> Column:
    """Value of the main tag split on ';', parts trimmed, empty parts dropped."""
    value = F.coalesce(*[F.col(c) for c in TAG_COLUMNS])
    parts = F.transform(F.split(value, ";"),
                        lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != "")


def flatten_tags(poi: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and kept tag part.

    A row without tags, or whose value has no non-empty part, keeps one row
    with a NULL ``tag_value``.
    """
    return poi.select(*keep, main_tag().alias("main_tag"),
                      F.explode_outer(tag_parts()).alias("tag_value"))


def group_value(c) -> Column:
    """Tag value with group members replaced by their group name."""
    mapping = F.create_map(*chain.from_iterable(
        (F.lit(member), F.lit(group)) for group, members in TAG_GROUPS.items()
        for member in members))
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(mapping, x), x)


def area_tag_counts(latest: DataFrame) -> DataFrame:
    """Counts per (area key, raw tag value); NULL values dropped."""
    flat = flatten_tags(latest.select(merge_key("fetched_for").alias("ortsteil"), *TAG_COLUMNS),
                        ["ortsteil"])
    return (flat.where(F.col("tag_value").isNotNull())
            .groupBy("ortsteil", "tag_value").agg(F.count(F.lit(1)).alias("n")))


def area_group_counts(tag_counts: DataFrame) -> DataFrame:
    """Counts per (area, poi) after merging members into their groups."""
    return (tag_counts.select("ortsteil", group_value("tag_value").alias("poi"), "n")
            .groupBy("ortsteil", "poi").agg(F.sum("n").alias("n")))


def area_wide_counts(latest: DataFrame, poi_columns: list[str] = POI_COLUMNS) -> DataFrame:
    """One row per area key with a count column per POI name (0 when absent).

    Written as conditional sums over the flattened rows in one aggregation,
    so the column list is fixed up front and no pivot-value job runs.
    """
    flat = flatten_tags(latest.select(merge_key("fetched_for").alias("ortsteil"), *TAG_COLUMNS),
                        ["ortsteil"])
    g = flat.select("ortsteil", group_value("tag_value").alias("poi"))
    aggs = [F.sum(F.when(F.col("poi") == p, 1).otherwise(0)).cast("long").alias(p)
            for p in poi_columns]
    return g.groupBy("ortsteil").agg(*aggs)
