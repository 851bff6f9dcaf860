"""Declared schemas of the raw input tables and their readers.

Every job reads its inputs through :func:`read_table`, so Spark never infers a
schema and a changed file fails loudly instead of silently re-typing columns.
Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.ArrayType(D)
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

SCHEMAS: dict[str, T.StructType] = {
    "area_register": _schema(
        ("subdistrict_id", L), ("district_id", L), ("bezirk", S), ("ortsteil", S),
        ("ortsteil_alias", S)),
    "boundaries": _schema(
        ("feature_id", L),
        ("properties", _schema(("OTEIL", S), ("spatial_alias", S), ("BEZIRK", S), ("gml_id", S))),
        ("geometry_type", S), ("coordinates", MULTIPOLYGON)),
    "population_cube": _schema(
        ("bezirk", S), ("ortsteil", S), ("age_group", S), ("gender", I), ("frequency", L)),
    "street_directory": _schema(("strassenna", S), ("bezirk", S), ("stadtteil", S)),
    "rent_index": _schema(
        ("segment_id", L), ("street_name", S), ("district", S), ("house_numbers", S),
        ("classification", S)),
    "plr_income": _schema(("plr", S), ("full_time_employees", S), ("median_income_eur", D)),
    "poi_features": _schema(
        ("osm_id", L), ("osm_type", S), ("fetched_for", S), ("shop", S), ("amenity", S),
        ("leisure", S), ("landuse", S), ("natural", S), ("name", S), ("lon", D), ("lat", D),
        ("fetched_at", TS)),
    "district_sources": _schema(
        ("source", S), ("bezirk", S), ("year", I), ("indicator", S), ("value", S)),
    "households": _schema(
        ("request_id", L), ("submitted_at", TS), ("received_at", TS), ("hh_type", S),
        ("children", I), ("wg_people", I), ("income", D), ("size_m2", I), ("threshold", D),
        ("clusters", T.ArrayType(I)), ("k", I), ("relax", B), ("amenities", T.ArrayType(S)),
        ("strength", D), ("quiet", B)),
    "guide_pages": _schema(("path", S), ("text", S)),
    "questions": _schema(("question_id", L), ("asked_at", TS), ("question", S)),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the input folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Inputs:
    """Lazy access to the raw tables of one input folder.

    Each attribute read returns a fresh DataFrame over the declared schema, so
    jobs compose plans without materialising anything.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
