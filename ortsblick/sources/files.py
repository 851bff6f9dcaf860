"""File formats around the tables: GeoJSON boundaries, document folders and
CSV/Parquet/JSON tables chosen by file extension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.functions.keys import strip_ws
from ortsblick.sources.tables import MULTIPOLYGON, SCHEMAS

PROPERTIES = SCHEMAS["boundaries"]["properties"].dataType
# Properties that name an area in boundary files of different origin; the first non-blank one counts.
NAME_KEYS = ["ortsteil", "OTEIL", "Ortsteil", "ortsteil_name", "GEN", "BEZ", "name", "spatial_alias", "bez_name"]


def _collection(properties: T.DataType) -> T.StructType:
    """Schema of a FeatureCollection; coordinates stay text until their nesting is known."""
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    feature = T.StructType([T.StructField("type", T.StringType()), T.StructField("id", T.LongType()),
                            T.StructField("properties", properties), T.StructField("geometry", geometry)])
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature))])


def _as_multipolygon(geom_type: Column, coords_json: Column) -> Column:
    """Polygon coordinates wrapped to the multipolygon nesting; multipolygons as given."""
    poly = F.from_json(coords_json, MULTIPOLYGON.elementType)
    multi = F.from_json(coords_json, MULTIPOLYGON)
    return F.when(geom_type == "Polygon", F.array(poly)).otherwise(multi)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Boundary features from GeoJSON FeatureCollection documents (one per file).

    Coordinates are read as text first and typed per geometry, so polygons
    and multipolygons share one column (polygons → rings → [lon, lat]).
    """
    docs = spark.read.schema(_collection(PROPERTIES)).option("multiLine", "true").json(path)
    f = docs.select(F.explode("features").alias("f"))
    return f.select(F.col("f.id").alias("feature_id"), F.col("f.properties").alias("properties"),
                    F.col("f.geometry.type").alias("geometry_type"),
                    _as_multipolygon(F.col("f.geometry.type"), F.col("f.geometry.coordinates"))
                    .alias("coordinates"))


def _first_text(values: Column) -> Column:
    """First value of an array that isn't blank, trimmed."""
    return F.get(F.filter(F.transform(values, strip_ws), lambda v: v != ""), F.lit(0))


def area_name(properties: Column) -> Column:
    """Name of a boundary from the JSON text of its properties, else ''.

    Tried in turn: the known name keys, the same keys inside nested objects,
    and the first property that holds text.
    """
    def texts(obj: Column) -> Column:
        """Text properties of a JSON object; numbers and the like are no names."""
        typed = F.try_parse_json(obj).cast("map<string,variant>")
        return F.transform_values(typed, lambda _, v: F.when(F.schema_of_variant(v) == "STRING", v.cast("string")))

    def known(obj: Column) -> Column:
        return F.transform(F.array(*map(F.lit, NAME_KEYS)), lambda key: F.try_element_at(texts(obj), key))

    objects = F.filter(F.map_values(F.from_json(properties, "map<string,string>")), lambda v: v.startswith("{"))
    in_order = F.transform(F.json_object_keys(properties), lambda key: F.try_element_at(texts(properties), key))
    return F.coalesce(_first_text(known(properties)), _first_text(F.flatten(F.transform(objects, known))),
                      _first_text(in_order), F.lit(""))


def read_named_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Boundaries (feature_id, name, geometry_type, coordinates) from GeoJSON files that name areas differently."""
    docs = spark.read.schema(_collection(T.StringType())).option("multiLine", "true").json(path)
    f = docs.select(F.explode("features").alias("f")).select("f.properties", "f.geometry")
    return f.select(F.get_json_object("properties", "$.feature_id").cast("long").alias("feature_id"),
                    area_name(F.col("properties")).alias("name"), F.col("geometry.type").alias("geometry_type"),
                    _as_multipolygon(F.col("geometry.type"), F.col("geometry.coordinates")).alias("coordinates"))


def write_geojson(boundaries: DataFrame, path: str, documents: int = 8) -> None:
    """Write boundary rows as FeatureCollection documents, one file per hash bucket.

    Polygons are written with polygon nesting, multipolygons with their own.
    """
    coords = F.when(F.col("geometry_type") == "Polygon", F.to_json(F.col("coordinates")[0])) \
        .otherwise(F.to_json("coordinates"))
    feat = F.struct(F.lit("Feature").alias("type"), F.col("feature_id").alias("id"),
                    F.col("properties"),
                    F.struct(F.col("geometry_type").alias("type"), coords.alias("coordinates"))
                    .alias("geometry"))
    b = boundaries.select(F.pmod(F.xxhash64("feature_id"), F.lit(documents)).alias("_b"),
                          F.to_json(feat).alias("_f"))
    doc = b.groupBy("_b").agg(F.concat(
        F.lit('{"type": "FeatureCollection", "features": ['),
        F.array_join(F.collect_list("_f"), ", "), F.lit("]}")).alias("value"))
    # geometry coordinates were embedded as JSON text; turn them back into arrays
    doc = doc.select("_b", F.regexp_replace("value", r'"coordinates":"(\[[^"]*\])"',
                                            '"coordinates":$1').alias("value"))
    # one document per file: a multi-line JSON file holds exactly one value
    doc.repartition("_b").write.partitionBy("_b").text(path)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every .md and .txt file under ``folder`` (recursively) as (path, text).

    ``path`` is relative to ``folder``; each file is one row (whole text).
    """
    root = folder.rstrip("/") + "/"
    df = (spark.read.option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.{md,txt}").text(folder, wholetext=True))
    full = F.col("_metadata.file_path")
    start = F.locate(root.split("://")[-1], full)
    rel = F.when(start > 0, F.expr(f"substring(_metadata.file_path, "
                                   f"locate('{root.split('://')[-1]}', _metadata.file_path) "
                                   f"+ {len(root.split('://')[-1])})")).otherwise(full)
    return df.select(rel.alias("path"), F.col("value").alias("text"))


def format_of(path: str) -> str:
    """Table format from the file extension (csv, json, parquet)."""
    p = path.rstrip("/").lower()
    for ext, fmt in ((".csv", "csv"), (".json", "json"), (".jsonl", "json"), (".parquet", "parquet")):
        if p.endswith(ext):
            return fmt
    raise ValueError(f"unknown table format: {path}")


def read_table_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV (with header), JSON-lines or Parquet table with a declared schema."""
    fmt = format_of(path)
    r = spark.read.schema(schema)
    if fmt == "csv":
        r = r.option("header", "true").option("multiLine", "true").option("mode", "PERMISSIVE")
    return r.format(fmt).load(path)


def write_table_file(df: DataFrame, path: str) -> None:
    """Write a table as CSV (with header), JSON lines or Parquet, by extension."""
    fmt = format_of(path)
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    w.save(path)
