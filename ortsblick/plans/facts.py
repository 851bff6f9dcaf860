"""Keyed fact documents and header resolution.

Fact documents are JSON files holding either an object keyed by name or a
list of records.  They are read whole per file, exploded to one row per
record with its position, indexed by normalised name (the last duplicate
wins) and attached to result tables by left joins.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.functions.keys import slug, slug_norm
from ortsblick.sources.tables import Inputs

FACT_FIELDS = ["blurb", "image_path", "source", "name", "bezirk", "title", "district",
               "ortsteil", "subdistrict", "locality"]
FACT_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in FACT_FIELDS])


def read_fact_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, pos, key, record) for every record of every JSON document under ``path``.

    ``key`` is the object key for keyed documents and NULL for record lists.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    as_map = F.from_json("value", T.MapType(T.StringType(), FACT_RECORD))
    as_list = F.from_json("value", T.ArrayType(FACT_RECORD))
    keyed = docs.where(F.trim("value").startswith("{")).select(
        "file", F.posexplode(F.map_entries(as_map)).alias("pos", "e")).select(
        "file", "pos", F.col("e.key").alias("key"), F.col("e.value").alias("rec"))
    listed = docs.where(F.trim("value").startswith("[")).select(
        "file", F.posexplode(as_list).alias("pos", "rec")).select(
        "file", "pos", F.lit(None).cast("string").alias("key"), "rec")
    return keyed.unionByName(listed)


def district_fact_index(records: DataFrame) -> DataFrame:
    """One fact per normalised district name; later records win."""
    name = F.coalesce(F.col("key"), F.col("rec.name"), F.col("rec.bezirk"), F.col("rec.title"))
    r = records.select(slug_norm(name).alias("district_key"), "file", "pos", "rec") \
        .where(F.col("district_key").isNotNull() & (F.col("district_key") != ""))
    best = r.groupBy("district_key").agg(F.max_by("rec", F.struct("file", "pos")).alias("rec"))
    return best.select("district_key", F.col("rec.blurb").alias("district_blurb"),
                       F.col("rec.image_path").alias("district_image"),
                       F.col("rec.source").alias("district_source"))


def area_fact_index(records: DataFrame) -> DataFrame:
    """One fact per normalised (district, area) pair; later records win."""
    b = slug_norm(F.coalesce(F.col("rec.bezirk"), F.col("rec.district"), F.lit("")))
    o = slug_norm(F.coalesce(F.col("rec.ortsteil"), F.col("rec.subdistrict"),
                             F.col("rec.locality"), F.lit("")))
    r = records.select(b.alias("bk"), o.alias("ok"), "file", "pos", "rec").where(
        (F.col("bk") != "") | (F.col("ok") != ""))
    best = r.groupBy("bk", "ok").agg(F.max_by("rec", F.struct("file", "pos")).alias("rec"))
    return best.select("bk", "ok", F.col("rec.blurb").alias("area_blurb"),
                       F.col("rec.image_path").alias("area_image"),
                       F.col("rec.source").alias("area_source"))


def read_credits(spark: SparkSession, path: str) -> DataFrame:
    """(district slug, credits array) from documents mapping slugs to credit lists."""
    docs = spark.read.text(path, wholetext=True)
    m = F.from_json("value", T.MapType(T.StringType(), T.ArrayType(T.StringType())))
    return docs.select(F.explode(m).alias("district_slug", "credits"))


def attach_facts(df: DataFrame, district_facts: DataFrame, area_facts: DataFrame,
                 credits: DataFrame | None = None, image_index: int = 0,
                 bezirk: str = "bezirk", ortsteil: str = "ortsteil") -> DataFrame:
    """Left-join district and area blurbs, images and an image credit to ``df``.

    Missing facts give NULLs; a credit index outside the list gives ''.
    """
    out = df.withColumns({"_dk": slug_norm(bezirk), "_ak": slug_norm(ortsteil), "_ds": slug(bezirk)})
    out = out.join(district_facts, out["_dk"] == district_facts["district_key"], "left") \
        .drop("district_key")
    out = out.join(area_facts, (out["_dk"] == area_facts["bk"]) & (out["_ak"] == area_facts["ok"]),
                   "left").drop("bk", "ok")
    if credits is not None:
        out = out.join(credits, out["_ds"] == credits["district_slug"], "left").withColumn(
            "image_credit", F.coalesce(F.try_element_at("credits", F.lit(image_index + 1)), F.lit(""))
        ).drop("district_slug", "credits")
    return out.drop("_dk", "_ak", "_ds")


#: Canonical columns and the beginnings of the words that a header for them must hold.
#: ``under`` and ``over`` stand for ``<`` and ``>``.
COLUMN_WORDS = {
    "bridges": "total bridge",
    "bridges_in_city_streets": "city street",
    "bridges_in_green_spaces": "green space",
    "cars": "total",
    "change_percent": "change",
    "cinemas": "movie theater",
    "guests": "guest",
    "households": "household",
    "libraries": "librar",
    "library_loans": "borrow",
    "library_visits": "visit",
    "overnight_stays": "overnight",
    "private_cars": "privat",
    "private_cars_per_100": "privat 100",
    "purchase_price_mean": "avg buy",
    "purchase_price_min": "min buy",
    "rent_max": "max rent",
    "rent_mean": "avg rent",
    "rent_min": "min rent",
    "residents_18_to_29": "18 29",
    "residents_30_to_49": "30 49",
    "residents_50_to_64": "50 64",
    "residents_over_65": "over 65",
    "residents_over_65_percent": "over 65 percent",
    "residents_under_18": "under 18",
    "single_households": "single household",
    "toilet": "id",
    "trees": "tree total",
}


def canonical_column(header: str, columns: dict[str, str] = COLUMN_WORDS) -> str:
    """The canonical column whose words a header holds; the one with most words if several fit.

    Case, footnote marks, line breaks and joined words such as ``minRent`` don't
    matter.  A header that fits none, or two equally well, is an error.
    """
    spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", header.replace("<", " under ").replace(">", " over "))
    words = re.findall(r"[a-z]+|[0-9]+", spaced.lower())
    fits = [(len(wanted.split()), name) for name, wanted in columns.items()
            if all(any(word.startswith(start) for word in words) for start in wanted.split())]
    best = [name for size, name in fits if size == max(fits)[0]]
    if len(best) != 1:
        raise ValueError(f"header {header!r} fits {best or 'no column'}")
    return best[0]


def resolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the district sheets under its canonical column name.

    Headers are spelled differently from sheet to sheet; each distinct one is resolved
    once.  Returns ``source``, ``bezirk``, ``year``, ``column`` and ``value``, one row
    per input row.
    """
    rows = Inputs(spark, base).district_sources
    headers = [r["indicator"] for r in rows.select("indicator").distinct().collect() if r["indicator"] is not None]
    names = spark.createDataFrame([(h, canonical_column(h)) for h in headers], "indicator string, column string")
    return rows.join(F.broadcast(names), "indicator", "left").select("source", "bezirk", "year", "column", "value")
