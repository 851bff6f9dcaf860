"""Area master jobs: population, streets, rent and income, register keys.

Each public function takes a session and the folder holding the raw tables
and returns a lazy DataFrame; the ``*_build`` jobs also publish their table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.functions.keys import merge_key, norm_de, slug, slug_norm, strip_ws
from ortsblick.functions.numbers import nan_to_null, parse_decimal
from ortsblick.operators import areas as A
from ortsblick.operators import poi as P
from ortsblick.plans import sqlparts as Q
from ortsblick.session import output_root
from ortsblick.sources.store import publish_and_read
from ortsblick.sources.tables import Inputs


def population_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Long population cube pivoted to one row per area (20 bands, 2 sexes)."""
    return A.population_pivot(Inputs(spark, base).population_cube)


def population_shares(spark: SparkSession, base: str) -> DataFrame:
    """Pivoted population with totals and youth, senior and middle-age shares."""
    return A.population_shares(population_pivot(spark, base))


def street_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct street-to-area lookup."""
    return A.street_lookup(Inputs(spark, base).street_directory)


def area_rent_income(spark: SparkSession, base: str) -> DataFrame:
    """Mean rent class, employees and income per area through the street lookup."""
    t = Inputs(spark, base)
    return A.area_rent_income(A.street_lookup(t.street_directory), t.rent_index, t.plr_income)


def area_master(spark: SparkSession, base: str) -> DataFrame:
    """Area master (lazy): population joined to rent and income, with category."""
    return A.area_master(population_shares(spark, base), area_rent_income(spark, base))


def area_master_build(spark: SparkSession, base: str) -> DataFrame:
    """Build, check and publish the area master; returns the written table."""
    master = area_master(spark, base)
    A.assert_unique(master, ["bezirk", "ortsteil"], "area master")
    return publish_and_read(master, output_root(spark), "area_master", cluster_by=["bezirk", "ortsteil"])


def final_area_master(spark: SparkSession, base: str) -> DataFrame:
    """Area master with the 46 POI count columns attached (zero-filled).

    This is the input of the feature, statistics, segmentation and
    recommendation jobs.  It stays lazy so each job's plan is one query.
    """
    latest = P.latest_fetch(Inputs(spark, base).poi_features,
                            ["osm_type", "osm_id", "fetched_for"])
    counts = P.area_wide_counts(latest)
    return A.attach_poi_counts(area_master(spark, base), counts, P.POI_COLUMNS)


def coerce_income_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed planning-area income rows, one per input row."""
    inc = Inputs(spark, base).plr_income
    emp = parse_decimal("full_time_employees")
    return inc.select(
        strip_ws("plr").alias("plr"),
        emp.alias("full_time_employees"),
        nan_to_null("median_income_eur").alias("median_income_eur"),
        (F.col("full_time_employees").isNotNull() & emp.isNull()).alias("bad_employees"),
    )


def area_name_keys(spark: SparkSession, base: str) -> DataFrame:
    """Merge key of every raw area spelling and how many tables use it."""
    t = Inputs(spark, base)
    raw = (t.population_cube.select(F.col("ortsteil").alias("raw"), F.lit(1).alias("src"))
           .unionByName(t.street_directory.select(F.col("stadtteil").alias("raw"), F.lit(2).alias("src")))
           .unionByName(t.area_register.select(F.col("ortsteil").alias("raw"), F.lit(3).alias("src")))
           .where(F.col("raw").isNotNull()))
    return (raw.groupBy("raw").agg(F.count_distinct("src").cast("int").alias("n_sources"))
            .select("raw", merge_key("raw").alias("key"), "n_sources"))


def area_slugs(spark: SparkSession, base: str) -> DataFrame:
    """Slug and comparison key of every boundary and register area name."""
    t = Inputs(spark, base)
    names = (t.boundaries.select(F.col("properties.OTEIL").alias("name"))
             .unionByName(t.area_register.select(F.col("ortsteil").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", slug_norm("name").alias("norm"), slug("name").alias("slug"))


def spelling_norm_de(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse spelling keys of every register row."""
    reg = Inputs(spark, base).area_register
    return reg.select("subdistrict_id", norm_de("bezirk").alias("bezirk_std"),
                      norm_de("ortsteil").alias("ortsteil_std"))


def unique_area_reference_df(register: DataFrame) -> DataFrame:
    """One register row per standardised name pair, lowest id kept."""
    std = register.withColumns({"bezirk_std": norm_de("bezirk"), "ortsteil_std": norm_de("ortsteil")})
    w = Window.partitionBy("bezirk_std", "ortsteil_std")
    ranked = std.withColumn("_rn", F.row_number().over(w.orderBy("subdistrict_id")))
    ranked = ranked.withColumn("n_ids", F.count(F.lit(1)).over(w))
    return ranked.where("_rn = 1").select(
        "subdistrict_id", "district_id", "bezirk", "ortsteil", "ortsteil_alias",
        "bezirk_std", "ortsteil_std", "n_ids")


def unique_area_reference(spark: SparkSession, base: str) -> DataFrame:
    """Register rows deduplicated by standardised names, keeping the lowest id."""
    return unique_area_reference_df(Inputs(spark, base).area_register)


def area_register_clean(spark: SparkSession, base: str) -> DataFrame:
    """Id map with trimmed names and merge keys, one row per (id, area key)."""
    reg = Inputs(spark, base).area_register
    out = reg.select(
        "subdistrict_id", "district_id", strip_ws("bezirk").alias("bezirk"),
        strip_ws("ortsteil").alias("ortsteil"), "ortsteil_alias",
        merge_key("bezirk").alias("bezirk_norm"), merge_key("ortsteil").alias("ortsteil_norm"))
    w = Window.partitionBy("subdistrict_id", "ortsteil_norm").orderBy("subdistrict_id", "bezirk")
    return out.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def district_register_clean(spark: SparkSession, base: str) -> DataFrame:
    """Districts of the id map, one row per name whatever its case, padding or umlaut spelling.

    Spelling and id come from the register row with the smallest area id.
    """
    folded = F.lower(strip_ws("bezirk"))
    for letter, letters in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        folded = F.replace(folded, F.lit(letter), F.lit(letters))
    row = F.struct(strip_ws("bezirk").alias("bezirk"), F.col("district_id").cast("long").alias("district_id"))
    return (Inputs(spark, base).area_register.groupBy(folded.alias("bezirk_norm"))
            .agg(F.min_by(row, "subdistrict_id").alias("first")).select("bezirk_norm", "first.*"))


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
STREET_LOOKUP_SQL = Q.STREET_LOOKUP_BODY
POPULATION_PIVOT_SQL = Q.POPULATION_PIVOT_BODY
POPULATION_SHARES_SQL = Q.POPULATION_SHARES_FINAL
AREA_RENT_INCOME_SQL = Q.RENT_INCOME_BODY
AREA_MASTER_SQL = Q.AREA_MASTER_BODY
COERCE_INCOME_FIELDS_SQL = (
    f"SELECT {Q.trim_ws('plr')} AS plr, {Q.parse_decimal('full_time_employees')} AS full_time_employees, "
    "CASE WHEN isnan(median_income_eur) THEN NULL ELSE median_income_eur END AS median_income_eur, "
    f"full_time_employees IS NOT NULL AND ({Q.parse_decimal('full_time_employees')}) IS NULL "
    "AS bad_employees FROM plr_income")
SPELLING_NORM_DE_SQL = (
    f"SELECT subdistrict_id, {Q.norm_de('bezirk')} AS bezirk_std, {Q.norm_de('ortsteil')} AS ortsteil_std "
    "FROM area_register")
UNIQUE_AREA_REFERENCE_SQL = f"""
SELECT subdistrict_id, district_id, bezirk, ortsteil, ortsteil_alias, bezirk_std, ortsteil_std, n_ids
FROM (SELECT *, row_number() OVER (PARTITION BY bezirk_std, ortsteil_std ORDER BY subdistrict_id) AS rn,
             count(*) OVER (PARTITION BY bezirk_std, ortsteil_std) AS n_ids
      FROM (SELECT *, {Q.norm_de('bezirk')} AS bezirk_std, {Q.norm_de('ortsteil')} AS ortsteil_std
            FROM area_register))
WHERE rn = 1"""
AREA_NAME_KEYS_SQL = f"""
SELECT raw, {Q.merge_key('raw')} AS key, CAST(count(DISTINCT src) AS INTEGER) AS n_sources
FROM (SELECT ortsteil AS raw, 1 AS src FROM population_cube
      UNION ALL SELECT stadtteil, 2 FROM street_directory
      UNION ALL SELECT ortsteil, 3 FROM area_register) WHERE raw IS NOT NULL GROUP BY raw"""
AREA_SLUGS_SQL = f"""
SELECT name, {Q.slug_norm('name')} AS norm, translate({Q.slug_norm('name')}, ' _', '--') AS slug
FROM (SELECT properties.OTEIL AS name FROM boundaries UNION SELECT ortsteil FROM area_register)
WHERE name IS NOT NULL"""
AREA_REGISTER_CLEAN_SQL = f"""
SELECT subdistrict_id, district_id, bezirk, ortsteil, ortsteil_alias, bezirk_norm, ortsteil_norm
FROM (SELECT *, row_number() OVER (PARTITION BY subdistrict_id, ortsteil_norm
                                   ORDER BY subdistrict_id, bezirk) AS rn
      FROM (SELECT subdistrict_id, district_id, {Q.trim_ws('bezirk')} AS bezirk,
                   {Q.trim_ws('ortsteil')} AS ortsteil, ortsteil_alias,
                   {Q.merge_key('bezirk')} AS bezirk_norm, {Q.merge_key('ortsteil')} AS ortsteil_norm
            FROM area_register))
WHERE rn = 1"""
