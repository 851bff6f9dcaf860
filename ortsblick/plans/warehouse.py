"""Star schema: dimensions and district and area facts.

Every table is fully rewritten on refresh and laid out by its key (range
partitioned and sorted), so filters on ids skip files through Parquet
statistics.  Id lookups join on normalised names; the id side is small and
distinct per key, so joins never fan out beyond the documented cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.functions.keys import district_base_key, norm_de, pad_id, title_case
from ortsblick.operators.areas import AGE_GROUPS, BAND_COLUMNS, BAND_PREFIX
from ortsblick.operators.poi import POI_COLUMNS
from ortsblick.plans.areas import final_area_master, unique_area_reference_df
from ortsblick.plans.districts import district_master, tourism_with_changes
from ortsblick.session import checkpoint_root, output_root
from ortsblick.sources.store import publish, publish_and_read
from ortsblick.sources.tables import Inputs


SNAPSHOT_YEAR = 2024
AGE_BAND_SCHEMA = T.StructType([
    T.StructField("age_band_id", T.LongType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("lower_age", T.LongType(), False),
    T.StructField("upper_age", T.LongType(), False),
])
OPEN_BAND_UPPER = 200


def age_band_rows() -> list[tuple[int, str, int, int]]:
    """The twenty age bands: id, label, lower and upper age (last band to 200)."""
    rows = []
    for i, (_, label) in enumerate(AGE_GROUPS):
        lower = 5 * i
        upper = lower + 5 if i < len(AGE_GROUPS) - 1 else OPEN_BAND_UPPER
        rows.append((i + 1, label, lower, upper))
    return rows


def age_band_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(age_band_rows(), AGE_BAND_SCHEMA)


def age_band_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Publish the age-band dimension, and the cube's age groups that match no band as a table of their own."""
    cube = Inputs(spark, base).population_cube
    known = [g for g, _ in AGE_GROUPS]
    unknown = (cube.select("age_group").where(F.col("age_group").isNotNull()
                                              & ~F.col("age_group").isin(known))
               .distinct())
    publish(unknown, output_root(spark), "age_groups_without_band")
    return publish_and_read(age_band_frame(spark), output_root(spark), "dim_age_band")


def subdistrict_dimension_df(spark: SparkSession, base: str) -> DataFrame:
    reg = Inputs(spark, base).area_register
    return reg.select(pad_id("subdistrict_id", 3).alias("subdistrict_id"),
                      pad_id("district_id", 2).alias("district_id"),
                      title_case("ortsteil").alias("subdistrict_name")).distinct()


def subdistrict_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Area dimension with padded ids and title-cased names; published."""
    return publish_and_read(subdistrict_dimension_df(spark, base), output_root(spark),
                            "dim_subdistrict", cluster_by=["subdistrict_id"])


def district_dimension_df(spark: SparkSession, base: str) -> DataFrame:
    reg = Inputs(spark, base).area_register.where(F.col("district_id").isNotNull())
    return reg.select(pad_id("district_id", 2).alias("district_id"),
                      title_case("bezirk").alias("district_name")).distinct()


def district_dimension(spark: SparkSession, base: str) -> DataFrame:
    """District dimension with padded ids and title-cased names; published."""
    return publish_and_read(district_dimension_df(spark, base), output_root(spark),
                            "dim_district", cluster_by=["district_id"])


def district_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (district_id, district key) of the register."""
    reg = Inputs(spark, base).area_register.where(F.col("district_id").isNotNull())
    return reg.select("district_id", district_base_key("bezirk").alias("bezirk")).distinct()


def district_tourism_fact_df(spark: SparkSession, base: str,
                             tourism: DataFrame | None = None) -> DataFrame:
    t = (tourism if tourism is not None else tourism_with_changes(spark, base)) \
        .where(F.col("year") == SNAPSHOT_YEAR)
    j = t.join(district_ids(spark, base), "bezirk")
    return j.select(
        pad_id("district_id", 2).alias("district_id"), F.lit(SNAPSHOT_YEAR).alias("year"),
        F.round("guests").cast("long").alias("guests"),
        F.round("overnight_stays").cast("long").alias("overnight_stays"),
        F.col("change_pct").alias("yoy_change_pct"))


def district_tourism_fact(spark: SparkSession, base: str) -> DataFrame:
    """Tourism fact per district id for the snapshot year; published."""
    return publish_and_read(district_tourism_fact_df(spark, base), output_root(spark),
                            "fact_district_tourism", cluster_by=["district_id"])


def district_indicator_fact_df(spark: SparkSession, base: str,
                               master: DataFrame | None = None) -> DataFrame:
    m = (master if master is not None else district_master(spark, base)).where(~F.col("source").isin("tourism_totals", "tourism_changes"))
    j = m.join(district_ids(spark, base), "bezirk")
    return j.select(pad_id("district_id", 2).alias("district_id"),
                    F.lit(SNAPSHOT_YEAR).alias("year"), "source", "indicator", "value")


def district_indicator_fact(spark: SparkSession, base: str) -> DataFrame:
    """Long district indicator fact per district id; published."""
    return publish_and_read(district_indicator_fact_df(spark, base), output_root(spark),
                            "fact_district_indicator", cluster_by=["district_id"])


def master_with_ids(spark: SparkSession, base: str) -> DataFrame:
    """Final master rows with the register id of their standardised names."""
    ref = unique_area_reference_df(Inputs(spark, base).area_register).select(
        "subdistrict_id", "bezirk_std", "ortsteil_std")
    m = final_area_master(spark, base).withColumns({
        "bezirk_std": norm_de("bezirk"), "ortsteil_std": norm_de("ortsteil")})
    j = m.join(ref, ["bezirk_std", "ortsteil_std"])
    return j.withColumn("subdistrict_id", pad_id("subdistrict_id", 3))


def area_demographics_fact_df(spark: SparkSession, base: str,
                              with_ids: DataFrame | None = None) -> DataFrame:
    m = with_ids if with_ids is not None else master_with_ids(spark, base)
    total, youth, senior = (F.col("total_population"), F.col("subdistrict_youth_population"),
                            F.col("subdistrict_senior_population"))
    return m.select(
        "subdistrict_id", F.lit(SNAPSHOT_YEAR).alias("year"),
        total.cast("long").alias("population_total"),
        F.col("subdistrict_female_population").cast("long").alias("population_female"),
        F.col("subdistrict_male_population").cast("long").alias("population_male"),
        youth.cast("long").alias("youth_population"),
        (F.coalesce(total, F.lit(0)) - F.coalesce(youth, F.lit(0.0))
         - F.coalesce(senior, F.lit(0.0))).cast("long").alias("middle_age_population"),
        senior.cast("long").alias("senior_population"))


def area_demographics_fact(spark: SparkSession, base: str) -> DataFrame:
    """Population totals per area id; published."""
    return publish_and_read(area_demographics_fact_df(spark, base), output_root(spark),
                            "fact_area_demographics", cluster_by=["subdistrict_id"])


def area_age_fact_df(spark: SparkSession, base: str,
                     with_ids: DataFrame | None = None) -> DataFrame:
    m = (with_ids if with_ids is not None else master_with_ids(spark, base)) \
        .select("subdistrict_id", *BAND_COLUMNS)
    long = m.unpivot("subdistrict_id", BAND_COLUMNS, "band", "population")
    return long.where(F.col("population").isNotNull()).select(
        "subdistrict_id", F.lit(SNAPSHOT_YEAR).alias("year"),
        F.expr(f"substring(band, {len(BAND_PREFIX) + 1})").alias("age_band_label"),
        F.col("population").cast("long").alias("population"))


def area_age_fact(spark: SparkSession, base: str) -> DataFrame:
    """Long age-band population per area id; published."""
    return publish_and_read(area_age_fact_df(spark, base), output_root(spark),
                            "fact_area_age", cluster_by=["subdistrict_id", "age_band_label"])


def area_age_group_fact_df(spark: SparkSession, base: str,
                           age_fact: DataFrame | None = None) -> DataFrame:
    bands = F.broadcast(age_band_frame(spark).select("age_band_id", F.col("label").alias("age_band_label")))
    facts = age_fact if age_fact is not None else area_age_fact_df(spark, base)
    return facts.join(bands, "age_band_label").select(
        "subdistrict_id", "age_band_id", "population")


def area_age_group_fact(spark: SparkSession, base: str) -> DataFrame:
    """Age fact keyed by the age-band dimension id; published."""
    return publish_and_read(area_age_group_fact_df(spark, base), output_root(spark),
                            "fact_area_age_group", cluster_by=["subdistrict_id", "age_band_id"])


def area_poi_fact_df(spark: SparkSession, base: str,
                     with_ids: DataFrame | None = None) -> DataFrame:
    m = (with_ids if with_ids is not None else master_with_ids(spark, base)) \
        .select("subdistrict_id", *POI_COLUMNS)
    long = m.unpivot("subdistrict_id", POI_COLUMNS, "poi_name", "poi_count")
    return long.where(F.col("poi_count").isNotNull()).select(
        "subdistrict_id", F.lit(SNAPSHOT_YEAR).alias("year"), "poi_name",
        F.col("poi_count").cast("long").alias("poi_count"))


def area_poi_fact(spark: SparkSession, base: str) -> DataFrame:
    """Long POI counts per area id; published."""
    return publish_and_read(area_poi_fact_df(spark, base), output_root(spark),
                            "fact_area_poi", cluster_by=["subdistrict_id", "poi_name"], interleave=True)


def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite every dimension and fact; returns (table, rows) of the new runs.

    The shared inputs (area master with ids, district master, tourism) are
    computed once and checkpointed, so the map features and sheets are read
    and aggregated once per refresh instead of once per fact.
    """
    checkpoint_root(spark)
    root = output_root(spark)
    with_ids = master_with_ids(spark, base).checkpoint()
    dmaster = district_master(spark, base).checkpoint()
    tourism = tourism_with_changes(spark, base).checkpoint()
    age = publish_and_read(area_age_fact_df(spark, base, with_ids), root, "fact_area_age",
                           cluster_by=["subdistrict_id", "age_band_label"])
    tables = {
        "age_band_dimension": age_band_dimension(spark, base),
        "subdistrict_dimension": subdistrict_dimension(spark, base),
        "district_dimension": district_dimension(spark, base),
        "district_tourism_fact": publish_and_read(
            district_tourism_fact_df(spark, base, tourism), root, "fact_district_tourism",
            cluster_by=["district_id"]),
        "district_indicator_fact": publish_and_read(
            district_indicator_fact_df(spark, base, dmaster), root, "fact_district_indicator",
            cluster_by=["district_id"]),
        "area_demographics_fact": publish_and_read(
            area_demographics_fact_df(spark, base, with_ids), root, "fact_area_demographics",
            cluster_by=["subdistrict_id"]),
        "area_age_fact": age,
        "area_age_group_fact": publish_and_read(
            area_age_group_fact_df(spark, base, age), root, "fact_area_age_group",
            cluster_by=["subdistrict_id", "age_band_id"]),
        "area_poi_fact": publish_and_read(
            area_poi_fact_df(spark, base, with_ids), root, "fact_area_poi",
            cluster_by=["subdistrict_id", "poi_name"], interleave=True),
    }
    parts = [df.groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
