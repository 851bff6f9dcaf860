"""Report jobs: exploration subsets, display tables, sort presets, facts and
header resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.functions.keys import pretty_name
from ortsblick.operators.ordering import global_row_number
from ortsblick.plans.areas import final_area_master
from ortsblick.session import output_root
from ortsblick.sources.store import publish_and_read

KEYS = ["bezirk", "ortsteil"]
CLASS_COL = "subdistrict_avg_mietspiegel_classification"
INCOME_COL = "subdistrict_avg_median_income_eur"
# Display names of the four segments.
CLUSTER_NAMES = {0: "Balanced", 1: "Vibrant", 2: "Affordable", 3: "Prestige"}


def stand_in_cluster(col: str = "ortsteil") -> Column:
    return (F.length(F.col(col)) % 4).cast("int")


def areas_in_clusters(spark: SparkSession, base: str, clusters=(1, 3),
                      area_name: str | None = None) -> DataFrame:
    """Areas in the chosen clusters (optionally one named area) and their choice order."""
    m = final_area_master(spark, base).withColumn("k4_cluster", stand_in_cluster())
    scope = m.where(F.col("k4_cluster").isin(list(clusters)))
    if area_name is not None:
        scope = scope.where(F.col("ortsteil") == area_name)
    scope = scope.select(*KEYS, "k4_cluster", "total_population", INCOME_COL, CLASS_COL)
    return global_row_number(scope, [F.col("ortsteil")], name="choice_rank", dense_on=["ortsteil"])


def spaced_thousands(x: Column) -> Column:
    """Integer with half-to-even rounding and spaces as thousands separators."""
    return F.replace(F.format_number(x.cast("double"), 0), F.lit(","), F.lit(" "))


def area_profile_report_df(spark: SparkSession, base: str) -> DataFrame:
    m = final_area_master(spark, base)
    names = F.create_map(*[x for k, v in CLUSTER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    income = F.col(INCOME_COL)
    rep = m.select(
        pretty_name("bezirk").alias("district"), pretty_name("ortsteil").alias("subdistrict"),
        F.try_element_at(names, stand_in_cluster()).alias("cluster"),
        F.when(income.isNull(), F.lit(None)).otherwise(
            F.concat(F.lit("€"), spaced_thousands(income))).alias("avg_median_income"),
        F.bround(F.col(CLASS_COL), 0).cast("long").alias("avg_mietspiegel_class"),
        spaced_thousands(F.col("cafes")).alias("cafes"),
        spaced_thousands(F.col("supermarket")).alias("supermarkets"),
        spaced_thousands(F.col("green_space")).alias("green_spaces"),
        spaced_thousands(F.col("schools")).alias("schools"),
        *KEYS)
    order = [F.col(c).asc_nulls_first() for c in ("cluster", "district", "subdistrict", "bezirk",
                                                  "ortsteil")]
    out = global_row_number(rep, order, name="row_no")
    return out.select("district", "subdistrict", "cluster", "avg_median_income",
                      "avg_mietspiegel_class", "cafes", "supermarkets", "green_spaces", "schools",
                      "row_no")


def area_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Display table of area profiles; published."""
    return publish_and_read(area_profile_report_df(spark, base), output_root(spark),
                            "area_profile_report", cluster_by=["row_no"])


def preset_rows(areas: DataFrame) -> DataFrame:
    """One row per area and sort preset, with a numeric and a text sort key; the areas are read once."""
    night = "nightclub" if "nightclub" in areas.columns else "bar"
    null_num = F.lit(None).cast("double")
    null_txt = F.lit(None).cast("string")
    presets = [
        ("district", null_num, F.lower(F.col("bezirk"))),
        ("most_green", -F.col("green_space").cast("double"), null_txt),
        ("most_schools", -F.col("schools").cast("double"), null_txt),
        ("most_night_life", -F.col(night).cast("double"), null_txt),
        ("most_affordable", F.bround(F.col(CLASS_COL), 0).cast("double"), null_txt),
    ]
    keys = [key for preset, num, txt in presets for key in (F.lit(preset), num, txt)]
    return areas.select(F.stack(F.lit(len(presets)), *keys).alias("preset", "_num", "_txt"), *KEYS)


def sorted_area_presets(spark: SparkSession, base: str) -> DataFrame:
    """Positions of every area under the five sort presets of the profile page.

    All presets are ranked together, numbered per preset with range-partitioned work.
    """
    m = final_area_master(spark, base)
    order = [F.col("_num").asc_nulls_last(), F.col("_txt").asc_nulls_last(), F.col("bezirk"),
             F.col("ortsteil")]
    out = global_row_number(preset_rows(m), order, group=["preset"], name="position")
    return out.select("preset", "position", *KEYS)
