"""Affordability jobs over the final area master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.functions.rent import interpolate_rent
from ortsblick.operators import affordability as R
from ortsblick.plans import sqlparts as Q
from ortsblick.plans.areas import final_area_master

KEYS = ["bezirk", "ortsteil"]


def rent_per_m2_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Euros per m² of every area from its mean rent class."""
    m = final_area_master(spark, base)
    return m.select(*KEYS, F.col(R.CLASS_COL).alias("rent_class"),
                    interpolate_rent(R.CLASS_COL).alias("rent_per_m2"))


def affordability_frame(spark: SparkSession, base: str, size_m2=60, threshold=0.30) -> DataFrame:
    """Final master with the affordability columns and the amenity score."""
    m = R.add_affordability(final_area_master(spark, base), size_m2, threshold)
    return m.withColumn("score", R.score_expr(F.col("rent_to_income"), R.amenity_sum(present=m.columns)))


def area_affordability(spark: SparkSession, base: str) -> DataFrame:
    """Rent, ratio and affordable label per area for 60 m² at 30% of income."""
    return affordability_frame(spark, base).select(
        *KEYS, "rent_per_m2", "est_monthly_rent", "rent_to_income", "affordable")


def area_scores(spark: SparkSession, base: str) -> DataFrame:
    """Amenity-adjusted affordability score per area (lower is better)."""
    return affordability_frame(spark, base).select(*KEYS, "rent_to_income", "score")


def top_affordable_areas(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five best areas of the first non-empty affordability tier.

    Every area counts as preferred (no cluster choice), so the tiers are:
    affordable, then within each relaxed threshold, then any area.
    """
    a = affordability_frame(spark, base)
    level = R.tier_level(F.lit(True), F.col("affordable"), F.col("rent_to_income"), F.lit(True))
    scored = a.withColumn("level", level)
    top = R.top_in_first_tier(scored, k)
    return top.select(
        F.col("rank").cast("int").alias("rank"), *KEYS, "rent_per_m2", "est_monthly_rent",
        "rent_to_income", "score", R.tier_note(F.col("level")).alias("note"))


#: Conditions on the area table that people ask for most.
AREA_FILTERS = {
    "none": {},
    "moderate": {"classification_category": "moderate"},
    "no_nightlife": {"nightclub": 0, "bar": 0},
    "moderate_no_nightlife": {"classification_category": "moderate", "nightclub": 0, "bar": 0},
    "unknown_column": {"classification_category": "moderate", "balcony": "yes"},
}


def filtered_recommendations(spark: SparkSession, base: str, filters: dict[str, dict[str, object]] = AREA_FILTERS,
                             k: int = 5) -> DataFrame:
    """The five best areas that meet each set of conditions on columns of the area table."""
    areas = affordability_frame(spark, base)
    level = R.tier_level(F.lit(True), F.col("affordable"), F.col("rent_to_income"), F.lit(True))
    top = R.recommend_filtered(areas.withColumn("level", level), filters, k)
    return top.select("filter", F.col("rank").cast("int").alias("rank"), *KEYS, "rent_per_m2", "est_monthly_rent",
                      "rent_to_income", "score", R.tier_note(F.col("level")).alias("note"))


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
RENT_PER_M2_SQL = (f"SELECT bezirk, ortsteil, subdistrict_avg_mietspiegel_classification AS rent_class, "
                   f"{Q.rent_curve('subdistrict_avg_mietspiegel_classification')} AS rent_per_m2 "
                   f"FROM ({Q.FINAL_MASTER_BODY})")
AREA_AFFORDABILITY_SQL = (f"SELECT bezirk, ortsteil, rpm2 AS rent_per_m2, est AS est_monthly_rent, "
                          f"ratio AS rent_to_income, affordable FROM ({Q.AFFORDABILITY_BODY})")
AREA_SCORES_SQL = (f"SELECT bezirk, ortsteil, ratio AS rent_to_income, score "
                   f"FROM ({Q.AFFORDABILITY_BODY})")
TOP_AFFORDABLE_AREAS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN affordable THEN 1 WHEN ratio <= 0.32 THEN 2 WHEN ratio <= 0.35 THEN 3
                          WHEN ratio <= 0.40 THEN 4 ELSE 5 END AS level FROM ({Q.AFFORDABILITY_BODY})),
t AS (SELECT * FROM a WHERE level = (SELECT min(level) FROM a))
SELECT CAST(rank AS INTEGER) AS rank, bezirk, ortsteil, rpm2 AS rent_per_m2, est AS est_monthly_rent,
       ratio AS rent_to_income, score,
       CASE level WHEN 1 THEN 'exact_match' WHEN 2 THEN 'relaxed_threshold_0.32'
            WHEN 3 THEN 'relaxed_threshold_0.35' WHEN 4 THEN 'relaxed_threshold_0.40'
            ELSE 'no_affordable_in_cluster' END AS note
FROM (SELECT *, row_number() OVER (ORDER BY score ASC NULLS LAST, ratio ASC NULLS LAST, bezirk,
                                   ortsteil) AS rank FROM t)
WHERE rank <= 5"""
