"""Rent affordability, amenity score and tiered recommendation operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ortsblick.functions.numbers import safe_div
from ortsblick.functions.rent import interpolate_rent

CLASS_COL = "subdistrict_avg_mietspiegel_classification"
INCOME_COL = "subdistrict_avg_median_income_eur"
# Amenity counts that lower (improve) the score; 'restaurant' is deliberately
# not among them, matching the established scoring rule.
SCORE_AMENITIES = ["cafes", "supermarket", "green_space"]
SCORE_WEIGHT = 0.0005
RELAX_THRESHOLDS = (0.32, 0.35, 0.40)
# Notes of the recommendation tiers, in fallback order.
NOTE_EXACT = "exact_match"
NOTE_NO_AFFORDABLE = "no_affordable_in_cluster"
NOTE_OTHER_CLUSTERS = "affordable_other_clusters"
NOTE_CHEAPEST = "cheapest_overall"


def relax_note(t: float) -> str:
    return f"relaxed_threshold_{t:.2f}"


def add_affordability(df: DataFrame, size_m2=60, threshold=0.30,
                      class_col: str = CLASS_COL, income_col: str = INCOME_COL) -> DataFrame:
    """Add rent_per_m2, est_monthly_rent, rent_to_income and affordable.

    ``size_m2`` and ``threshold`` may be numbers or columns (per request).
    The ratio divides by the area's median income; it is NULL when the income
    is NULL or 0, and a NULL ratio is never affordable.
    """
    for c in (class_col, income_col):
        if c not in df.columns:
            raise KeyError(c)
    size = size_m2 if isinstance(size_m2, Column) else F.lit(float(size_m2))
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    rpm2 = interpolate_rent(class_col)
    out = df.withColumn("rent_per_m2", rpm2)
    out = out.withColumn("est_monthly_rent", F.col("rent_per_m2") * size.cast("double"))
    out = out.withColumn("rent_to_income", safe_div("est_monthly_rent", income_col))
    return out.withColumn("affordable", F.coalesce(F.col("rent_to_income") <= t, F.lit(False)))


def amenity_sum(amenities=SCORE_AMENITIES, present: list[str] | None = None) -> Column:
    cols = [c for c in amenities if present is None or c in present]
    acc = F.lit(0.0)
    for c in cols:
        acc = acc + F.coalesce(F.col(c), F.lit(0)).cast("double")
    return acc


def score_expr(ratio: Column, amen: Column) -> Column:
    """Lower is better: the ratio minus a small bonus per amenity."""
    return ratio - F.lit(SCORE_WEIGHT) * amen


def tier_level(preferred: Column, affordable: Column, ratio: Column, relax: Column,
               thresholds=RELAX_THRESHOLDS) -> Column:
    """First fallback tier a row belongs to (1 is best).

    Tiers: preferred and affordable; preferred within each relaxed threshold
    (only when ``relax``); preferred; affordable in another cluster; any row.
    The rows of the first non-empty tier are exactly those whose level equals
    the minimum level, so one aggregate picks the tier.
    """
    expr = F.when(preferred & affordable, F.lit(1))
    for i, t in enumerate(thresholds):
        expr = expr.when(relax & preferred & (ratio <= F.lit(t)), F.lit(2 + i))
    n = len(thresholds)
    return (expr.when(preferred, F.lit(2 + n))
            .when(affordable, F.lit(3 + n)).otherwise(F.lit(4 + n)))


def tier_note(level: Column, thresholds=RELAX_THRESHOLDS) -> Column:
    expr = F.when(level == 1, F.lit(NOTE_EXACT))
    for i, t in enumerate(thresholds):
        expr = expr.when(level == 2 + i, F.lit(relax_note(t)))
    n = len(thresholds)
    return (expr.when(level == 2 + n, F.lit(NOTE_NO_AFFORDABLE))
            .when(level == 3 + n, F.lit(NOTE_OTHER_CLUSTERS)).otherwise(F.lit(NOTE_CHEAPEST)))


def rank_order() -> list[Column]:
    """Order within a tier: score, then ratio (NULLs last), then the area key."""
    return [F.col("score").asc_nulls_last(), F.col("rent_to_income").asc_nulls_last(),
            F.col("bezirk").asc(), F.col("ortsteil").asc()]


def top_in_first_tier(scored: DataFrame, k: int, within: list[str] | None = None) -> DataFrame:
    """Top ``k`` rows of the first non-empty tier, in one pass.

    With ``within``, every group of those columns has its own first tier.  A
    top-k per tier (a window limited to ``k`` rows, applied map-side before
    the shuffle) leaves at most ``k`` rows per tier; the lowest tier among
    those few rows is the first non-empty one.  The input is read once.
    """
    within = within or []
    w = Window.partitionBy(*within, "level").orderBy(*rank_order())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    best = F.min("level").over(Window.partitionBy(*within or [F.lit(0)]))
    return top.withColumn("_best", best).where(F.col("level") == F.col("_best")).drop("_best")


def recommend_filtered(areas: DataFrame, filters: dict[str, dict[str, object]], k: int) -> DataFrame:
    """Top ``k`` of the first non-empty tier among the areas that meet each filter.

    ``areas`` has ``level``, ``score`` and ``rent_to_income``.  A filter maps columns to the
    values they must have; columns that don't exist are ignored, and null meets no
    condition.  Adds ``filter`` and ``rank``; a filter that no area meets gives no rows.
    """
    def met(conditions: dict[str, object]) -> Column:
        known = (F.col(c) == F.lit(v) for c, v in conditions.items() if c in areas.columns)
        return reduce(and_, known, F.lit(True))

    names = F.array_compact(F.array(*(F.when(met(conditions), F.lit(name)) for name, conditions in filters.items())))
    return top_in_first_tier(areas.withColumn("filter", F.explode(names)), k, within=["filter"])
