"""Affordability against a household's own income, and summaries per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.functions.numbers import nan_to_null
from ortsblick.functions.rent import interpolate_rent
from ortsblick.operators import affordability as R
from ortsblick.operators.ordering import running_total
from ortsblick.plans.affordability import affordability_frame
from ortsblick.plans.areas import final_area_master
from ortsblick.plans.recommend import distinct_requests, sizes_of
from ortsblick.session import checkpoint_root

# Share of income that rent takes, up to which an area is comfortable or a stretch.
COMFORTABLE, STRETCH = 0.30, 0.40
# Ratios this close above a limit still count as within it.
TOLERANCE = 1e-9


def areas_within_limits(requests: DataFrame, rents: DataFrame) -> DataFrame:
    """How many areas each household can afford, by share of its income.

    ``requests`` holds request_id, priced_m2, income and threshold; ``rents``
    one ``rent_per_m2`` per area.  A limit on the ratio is a limit on the rent
    per m², so each count is one lookup in the running number of areas by
    rent; no household meets every area.  Without a positive income all counts
    are NULL.
    """
    checkpoint_root(requests.sparkSession)
    by_rent = rents.where("rent_per_m2 IS NOT NULL").groupBy(F.col("rent_per_m2").alias("rent")) \
        .agg(F.count(F.lit(1)).alias("areas")).checkpoint()
    n, lowest, highest = by_rent.agg(F.coalesce(F.sum("areas"), F.lit(0)), F.min("rent"), F.max("rent")).first()

    size, income = F.col("priced_m2").cast("double"), nan_to_null("income")
    limits = requests.select("request_id", size.alias("size"), F.when(income > 0, income).alias("income"), F.explode(
        F.create_map(F.lit("comfortable"), F.lit(COMFORTABLE), F.lit("stretch"), F.lit(STRETCH),
                     F.lit("own"), F.col("threshold"))).alias("band", "ratio"))
    limits = limits.withColumn("ratio", F.col("ratio") + TOLERANCE) \
        .withColumn("rent", F.try_divide(F.col("ratio") * F.col("income"), F.col("size")))
    marks = by_rent.unionByName(limits.where("rent IS NOT NULL").select("rent", F.lit(0).cast("long").alias("areas")).distinct())
    up_to = running_total(marks.groupBy("rent").agg(F.sum("areas").alias("areas")), ["rent"], "areas", "cheaper")

    # A size of 0 costs nothing anywhere; a negative one turns the order of the ratios round.
    within = F.when(F.col("income").isNull(), None).when(F.col("size") > 0, F.col("cheaper")) \
        .when(F.col("size") < 0, F.lit(n) - F.col("cheaper")).when(F.col("ratio") >= 0, F.lit(n)).otherwise(F.lit(0))
    counted = limits.join(up_to.select("rent", "cheaper"), "rent", "left").withColumn("within", within.cast("long"))

    def upto(band: str):
        return F.max(F.when(F.col("band") == band, F.col("within")))

    cheapest = F.when(F.col("size") >= 0, F.lit(lowest)).otherwise(F.lit(highest)).cast("double")
    return counted.groupBy("request_id").agg(
        upto("comfortable").alias("comfortable_areas"),
        (upto("stretch") - upto("comfortable")).alias("stretch_areas"),
        (F.lit(n) - upto("stretch")).cast("long").alias("tight_areas"),
        upto("own").alias("affordable_areas"),
        F.max(F.try_divide(cheapest * F.col("size"), F.col("income"))).alias("lowest_ratio"))


def household_income_affordability(spark: SparkSession, base: str) -> DataFrame:
    """Number of comfortable, stretched and tight areas for every household request."""
    rents = final_area_master(spark, base).select(interpolate_rent(R.CLASS_COL).alias("rent_per_m2"))
    return areas_within_limits(sizes_of(distinct_requests(spark, base)), rents)


def district_recommendations(spark: SparkSession, base: str, income: float = 3500.0, size_m2: float = 60,
                             threshold: float = 0.30, k: int = 5) -> DataFrame:
    """The ``k`` best areas of every district for one household's income and flat size.

    Each district falls back to its own first non-empty tier, whatever the
    others offer.
    """
    m = final_area_master(spark, base).withColumn("_income", F.lit(float(income)))
    a = R.add_affordability(m, size_m2, threshold, income_col="_income")
    scored = a.withColumns({
        "score": R.score_expr(F.col("rent_to_income"), R.amenity_sum(present=m.columns)),
        "level": R.tier_level(F.lit(True), F.col("affordable"), F.col("rent_to_income"), F.lit(True))})
    return R.top_in_first_tier(scored, k, within=["bezirk"]).select(
        "bezirk", F.col("rank").cast("int").alias("rank"), "ortsteil", "est_monthly_rent", "rent_to_income", "score",
        R.tier_note(F.col("level")).alias("note"))


def district_affordability_summary(spark: SparkSession, base: str) -> DataFrame:
    """Residents per district by how much of the area's income its rent takes."""
    ratio, people = F.col("rent_to_income"), F.coalesce(F.col("total_population").cast("long"), F.lit(0))
    band = F.when(ratio <= COMFORTABLE, "comfortable").when(ratio <= STRETCH, "stretch").when(ratio > STRETCH, "tight") \
        .otherwise("unknown")
    areas = affordability_frame(spark, base).select("bezirk", ratio, people.alias("people"), band.alias("band"))
    known = F.when(ratio.isNotNull(), F.col("people"))
    return areas.groupBy("bezirk").agg(
        F.count(F.lit(1)).alias("n_areas"), F.sum("people").alias("total_population"),
        *[F.sum(F.when(F.col("band") == b, F.col("people")).otherwise(0)).alias(f"{b}_population")
          for b in ("comfortable", "stretch", "tight", "unknown")],
        F.try_divide(F.sum(ratio * known), F.sum(known)).alias("mean_rent_to_income"))
