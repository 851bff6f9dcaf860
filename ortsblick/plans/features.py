"""Feature jobs over the final area master: sanity, engineered features,
themed rates, age buckets, category counts and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.functions.numbers import row_sum, safe_div
from ortsblick.operators.areas import BAND_COLUMNS, BAND_PREFIX
from ortsblick.operators.poi import POI_COLUMNS
from ortsblick.operators.stats import to_long, with_rank
from ortsblick.plans.areas import final_area_master
from ortsblick.plans import sqlparts as Q
from ortsblick.plans.poi import poi_rates_per_1k

KEYS = ["bezirk", "ortsteil"]
CLASS_COL = "subdistrict_avg_mietspiegel_classification"
INCOME_COL = "subdistrict_avg_median_income_eur"
EMPLOYEES_COL = "subdistrict_total_full_time_employees"

FEATURE_COLUMNS = ["age_std_dev", "total_pois", "green_poi_total", "green_poi_ratio",
                   "food_drink_total", "food_drink_density", "education_total",
                   "education_density", "rent_to_income_ratio", "employment_rate"]

# Themes of POI columns, matched by substring of the column name.
THEMES: dict[str, list[str]] = {
    "daily_needs": ["supermarket", "convenience", "kiosk", "greengrocer"],
    "food_drink": ["restaurant", "cafes", "bar"],
    "nightlife": ["nightclub"],
    "education": ["schools", "childcare"],
    "health": ["medical"],
    "parks": ["garden", "greenfield", "playground", "parking", "dog_park"],
    "sport": ["fitness_station", "pitch"],
    "culture": ["theatre", "books"],
}

# Age buckets over the five-year bands (labels use en dashes).
AGE_BUCKETS: list[tuple[str, list[str]]] = [
    ("0–14", ["0_5", "5_10", "10_15"]),
    ("15–24", ["15_20", "20_25"]),
    ("25–39", ["25_30", "30_35", "35_40"]),
    ("40–54", ["40_45", "45_50", "50_55"]),
    ("55–64", ["55_60", "60_65"]),
    ("65–79", ["65_70", "70_75", "75_80"]),
    ("80+", ["80_85", "85_90", "90_95", "95_plus"]),
]


def population_sanity(spark: SparkSession, base: str) -> DataFrame:
    """Total population against the sum of the age bands, per area."""
    m = final_area_master(spark, base)
    s = row_sum(BAND_COLUMNS, skip_nulls=True).cast("double")
    return m.select(*KEYS, "total_population", s.alias("age_group_sum"),
                    (F.col("total_population") - s).alias("pop_diff"))


def sample_std_of(cols: list[str]) -> Column:
    """Row-wise sample standard deviation of the non-null values (NULL if < 2)."""
    vals = F.filter(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    n = F.size(vals).cast("double")
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def add_area_features(m: DataFrame) -> DataFrame:
    """The ten modelling features (NULL where a denominator is 0 or NULL)."""
    pop = F.col("total_population")

    def total(cols):
        acc = F.lit(0.0)
        for c in cols:
            acc = acc + F.col(c).cast("double")
        return acc

    out = m.withColumns({
        "age_std_dev": sample_std_of(BAND_COLUMNS),
        "total_pois": total(POI_COLUMNS),
        "green_poi_total": total(["green_space", "garden", "nature_reserve"]),
        "food_drink_total": total(["restaurant", "cafes", "bar", "nightclub"]),
        "education_total": total(["schools"]),
    })
    return out.withColumns({
        "green_poi_ratio": safe_div("green_poi_total", "total_pois"),
        "food_drink_density": safe_div(F.col("food_drink_total") * 1000, pop),
        "education_density": safe_div(F.col("education_total") * 1000, pop),
        "rent_to_income_ratio": safe_div(CLASS_COL, INCOME_COL),
        "employment_rate": safe_div(EMPLOYEES_COL, pop),
    })


def master_with_features(spark: SparkSession, base: str) -> DataFrame:
    return add_area_features(final_area_master(spark, base))


def area_features(spark: SparkSession, base: str) -> DataFrame:
    """Ten engineered modelling features per area."""
    return master_with_features(spark, base).select(*KEYS, *FEATURE_COLUMNS)


def theme_columns(keywords: list[str], columns: list[str] = POI_COLUMNS) -> list[str]:
    return [c for c in columns if any(k in c for k in keywords)]


def themed_rates(spark: SparkSession, base: str) -> DataFrame:
    """Themed POI rates and context measures in long form, informative ones only.

    A feature is kept when it has at least two distinct non-null values over
    all areas; that test is one small aggregate joined back by feature name.
    """
    m = final_area_master(spark, base)
    pop = F.col("total_population")
    feats = {}
    for theme, kws in THEMES.items():
        acc = F.lit(0.0)
        for c in theme_columns(kws):
            acc = acc + F.col(c).cast("double")
        feats[f"poi_{theme}_per1k"] = safe_div(acc * 1000, pop)
    feats["mietspiegel_class"] = F.col(CLASS_COL).cast("double")
    feats["median_income_eur"] = F.col(INCOME_COL).cast("double")
    feats["employees_per1k"] = safe_div(F.col(EMPLOYEES_COL) * 1000, pop)
    wide = m.select(*KEYS, *[v.alias(k) for k, v in feats.items()])
    long = to_long(wide, KEYS, list(feats), "feature", "value")
    informative = (long.groupBy("feature").agg(F.count_distinct("value").alias("_nd"))
                   .where("_nd >= 2").select("feature"))
    return long.join(F.broadcast(informative), "feature", "left_semi").select(
        *KEYS, "feature", "value")


def age_bucket_shares(spark: SparkSession, base: str, top_n: int = 20) -> DataFrame:
    """Seven age-bucket shares of the most populous areas, ranked by youth."""
    m = final_area_master(spark, base).where(F.col("total_population") > 0)
    top = m.orderBy(F.col("total_population").desc(), *KEYS).limit(top_n)
    pop = F.col("total_population")
    shares = {}
    for label, bands in AGE_BUCKETS:
        shares[label] = safe_div(row_sum([BAND_PREFIX + b for b in bands], True), pop)
    wide = top.select(*KEYS, *[v.alias(k) for k, v in shares.items()])
    young = F.col(AGE_BUCKETS[0][0]) + F.col(AGE_BUCKETS[1][0])
    ranked = with_rank(wide, [young.desc(), F.col("bezirk"), F.col("ortsteil")])
    long = ranked.unpivot(KEYS + ["rank"], [lbl for lbl, _ in AGE_BUCKETS], "bucket", "share")
    return long.select(*KEYS, "bucket", "share", "rank")


def area_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Areas per affordability category, most frequent first."""
    m = final_area_master(spark, base)
    c = m.groupBy("classification_category").agg(F.count(F.lit(1)).alias("n"))
    return with_rank(c, [F.col("n").desc(), F.col("classification_category").asc_nulls_last()])


def top_areas_by_population(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    """The most populous areas."""
    m = final_area_master(spark, base)
    order = [F.col("total_population").desc_nulls_last(), F.col("bezirk"), F.col("ortsteil")]
    top = m.orderBy(*order).limit(n).select(*KEYS, "total_population")
    return with_rank(top, order).select("rank", *KEYS, "total_population")


def top_areas_by_amenity_richness(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The areas richest in amenities per resident."""
    r = poi_rates_per_1k(spark, base)
    order = [F.col("amenity_richness").desc_nulls_last(), F.col("bezirk"), F.col("ortsteil")]
    top = r.orderBy(*order).limit(n).select(*KEYS, "amenity_richness")
    return with_rank(top, order).select("rank", *KEYS, "amenity_richness")


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
_BAND_SUM = " + ".join(f"coalesce({c}, 0)" for c in BAND_COLUMNS)
POPULATION_SANITY_SQL = (
    f"SELECT bezirk, ortsteil, total_population, CAST({_BAND_SUM} AS DOUBLE) AS age_group_sum, "
    f"total_population - ({_BAND_SUM}) AS pop_diff FROM ({Q.FINAL_MASTER_BODY})")
AREA_CATEGORY_COUNTS_SQL = f"""
SELECT classification_category, n,
       CAST(row_number() OVER (ORDER BY n DESC, classification_category ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT classification_category, count(*) AS n FROM ({Q.FINAL_MASTER_BODY})
      GROUP BY classification_category)"""
TOP_AREAS_BY_POPULATION_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, bezirk, ortsteil, total_population
FROM (SELECT *, row_number() OVER (ORDER BY total_population DESC NULLS LAST, bezirk, ortsteil) AS rank
      FROM ({Q.FINAL_MASTER_BODY})) WHERE rank <= 15"""
AREA_FEATURES_SQL = Q.AREA_FEATURES_BODY
TOP_AREAS_BY_AMENITY_RICHNESS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, bezirk, ortsteil, amenity_richness
FROM (SELECT *, row_number() OVER (ORDER BY amenity_richness DESC NULLS LAST, bezirk, ortsteil) AS rank
      FROM ({Q.POI_RATES_BODY})) WHERE rank <= 10"""
