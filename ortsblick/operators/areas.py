"""Area master operators: population pivot and shares, street lookup, rent and
income per area, and the area master join.

All aggregations are hash aggregations keyed by area, so each one runs as a
partial (map-side) aggregate followed by one shuffle of already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ortsblick.functions.keys import merge_key, trim_lower
from ortsblick.functions.numbers import nan_to_null, nz, parse_decimal, safe_div, sum_non_null_or_null

BAND_PREFIX = "subdistrict_population_age_"
# Age groups of the population cube and their band labels: 00_05 ... 90_95 in
# five-year steps, then the open band '95 und älter'.
AGE_GROUPS: list[tuple[str, str]] = (
    [(f"{5 * i:02d}_{5 * i + 5:02d}", f"{5 * i}_{5 * i + 5}") for i in range(19)]
    + [("95 und älter", "95_plus")]
)
BAND_LABELS = [label for _, label in AGE_GROUPS]
BAND_COLUMNS = [BAND_PREFIX + label for label in BAND_LABELS]
YOUTH_BANDS = BAND_COLUMNS[:4]          # 0 to 20
SENIOR_BANDS = BAND_COLUMNS[13:]        # 65 and older

POPULATION_COLUMNS = BAND_COLUMNS + [
    "subdistrict_male_population", "subdistrict_female_population", "total_population",
    "subdistrict_youth_population", "subdistrict_senior_population",
    "subdistrict_youth_share", "subdistrict_senior_share", "subdistrict_middle_age_population",
]
RENT_INCOME_COLUMNS = [
    "subdistrict_avg_mietspiegel_classification", "n_rent_rows",
    "subdistrict_total_full_time_employees", "subdistrict_avg_median_income_eur",
]

# Rent-index class words and their numeric class.
RENT_CLASS_WORDS = {"einfach": 1.0, "mittel": 2.0, "gut": 3.0}
# Cuts of the mean rent class into affordability categories.
CATEGORY_CUTS = (1.5, 2.5)


def population_pivot(population_cube: DataFrame) -> DataFrame:
    """One row per area with 20 age-band sums and the two sex sums.

    Every input row counts (repeats included).  A cell with no non-null
    frequency stays NULL.  One aggregation with conditional sums; no pivot
    discovery job and no join.
    """
    freq = F.col("frequency")
    aggs = [F.sum(F.when(F.col("age_group") == g, freq)).cast("double").alias(BAND_PREFIX + lbl)
            for g, lbl in AGE_GROUPS]
    aggs += [F.sum(F.when(F.col("gender") == 1, freq)).cast("long").alias("subdistrict_male_population"),
             F.sum(F.when(F.col("gender") == 2, freq)).cast("long").alias("subdistrict_female_population")]
    return (population_cube
            .select(merge_key("bezirk").alias("bezirk"), merge_key("ortsteil").alias("ortsteil"),
                    "age_group", "gender", "frequency")
            .groupBy("bezirk", "ortsteil").agg(*aggs))


def population_shares(pivot: DataFrame) -> DataFrame:
    """Totals and youth, senior and middle-age shares of the pivoted population.

    ``subdistrict_middle_age_population`` is a share, as in the source tables.
    Shares are NULL when the total is 0.
    """
    total = (nz("subdistrict_male_population") + nz("subdistrict_female_population")).cast("long")
    youth = sum_non_null_or_null(YOUTH_BANDS)
    senior = sum_non_null_or_null(SENIOR_BANDS)
    out = pivot.withColumns({
        "total_population": total,
        "subdistrict_youth_population": youth,
        "subdistrict_senior_population": senior,
    })
    return out.withColumns({
        "subdistrict_youth_share": safe_div("subdistrict_youth_population", "total_population"),
        "subdistrict_senior_share": safe_div("subdistrict_senior_population", "total_population"),
        "subdistrict_middle_age_population": safe_div(
            F.col("total_population") - nz("subdistrict_youth_population")
            - nz("subdistrict_senior_population"), "total_population"),
    }).select("bezirk", "ortsteil", *POPULATION_COLUMNS)


def street_lookup(street_directory: DataFrame) -> DataFrame:
    """Distinct (street_name, bezirk, ortsteil), trimmed and lower-cased only."""
    return street_directory.select(
        trim_lower("strassenna").alias("street_name"),
        trim_lower("bezirk").alias("bezirk"),
        trim_lower("stadtteil").alias("ortsteil"),
    ).distinct()


def rent_class(c) -> F.Column:
    """einfach/mittel/gut (any case and padding) to 1/2/3, else NULL."""
    word = trim_lower(c)
    expr = F.when(F.lit(False), F.lit(None))
    for w, v in RENT_CLASS_WORDS.items():
        expr = expr.when(word == w, F.lit(v))
    return expr.otherwise(F.lit(None).cast("double"))


def area_rent_income(lookup: DataFrame, rent_index: DataFrame, plr_income: DataFrame) -> DataFrame:
    """Mean rent class, matched rent rows, employees and income per area.

    Rent rows match the lookup on (street, district); income rows match on the
    planning-area name as a street, in any district.  Both sides are reduced
    per street before the join, so the join carries one row per street instead
    of one per segment.  Each input row counts once per area it reaches.
    Missing income falls back to the mean income of the district's areas.
    """
    area_cols = [merge_key("bezirk").alias("bezirk_n"), merge_key("ortsteil").alias("ortsteil_n")]
    l_rent = lookup.select("street_name", F.col("bezirk").alias("district"), *area_cols).distinct()
    l_income = lookup.select("street_name", *area_cols).distinct()

    rent_by_street = (rent_index
                      .select(trim_lower("street_name").alias("street_name"),
                              trim_lower("district").alias("district"),
                              rent_class("classification").alias("cls"))
                      .groupBy("street_name", "district")
                      .agg(F.sum("cls").alias("cls_sum"), F.count("cls").alias("cls_n"),
                           F.count(F.lit(1)).alias("rows")))
    rent_area = (rent_by_street.join(l_rent, ["street_name", "district"])
                 .groupBy("bezirk_n", "ortsteil_n")
                 .agg(F.sum("cls_sum").alias("cls_sum"), F.sum("cls_n").alias("cls_n"),
                      F.sum("rows").alias("n_rent_rows")))

    income_by_street = (plr_income
                        .select(trim_lower("plr").alias("street_name"),
                                parse_decimal("full_time_employees").alias("emp"),
                                nan_to_null("median_income_eur").alias("inc"))
                        .groupBy("street_name")
                        .agg(F.sum("emp").alias("emp_sum"), F.sum("inc").alias("inc_sum"),
                             F.count("inc").alias("inc_n")))
    income_area = (income_by_street.join(l_income, "street_name")
                   .groupBy("bezirk_n", "ortsteil_n")
                   .agg(F.sum("emp_sum").alias("emp_sum"), F.sum("inc_sum").alias("inc_sum"),
                        F.sum("inc_n").alias("inc_n")))

    joined = rent_area.join(income_area, ["bezirk_n", "ortsteil_n"], "full")
    income = safe_div("inc_sum", "inc_n")
    district_mean = F.avg(income).over(Window.partitionBy("bezirk_n"))
    return joined.select(
        F.col("bezirk_n").alias("bezirk"), F.col("ortsteil_n").alias("ortsteil"),
        safe_div("cls_sum", "cls_n").alias("subdistrict_avg_mietspiegel_classification"),
        F.coalesce(F.col("n_rent_rows"), F.lit(0)).cast("long").alias("n_rent_rows"),
        F.col("emp_sum").cast("double").alias("subdistrict_total_full_time_employees"),
        F.coalesce(income, district_mean).alias("subdistrict_avg_median_income_eur"),
    )


def affordability_category(c, cuts=CATEGORY_CUTS) -> F.Column:
    """affordable / moderate / expensive from the mean rent class; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    lo, hi = cuts
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x < lo, "affordable").when(x < hi, "moderate").otherwise("expensive"))


def area_master(shares: DataFrame, rent_income: DataFrame) -> DataFrame:
    """Inner join of population and rent/income on the merge keys, plus category."""
    out = shares.join(rent_income, ["bezirk", "ortsteil"], "inner")
    return out.withColumn(
        "classification_category",
        affordability_category("subdistrict_avg_mietspiegel_classification"),
    ).select("bezirk", "ortsteil", *POPULATION_COLUMNS, *RENT_INCOME_COLUMNS,
             "classification_category")


def attach_poi_counts(master: DataFrame, counts: DataFrame, poi_columns: list[str]) -> DataFrame:
    """Left join the wide POI counts on the area name alone, zero-filling gaps."""
    c = counts.select(F.col("ortsteil").alias("_poi_key"), *poi_columns)
    out = master.join(c, master["ortsteil"] == c["_poi_key"], "left").drop("_poi_key")
    return out.withColumns({p: F.coalesce(F.col(p), F.lit(0)).cast("long") for p in poi_columns})


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key repeats; runs one small aggregation job."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"{what}: key {keys} is not unique")
