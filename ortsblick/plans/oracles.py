"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each statement runs over the raw tables registered as views under their own
names and returns exactly what the job of the same name returns.  The SQL
itself lives beside each job; this module only collects it.
"""

from __future__ import annotations

from ortsblick.plans import (affordability, areas, districts, features, quality, recommend,
                             spatial)

ORACLE_SQL: dict[str, str] = {
    "distinct_text_values": quality.DISTINCT_TEXT_VALUES_SQL,
    "street_lookup": areas.STREET_LOOKUP_SQL,
    "population_pivot": areas.POPULATION_PIVOT_SQL,
    "population_shares": areas.POPULATION_SHARES_SQL,
    "area_rent_income": areas.AREA_RENT_INCOME_SQL,
    "area_master_build": areas.AREA_MASTER_SQL,
    "coerce_income_fields": areas.COERCE_INCOME_FIELDS_SQL,
    "spelling_norm_de": areas.SPELLING_NORM_DE_SQL,
    "unique_area_reference": areas.UNIQUE_AREA_REFERENCE_SQL,
    "area_name_keys": areas.AREA_NAME_KEYS_SQL,
    "rent_per_m2_by_area": affordability.RENT_PER_M2_SQL,
    "area_affordability": affordability.AREA_AFFORDABILITY_SQL,
    "area_scores": affordability.AREA_SCORES_SQL,
    "top_affordable_areas": affordability.TOP_AFFORDABLE_AREAS_SQL,
    "district_name_canonical": districts.DISTRICT_NAME_CANONICAL_SQL,
    "indicator_headers_standardized": districts.INDICATOR_HEADERS_SQL,
    "promote_numeric_values": districts.PROMOTE_NUMERIC_SQL,
    "household_sizes": recommend.HOUSEHOLD_SIZES_SQL,
    "duplicate_key_report": quality.DUPLICATE_KEY_REPORT_SQL,
    "population_sanity": features.POPULATION_SANITY_SQL,
    "area_category_counts": features.AREA_CATEGORY_COUNTS_SQL,
    "top_areas_by_population": features.TOP_AREAS_BY_POPULATION_SQL,
    "area_features": features.AREA_FEATURES_SQL,
    "top_areas_by_amenity_richness": features.TOP_AREAS_BY_AMENITY_RICHNESS_SQL,
    "feature_describe": quality.FEATURE_DESCRIBE_SQL,
    "linear_trend": quality.LINEAR_TREND_SQL,
    "boundaries_in_register": spatial.BOUNDARIES_IN_REGISTER_SQL,
    "boundary_register_mismatch": spatial.BOUNDARY_REGISTER_MISMATCH_SQL,
    "area_slugs": areas.AREA_SLUGS_SQL,
    "area_register_clean": areas.AREA_REGISTER_CLEAN_SQL,
    "missing_value_report": quality.MISSING_VALUE_REPORT_SQL,
    "string_value_samples": quality.STRING_VALUE_SAMPLES_SQL,
    "pearson_matrix": quality.PEARSON_MATRIX_SQL,
    "histogram_bins": quality.HISTOGRAM_BINS_SQL,
}
