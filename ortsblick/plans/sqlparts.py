"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the jobs.

The reference SQL states what a job returns in plain SQL over the raw tables;
the test suite runs it next to the Spark job and compares the results.  These
helpers spell the common expressions (name keys, the rent curve, the area
master) once.
"""

from __future__ import annotations

from ortsblick.functions.rent import RENT_ANCHORS
from ortsblick.operators.areas import AGE_GROUPS, BAND_PREFIX
from ortsblick.operators.poi import POI_COLUMNS, TAG_COLUMNS, TAG_GROUPS


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def trim_lower(x: str) -> str:
    return f"lower({trim_ws(x)})"


def merge_key(x: str) -> str:
    return (f"replace(replace(replace(replace({trim_lower(x)}, 'ä', 'ae'), 'ö', 'oe'), "
            f"'ü', 'ue'), 'ß', 'ss')")


def norm_de(x: str) -> str:
    s = trim_ws(x)
    for a, b in [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("Ä", "ae"), ("Ö", "oe"), ("Ü", "ue"),
                 ("ß", "ss")]:
        s = f"replace({s}, '{a}', '{b}')"
    return rf"lower(regexp_replace({s}, '[\s\-_]+', ' ', 'g'))"


def dbl(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


def rent_curve(x: str) -> str:
    pts = sorted(RENT_ANCHORS)
    parts = [f"WHEN {x} IS NULL THEN NULL", f"WHEN {x} <= {dbl(pts[0][0])} THEN {dbl(pts[0][1])}"]
    for (x0, y0), (x1, y1) in zip(pts, pts[1:]):
        slope = (y1 - y0) / (x1 - x0)
        parts.append(f"WHEN {x} <= {dbl(x1)} THEN {dbl(y0)} + ({x} - {dbl(x0)}) * {dbl(slope)}")
    return "CASE " + " ".join(parts) + f" ELSE {dbl(pts[-1][1])} END"


DECIMAL_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def parse_decimal(x: str) -> str:
    t = trim_ws(x)
    return f"CASE WHEN regexp_matches({t}, {DECIMAL_RE}) THEN CAST({t} AS DOUBLE) END"


BANDS = [(g, BAND_PREFIX + lbl) for g, lbl in AGE_GROUPS]

POPULATION_PIVOT_BODY = (
    f"SELECT {merge_key('bezirk')} AS bezirk, {merge_key('ortsteil')} AS ortsteil, "
    + ", ".join(f"CAST(sum(CASE WHEN age_group = '{g}' THEN frequency END) AS DOUBLE) AS {c}"
                for g, c in BANDS)
    + ", CAST(sum(CASE WHEN gender = 1 THEN frequency END) AS BIGINT) AS subdistrict_male_population"
    + ", CAST(sum(CASE WHEN gender = 2 THEN frequency END) AS BIGINT) AS subdistrict_female_population"
    + " FROM population_cube GROUP BY 1, 2"
)


def _present_sum(cols: list[str]) -> str:
    any_ = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    total = " + ".join(f"coalesce({c}, 0)" for c in cols)
    return f"CASE WHEN {any_} THEN {total} END"


_YOUTH = [c for _, c in BANDS[:4]]
_SENIOR = [c for _, c in BANDS[13:]]
POPULATION_SHARES_BODY = (
    "SELECT *, CASE WHEN total_population = 0 THEN NULL ELSE youth / total_population END "
    "AS subdistrict_youth_share, CASE WHEN total_population = 0 THEN NULL ELSE senior / "
    "total_population END AS subdistrict_senior_share, CASE WHEN total_population = 0 THEN NULL "
    "ELSE (total_population - coalesce(youth, 0) - coalesce(senior, 0)) / total_population END "
    "AS subdistrict_middle_age_population FROM (SELECT *, CAST(coalesce(subdistrict_male_population, 0)"
    " + coalesce(subdistrict_female_population, 0) AS BIGINT) AS total_population, "
    f"{_present_sum(_YOUTH)} AS youth, {_present_sum(_SENIOR)} AS senior FROM ({POPULATION_PIVOT_BODY}))"
)

POPULATION_COLS = ", ".join(c for _, c in BANDS) + (
    ", subdistrict_male_population, subdistrict_female_population, total_population, "
    "youth AS subdistrict_youth_population, senior AS subdistrict_senior_population, "
    "subdistrict_youth_share, subdistrict_senior_share, subdistrict_middle_age_population")

STREET_LOOKUP_BODY = (
    f"SELECT DISTINCT {trim_lower('strassenna')} AS street_name, {trim_lower('bezirk')} AS bezirk, "
    f"{trim_lower('stadtteil')} AS ortsteil FROM street_directory")

RENT_INCOME_BODY = f"""
WITH l AS ({STREET_LOOKUP_BODY}),
lr AS (SELECT DISTINCT street_name, bezirk AS district, {merge_key('bezirk')} AS bn,
       {merge_key('ortsteil')} AS onn FROM l),
li AS (SELECT DISTINCT street_name, {merge_key('bezirk')} AS bn, {merge_key('ortsteil')} AS onn FROM l),
r AS (SELECT {trim_lower('street_name')} AS street_name, {trim_lower('district')} AS district,
      CASE {trim_lower('classification')} WHEN 'einfach' THEN 1.0 WHEN 'mittel' THEN 2.0
      WHEN 'gut' THEN 3.0 END AS cls FROM rent_index),
ra AS (SELECT bn, onn, avg(cls) AS cls, count(*) AS n FROM r JOIN lr USING (street_name, district)
       GROUP BY bn, onn),
i AS (SELECT {trim_lower('plr')} AS street_name, {parse_decimal('full_time_employees')} AS emp,
      CASE WHEN isnan(median_income_eur) THEN NULL ELSE median_income_eur END AS inc FROM plr_income),
ia AS (SELECT bn, onn, sum(emp) AS emp, avg(inc) AS inc FROM i JOIN li USING (street_name)
       GROUP BY bn, onn),
j AS (SELECT coalesce(ra.bn, ia.bn) AS bezirk, coalesce(ra.onn, ia.onn) AS ortsteil, ra.cls,
      coalesce(ra.n, 0) AS n, ia.emp, ia.inc FROM ra FULL JOIN ia ON ra.bn = ia.bn AND ra.onn = ia.onn)
SELECT bezirk, ortsteil, cls AS subdistrict_avg_mietspiegel_classification,
       CAST(n AS BIGINT) AS n_rent_rows, emp AS subdistrict_total_full_time_employees,
       coalesce(inc, avg(inc) OVER (PARTITION BY bezirk)) AS subdistrict_avg_median_income_eur
FROM j"""

POPULATION_SHARES_FINAL = f"SELECT bezirk, ortsteil, {POPULATION_COLS} FROM ({POPULATION_SHARES_BODY})"

AREA_MASTER_BODY = f"""
SELECT p.*, ri.subdistrict_avg_mietspiegel_classification, ri.n_rent_rows,
  ri.subdistrict_total_full_time_employees, ri.subdistrict_avg_median_income_eur,
  CASE WHEN ri.subdistrict_avg_mietspiegel_classification IS NULL THEN NULL
       WHEN ri.subdistrict_avg_mietspiegel_classification < 1.5 THEN 'affordable'
       WHEN ri.subdistrict_avg_mietspiegel_classification < 2.5 THEN 'moderate'
       ELSE 'expensive' END AS classification_category
FROM ({POPULATION_SHARES_FINAL}) p JOIN ({RENT_INCOME_BODY}) ri
  ON p.bezirk = ri.bezirk AND p.ortsteil = ri.ortsteil"""

LATEST_AREA_FETCH = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY osm_type, osm_id, fetched_for
  ORDER BY fetched_at DESC, shop ASC NULLS FIRST, amenity ASC NULLS FIRST, leisure ASC NULLS FIRST,
  landuse ASC NULLS FIRST, "natural" ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
  FROM poi_features) WHERE rn = 1"""

_MAIN_VALUE = "coalesce(" + ", ".join(f'"{c}"' for c in TAG_COLUMNS) + ")"
TAG_PARTS = f"""
SELECT {merge_key('fetched_for')} AS ortsteil,
  unnest(list_filter(list_transform(string_split({_MAIN_VALUE}, ';'), lambda x: {trim_ws('x')}),
         lambda x: x <> '')) AS tag_value
FROM ({LATEST_AREA_FETCH})"""

GROUPED_VALUE = "CASE tag_value " + " ".join(
    f"WHEN '{m}' THEN '{g}'" for g, ms in TAG_GROUPS.items() for m in ms) + " ELSE tag_value END"

POI_WIDE_BODY = f"""
WITH areas AS (SELECT DISTINCT {merge_key('fetched_for')} AS ortsteil FROM poi_features),
g AS (SELECT ortsteil, {GROUPED_VALUE} AS poi FROM ({TAG_PARTS})),
c AS (SELECT ortsteil, {', '.join(f"CAST(sum(CASE WHEN poi = '{p}' THEN 1 ELSE 0 END) AS BIGINT) AS {p}" for p in POI_COLUMNS)}
      FROM g GROUP BY ortsteil)
SELECT a.ortsteil, {', '.join(f"coalesce(c.{p}, 0) AS {p}" for p in POI_COLUMNS)}
FROM areas a LEFT JOIN c USING (ortsteil)"""

FINAL_MASTER_BODY = f"""
SELECT m.*, {', '.join(f"CAST(coalesce(w.{p}, 0) AS BIGINT) AS {p}" for p in POI_COLUMNS)}
FROM ({AREA_MASTER_BODY}) m LEFT JOIN ({POI_WIDE_BODY}) w ON m.ortsteil = w.ortsteil"""

AFFORDABILITY_BODY = f"""
SELECT *, CASE WHEN ratio <= 0.30 THEN true ELSE false END AS affordable,
       ratio - 0.0005 * (cafes + supermarket + green_space) AS score
FROM (SELECT *, CASE WHEN subdistrict_avg_median_income_eur IS NULL
                       OR subdistrict_avg_median_income_eur = 0 THEN NULL
                     ELSE est / subdistrict_avg_median_income_eur END AS ratio
      FROM (SELECT *, rpm2 * 60.0 AS est
            FROM (SELECT *, {rent_curve('subdistrict_avg_mietspiegel_classification')} AS rpm2
                  FROM ({FINAL_MASTER_BODY}))))"""

RATE_COLUMNS = [f"{p}_per_1k" for p in POI_COLUMNS]
FOOD = ["supermarket", "cafes", "bakeries", "restaurant", "confectionery", "ice_cream", "greengrocer"]


def _plus(cols: list[str]) -> str:
    return " + ".join(cols)


POI_RATES_BODY = f"""
SELECT bezirk, ortsteil, total_population, {', '.join(f"{r}" for r in RATE_COLUMNS)},
       {' + '.join(f"coalesce({r}, 0)" for r in RATE_COLUMNS)} AS amenity_richness,
       CASE WHEN ({_plus(POI_COLUMNS)}) = 0 THEN NULL
            ELSE CAST(({_plus(FOOD)}) AS DOUBLE) / ({_plus(POI_COLUMNS)}) END AS food_share
FROM (SELECT *, {', '.join(f"CASE WHEN total_population IS NULL OR total_population = 0 THEN NULL ELSE {p} * 1000.0 / total_population END AS {p}_per_1k" for p in POI_COLUMNS)}
      FROM ({FINAL_MASTER_BODY}))"""

_BANDS = [c for _, c in BANDS]


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(({num}) AS DOUBLE) / ({den}) END"


AREA_FEATURES_BODY = f"""
SELECT bezirk, ortsteil, age_std_dev, total_pois, green_poi_total,
       {_ratio('green_poi_total', 'total_pois')} AS green_poi_ratio, food_drink_total,
       {_ratio('food_drink_total * 1000', 'total_population')} AS food_drink_density, education_total,
       {_ratio('education_total * 1000', 'total_population')} AS education_density,
       {_ratio('subdistrict_avg_mietspiegel_classification', 'subdistrict_avg_median_income_eur')} AS rent_to_income_ratio,
       {_ratio('subdistrict_total_full_time_employees', 'total_population')} AS employment_rate
FROM (SELECT *, list_aggregate([{', '.join(_BANDS)}], 'stddev_samp') AS age_std_dev,
             CAST({_plus(POI_COLUMNS)} AS DOUBLE) AS total_pois,
             CAST(green_space + garden + nature_reserve AS DOUBLE) AS green_poi_total,
             CAST(restaurant + cafes + bar + nightclub AS DOUBLE) AS food_drink_total,
             CAST(schools AS DOUBLE) AS education_total
      FROM ({FINAL_MASTER_BODY}))"""


def slug_norm(x: str) -> str:
    t = f"translate({x}, '–—‒−‐‑', '------')"
    for a, b in [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"), ("Ä", "Ae"), ("Ö", "Oe"), ("Ü", "Ue")]:
        t = f"replace({t}, '{a}', '{b}')"
    return rf"lower(regexp_replace({trim_ws(t)}, '\s+', ' ', 'g'))"


def feature_name_sql() -> str:
    return ("coalesce(CASE WHEN " + trim_ws("properties.OTEIL") + " <> '' THEN properties.OTEIL END, "
            "CASE WHEN " + trim_ws("properties.spatial_alias") + " <> '' THEN properties.spatial_alias END, '')")
