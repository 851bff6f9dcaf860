"""Area master and map-feature operators on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ortsblick.operators import areas as A
from ortsblick.operators import poi as P
from ortsblick.sources.tables import SCHEMAS, Inputs


def test_rent_income_worked_case(spark):
    streets = spark.createDataFrame(
        [("Lindenweg ", "Nord", "Alt-Au"), ("lindenweg", "nord", "alt-au"), ("Ulmenweg", "Nord", "Alt-Au")],
        SCHEMAS["street_directory"])
    rent = spark.createDataFrame(
        [(1, "Lindenweg", "nord", None, "einfach"), (2, "lindenweg", "NORD", "1-9", " Mittel "),
         (3, "Ulmenweg", "nord", None, "gut"), (4, "Ulmenweg", "nord", None, "k.A."),
         (5, "Elsewhere", "nord", None, "gut")], SCHEMAS["rent_index"])
    income = spark.createDataFrame(
        [("Lindenweg", "100", 3000.0), ("Ulmenweg", "200", 4000.0), ("Nowhere", "5", 1.0)],
        SCHEMAS["plr_income"])
    out = A.area_rent_income(A.street_lookup(streets), rent, income).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.bezirk, r.ortsteil) == ("nord", "alt-au")
    assert r.subdistrict_avg_mietspiegel_classification == pytest.approx(2.0)
    assert r.n_rent_rows == 4
    assert r.subdistrict_total_full_time_employees == pytest.approx(300.0)
    assert r.subdistrict_avg_median_income_eur == pytest.approx(3500.0)


def test_income_falls_back_to_district_mean(spark):
    streets = spark.createDataFrame([("a", "D", "X"), ("b", "D", "Y"), ("c", "D", "Z")],
                                    SCHEMAS["street_directory"])
    rent = spark.createDataFrame([(1, "c", "d", None, "gut")], SCHEMAS["rent_index"])
    income = spark.createDataFrame([("a", "1", 1000.0), ("b", "1", 3000.0), ("c", "x", None)],
                                   SCHEMAS["plr_income"])
    out = {r.ortsteil: r for r in A.area_rent_income(A.street_lookup(streets), rent, income).collect()}
    assert out["z"].subdistrict_avg_median_income_eur == pytest.approx(2000.0)
    assert out["z"].subdistrict_total_full_time_employees is None


def test_population_pivot_and_shares(spark):
    rows = [("B", "Au ", "00_05", 1, 10), ("B", "au", "00_05", 2, 5), ("B", "Au", "65_70", 1, 20),
            ("B", "Au", "95 und älter", 2, None), ("B", "Au", "30_35", 2, 15),
            ("B", "Leer", "00_05", 1, None)]
    cube = spark.createDataFrame(rows, SCHEMAS["population_cube"])
    out = {r.ortsteil: r for r in A.population_shares(A.population_pivot(cube)).collect()}
    au = out["au"]
    assert au.subdistrict_population_age_0_5 == 15.0
    assert au.subdistrict_population_age_95_plus is None
    assert au.subdistrict_male_population == 30 and au.subdistrict_female_population == 20
    assert au.total_population == 50
    assert au.subdistrict_youth_share == pytest.approx(0.3)
    assert au.subdistrict_senior_share == pytest.approx(0.4)
    assert au.subdistrict_middle_age_population == pytest.approx(0.3)
    leer = out["leer"]
    assert leer.total_population == 0 and leer.subdistrict_youth_share is None


def poi_rows(spark, rows):
    cols = ["osm_id", "osm_type", "fetched_for", "shop", "amenity", "leisure", "landuse", "natural",
            "name", "lon", "lat", "fetched_at"]
    full = [dict(zip(cols, r)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["poi_features"])


T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def test_tag_split_and_groups(spark):
    df = poi_rows(spark, [
        (1, "node", "Au", "bakery; pastry", "cafe", None, None, None, None, 1.0, 1.0, T0),
        (2, "node", "Au", None, None, None, None, None, None, 1.0, 1.0, T0),
        (3, "node", "Au", " ; ", None, None, None, None, None, 1.0, 1.0, T0),
        (4, "node", "Au", None, "Cafe", None, None, None, None, 1.0, 1.0, T0),
    ])
    flat = {(r.osm_id, r.tag_value): r.main_tag
            for r in P.flatten_tags(df, ["osm_id"]).collect()}
    assert flat == {(1, "bakery"): "shop", (1, "pastry"): "shop", (2, None): None,
                    (3, None): "shop", (4, "Cafe"): "amenity"}
    groups = {(r.poi): r.n for r in P.area_group_counts(P.area_tag_counts(df)).collect()}
    assert groups == {"bakeries": 2, "Cafe": 1}


def test_fetches_are_dealt_out_before_they_are_sorted(spark, sf001):
    """The memory of a task doesn't grow with the size of an input file."""
    latest = P.latest_fetch(Inputs(spark, sf001).poi_features, P.FEATURE_KEY)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]


def test_latest_fetch_rules(spark):
    df = poi_rows(spark, [
        (1, "node", "Au", "kiosk", None, None, None, None, None, 1.0, 1.0, T0),
        (1, "node", "Au", None, "bar", None, None, None, None, 1.0, 1.0, T1),
        (1, "node", "Au", None, "bar", None, None, None, None, 1.0, 1.0, T1),
        (2, "node", "Au", "b", None, None, None, None, None, 1.0, 1.0, T1),
        (2, "node", "Au", "a", None, None, None, None, None, 1.0, 1.0, T1),
        (2, "node", "Au", None, "z", None, None, None, None, 1.0, 1.0, T1),
    ])
    got = {r.osm_id: (r.shop, r.amenity) for r in P.latest_fetch(df, ["osm_type", "osm_id", "fetched_for"]).collect()}
    assert got == {1: (None, "bar"), 2: (None, "z")}


def test_wide_counts_zero_fill(spark):
    df = poi_rows(spark, [
        (1, "node", "Au", "supermarket", None, None, None, None, None, 1.0, 1.0, T0),
        (2, "node", "Bu", None, None, None, None, None, None, 1.0, 1.0, T0),
    ])
    out = {r.ortsteil: r for r in P.area_wide_counts(df).collect()}
    assert out["au"].supermarket == 1 and out["bu"].supermarket == 0
    assert len(out["au"]) == 1 + len(P.POI_COLUMNS)
