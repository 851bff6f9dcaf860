"""Dimensions and facts over invented registers, sheets and areas; expected rows are worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from ortsblick.operators.areas import BAND_COLUMNS, BAND_PREFIX
from ortsblick.operators.poi import POI_COLUMNS
from ortsblick.plans import warehouse as W
from ortsblick.session import output_root
from ortsblick.sources.store import read_current
from ortsblick.sources.tables import SCHEMAS

REGISTER = [
    (7, 1, " OST-HAFEN", "alt südtor", None), (7, 1, "Ost-Hafen", "Alt Südtor", None),
    (1234, 12, "nord", "Am  See", None), (1235, 12, "nord", "am see", None), (8, None, "West", "Hof", None), (None, 3, "Nord", None, None),
]
SHEETS = [
    ("tourism_totals", "Ost-Hafen", 2024, "Guests", "1,000.5"), ("tourism_totals", "ost-haf", 2024, "Guests", "2"),
    ("tourism_totals", "Ost-Hafen", 2024, "Overnightstays", "30"), ("tourism_totals", "Ost-Hafen", 2023, "Guests", "9"),
    ("tourism_changes", "Ost-Hafen", 2024, "Change", "+4.5%"), ("tourism_changes", "Ost-Hafen", 2024, "Change", "5.5"),
    ("tourism_totals", "Nord", 2024, "Guests", "10"), ("tourism_totals", "Elsewhere", 2024, "Guests", "10"),
    ("trees", "Nord", 2024, "Street trees", "12"), ("trees", "Elsewhere", 2024, "Street trees", "5"),
]
CUBE = [("b", "o", "00_05", 1, 4), ("b", "o", "unknown", 1, 4), ("b", "o", None, 2, 1)]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-warehouse-")
    for name, rows in (("area_register", REGISTER), ("district_sources", SHEETS), ("population_cube", CUBE)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture()
def areas(spark, monkeypatch):
    """An area master of three rows: one complete, one almost empty, one missing from the register."""
    counted = ["total_population", "subdistrict_female_population", "subdistrict_male_population",
               "subdistrict_youth_population", "subdistrict_senior_population"]
    columns = ["bezirk", "ortsteil", *counted, *BAND_COLUMNS, *POI_COLUMNS]
    full = ["ost-hafen", "alt südtor", 100.0, 60.0, 40.0, 20.0, 30.0, *[float(i) for i in range(20)], *range(len(POI_COLUMNS))]
    bare = ["nord", "am see", 50.0, None, None, None, 10.0, 3.0, *[None] * 19, *[0] * len(POI_COLUMNS)]
    stranger = ["nord", "nowhere", *full[2:]]
    types = ["string"] * 2 + ["double"] * (len(counted) + 20) + ["long"] * len(POI_COLUMNS)
    master = spark.createDataFrame([tuple(r) for r in (full, bare, stranger)], ", ".join(f"`{c}` {t}" for c, t in zip(columns, types)))
    monkeypatch.setattr(W, "final_area_master", lambda *_: master)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dimensions(spark, folder):
    assert rows(W.subdistrict_dimension(spark, folder)) == sorted([
        ("007", "01", "Alt Südtor"), ("1234", "12", "Am  See"), ("1235", "12", "Am See"), ("008", None, "Hof"), (None, "03", None)], key=str)
    assert rows(W.district_dimension(spark, folder)) == [("01", "Ost-Hafen"), ("03", "Nord"), ("12", "Nord")]
    bands = rows(W.age_band_dimension(spark, folder))
    assert len(bands) == 20 and (1, "0_5", 0, 5) in bands and (3, "10_15", 10, 15) in bands and (20, "95_plus", 95, 200) in bands
    assert rows(read_current(spark, output_root(spark), "age_groups_without_band")) == [("unknown",)]


def test_district_facts(spark, folder):
    """Sums round half away from zero; a district name with two ids gives a row for each."""
    assert rows(W.district_tourism_fact(spark, folder)) == [
        ("01", 2024, 1003, 30, 5.0), ("03", 2024, 10, None, None), ("12", 2024, 10, None, None)]
    assert rows(W.district_indicator_fact(spark, folder)) == [
        ("03", 2024, "trees", "Street trees", 12.0), ("12", 2024, "trees", "Street trees", 12.0)]


def test_area_facts(spark, folder, areas):
    assert rows(W.area_demographics_fact(spark, folder)) == [
        ("007", 2024, 100, 60, 40, 20, 50, 30), ("1234", 2024, 50, None, None, None, 40, 10)]
    labels = [c.removeprefix(BAND_PREFIX) for c in BAND_COLUMNS]
    assert rows(W.area_age_fact(spark, folder)) == sorted(
        [("007", 2024, label, i) for i, label in enumerate(labels)] + [("1234", 2024, "0_5", 3)], key=str)
    assert rows(W.area_age_group_fact(spark, folder)) == sorted(
        [("007", i + 1, i) for i in range(20)] + [("1234", 1, 3)], key=str)
    assert rows(W.area_poi_fact(spark, folder)) == sorted(
        [("007", 2024, name, i) for i, name in enumerate(POI_COLUMNS)] + [("1234", 2024, name, 0) for name in POI_COLUMNS], key=str)


def test_refresh_counts_what_it_wrote(spark, folder, areas):
    assert dict(W.warehouse_refresh(spark, folder).collect()) == {
        "age_band_dimension": 20, "subdistrict_dimension": 5, "district_dimension": 3, "district_tourism_fact": 3,
        "district_indicator_fact": 2, "area_demographics_fact": 2, "area_age_fact": 21, "area_age_group_fact": 21,
        "area_poi_fact": 2 * len(POI_COLUMNS)}
