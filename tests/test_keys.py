"""Name keys, number parsing and the rent curve on small invented values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ortsblick.functions import keys as K
from ortsblick.functions.numbers import parse_decimal, parse_sheet_value
from ortsblick.functions.rent import interpolate_rent


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, merge, slug_norm, norm_de", [
    ("Grün-Höhe Süd", "gruen-hoehe sued", "gruen-hoehe sued", "gruen hoehe sued"),
    ("Alt–Weiß", "alt–weiss", "alt-weiss", "alt–weiss"),
    ("  Tempelh.-Schöneb. ", "tempelh.-schoeneb.", "tempelh.-schoeneb.", "tempelh. schoeneb."),
    ("Groß\tBirkenhöhe\n", "groß\tbirkenhoehe".replace("ß", "ss"), "gross birkenhoehe",
     "gross birkenhoehe"),
])
def test_name_keys(spark, raw, merge, slug_norm, norm_de):
    assert one(spark, K.merge_key, raw) == merge
    assert one(spark, K.slug_norm, raw) == slug_norm
    assert one(spark, K.norm_de, raw) == norm_de


def test_null_names_stay_null(spark):
    for fn in (K.merge_key, K.slug_norm, K.norm_de, K.canonical_district, K.district_base_key):
        assert one(spark, fn, None) is None


def test_canonical_district(spark):
    assert one(spark, K.canonical_district, " Tempelh.-Schöneb. ") == "tempelh-schoeneb"
    assert one(spark, K.canonical_district, "Charlotten burg") == "charlotten-burg"
    assert one(spark, K.canonical_district, "Grün  Au") == "grün--au"


def test_district_base_key(spark):
    assert one(spark, K.district_base_key, "Lindena.-Sandbe.") == "lindena-sandbe"
    assert one(spark, K.district_base_key, "Sandfließ – Eichenhof") == "sandfliess-eichenhof"


def test_slug_and_title(spark):
    assert one(spark, K.slug, "Alt Moabit_Nord") == "alt-moabit-nord"
    assert one(spark, K.title_case, "  neu-KÖLLN süd ") == "Neu-Kölln Süd"
    assert one(spark, K.pretty_name, "gruen–hoehe sued") == "Grün-Höhe Süd"


def test_pad_id_never_truncates(spark):
    assert one(spark, lambda c: K.pad_id(c, 3), 7, "long") == "007"
    assert one(spark, lambda c: K.pad_id(c, 3), 1001, "long") == "1001"
    assert one(spark, lambda c: K.pad_id(c, 3), None, "long") is None


@pytest.mark.parametrize("raw, val", [("1.234", 1.234), (" 42 ", 42.0), ("–", None),
                                      ("", None), (None, None), ("1,234", None)])
def test_parse_decimal(spark, raw, val):
    assert one(spark, parse_decimal, raw) == val


@pytest.mark.parametrize("raw, val", [("1,234", 1234.0), ("1 234", 1234.0), ("+3.5%", 3.5),
                                      ("12.40", 12.4), ("k.A.", None), (".", None), ("–", None)])
def test_parse_sheet_value(spark, raw, val):
    assert one(spark, parse_sheet_value, raw) == val


def test_rent_curve(spark):
    rows = [(0.5,), (1.25,), (2.0,), (3.0,), (None,)]
    df = spark.createDataFrame(rows, "c double").select(interpolate_rent("c").alias("r"))
    got = [r["r"] for r in df.collect()]
    assert got[0] == 9.0 and got[1] == pytest.approx(10.0) and got[2] == pytest.approx(13.8)
    assert got[3] == 19.0 and got[4] is None


def test_rent_curve_is_monotone(spark):
    df = spark.range(0, 400).select((F.col("id") / 100.0).alias("c"))
    vals = [r[0] for r in df.select(interpolate_rent("c")).orderBy(F.col("c")).collect()]
    assert all(a <= b + 1e-12 for a, b in zip(vals, vals[1:]))
