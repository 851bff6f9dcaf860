"""Generic table cleaners on invented wide tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ortsblick.operators import cleaning as C


def test_standard_names_and_mapping(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Total Straße", " Größe-Wert ", "x"])
    assert C.standardize_columns(df).columns == ["total_strasse", "grösse_wert", "x"]
    assert C.rename_columns(df, {"total straße": "t"}).columns == ["t", " Größe-Wert ", "x"]


def test_clean_district_table(spark):
    df = spark.createDataFrame([(2, " Kernstadt ", 5), (1, "kernstadt", 7), (3, "Süd", 1)],
                               ["pos", "District", "Value"])
    out = {r.bezirk_norm: r for r in C.clean_district_table(df, [F.col("pos")]).collect()}
    assert set(out) == {"kernstadt", "sued"}
    assert out["kernstadt"].value == 7 and out["kernstadt"].bezirk == "kernstadt"


def test_clean_area_table_aliases_and_dedupe(spark):
    df = spark.createDataFrame([(1, "A", "Alt-Au", 10), (1, "A", "alt-au", 11), (2, "A", "Neu", 3)],
                               ["PLR_ID", "district", "OTEIL", "n"])
    out = C.clean_area_table(df, [F.col("n")])
    assert {"ortsteil_id", "bezirk", "ortsteil", "ortsteil_norm", "bezirk_norm"} <= set(out.columns)
    got = sorted((r.ortsteil_id, r.n) for r in out.collect())
    assert got == [(1, 10), (2, 3)]


def test_collapse_by_key(spark):
    df = spark.createDataFrame([("a", 1, None, 1.0, "x"), ("a", 2, None, None, "y"), ("b", 3, None, 2.0, None)],
                               "k string, pos int, miss double, v double, label string")
    out = {r.k: r for r in C.collapse_by_key(df, "k", [F.col("pos")]).collect()}
    assert out["a"].v == 1.0 and out["a"].pos == 3 and out["a"].miss is None and out["a"].label == "x"
    assert out["b"].label is None
