"""Jobs take whole inputs: tables in part files, every sheet row, sizes of zero, passages with headings."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from ortsblick.plans import areas, facts, recommend
from ortsblick.sources.tables import Inputs


@pytest.fixture()
def in_parts(spark, data_dir):
    """A copy of the smallest input folder with two of its tables stored as part files."""
    folder, parted = tempfile.mkdtemp(prefix="run-parts-"), ("households", "poi_features")
    for file in os.listdir(f"{data_dir}/sf0.001"):
        if file.removesuffix(".parquet") not in parted:
            shutil.copyfile(f"{data_dir}/sf0.001/{file}", f"{folder}/{file}")
    for name in parted:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


def test_every_sheet_row_gets_its_column(spark, sf001):
    sheets = Inputs(spark, sf001).district_sources
    got = facts.resolve_columns(spark, sf001)
    assert got.count() == sheets.count() and got.where("column IS NULL").count() == 0
    assert rows(got.select("source", "value")) == rows(sheets.select("source", "value"))


def test_unknown_and_ambiguous_headers_are_errors():
    assert facts.canonical_column("Street\ntrees\ntotal", {"trees": "tree total", "all": "total"}) == "trees"
    with pytest.raises(ValueError, match="no column"):
        facts.canonical_column("Benches")
    with pytest.raises(ValueError, match="fits"):
        facts.canonical_column("a b", {"x": "a", "y": "b"})


def test_sizes_of_zero_are_not_pruned(spark, monkeypatch):
    table = spark.createDataFrame([("b", "z", 0, 5.0, 1000.0, 1.0), ("b", "a", 0, 9.0, 1000.0, 1.0)],
                                  "bezirk string, ortsteil string, k4_cluster int, rent_per_m2 double, _income double, _amen double")
    profile = [F.lit(0).alias("priced_m2"), F.lit(0.3).alias("threshold"), F.lit(True).alias("pref_all"),
               F.array().cast("array<int>").alias("pref_clusters"), F.lit(False).alias("relax")]
    monkeypatch.setattr(recommend, "with_profile", lambda df: df.select("*", *profile))
    requests = spark.createDataFrame([(1, 1)], "request_id long, k int")
    pruned = rows(recommend.recommendations_for(requests, table))
    monkeypatch.setattr(recommend, "PRUNE_DOMINATED", False)
    assert pruned == rows(recommend.recommendations_for(requests, table)) and "ortsteil='a'" in pruned[0]


def test_area_master_is_checked_before_it_is_published(spark, sf001, monkeypatch):
    monkeypatch.setattr(areas, "area_master", lambda *_: spark.createDataFrame([("b", "o"), ("b", "o")], "bezirk string, ortsteil string"))
    monkeypatch.setattr(areas, "publish_and_read", None)
    with pytest.raises(ValueError):
        areas.area_master_build(spark, sf001)
