"""The paths taken above the broadcast limits give the same rows as the broadcast paths."""

from __future__ import annotations

import pandas as pd

from ortsblick.plans import recommend as RC
from ortsblick.plans import spatial as SP


def _frame(df):
    pdf = df.toPandas()
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


def test_salted_area_join_equals_broadcast(spark, sf001, monkeypatch):
    want = _frame(RC.household_recommendations_df(spark, sf001))
    monkeypatch.setattr(RC, "AREA_BROADCAST_LIMIT", 0)
    monkeypatch.setattr(RC, "AREAS_PER_SALT", 4)
    got = _frame(RC.household_recommendations_df(spark, sf001))
    pd.testing.assert_frame_equal(got, want)


def test_shuffled_cell_join_equals_broadcast(spark, sf001, monkeypatch):
    want = _frame(SP.pois_in_boundaries(spark, sf001))
    monkeypatch.setattr(SP, "CELL_BROADCAST_BYTES", 0)
    got = _frame(SP.pois_in_boundaries(spark, sf001))
    pd.testing.assert_frame_equal(got, want)


def test_dominance_pruning_keeps_every_answer(spark, sf001, monkeypatch):
    got = _frame(RC.household_recommendations_df(spark, sf001))
    monkeypatch.setattr(RC, "PRUNE_DOMINATED", False)
    want = _frame(RC.household_recommendations_df(spark, sf001))
    pd.testing.assert_frame_equal(got, want)


def test_dominance_pruning_removes_beaten_areas(spark):
    rows = [("b", f"a{i}", 0, 10.0 + i, 1000.0, float(100 - i)) for i in range(30)] + \
           [("b", "n1", 0, 10.0, None, 5.0), ("b", "c1", 1, 12.0, 1000.0, 1.0)]
    areas = spark.createDataFrame(rows, "bezirk string, ortsteil string, k4_cluster int, "
                                        "rent_per_m2 double, _income double, _amen double")
    kept = {r.ortsteil for r in RC.prune_dominated(areas, 5).collect()}
    assert kept == {"a0", "a1", "a2", "a3", "a4", "c1"}
