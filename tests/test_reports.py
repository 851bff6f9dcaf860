"""Report orderings against plain Python sorts of the final master."""

from __future__ import annotations

from ortsblick.plans import reports as RP
from ortsblick.plans.areas import final_area_master


def test_sorted_presets(spark, sf001):
    m = final_area_master(spark, sf001).collect()
    got = {}
    for r in RP.sorted_area_presets(spark, sf001).collect():
        got.setdefault(r.preset, []).append((r.position, r.bezirk, r.ortsteil))

    def order(key):
        return [(i + 1, a.bezirk, a.ortsteil) for i, a in enumerate(sorted(m, key=key))]

    def num(v, neg=False):
        return (v is None, 0.0 if v is None else (-v if neg else v))

    def half_even(v):
        return None if v is None else float(round(v))
    assert sorted(got["district"]) == order(lambda a: (a.bezirk.lower(), a.bezirk, a.ortsteil))
    assert sorted(got["most_green"]) == order(lambda a: (num(a.green_space, True), a.bezirk, a.ortsteil))
    assert sorted(got["most_schools"]) == order(lambda a: (num(a.schools, True), a.bezirk, a.ortsteil))
    assert sorted(got["most_night_life"]) == order(lambda a: (num(a.nightclub, True), a.bezirk, a.ortsteil))
    assert sorted(got["most_affordable"]) == order(
        lambda a: (num(half_even(a.subdistrict_avg_mietspiegel_classification)), a.bezirk, a.ortsteil))


def test_preset_rows_read_the_areas_once_and_keep_missing_values(spark, tmp_path):
    """Invented areas, one of them without any value and one that comes twice."""
    columns = f"bezirk string, ortsteil string, green_space long, schools long, bar long, {RP.CLASS_COL} double"
    areas = [("Ost", "a", 3, 1, 7, 2.5), (None, "b", None, None, None, None), ("Ost", "a", 3, 1, 7, 2.5)]
    spark.createDataFrame(areas, columns).write.parquet(f"{tmp_path}/areas")
    found = RP.preset_rows(spark.read.parquet(f"{tmp_path}/areas"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    first = [("district", None, "ost"), ("most_green", -3.0, None), ("most_schools", -1.0, None),
             ("most_night_life", -7.0, None), ("most_affordable", 2.0, None)]
    want = [(*row, "Ost", "a") for row in first] * 2 + [(preset, None, None, None, "b") for preset, _, _ in first]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_profile_report_and_choices(spark, sf001):
    rows = RP.area_profile_report_df(spark, sf001).collect()
    assert sorted(r.row_no for r in rows) == list(range(1, len(rows) + 1))
    keyed = sorted(rows, key=lambda r: r.row_no)
    keys = [(r.cluster, r.district, r.subdistrict) for r in keyed]
    assert keys == sorted(keys)
    for r in rows:
        assert r.avg_median_income is None or r.avg_median_income.startswith("€")
        assert "," not in (r.cafes or "")
    ch = RP.areas_in_clusters(spark, sf001).collect()
    names = sorted({r.ortsteil for r in ch})
    assert all(r.k4_cluster in (1, 3) for r in ch)
    assert all(r.choice_rank == names.index(r.ortsteil) + 1 for r in ch)
