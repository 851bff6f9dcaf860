"""Affordability on the household's own income, per district, and feature preprocessing, against plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ortsblick.plans import affordability, income, preprocessing, recommend
from ortsblick.plans.areas import final_area_master


def within(ratio, limit):
    return ratio <= limit + 1e-9


def test_counts_equal_a_scan_of_all_areas(spark):
    rents = [9.0, 9.0, 12.5, 15.0, 19.0, None]
    # made-up requests: usual ones, ties at a limit, no income, sizes of zero and below
    asked = [(1, 60, 3000.0, 0.3), (2, 20, 600.0, 0.5), (3, 100, 1500.0, 0.2), (4, 50, None, 0.3), (5, 50, 0.0, 0.3),
             (6, 50, float("nan"), 0.3), (7, 0, 1000.0, 0.3), (8, -10, 1000.0, 0.3), (9, 50, -5.0, 0.3), (10, 60, 3000.0, 0.3)]
    got = {r[0]: tuple(r[1:]) for r in income.areas_within_limits(
        spark.createDataFrame(asked, "request_id long, priced_m2 int, income double, threshold double"),
        spark.createDataFrame([(r,) for r in rents], "rent_per_m2 double")).collect()}
    for key, size, money, limit in asked:
        if not money or not money > 0:
            assert got[key] == (None,) * 5
            continue
        ratios = [r * size / money for r in rents if r is not None]
        comfortable = sum(within(r, 0.3) for r in ratios)
        stretch = sum(within(r, 0.4) for r in ratios) - comfortable
        assert got[key][:4] == (comfortable, stretch, 5 - comfortable - stretch, sum(within(r, limit) for r in ratios))
        assert got[key][4] == pytest.approx(min(ratios))


def test_no_areas_leave_zero_counts(spark):
    got = income.areas_within_limits(
        spark.createDataFrame([(1, 60, 3000.0, 0.3)], "request_id long, priced_m2 int, income double, threshold double"),
        spark.createDataFrame([], "rent_per_m2 double")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, None)]


def test_household_counts_on_the_sample_tables(spark, sf001):
    rents = [r.rent_per_m2 for r in affordability.rent_per_m2_by_area(spark, sf001).collect() if r.rent_per_m2 is not None]
    asked = {r.request_id: r for r in recommend.sizes_of(recommend.distinct_requests(spark, sf001)).collect()}
    got = income.household_income_affordability(spark, sf001).collect()
    assert len(got) == len(asked)
    for r in got:
        a = asked[r.request_id]
        if a.income is None or not a.income > 0:
            assert r.comfortable_areas is None and r.lowest_ratio is None
            continue
        ratios = [x * a.priced_m2 / a.income for x in rents]
        assert r.comfortable_areas == sum(within(x, 0.3) for x in ratios)
        assert r.affordable_areas == sum(within(x, a.threshold) for x in ratios)
        assert r.comfortable_areas + r.stretch_areas + r.tight_areas == len(rents)


def test_every_district_has_its_own_tier(spark, sf001):
    scored = {}
    for r in affordability.affordability_frame(spark, sf001).collect():
        ratio = None if r.est_monthly_rent is None else r.est_monthly_rent / 3500
        amenities = sum(r[c] or 0 for c in ("cafes", "supermarket", "green_space"))
        scored.setdefault(r.bezirk, []).append((ratio, None if ratio is None else ratio - 0.0005 * amenities, r.ortsteil))
    want = set()
    for district, areas in scored.items():
        for limit, note in ((0.30, "exact_match"), (0.32, "relaxed_threshold_0.32"), (0.35, "relaxed_threshold_0.35"),
                            (0.40, "relaxed_threshold_0.40"), (None, "no_affordable_in_cluster")):
            tier = [a for a in areas if limit is None or (a[0] is not None and a[0] <= limit)]
            if tier:
                break
        tier.sort(key=lambda a: (a[1] is None, a[1] or 0, a[0] or 0, a[2]))
        want |= {(district, i + 1, a[2], note) for i, a in enumerate(tier[:5])}
    got = income.district_recommendations(spark, sf001).collect()
    assert {(r.bezirk, r.rank, r.ortsteil, r.note) for r in got} == want


def test_district_summary_accounts_for_all_residents(spark, sf001):
    got = income.district_affordability_summary(spark, sf001).collect()
    bands = ("comfortable_population", "stretch_population", "tight_population", "unknown_population")
    assert all(sum(r[b] for b in bands) == r.total_population for r in got)
    people = {}
    for r in affordability.affordability_frame(spark, sf001).collect():
        if r.rent_to_income is not None:
            total = people.setdefault(r.bezirk, [0.0, 0])
            total[0] += r.rent_to_income * (r.total_population or 0)
            total[1] += r.total_population or 0
    for r in got:
        weighted, n = people.get(r.bezirk, (0, 0))
        assert r.mean_rent_to_income == (pytest.approx(weighted / n) if n else None)
    assert sum(r.total_population for r in got) == sum(r.total_population or 0 for r in final_area_master(spark, sf001).collect())


def test_every_imputation_and_scaling(spark):
    columns = {"x": [1.0, 1.0, 4.0, None], "ties": [5.0, 2.0, None, None], "same": [0.1, 0.1, 0.1, None], "none": [None] * 4}
    rows = [(i, *[v[i] for v in columns.values()]) for i in range(4)]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in columns))
    got = {(r.feature, r.imputation, r.scaling, r.id): r.value for r in preprocessing.preprocess(df, ["id"], list(columns)).collect()}
    assert len(got) == 4 * 4 * 9
    fills = {"x": (1.0, 2.0, 1.0), "ties": (3.5, 3.5, 2.0), "same": (0.1, 0.1, 0.1), "none": (None, None, None)}
    for c, values in columns.items():
        for how, fill in zip(("median", "mean", "most_frequent"), fills[c]):
            full = [fill if v is None else v for v in values]
            for i in range(4):
                x = [got[c, how, s, i] for s in ("none", "standard", "minmax")]
                if fill is None:
                    assert x == [None] * 3
                elif c == "same":
                    assert x == [0.1, 0.0, 0.0]
                else:
                    assert x == pytest.approx([full[i], (full[i] - np.mean(full)) / np.std(full),
                                               (full[i] - min(full)) / (max(full) - min(full))])
