"""Quality statistics on the sample tables against NumPy and exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ortsblick.plans import features as FE
from ortsblick.plans import quality as QU


def test_box_summary(spark, sf001):
    from ortsblick.plans.features import master_with_features
    pdf = master_with_features(spark, sf001).select(
        "classification_category", "subdistrict_avg_median_income_eur", "total_pois").toPandas()
    got = {(r.measure, r.category): r for r in QU.box_summary(spark, sf001).collect()}
    for m in ("subdistrict_avg_median_income_eur", "total_pois"):
        for cat, grp in pdf.groupby("classification_category", dropna=False):
            v = grp[m].dropna().astype(float).values
            if len(v) == 0:
                continue
            q1, med, q3 = np.percentile(v, [25, 50, 75])
            iqr = q3 - q1
            lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            r = got[(m, None if isinstance(cat, float) and math.isnan(cat) else cat)]
            assert (r.n, r.n_outliers) == (len(v), int(((v < lo) | (v > hi)).sum()))
            assert r.q1 == pytest.approx(q1) and r.median == pytest.approx(med) and r.q3 == pytest.approx(q3)
            assert r.whisker_low == pytest.approx(v[v >= lo].min())
            assert r.whisker_high == pytest.approx(v[v <= hi].max())


def test_age_bucket_shares(spark, sf001):
    from ortsblick.plans.areas import final_area_master
    AGE_BUCKETS = FE.AGE_BUCKETS
    m = final_area_master(spark, sf001).toPandas()
    m = m[m.total_population > 0].sort_values(["total_population", "bezirk", "ortsteil"],
                                              ascending=[False, True, True]).head(20)
    got = {(r.bezirk, r.ortsteil, r.bucket): (r.share, r.rank)
           for r in FE.age_bucket_shares(spark, sf001).collect()}
    young = {}
    for _, row in m.iterrows():
        for label, bands in AGE_BUCKETS:
            share = sum(0 if row[f"subdistrict_population_age_{b}"] is None or
                        math.isnan(row[f"subdistrict_population_age_{b}"])
                        else row[f"subdistrict_population_age_{b}"] for b in bands) / row.total_population
            assert got[(row.bezirk, row.ortsteil, label)][0] == pytest.approx(share)
        young[(row.bezirk, row.ortsteil)] = got[(row.bezirk, row.ortsteil, "0–14")][0] + \
            got[(row.bezirk, row.ortsteil, "15–24")][0]
    order = sorted(young, key=lambda k: (-young[k], k))
    for i, k in enumerate(order):
        assert got[(k[0], k[1], "80+")][1] == i + 1
