"""Exact percentiles against NumPy: small groups, and groups that a coarse sketch has to bracket."""

from __future__ import annotations

import numpy as np
import pytest
from ortsblick.operators.stats import exact_percentiles

PS = [0.0, 0.01, 0.25, 0.5, 0.95, 1.0]


def test_small_groups(spark):
    values = {"a": [3.0, 1.0, 1.0, 8.0, 2.5], None: [7.0, 9.0], "c": [0.0] * 9 + [1.0], "none": []}
    long = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, None]], "g string, v double")
    got = {r.g: (r.n, r.percentiles) for r in exact_percentiles(long, "g", "v", PS).collect()}
    assert got.keys() == {"a", None, "c"}
    for g, (n, percentiles) in got.items():
        assert n == len(values[g]) and percentiles == pytest.approx(np.quantile(values[g], PS).tolist())
    assert exact_percentiles(long.limit(0), "g", "v", PS).count() == 0


def test_groups_far_larger_than_the_sketch(spark):
    """Even, heavy-tailed and mostly equal values, spread over partitions in and out of order."""
    rng = np.random.default_rng(5)
    values = {"even": rng.random(20_000), "tail": rng.pareto(0.5, 20_001), "sorted": np.arange(15_000.0),
              "ties": np.where(rng.random(20_000) < 0.6, 0.0, rng.normal(size=20_000).round(1))}
    rows = [(name, i % 2, float(v)) for name, vs in values.items() for i, v in enumerate(vs)]
    long = spark.createDataFrame(rows, "name string, half int, v double").repartition(7)
    got = exact_percentiles(long, ["name", "half"], "v", PS, accuracy=200).collect()
    assert len(got) == 8
    for r in got:
        assert r.percentiles == pytest.approx(np.quantile(values[r.name][r.half::2], PS).tolist(), rel=1e-12)
