"""Recommendation tiers, sizes and reranking on invented areas and requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ortsblick.plans import recommend as RC
from ortsblick.sources.tables import SCHEMAS

AREAS = "bezirk string, ortsteil string, k4_cluster int, rent_per_m2 double, _income double, _amen double"
PROFILE = "priced_m2 int, threshold double, pref_all boolean, pref_clusters array<int>, relax boolean"


def run(spark, areas, profile, k=5):
    a = spark.createDataFrame(areas, AREAS)
    p = spark.createDataFrame([profile], PROFILE)
    rows = RC.recommend_profiles(p, a, len(areas), k).orderBy("rank").collect()
    return [(r.ortsteil, r.note) for r in rows if r.rank <= k]


BASE = [("b", "a34", 0, 340.0, 1000.0, 0.0), ("b", "a38", 0, 380.0, 1000.0, 0.0),
        ("b", "c20", 1, 200.0, 1000.0, 0.0)]


def test_relaxed_threshold_tier(spark):
    assert run(spark, BASE, (1, 0.30, False, [0], True)) == [("a34", "relaxed_threshold_0.35")]


def test_no_relax_falls_to_preferred(spark):
    got = run(spark, BASE, (1, 0.30, False, [0], False))
    assert got == [("a34", "no_affordable_in_cluster"), ("a38", "no_affordable_in_cluster")]


def test_only_unaffordable_preferred(spark):
    areas = [("b", "a50", 0, 500.0, 1000.0, 0.0), ("b", "c20", 1, 200.0, 1000.0, 0.0)]
    assert run(spark, areas, (1, 0.30, False, [0], True)) == [("a50", "no_affordable_in_cluster")]


def test_empty_preferred_cluster_uses_other_clusters(spark):
    assert run(spark, BASE, (1, 0.30, False, [3], True)) == [("c20", "affordable_other_clusters")]


def test_cheapest_overall(spark):
    areas = [("b", "x", 0, 900.0, 1000.0, 0.0), ("b", "y", 1, 800.0, None, 0.0)]
    got = run(spark, areas, (1, 0.30, False, [3], True))
    assert got == [("x", "cheapest_overall"), ("y", "cheapest_overall")]


def test_all_clusters_and_score_order(spark):
    areas = BASE + [("a", "d25", 1, 250.0, 1000.0, 200.0)]
    got = run(spark, areas, (1, 0.30, True, [], False), k=1)
    assert got == [("d25", "exact_match")]


def test_household_sizes(spark):
    rows = [(1, None, None, " family ", 2, None, 3000.0, None, 0.3, None, 5, False, [], 0.0, False),
            (2, None, None, "WG", None, 4, 3000.0, None, 0.3, None, 5, False, [], 0.0, False),
            (3, None, None, None, None, None, 3000.0, 70, 0.3, None, 5, False, [], 0.0, False),
            (4, None, None, "wg", None, None, 3000.0, 40, 0.3, None, 5, False, [], 0.0, False)]
    df = spark.createDataFrame(rows, SCHEMAS["households"])
    got = {r.request_id: (r.required_m2, r.priced_m2) for r in RC.sizes_of(df).collect()}
    assert got == {1: (85, 85), 2: (72, 18), 3: (35, 70), 4: (54, 40)}


def test_batch_equals_per_request(spark, sf001):
    """Every request gets exactly one tier and at most k rows."""
    recs = RC.household_recommendations_df(spark, sf001)
    per = recs.groupBy("request_id").agg({"note": "count", "rank": "max"}).collect()
    notes = recs.groupBy("request_id").agg({"note": "approx_count_distinct"}).collect()
    assert all(r[1] == 1 for r in notes)
    assert all(r["count(note)"] == r["max(rank)"] for r in per)
    reqs = RC.distinct_requests(spark, sf001).select("request_id", "k").collect()
    k = {r.request_id: r.k for r in reqs}
    assert all(r["count(note)"] <= k[r.request_id] for r in per)
    assert len(per) == len(k)


def test_rerank_weights_and_order(spark):
    from ortsblick.sources.tables import SCHEMAS
    hh = spark.createDataFrame([(1, None, None, "Single", None, None, 1.0, None, 0.3, None, 3, False,
                                 ["Bars"], 1.0, True),
                                (2, None, None, "Couple", None, None, 1.0, None, 0.3, None, 3, False,
                                 [], 0.5, False)], SCHEMAS["households"])
    weights = RC.weight_map(hh)
    w = {r.request_id: r for r in weights.collect()}
    assert w[1].w_bar == pytest.approx(0.5) and w[1].w_nightclub == pytest.approx(-0.5)
    assert w[2].w_bar == 0.0 and w[2].w_nightclub == 0.0
    recs = spark.createDataFrame(
        [(r, 1, "b", "x", 500.0, 0, 0, 9, 0, 0) for r in (1, 2)]
        + [(r, 2, "b", "y", 400.0, 0, 0, 1, 0, 0) for r in (1, 2)]
        + [(r, 3, "b", "z", 300.0, 0, 0, 5, 0, 0) for r in (1, 2)],
        "request_id long, rank int, bezirk string, ortsteil string, est_monthly_rent double, "
        "cafes long, restaurant long, bar long, nightclub long, schools long")
    out = RC.rerank(recs.join(weights, "request_id")).collect()
    order = {r.request_id: [o.ortsteil for o in sorted([x for x in out if x.request_id == r.request_id],
                                                       key=lambda x: x.new_rank)] for r in out}
    assert order[1] == ["x", "z", "y"]          # more bars rank first
    assert order[2] == ["x", "y", "z"]          # no weights: old order


def test_pairs_of_profiles_and_areas_are_spread_over_tasks(spark, monkeypatch):
    """200 profiles fit into one partition, their 20,000 pairs don't."""
    monkeypatch.setattr(RC, "PAIRS_PER_TASK", 1000)
    profiles = spark.range(0, 200, 1, 1).selectExpr("int(id) AS priced_m2", "0.3D AS threshold", "true AS pref_all", "array(0) AS pref_clusters", "false AS relax")
    areas = spark.range(0, 100, 1, 1).selectExpr("int(id % 4) AS k4_cluster", "string(id) AS bezirk", "string(id) AS ortsteil")
    pairs = RC.pair_profiles_with_areas(profiles, areas, 100)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 20_000 and max(per_task) < 5000


def test_pairs_are_ranked_without_another_shuffle(spark, monkeypatch):
    """Profiles are dealt out once; their many pairs stay where they are made."""
    monkeypatch.setattr(RC, "PAIRS_PER_TASK", 4)
    areas = spark.createDataFrame(BASE, AREAS)
    profiles = spark.createDataFrame([(m, t, False, [0], True) for m in (1, 2) for t in (0.30, 0.39)], PROFILE)
    top = RC.recommend_profiles(profiles, areas, len(BASE), 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    got = sorted((r.priced_m2, r.threshold, r.rank, r.ortsteil, r.note) for r in top.collect())
    assert got == [(1, 0.30, 1, "a34", "relaxed_threshold_0.35"), (1, 0.39, 1, "a34", "exact_match"), (1, 0.39, 2, "a38", "exact_match"),
                   (2, 0.30, 1, "a34", "no_affordable_in_cluster"), (2, 0.30, 2, "a38", "no_affordable_in_cluster"),
                   (2, 0.39, 1, "a34", "no_affordable_in_cluster"), (2, 0.39, 2, "a38", "no_affordable_in_cluster")]
