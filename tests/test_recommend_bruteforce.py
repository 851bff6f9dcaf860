"""Household recommendations equal a per-request brute-force evaluation."""

from __future__ import annotations

from ortsblick.functions.rent import RENT_ANCHORS
from ortsblick.plans import recommend as RC
from ortsblick.plans.areas import final_area_master


def rent(c):
    if c is None:
        return None
    pts = sorted(RENT_ANCHORS)
    if c <= pts[0][0]:
        return pts[0][1]
    for (x0, y0), (x1, y1) in zip(pts, pts[1:]):
        if c <= x1:
            return y0 + (c - x0) * ((y1 - y0) / (x1 - x0))
    return pts[-1][1]


def size_of(r):
    t = (r.hh_type or "").strip().lower()
    req = {"single": 35, "couple": 55, "senior": 40}.get(t, 35)
    if t == "family":
        req = 55 + 15 * (r.children or 0)
    if t == "wg":
        req = 18 * (r.wg_people if r.wg_people is not None else 3)
    if r.size_m2 is not None:
        return r.size_m2
    return 18 if t == "wg" else req


def test_recommendations_match_per_request_scan(spark, data_dir):
    import os
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if os.path.isdir(folder):
            check(spark, folder)


def check(spark, sf001):
    areas = final_area_master(spark, sf001).select(
        "bezirk", "ortsteil", "subdistrict_avg_mietspiegel_classification",
        "subdistrict_avg_median_income_eur", "cafes", "supermarket", "green_space").collect()
    reqs = RC.distinct_requests(spark, sf001).collect()
    got = {}
    for r in RC.household_recommendations_df(spark, sf001).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.bezirk, r.ortsteil, r.note))
    for q in reqs:
        s = size_of(q)
        pref_all = not q.clusters
        rows = []
        for a in areas:
            rpm2 = rent(a.subdistrict_avg_mietspiegel_classification)
            inc = a.subdistrict_avg_median_income_eur
            est = None if rpm2 is None else rpm2 * float(s)
            ratio = None if est is None or inc in (None, 0) else est / inc
            score = None if ratio is None else ratio - 0.0005 * (a.cafes + a.supermarket + a.green_space)
            cluster = len(a.ortsteil) % 4
            pref = pref_all or cluster in q.clusters
            aff = ratio is not None and ratio <= q.threshold
            rows.append(dict(a=a, ratio=ratio, score=score, pref=pref, aff=aff))
        tiers = [("exact_match", lambda x: x["pref"] and x["aff"])]
        if q.relax:
            for t in (0.32, 0.35, 0.40):
                tiers.append((f"relaxed_threshold_{t:.2f}",
                              lambda x, t=t: x["pref"] and x["ratio"] is not None and x["ratio"] <= t))
        tiers += [("no_affordable_in_cluster", lambda x: x["pref"]),
                  ("affordable_other_clusters", lambda x: x["aff"]), ("cheapest_overall", lambda x: True)]
        for note, pred in tiers:
            members = [x for x in rows if pred(x)]
            if members:
                break
        members.sort(key=lambda x: (x["score"] is None, x["score"] or 0.0, x["ratio"] is None,
                                    x["ratio"] or 0.0, x["a"].bezirk, x["a"].ortsteil))
        want = [(i + 1, x["a"].bezirk, x["a"].ortsteil, note) for i, x in enumerate(members[:q.k])]
        assert sorted(got.get(q.request_id, [])) == want, q.request_id
