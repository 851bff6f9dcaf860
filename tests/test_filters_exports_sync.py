"""Filtered recommendations, faithful exports and the document table that follows a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ortsblick.plans import affordability
from ortsblick.sources.folder_sync import sync_folder
from ortsblick.sources.store import read_current


def test_filters_equal_plain_selection(spark, sf001):
    got = {}
    for r in affordability.filtered_recommendations(spark, sf001).orderBy("filter", "rank").collect():
        got.setdefault(r["filter"], []).append(tuple(r)[1:])
    assert got["none"] == [tuple(r) for r in affordability.top_affordable_areas(spark, sf001).orderBy("rank").collect()]
    assert got.get("unknown_column") == got.get("moderate")
    areas = affordability.affordability_frame(spark, sf001).toPandas()
    for name, kept in {"moderate": areas[areas.classification_category == "moderate"],
                       "no_nightlife": areas[(areas.nightclub == 0) & (areas.bar == 0)]}.items():
        tiers = [kept[kept.affordable.fillna(False).astype(bool)], *(kept[kept.rent_to_income <= t] for t in (0.32, 0.35, 0.40)), kept]
        tier = next((t for t in tiers if len(t)), kept).sort_values(["score", "rent_to_income", "bezirk", "ortsteil"], na_position="last")
        assert [r[1:3] for r in got.get(name, [])] == list(zip(tier.bezirk, tier.ortsteil))[:5]


def test_sync_reads_only_what_changed(spark):
    root = tempfile.mkdtemp(prefix="run-sync-")

    def write(name, text, modified):
        os.makedirs(os.path.dirname(f"{root}/in/{name}"), exist_ok=True)
        with open(f"{root}/in/{name}", "w", newline="") as file:
            file.write(text)
        os.utime(f"{root}/in/{name}", (modified, modified))

    def sync():
        return {r.path: (r.status, r.text) for r in sync_folder(spark, f"{root}/in", root, "docs").collect()}

    for name, text in (("a.md", "one\n"), ("sub/b.txt", "zwei ü\r\n"), ("c.md", ""), ("d.MD", "no"), ("e.csv", "no")):
        write(name, text, 1_700_000_000)
    assert sync() == {"a.md": ("new", "one\n"), "sub/b.txt": ("new", "zwei ü\r\n"), "c.md": ("new", "")}
    # The content of an unchanged file isn't looked at again.
    write("a.md", "unseen", 1_700_000_000)
    write("sub/b.txt", "", 1_700_000_100)
    write("f g.md", "six", 1_600_000_000)
    os.remove(f"{root}/in/c.md")
    assert sync() == {"a.md": ("unchanged", "one\n"), "sub/b.txt": ("changed", ""), "f g.md": ("new", "six"), "c.md": ("removed", None)}
    assert {r.path: r.text for r in read_current(spark, root, "docs").collect()} == {"a.md": "one\n", "sub/b.txt": "", "f g.md": "six"}
    assert {status for status, _ in sync().values()} == {"unchanged"}
