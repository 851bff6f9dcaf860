"""File formats: GeoJSON, document folders and extension-chosen tables round-trip exactly."""

from __future__ import annotations

import os
import tempfile

from ortsblick.sources import files as FL
from ortsblick.sources.tables import SCHEMAS, Inputs


def test_geojson_round_trip(spark, sf001):
    b = Inputs(spark, sf001).boundaries
    out = os.path.join(tempfile.mkdtemp(prefix="run-geo-"), "b")
    FL.write_geojson(b, out, documents=3)
    back = FL.read_geojson(spark, out)
    assert back.schema == b.schema
    assert back.exceptAll(b).count() == 0 and b.exceptAll(back).count() == 0


def test_corpus_folder(spark):
    root = tempfile.mkdtemp(prefix="run-docs-")
    os.makedirs(os.path.join(root, "a", "b"))
    # made-up documents for the test
    files = {"a/glossary.md": "**X**: y\n", "a/b/notes.txt": "plain\ntext", "a/skip.csv": "x,y"}
    for rel, text in files.items():
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {r.path: r.text for r in FL.read_corpus(spark, root).collect()}
    assert got == {"a/glossary.md": "**X**: y\n", "a/b/notes.txt": "plain\ntext"}


def test_table_files_round_trip(spark, sf001):
    reg = Inputs(spark, sf001).area_register
    base = tempfile.mkdtemp(prefix="run-tables-")
    for ext in ("csv", "json", "parquet"):
        path = os.path.join(base, f"register.{ext}")
        FL.write_table_file(reg, path)
        back = FL.read_table_file(spark, path, SCHEMAS["area_register"])
        assert back.exceptAll(reg).count() == 0 and reg.exceptAll(back).count() == 0
