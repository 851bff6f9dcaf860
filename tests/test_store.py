"""Published tables: writers side by side, and readers that see whole runs only."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ortsblick.sources.store import COMMITS, current_path, publish, read_current


def test_writers_of_one_table_all_commit(spark):
    root = tempfile.mkdtemp(prefix="run-store-")
    assert current_path(spark, root, "numbers") is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, root, "numbers")
    with ThreadPoolExecutor(4) as writers:
        paths = list(writers.map(lambda k: publish(spark.range(k, k + 5), root, "numbers"), range(12)))
    commits = spark.read.json(f"{root}/numbers/{COMMITS}/*").collect()
    assert {r.path for r in commits} == set(paths) and len(commits) == len(paths)
    assert current_path(spark, root, "numbers") == max(commits, key=lambda r: r.run_id).path
    assert read_current(spark, root, "numbers").count() == 5


def test_interleaved_files_can_be_skipped_by_either_key(spark):
    """Of 64 files, a filter on one key alone reads under half, whichever key it is."""
    root = tempfile.mkdtemp(prefix="run-store-")
    grid = spark.range(64 * 64).selectExpr("id DIV 64 AS area", "concat('kind', lpad(id % 64, 2, '0')) AS kind", "id")
    rows = grid.unionByName(spark.createDataFrame([(None, None, -1), (3, None, -2)], grid.schema))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        path = publish(rows, root, "counts", ["area", "kind"], interleave=True)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.parquet(path)
    assert sorted(map(str, table.collect())) == sorted(map(str, rows.collect()))
    files = table.groupBy(F.input_file_name()).agg(F.min("area"), F.max("area"), F.min("kind"), F.max("kind")).collect()
    assert len(files) > 30
    for low, high, value in ((1, 2, 20), (3, 4, "kind41")):
        assert 0 < sum(f[low] is not None and f[low] <= value <= f[high] for f in files) < len(files) / 2
