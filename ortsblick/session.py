"""Session helpers: building a session and locating shared folders."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.ortsblick.output.dir"


def build_session(master: str | None = None, app_name: str = "ortsblick",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster ``master`` stays ``None`` so the launcher decides.  Adaptive
    execution coalesces small shuffles and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the output
    root (shared storage on a cluster) is set instead, so that
    ``DataFrame.checkpoint`` works; a machine-local temporary folder is never
    used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder where jobs publish their tables.

    Taken from ``spark.ortsblick.output.dir`` when set, else a folder named
    ``ortsblick`` inside the SQL warehouse directory.
    """
    path = spark.conf.get(OUTPUT_CONF, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/ortsblick"
    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path) and not path.startswith("/"):
        path = os.path.abspath(path)
    return path.rstrip("/")


def stable_id(text: str) -> str:
    """Short stable id of an input location, used to name state folders."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
