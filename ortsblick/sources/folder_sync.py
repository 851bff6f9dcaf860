"""A document table that follows a folder of text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.sources.store import current_path, publish_and_read, read_current, stored

_NO_DOCUMENTS = "path string, modified timestamp, text string"


def sync_folder(spark: SparkSession, folder: str, root: str, name: str) -> DataFrame:
    """Bring table ``name`` below ``root`` up to date with the .md and .txt files of ``folder``.

    Files of all subfolders are listed with their modification times; only those that are
    new or changed since the last run are read, whole.  The table holds ``path`` (below
    ``folder``), ``modified`` and ``text``, and has no row for a deleted file.  Returns
    ``path``, ``status`` (new, changed, unchanged or removed) and ``text``, null if removed.
    """
    inside = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/", folder.rstrip("/")) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{md,txt}")
    below = F.expr("substring(path, locate(inside, path) + length(inside))")

    def named(found: DataFrame) -> DataFrame:
        return found.withColumn("inside", F.lit(inside)).withColumn("path", below).drop("inside")

    listed = named(files.load(folder).select("path", F.col("modificationTime").alias("modified")))
    # Scans skip empty files, so those come from Spark's list of files; their time doesn't matter.
    names = [(name,) for name in files.load(folder).inputFiles()]
    names = named(spark.createDataFrame(names, "path string").select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path")))
    listed = listed.unionAll(names.join(listed, "path", "left_anti").withColumn("modified", F.timestamp_seconds(F.lit(0))))
    known = (read_current(spark, root, name) if current_path(spark, root, name)
             else spark.createDataFrame([], _NO_DOCUMENTS))
    before = known.select("path", F.col("modified").alias("last_modified"), F.col("text").alias("last_text"))
    status = (F.when(F.col("modified").isNull(), "removed").when(F.col("last_modified").isNull(), "new")
              .when(F.col("modified") != F.col("last_modified"), "changed").otherwise("unchanged"))
    compared = stored(listed.join(before.drop("last_text"), "path", "full").select("path", "modified", status.alias("status")), "compared-files")
    fresh = compared.where("status IN ('new', 'changed')")
    # Spark lists, but doesn't open, files that are older than the oldest fresh one.
    oldest = fresh.agg(F.date_format(F.min("modified") - F.expr("INTERVAL 1 SECOND"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    texts = spark.createDataFrame([], "path string, text string")
    if oldest:
        texts = named(files.option("modifiedAfter", oldest).load(folder).select("path", F.col("content").cast("string").alias("text")))
        texts = texts.join(fresh.select("path"), "path", "left_semi")
    current = compared.join(texts, "path", "left").join(before.select("path", "last_text"), "path", "left").select(
        "path", "modified", "status", F.when(F.col("status") == "unchanged", F.col("last_text")).otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    current = stored(current, "synced-documents")
    if not compared.where("status <> 'unchanged'").isEmpty():
        publish_and_read(current.where("status <> 'removed'").select("path", "modified", "text"), root, name, cluster_by=["path"])
    return current.select("path", "status", F.when(F.col("status") != "removed", F.col("text")).alias("text"))
