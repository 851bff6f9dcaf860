"""Versioned table output.

A job publishes a table by writing a new run folder and then one commit record,
in a folder of its own so that writers don't disturb each other.  Readers take the newest committed run, so a table is replaced
atomically and a half-written run is never visible.  Nothing is deleted: old
runs stay until an operator prunes them, which also keeps earlier results
available for comparison.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.session import checkpoint_root

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
])


def new_run_id() -> str:
    """Sortable, unique id of one publishing run."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def curve_position(df: DataFrame, keys: list[str], bits: int = 4) -> Column:
    """Place of a row on a space-filling curve (Z-order) over ``keys``.

    Each key is cut into at most 2^``bits`` ranges of about equal row counts, and the bits of the
    range numbers take turns.  Rows near each other on the curve are near in every key.
    """
    turns = []
    for turn, key in enumerate(keys):
        ranges = df.select(key).where(F.col(key).isNotNull()).repartitionByRange(2**bits, key)
        starts = sorted(r.start for r in ranges.groupBy(F.spark_partition_id()).agg(F.min(key).alias("start")).collect())
        number = sum((F.when(F.col(key) >= start, 1).otherwise(0) for start in starts[1:]), F.lit(0))
        turns += [F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(keys) + len(keys) - 1 - turn)
                  for bit in range(bits)]
    return sum(turns, F.lit(0))


def publish(df: DataFrame, root: str, name: str, cluster_by: list[str] | None = None,
            fmt: str = "parquet", interleave: bool = False) -> str:
    """Write ``df`` as a new run of table ``name`` and commit it.

    ``cluster_by`` lays the files out by key: rows are range-partitioned and
    sorted on the keys, so Parquet min/max statistics let later filters on
    those keys skip files.  Returns the path of the run.
    """
    spark = df.sparkSession
    run_id = new_run_id()
    path = f"{root}/{name}/run={run_id}"
    out = df
    if cluster_by:
        order = list(cluster_by)
        if interleave:
            out = stored(df, f"{name}-rows")
            order = [curve_position(out, cluster_by), *cluster_by]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    out.write.mode("errorifexists").format(fmt).save(path)
    commit = spark.createDataFrame([(run_id, path)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.json(f"{root}/{name}/{COMMITS}/{run_id}")
    return path


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed run of ``name``, or ``None``."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/{name}/{COMMITS}/*")
        row = commits.agg(F.max_by("path", "run_id").alias("p")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing committed yet
    return row["p"] if row else None


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed run of table ``name``."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed run under {root}")
    return spark.read.format(fmt).load(path)


def publish_and_read(df: DataFrame, root: str, name: str,
                     cluster_by: list[str] | None = None, interleave: bool = False) -> DataFrame:
    """Publish ``df`` and return the written table.

    Reading the written files back cuts the lineage, so later stages do not
    recompute the job.
    """
    path = publish(df, root, name, cluster_by, interleave=interleave)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back (by the session ``reader``, if given).

    Each row is computed once, a lost executor costs a reread, and the plan that follows
    knows the table's true size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
