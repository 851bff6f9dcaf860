"""Column statistics on long (entity, column, value) tables.

Wide area tables are unpivoted once and every statistic becomes a grouped
aggregate keyed by column name, so the work scales with rows times columns
and each aggregate merges map-side.  Exact ranks use a two-level scheme
(value buckets from approximate quantiles, then ranks inside each bucket), so
no single task ever sorts a whole column.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], columns: list[str], name: str = "column",
            value: str = "value") -> DataFrame:
    """Unpivot ``columns`` to (ids..., name, value) with values as doubles."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)


def exact_percentiles(long: DataFrame, group: str | list[str], value: str, ps: list[float],
                      accuracy: int = 10_000) -> DataFrame:
    """Per ``group``: number ``n`` and array ``percentiles`` of its non-null values, linear at p × (n − 1).

    A quantile sketch, whose ranks are off by at most n / ``accuracy``, brackets each wanted
    rank.  A second pass counts the values: singly inside the brackets, in one sum per gap
    between them.  The result is exact, and what is sorted per group is a small share of its
    values, 8 × len(ps) / ``accuracy`` of them at most; repeated values count once.

    Groups are meant to be few, such as columns or categories: their brackets are broadcast.
    ``long`` is read twice, so store it first if it is costly to compute.  NULL is a group of
    its own; a group without values has no row.
    """
    keys = [group] if isinstance(group, str) else list(group)
    values = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    margin = 4.0 / accuracy
    around = [min(1.0, max(0.0, p + side)) for p in ps for side in (-margin, margin)]
    sketch = values.groupBy(*keys).agg(F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                       F.percentile_approx("_v", around, accuracy).alias("_q"))
    # a group with fewer values than the sketch can tell apart is counted singly throughout
    few = F.col("_n") <= accuracy
    brackets = F.array(*[F.struct(F.when(few, F.col("_min")).otherwise(F.col("_q")[2 * i]).alias("low"),
                                  F.when(few, F.col("_max")).otherwise(F.col("_q")[2 * i + 1]).alias("high"))
                         for i in range(len(ps))])
    sketch = sketch.select("_n", brackets.alias("_b"), *[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)])
    same_group = reduce(Column.__and__, [values[k].eqNullSafe(sketch[f"_g{i}"]) for i, k in enumerate(keys)])

    v = F.col("_v")
    single = F.exists("_b", lambda b: (b["low"] <= v) & (v <= b["high"]))
    bracket_before = F.array_max(F.transform(F.filter("_b", lambda b: b["high"] < v), lambda b: b["high"]))
    counted = values.join(F.broadcast(sketch), same_group).groupBy(
        *keys, "_n", F.when(single, v).otherwise(bracket_before).alias("_at"), (~single).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_c"))
    ranked = counted.withColumn("_end", F.sum("_c").over(Window.partitionBy(*keys).orderBy("_at", "_gap")))

    def at(position: Column) -> Column:
        return F.min(F.when(~F.col("_gap") & (F.col("_end") > position), F.col("_at")))

    positions = [(F.col("_n") - 1) * F.lit(float(p)) for p in ps]
    found = ranked.groupBy(*keys, "_n").agg(*[
        at(cut(position)).alias(f"{name}{i}") for i, position in enumerate(positions)
        for name, cut in (("_lo", F.floor), ("_hi", F.ceil))])
    return found.select(*keys, F.col("_n").alias("n"), F.array(*[
        F.col(f"_lo{i}") + (position - F.floor(position)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
        for i, position in enumerate(positions)]).alias("percentiles"))


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1..n numbering of a small result in ``order`` (used after a limit)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def average_ranks(long: DataFrame, group: list[str], value: str, rows_per_bucket: int = 200_000,
                  n_rows: int | None = None) -> DataFrame:
    """Add ``rank``: the 1-based rank of ``value`` within ``group``, ties averaged.

    Values are first cut into buckets at approximate quantiles of their group;
    equal values always share a bucket.  Bucket sizes give each bucket's
    offset (a small window over at most a few hundred buckets per group), and
    ranks inside a bucket come from a window partitioned by (group, bucket).
    The result is exact; only the bucket boundaries are approximate.
    """
    n = n_rows if n_rows is not None else long.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets == 1:
        b = long.withColumn("_bucket", F.lit(0))
    else:
        qs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = long.groupBy(*group).agg(
            F.percentile_approx(value, qs, 10000).alias("_bounds"))
        b = long.join(bounds, group).withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda x: x < F.col(value)))).drop("_bounds")
    sizes = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0))).drop("_bn")
    b = b.join(offsets, group + ["_bucket"])
    w_in = Window.partitionBy(*group, "_bucket").orderBy(value)
    w_tie = Window.partitionBy(*group, "_bucket", value)
    return b.withColumn(
        "rank", F.col("_off") + F.rank().over(w_in)
        + (F.count(F.lit(1)).over(w_tie) - F.lit(1)) / F.lit(2.0)
    ).drop("_bucket", "_off")


def pair_long(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """(ids..., x, y, vx, vy) for each column pair x <= y (list order), both present.

    Emits at most columns² / 2 rows per input row, a fixed factor set by the
    column list; results for y < x are mirrored by :func:`mirror_pairs`.
    """
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("n"),
                             F.col(c).cast("double").alias("v"))
                    for i, c in enumerate(columns)])
    a = df.select(*ids, arr.alias("_a"))
    a = a.select(*ids, F.explode("_a").alias("_x"), "_a")
    a = a.select(*ids, "_x", F.explode("_a").alias("_y")).where(F.col("_x.i") <= F.col("_y.i"))
    return a.select(*ids, F.col("_x.n").alias("x"), F.col("_y.n").alias("y"),
                    F.col("_x.v").alias("vx"), F.col("_y.v").alias("vy")).where(
        F.col("vx").isNotNull() & F.col("vy").isNotNull())


def mirror_pairs(res: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the (y, x) row of every off-diagonal (x, y) result row.

    With ``columns``, pairs without a single complete row are added with
    ``n = 0`` and a NULL ``r`` (the column list is schema, not data).
    """
    other = [c for c in res.columns if c not in ("x", "y")]
    flipped = res.where(F.col("x") != F.col("y")).select(
        F.col("y").alias("x"), F.col("x").alias("y"), *other)
    out = res.unionByName(flipped)
    if columns:
        spark = res.sparkSession
        names = spark.createDataFrame([(c,) for c in columns], "x string")
        grid = names.select("x", F.explode(F.array(*[F.lit(c) for c in columns])).alias("y"))
        out = grid.join(out, ["x", "y"], "left").select(
            "x", "y", "r", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    return out


def pearson_from_pairs(pairs: DataFrame, vx: str = "vx", vy: str = "vy") -> DataFrame:
    """Pearson r per (x, y) from central moments; NULL for n < 2 or zero variance."""
    return pairs.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(vx, vy).alias("_c"), F.stddev_samp(vx).alias("_sx"),
        F.stddev_samp(vy).alias("_sy"),
    ).select("x", "y", F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                              F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")))
             .alias("r"), "n")
