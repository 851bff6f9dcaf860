"""Data-quality and statistics jobs: profiles, outliers, correlations,
distributions and trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.operators import stats as ST
from ortsblick.operators.poi import POI_COLUMNS
from ortsblick.plans.features import (CLASS_COL, FEATURE_COLUMNS, INCOME_COL, KEYS,
                                      area_features, master_with_features)
from ortsblick.plans.poi import RATE_COLUMNS, add_rates, poi_rates_per_1k
from ortsblick.plans.areas import final_area_master
from ortsblick.plans import sqlparts as Q
from ortsblick.session import checkpoint_root
from ortsblick.sources.tables import SCHEMAS, Inputs

DESCRIBE_PS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
CORRELATION_COLUMNS = FEATURE_COLUMNS + ["total_population", CLASS_COL, INCOME_COL]


def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Null counts and shares per column of the map-feature table (NaN is null)."""
    poi = Inputs(spark, base).poi_features
    fields = poi.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    one = poi.agg(*aggs)
    long = one.unpivot("_rows", [f.name for f in fields], "column", "n_missing")
    long = long.where(F.col("n_missing") > 0).select(
        "column", "n_missing", (F.col("n_missing") * 100.0 / F.col("_rows")).alias("pct_missing"))
    return ST.with_rank(long, [F.col("pct_missing").desc(), F.col("column")])


def string_value_samples(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First five distinct values of each text column of the rent index."""
    ri = Inputs(spark, base).rent_index
    cols = [f.name for f in ri.schema.fields if isinstance(f.dataType, T.StringType)]
    long = ri.select("segment_id", *cols).unpivot("segment_id", cols, "column", "value") \
        .where(F.col("value").isNotNull())
    first = long.groupBy("column", "value").agg(F.min("segment_id").alias("_first"))
    w = F.row_number().over(Window.partitionBy("column").orderBy("_first", "value"))
    top = first.withColumn("position", w.cast("int")).where(F.col("position") <= n)
    nd = first.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return top.join(nd, "column").select("column", "position", "value", "n_distinct")


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys in the raw tables that should identify rows."""
    t = Inputs(spark, base)
    checks = [
        ("poi_features", t.poi_features, ["osm_type", "osm_id", "fetched_for"]),
        ("households", t.households, ["request_id"]),
        ("questions", t.questions, ["question_id"]),
        ("population_cube", t.population_cube, ["bezirk", "ortsteil", "age_group", "gender"]),
        ("plr_income", t.plr_income, ["plr"]),
    ]
    parts = []
    for name, df, keys in checks:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
        parts.append(g.agg(
            F.sum("c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("c") > 1).alias("n_dup_keys"),
        ).select(F.lit(name).alias("check"), "n_rows", "n_keys", "n_dup_keys",
                 (F.col("n_rows") - F.col("n_keys")).alias("surplus")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def population_validity(spark: SparkSession, base: str) -> DataFrame:
    """Areas with missing keys or bad population; POI columns with invalid counts."""
    m = final_area_master(spark, base)
    areas = m.where(_blank("bezirk") | _blank("ortsteil") | F.col("total_population").isNull()
                    | (F.col("total_population") <= 0)).select(
        F.lit("area").alias("kind"), "bezirk", "ortsteil", F.lit(None).cast("string").alias("column"))
    long = ST.to_long(m, KEYS, POI_COLUMNS)
    invalid = (F.col("value") < 0) | (F.abs(F.col("value") - F.round("value")) > 1e-8)
    cols = long.groupBy("column").agg(F.bool_or(invalid).alias("bad")).where("bad").select(
        F.lit("column").alias("kind"), F.lit(None).cast("string").alias("bezirk"),
        F.lit(None).cast("string").alias("ortsteil"), "column")
    return areas.unionByName(cols)


def rate_long(spark: SparkSession, base: str) -> DataFrame:
    """Every rate of every area as one row, stored because the statistics read it several times."""
    checkpoint_root(spark)
    return ST.to_long(poi_rates_per_1k(spark, base), KEYS, RATE_COLUMNS).checkpoint()


def feature_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and percentiles of every POI rate column."""
    long = rate_long(spark, base)
    d = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    d = d.join(ST.exact_percentiles(long, "column", "value", DESCRIBE_PS).drop("n"), "column", "left")
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    d = d.select("column", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                 *[F.col("percentiles")[i].alias(nm) for i, nm in enumerate(names)], "max")
    return ST.with_rank(d, [F.col("mean").desc_nulls_last(), F.col("column")])


def zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Rate values more than three population deviations from the column mean.

    Nulls are filled with the column median first.  Per-column statistics are
    one small table broadcast back to the long rows.
    """
    long = rate_long(spark, base)
    med = ST.exact_percentiles(long, "column", "value", [0.5]).select("column", F.col("percentiles")[0].alias("_med"))
    filled = long.join(F.broadcast(med), "column").withColumn(
        "value", F.coalesce(F.col("value"), F.col("_med")))
    st = filled.groupBy("column").agg(F.avg("value").alias("_mu"),
                                      F.stddev_pop("value").alias("_sd"))
    z = filled.join(F.broadcast(st), "column").withColumn(
        "z", F.when(F.col("_sd") > 0, F.try_divide(F.col("value") - F.col("_mu"), F.col("_sd"))))
    return z.where(F.abs("z") > 3).select("column", *KEYS, "value", "z")


def correlation_input(spark: SparkSession, base: str) -> DataFrame:
    """The 13 measures per area, checkpointed.

    The engineered measures are long expressions over the wide master; the
    checkpoint (one row per area, in the shared checkpoint folder) gives the
    pair expansion a short plan instead of re-deriving them per pair.
    """
    checkpoint_root(spark)
    return master_with_features(spark, base).select(*KEYS, *CORRELATION_COLUMNS).checkpoint()


def pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of area measures, pairwise-complete rows."""
    pairs = ST.pair_long(correlation_input(spark, base), KEYS, CORRELATION_COLUMNS)
    return ST.mirror_pairs(ST.pearson_from_pairs(pairs), CORRELATION_COLUMNS)


def strong_correlations(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Pairs whose correlation is at least 0.5 in absolute value."""
    p = pearson_matrix(spark, base)
    return p.where(F.col("r").isNotNull() & (F.abs("r") >= threshold))


def spearman_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Spearman correlation: Pearson of average ranks within each pair's rows."""
    pairs = ST.pair_long(correlation_input(spark, base), KEYS, CORRELATION_COLUMNS)
    pairs = pairs.checkpoint()
    n = pairs.count()
    rx = ST.average_ranks(pairs, ["x", "y"], "vx", n_rows=n).withColumnRenamed("rank", "rx")
    rxy = ST.average_ranks(rx, ["x", "y"], "vy", n_rows=n).withColumnRenamed("rank", "ry")
    return ST.mirror_pairs(ST.pearson_from_pairs(rxy, "rx", "ry"), CORRELATION_COLUMNS)


def histogram_bins(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bin counts per modelling feature, empty bins included."""
    long = ST.to_long(area_features(spark, base), KEYS, FEATURE_COLUMNS).where(
        F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                     F.count(F.lit(1)).alias("cnt"))
    binned = long.join(F.broadcast(rng), "column").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo"))
                            / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.when(
        F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))))
    width = (F.col("hi") - F.col("lo")) / bins
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select(
        "column", "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
            F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


DENSITY_COLUMNS = ["supermarket_per_1k", "cafes_per_1k", "green_space_per_1k"]


def density_curve(spark: SparkSession, base: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth) of three rates on a fixed grid.

    Each value meets the 200 grid points of its column through a broadcast
    join (a fixed factor per row); densities are sums per grid point.
    """
    long = ST.to_long(poi_rates_per_1k(spark, base), KEYS, DENSITY_COLUMNS).where(
        F.col("value").isNotNull())
    st = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                                    F.min("value").alias("lo"), F.max("value").alias("hi"))
    st = st.where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    st = st.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start, stop = F.col("lo") - 3 * F.col("h"), F.col("hi") + 3 * F.col("h")
    grid = st.select("column", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                     start.alias("_a"), stop.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("point") / (points - 1))
    j = long.join(F.broadcast(grid), "column")
    k = F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.pow(F.col("h"), 2)))
    return j.groupBy("column", "point", "x", "n", "h").agg(F.sum(k).alias("_s")).select(
        "column", F.col("point").cast("int"), "x",
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))).alias("density"))


BOX_MEASURES = [INCOME_COL, "total_pois"]


def box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per measure and category."""
    m = master_with_features(spark, base).select("classification_category", *BOX_MEASURES)
    checkpoint_root(spark)
    long = m.withColumnRenamed("classification_category", "category").unpivot(
        "category", BOX_MEASURES, "measure", "value").where(F.col("value").isNotNull()).checkpoint()
    q = ST.exact_percentiles(long, ["measure", "category"], "value", [0.25, 0.5, 0.75])
    q = q.select("measure", "category", "n", F.col("percentiles")[0].alias("q1"),
                 F.col("percentiles")[1].alias("median"), F.col("percentiles")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumnsRenamed({"measure": "_m", "category": "_c"})
    # category may be NULL (its own group), so the join compares null-safely
    j = long.join(q, long["measure"].eqNullSafe(q["_m"]) & long["category"].eqNullSafe(q["_c"]))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    agg = j.groupBy(F.col("_m").alias("measure"), F.col("_c").alias("category"),
                    "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("n_outliers"))
    return agg.select("measure", "category", "n", "q1", "median", "q3", "iqr", "whisker_low",
                      "whisker_high", "n_outliers")


TREND_PAIRS = [(INCOME_COL, CLASS_COL), ("total_pois", "total_population"),
               ("rent_to_income_ratio", CLASS_COL)]


def linear_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares slope and intercept for fixed pairs of area measures."""
    m = master_with_features(spark, base)
    parts = []
    for y, x in TREND_PAIRS:
        xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
        both = m.select(xv.alias("x"), yv.alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
        parts.append(both.agg(
            F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_c"),
            F.var_samp("x").alias("_v"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        ).select(F.lit(y).alias("y"), F.lit(x).alias("x"),
                 F.when((F.col("n") >= 2) & (F.col("_v") > 0), F.col("_c") / F.col("_v")).alias("slope"),
                 "n", "_mx", "_my"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("y", "x", "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
                      "n")


APPROX_PS = [0.05, 0.50, 0.95, 0.99]


def approx_rate_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of each rate column (bounded-memory sketches)."""
    long = rate_long(spark, base)
    a = long.groupBy("column").agg(
        F.percentile_approx("value", APPROX_PS, 10000).alias("_v"), F.count("value").alias("n"))
    rows = a.select("column", "n", F.posexplode(F.coalesce(
        F.col("_v"), F.array_repeat(F.lit(None).cast("double"), len(APPROX_PS)))).alias("_i", "value"))
    ps = F.array(*[F.lit(p) for p in APPROX_PS])
    return rows.select("column", ps[F.col("_i")].alias("p"), "value", "n")


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"check\", CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_keys, "
    f"count(*) FILTER (WHERE c > 1) AS n_dup_keys, CAST(sum(c) - count(*) AS BIGINT) AS surplus "
    f"FROM (SELECT count(*) AS c FROM {t} GROUP BY {k})"
    for t, k in [("poi_features", "osm_type, osm_id, fetched_for"), ("households", "request_id"),
                 ("questions", "question_id"),
                 ("population_cube", "bezirk, ortsteil, age_group, gender"), ("plr_income", "plr")])
_RATES_LONG = (f"SELECT bezirk, ortsteil, \"column\", CAST(value AS DOUBLE) AS value FROM "
               f"(UNPIVOT ({Q.POI_RATES_BODY}) ON {', '.join(Q.RATE_COLUMNS)} "
               f"INTO NAME \"column\" VALUE value)")
FEATURE_DESCRIBE_SQL = f"""
SELECT "column", n, mean, std, min, p[1] AS p01, p[2] AS p05, p[3] AS p25, p[4] AS p50, p[5] AS p75,
       p[6] AS p95, p[7] AS p99, max,
       CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, "column") AS INTEGER) AS rank
FROM (SELECT "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
             min(value) AS min, max(value) AS max,
             quantile_cont(value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p
      FROM ({_RATES_LONG}) GROUP BY "column")"""
_TREND = " UNION ALL ".join(
    f"SELECT '{y}' AS y, '{x}' AS x, count(*) AS n, covar_samp({x}, {y}) AS c, var_samp({x}) AS v, "
    f"avg({x}) AS mx, avg({y}) AS my FROM (SELECT * FROM ({Q.AREA_FEATURES_BODY}) JOIN "
    f"({Q.FINAL_MASTER_BODY}) USING (bezirk, ortsteil)) WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for y, x in [("subdistrict_avg_median_income_eur", "subdistrict_avg_mietspiegel_classification"),
                 ("total_pois", "total_population"),
                 ("rent_to_income_ratio", "subdistrict_avg_mietspiegel_classification")])
LINEAR_TREND_SQL = f"""
SELECT y, x, CASE WHEN n >= 2 AND v > 0 THEN c / v END AS slope,
       my - (CASE WHEN n >= 2 AND v > 0 THEN c / v END) * mx AS intercept, n
FROM ({_TREND})"""


ANOMALY_P99_RATES = ["supermarket_per_1k", "cafes_per_1k", "green_space_per_1k"]


def area_anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Areas with a data-quality or outlier flag, with their counts and rates.

    Flags: missing or non-positive population, any NULL or negative POI count,
    amenity richness above the 95th or below the 5th percentile, and
    supermarket, cafe or green-space rates above the 99th percentile.  The area
    table is stored once; all percentiles come from one pass over its columns.
    """
    checkpoint_root(spark)
    r = add_rates(master_with_features(spark, base)).checkpoint()
    rich = F.col("amenity_richness")
    measures = ST.to_long(r, [], ["amenity_richness", *ANOMALY_P99_RATES])
    cuts = {row["column"]: row.percentiles for row in  # one row per measure
            ST.exact_percentiles(measures, "column", "value", [0.05, 0.95, 0.99]).collect()}
    none = [None, None, None]
    p05, p95, _ = (F.lit(p).cast("double") for p in cuts.get("amenity_richness", none))
    any_null = F.lit(False)
    any_neg = F.lit(False)
    for c in POI_COLUMNS:
        any_null = any_null | F.col(c).isNull()
        any_neg = any_neg | (F.col(c) < 0)
    flags = {
        "missing_pop": F.col("total_population").isNull() | (F.col("total_population") <= 0),
        "poi_any_null": any_null,
        "poi_any_negative": any_neg,
        "amenity_rich_gt_p95": F.coalesce(rich > p95, F.lit(False)),
        "amenity_rich_lt_p05": F.coalesce(rich < p05, F.lit(False)),
    }
    for c in ANOMALY_P99_RATES:
        p99 = F.lit(cuts.get(c, none)[2]).cast("double")
        flags[f"{c}_gt_p99"] = F.coalesce(F.col(c) > p99, F.lit(False))
    any_flag = F.lit(False)
    for v in flags.values():
        any_flag = any_flag | v
    out = r.select(*KEYS, *[v.alias(k) for k, v in flags.items()], any_flag.alias("any_flag"),
                   "total_population", *POI_COLUMNS, *RATE_COLUMNS)
    return out.where("any_flag")
_POI_COLS = ["osm_id", "osm_type", "fetched_for", "shop", "amenity", "leisure", "landuse", "natural",
             "name", "lon", "lat", "fetched_at"]
_MISSING = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in ("lon", "lat") else "") + ") AS n_missing, count(*) AS n_rows "
    f"FROM poi_features" for c in _POI_COLS)
MISSING_VALUE_REPORT_SQL = f"""
SELECT "column", n_missing, n_missing * 100.0 / n_rows AS pct_missing,
       CAST(row_number() OVER (ORDER BY n_missing * 100.0 / n_rows DESC, "column") AS INTEGER) AS rank
FROM ({_MISSING}) WHERE n_missing > 0"""
STRING_VALUE_SAMPLES_SQL = """
WITH l AS (SELECT segment_id, "column", value FROM (UNPIVOT rent_index
           ON street_name, district, house_numbers, classification INTO NAME "column" VALUE value)
           WHERE value IS NOT NULL),
f AS (SELECT "column", value, min(segment_id) AS first FROM l GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY first, value) AS position,
             count(*) OVER (PARTITION BY "column") AS n_distinct FROM f)
SELECT "column", CAST(position AS INTEGER) AS position, value, n_distinct FROM r WHERE position <= 5"""
_CORR_COLS = CORRELATION_COLUMNS
_CORR_INPUT = (f"SELECT * FROM ({Q.AREA_FEATURES_BODY}) JOIN (SELECT bezirk, ortsteil, total_population, "
               "subdistrict_avg_mietspiegel_classification, subdistrict_avg_median_income_eur "
               f"FROM ({Q.FINAL_MASTER_BODY})) USING (bezirk, ortsteil)")
PEARSON_MATRIX_SQL = f"""
WITH i AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({_CORR_INPUT})),
l AS (SELECT rid, c, CAST(v AS DOUBLE) AS v FROM (UNPIVOT i ON {', '.join(_CORR_COLS)} INTO NAME c VALUE v)),
p AS (SELECT a.c AS x, b.c AS y,
             CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
                  THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r,
             count(*) AS n
      FROM l a JOIN l b USING (rid) GROUP BY a.c, b.c),
g AS (SELECT x, y FROM (VALUES {', '.join(f"('{c}')" for c in _CORR_COLS)}) t1(x),
      (VALUES {', '.join(f"('{c}')" for c in _CORR_COLS)}) t2(y))
SELECT g.x, g.y, p.r, CAST(coalesce(p.n, 0) AS BIGINT) AS n FROM g LEFT JOIN p USING (x, y)"""
_FEAT_LONG = (f"SELECT \"column\", CAST(value AS DOUBLE) AS value FROM (UNPIVOT ({Q.AREA_FEATURES_BODY}) "
              f"ON {', '.join(FEATURE_COLUMNS)} INTO NAME \"column\" VALUE value)")
HISTOGRAM_BINS_SQL = f"""
WITH v AS ({_FEAT_LONG}),
s AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM v GROUP BY "column"),
b AS (SELECT v."column", CASE WHEN hi = lo THEN 0
             ELSE least(CAST(floor(20.0 * (value - lo) / (hi - lo)) AS INTEGER), 19) END AS bin
      FROM v JOIN s USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY "column", bin),
g AS (SELECT "column", lo, hi, unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 20) END) AS bin FROM s)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 20) AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin + 1) * ((hi - lo) / 20) END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin"""


#: Raw tables whose text columns are typed by people or other systems.
TEXT_TABLES = ["area_register", "population_cube", "street_directory", "rent_index", "plr_income", "poi_features", "district_sources"]


def text_columns(table: str) -> list[str]:
    """Names of the text columns of a raw table."""
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


def distinct_text_values(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct value of every text column of the raw tables, with the number of rows that hold it.

    Values are compared and returned exactly as they stand.  Each table is read once, and
    counts are summed before rows move, so a value may fill any share of a column.
    """
    parts = []
    for table in TEXT_TABLES:
        names = text_columns(table)
        parts.append(getattr(Inputs(spark, base), table).select(names).unpivot([], names, "column_name", "value")
                     .where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "n_rows"))
    return reduce(DataFrame.unionAll, parts)


DISTINCT_TEXT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, \"{name}\" AS value, count(*) AS n_rows "
    f"FROM {table} WHERE \"{name}\" IS NOT NULL GROUP BY ALL" for table in TEXT_TABLES for name in text_columns(table))
