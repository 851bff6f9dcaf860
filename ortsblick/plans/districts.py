"""District sheet jobs: canonical keys, parsed values and the district master.

The district sheets arrive as one long table (sheet, district, year, header,
value).  Keeping them long means one cleaning pass and one aggregation serve
every sheet; wide views are produced only where a job asks for named columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.functions.keys import canonical_district, district_base_key, strip_ws
from ortsblick.functions.numbers import is_decimal_text, parse_sheet_value, strip_to_numeric
from ortsblick.plans import sqlparts as Q
from ortsblick.session import output_root
from ortsblick.sources.store import publish, publish_and_read
from ortsblick.sources.tables import Inputs

log = logging.getLogger(__name__)

TOURISM_SHEETS = ["tourism_totals", "tourism_changes"]
PREFERRED_YEAR = 2024
# Price-sheet headers and their output columns.
PRICE_COLUMNS = [("minRent", "min_rent"), ("avgRent", "avg_rent"), ("maxRent", "max_rent"),
                 ("minBuy", "min_buy"), ("avgBuy", "avg_buy")]


def register_district_keys(register: DataFrame) -> DataFrame:
    """Distinct district keys of the area register."""
    return (register.select(district_base_key("bezirk").alias("reg_key"))
            .where(F.col("reg_key").isNotNull()).distinct())


def resolve_district_keys(raw_keys: DataFrame, reg_keys: DataFrame) -> DataFrame:
    """Map each distinct raw key to its register key.

    A key equal to a register key stays.  Otherwise, when its '-' parts are
    prefixes of the parts of exactly one register key (same number of parts),
    it becomes that key; abbreviations like 'lindena-sandbe' resolve this way.
    Every register key is listed under each beginning of each of its parts, and a
    raw key looks up its longest part there, so it only meets keys that share it.
    """
    def parts(c):
        return F.split(F.col(c), "-")

    longest = F.array_max(F.transform("rp", lambda p, i: F.struct(F.length(p).alias("n"), i.alias("place"), p.alias("start"))))
    r = raw_keys.select("key", parts("key").alias("rp")).select("key", "rp", F.size("rp").alias("np"), longest.alias("part")) \
        .select("key", "rp", "np", "part.place", "part.start")
    g = reg_keys.select("reg_key", parts("reg_key").alias("gp")).select("*", F.size("gp").alias("np"), F.posexplode("gp").alias("place", "part")) \
        .where("part != ''").select("reg_key", "gp", "np", "place", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("n"), "part") \
        .select("reg_key", "gp", "np", "place", F.expr("left(part, n)").alias("start"))
    cand = (r.join(g, ["np", "place", "start"])
            .where(F.forall(F.arrays_zip("rp", "gp"),
                            lambda z: F.startswith(z["gp"], z["rp"])))
            .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("reg_key").alias("only")))
    exact = raw_keys.join(reg_keys, raw_keys["key"] == reg_keys["reg_key"], "left_semi") \
        .select("key", F.col("key").alias("resolved"))
    prefix = cand.where("n = 1").select("key", F.col("only").alias("resolved"))
    resolved = exact.unionByName(prefix.join(exact.select("key"), "key", "left_anti"))
    return raw_keys.join(resolved, "key", "left").select(
        "key", F.coalesce("resolved", "key").alias("resolved"),
        F.col("resolved").isNotNull().alias("in_register"))


def clean_sheet_rows(sources: DataFrame, register: DataFrame) -> DataFrame:
    """Every sheet row with its resolved district key and parsed value."""
    base = sources.withColumn("_key", district_base_key("bezirk"))
    raw_keys = base.select(F.col("_key").alias("key")).where("key IS NOT NULL").distinct()
    keymap = resolve_district_keys(raw_keys, register_district_keys(register))
    out = base.join(keymap, base["_key"] == keymap["key"], "left")
    return out.select(
        "source", "indicator", "year", F.col("bezirk").alias("bezirk_raw"),
        F.col("resolved").alias("bezirk"), F.col("value").alias("value_text"),
        parse_sheet_value("value").alias("value"), F.col("in_register"))


def sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return clean_sheet_rows(t.district_sources, t.area_register)


def district_name_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Canonical form of every raw district spelling of the sheets."""
    src = Inputs(spark, base).district_sources
    return (src.select(F.col("bezirk").alias("raw")).where("raw IS NOT NULL").distinct()
            .select("raw", canonical_district("raw").alias("canonical")))


def district_source_values(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet row cleaned: district key, parsed number and raw text."""
    return sheet_rows(spark, base).drop("in_register")


def with_preferred_year(rows: DataFrame, sheets: list[str]) -> DataFrame:
    """Keep rows of ``sheets`` in their sheet's preferred year; other sheets pass.

    The preferred year is 2024 when any row of the sheet has it, else the
    sheet's latest year.  It comes from one small aggregate per sheet that is
    broadcast back (one row per sheet).
    """
    years = (rows.where(F.col("source").isin(sheets))
             .groupBy("source")
             .agg(F.coalesce(F.max(F.when(F.col("year") == PREFERRED_YEAR, F.col("year"))),
                             F.max("year")).alias("pref_year")))
    out = rows.join(F.broadcast(years), "source", "left")
    return out.where(~F.col("source").isin(sheets) | (F.col("year") == F.col("pref_year")))


def district_master(spark: SparkSession, base: str) -> DataFrame:
    """Long district master: one value per (district, sheet, header)."""
    rows = with_preferred_year(sheet_rows(spark, base), TOURISM_SHEETS)
    rows = rows.where(F.col("bezirk").isNotNull())
    value = (F.when(F.col("source") == "toilets", F.count("value_text").cast("double"))
             .when(F.col("source") == "rent_prices", F.avg("value"))
             .otherwise(F.sum("value")))
    return (rows.groupBy("bezirk", "source", "indicator")
            .agg(value.alias("value"), F.count(F.lit(1)).alias("n_rows"),
                 F.bool_or("in_register").alias("in_register")))


def district_master_build(spark: SparkSession, base: str) -> DataFrame:
    """Publish the long district master and log keys outside the register."""
    m = district_master(spark, base)
    out = publish_and_read(m, output_root(spark), "district_master",
                           cluster_by=["bezirk", "source", "indicator"])
    unresolved = out.where(~F.col("in_register")).select("bezirk").distinct()
    publish(unresolved, output_root(spark), "district_master_unresolved_keys")
    keys = [r[0] for r in unresolved.limit(50).collect()]
    if keys:
        log.warning("district keys without a register district: %s", keys)
    return out.drop("in_register")


def tourism_preferred_year(spark: SparkSession, base: str) -> DataFrame:
    """Guests and overnight stays per district for the preferred year."""
    rows = with_preferred_year(sheet_rows(spark, base), ["tourism_totals"])
    rows = rows.where((F.col("source") == "tourism_totals") & F.col("bezirk").isNotNull())
    return rows.groupBy("bezirk").agg(
        F.first("pref_year").cast("int").alias("year"),
        F.sum(F.when(F.col("indicator") == "Guests", F.col("value"))).alias("guests"),
        F.sum(F.when(F.col("indicator") == "Overnightstays", F.col("value"))).alias("overnight_stays"))


def tourism_with_changes(spark: SparkSession, base: str) -> DataFrame:
    """Tourism totals per district and year with the reported change attached."""
    rows = sheet_rows(spark, base).where(F.col("bezirk").isNotNull() & F.col("year").isNotNull())
    totals = (rows.where(F.col("source") == "tourism_totals")
              .groupBy("bezirk", "year")
              .agg(F.sum(F.when(F.col("indicator") == "Guests", F.col("value"))).alias("guests"),
                   F.sum(F.when(F.col("indicator") == "Overnightstays", F.col("value")))
                   .alias("overnight_stays")))
    changes = (rows.where((F.col("source") == "tourism_changes") & (F.col("indicator") == "Change"))
               .groupBy("bezirk", "year").agg(F.avg("value").alias("change_pct")))
    return totals.join(changes, ["bezirk", "year"], "left").select(
        "bezirk", F.col("year").cast("int"), "guests", "overnight_stays", "change_pct")


def district_census_totals(spark: SparkSession, base: str) -> DataFrame:
    """Census measures summed per district, unparsable values counted as 0."""
    rows = sheet_rows(spark, base).where((F.col("source") == "census") & F.col("bezirk").isNotNull())
    return rows.groupBy("bezirk", "indicator").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total"),
        F.count(F.lit(1)).alias("n_rows"))


def toilets_per_district(spark: SparkSession, base: str) -> DataFrame:
    """Public toilets per district: rows with a non-null id."""
    rows = sheet_rows(spark, base).where((F.col("source") == "toilets") & F.col("bezirk").isNotNull())
    return rows.groupBy("bezirk").agg(F.count("value_text").alias("toilets"))


def district_price_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean rent and purchase prices per district from the price sheet."""
    rows = sheet_rows(spark, base).where(
        (F.col("source") == "rent_prices") & F.col("bezirk").isNotNull())
    return rows.groupBy("bezirk").agg(*[
        F.avg(F.when(F.col("indicator") == h, F.col("value"))).alias(name)
        for h, name in PRICE_COLUMNS])


def standard_header(c) -> F.Column:
    """Sheet header to column name: trim, ß to ss, space/hyphen/tab/newline to '_', lower."""
    x = F.replace(strip_ws(c), F.lit("ß"), F.lit("ss"))
    return F.lower(F.translate(x, " -\t\n", "____"))


def indicator_headers_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Standard column name of every (sheet, header) pair."""
    src = Inputs(spark, base).district_sources
    return (src.groupBy("source", "indicator").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("source", "indicator", standard_header("indicator").alias("name"), "n_rows"))


def promote_numeric_values(spark: SparkSession, base: str) -> DataFrame:
    """Per sheet column: do all non-null values parse once reduced to 0-9 . - ?"""
    src = Inputs(spark, base).district_sources
    ok = is_decimal_text(strip_to_numeric("value"))
    return (src.groupBy("source", "indicator")
            .agg(F.count("value").alias("n_values"),
                 F.count_if(F.col("value").isNotNull() & ~ok).alias("n_failed"))
            .select("source", "indicator", (F.col("n_failed") == 0).alias("numeric"),
                    "n_values", "n_failed"))


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
DISTRICT_NAME_CANONICAL_SQL = (
    "SELECT raw, replace(" + Q.trim_ws("lower(replace(replace(replace(raw, 'ö', 'oe'), 'Ö', 'oe'), "
                                       "'.', ''))") + ", ' ', '-') AS canonical "
    "FROM (SELECT DISTINCT bezirk AS raw FROM district_sources WHERE bezirk IS NOT NULL)")
INDICATOR_HEADERS_SQL = (
    "SELECT source, indicator, lower(translate(replace(" + Q.trim_ws("indicator")
    + ", 'ß', 'ss'), ' -' || chr(9) || chr(10), '____')) AS name, count(*) AS n_rows "
    "FROM district_sources GROUP BY source, indicator")
PROMOTE_NUMERIC_SQL = r"""
SELECT source, indicator, n_failed = 0 AS numeric, n_values, n_failed
FROM (SELECT source, indicator, count(value) AS n_values,
             count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(
                 regexp_replace(value, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'))
             AS n_failed
      FROM district_sources GROUP BY source, indicator)"""


def district_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Wide district table: one row per district, one column per sheet header.

    Columns are named ``<sheet>__<standard header>`` from the distinct headers
    (a small list read once); values come from the long district master, so
    every sheet is joined at once by a single pivot instead of a chain of full
    outer joins.  If several headers of a sheet get one standard name, a district
    takes the value of the first of them, in spelling order, that has one.
    """
    m = district_master(spark, base).withColumn(
        "_col", F.concat_ws("__", F.col("source"), standard_header("indicator")))
    names = sorted(r[0] for r in m.select("_col").distinct().collect())
    return m.groupBy("bezirk").pivot("_col", names).agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("indicator"))))


def district_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Every district ranked by each (sheet, header) of the long district master.

    Highest value first, NULLs last, ties by district key.  The window is
    partitioned by (sheet, header), each holding one row per district.
    """
    m = district_master(spark, base)
    w = Window.partitionBy("source", "indicator").orderBy(F.col("value").desc_nulls_last(),
                                                          F.col("bezirk"))
    return m.select("source", "indicator", F.row_number().over(w).cast("int").alias("rank"),
                    "bezirk", "value")
