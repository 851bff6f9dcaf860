"""Generic cleaners for wide statistics tables with raw headers.

Column names are schema, so renaming never launches a job; row-level work is
one projection plus, where keys repeat, one window or aggregate keyed by the
normalised key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ortsblick.functions.keys import merge_key, strip_ws
from ortsblick.functions.numbers import parse_number, parse_whole

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def standard_name(name: str) -> str:
    """Header to column name: trim, ß to ss, each space or hyphen to '_', lower-case."""
    return re.sub(r"[ \-]", "_", name.strip().replace("ß", "ss")).lower()


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name (umlauts stay)."""
    return df.toDF(*[standard_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by a mapping whose keys are matched after standardising both sides."""
    norm = {standard_name(k): v for k, v in mapping.items()}
    return df.withColumnsRenamed({c: norm[standard_name(c)] for c in df.columns
                                  if standard_name(c) in norm})


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row per key in ``order_by`` order (ties broken by all columns)."""
    w = Window.partitionBy(*keys).orderBy(*order_by, *[F.col(c) for c in df.columns])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def clean_district_table(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Standard names, a ``bezirk`` column (from district or bezirk_name when
    absent), trimmed, a ``bezirk_norm`` merge key, first row per key."""
    out = standardize_columns(df)
    if "bezirk" not in out.columns:
        for alt in ("district", "bezirk_name"):
            if alt in out.columns:
                out = out.withColumnRenamed(alt, "bezirk")
                break
    out = out.withColumn("bezirk", strip_ws("bezirk")).withColumn("bezirk_norm", merge_key("bezirk"))
    return keep_first(out, ["bezirk_norm"], order_by)


AREA_ALIASES = {"oteil": "ortsteil", "plr_id": "ortsteil_id", "district": "bezirk"}


def clean_area_table(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Standard names, key aliases where the target is absent, both merge keys,
    and one row per whichever of (ortsteil_id, ortsteil_norm) exist."""
    out = standardize_columns(df)
    for src, dst in AREA_ALIASES.items():
        if src in out.columns and dst not in out.columns:
            out = out.withColumnRenamed(src, dst)
    for c in ("bezirk", "ortsteil"):
        if c in out.columns:
            out = out.withColumn(f"{c}_norm", merge_key(c))
    keys = [k for k in ("ortsteil_id", "ortsteil_norm") if k in out.columns]
    return keep_first(out, keys, order_by) if keys else out


def clean_census(df: DataFrame, names: dict[str, str], whole: tuple[str, ...] = (), decimal: tuple[str, ...] = ()) -> DataFrame:
    """Census table with configured columns, typed, one row per ``ortsteil_id``.

    ``names`` maps raw headers to ortsteil_id, ortsteil and bezirk, and
    ``whole`` and ``decimal`` list the headers of numbers.  Case, outer white
    space, and space, hyphen or underscore don't matter in a header; one that
    the table lacks is an error.  Text that is no number becomes NULL.
    """
    def header(name: str) -> str:
        return standard_name(name)

    raw = {header(c): _quoted(c) for c in df.columns}
    missing = [c for c in (*names, *whole, *decimal) if header(c) not in raw]
    if missing:
        raise KeyError(f"no column for {missing}")
    out = {target: strip_ws(raw[header(c)]) for c, target in names.items()}
    out["ortsteil_id"] = parse_whole(out["ortsteil_id"])
    out |= {f"{c}_norm": merge_key(out[c]) for c in ("ortsteil", "bezirk")}
    out |= {header(c): parse_whole(raw[header(c)]) for c in whole}
    out |= {header(c): parse_number(raw[header(c)]) for c in decimal}
    return keep_first(df.select(*[v.alias(k) for k, v in out.items()]), ["ortsteil_id"], [])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def collapse_by_key(df: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """One row per key: numeric columns summed (all NULL stays NULL), other
    columns take their first non-null value in ``order_by`` order."""
    order = F.struct(*order_by) if order_by else F.lit(0)
    aggs = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.sum(f.name).alias(f.name))
        else:
            aggs.append(F.min_by(f.name, F.when(F.col(f.name).isNotNull(), order)).alias(f.name))
    return df.groupBy(key).agg(*aggs).select(*df.columns)
