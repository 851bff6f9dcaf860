"""Model features under every choice of imputation and scaling, for comparing segmentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.operators.stats import exact_percentiles, to_long
from ortsblick.plans.features import KEYS
from ortsblick.plans.segments import model_input


def fill_values(long: DataFrame) -> DataFrame:
    """Per feature: its range, and the value that each kind of imputation puts in place of a NULL."""
    values = long.where("value IS NOT NULL")
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # the most frequent value, the smallest one on ties
    common = counts.groupBy("feature").agg(F.max_by("value", F.struct("n", -F.col("value"))).alias("most_frequent"))
    spread = values.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.avg("value").alias("mean"))
    median = exact_percentiles(values, "feature", "value", [0.5]).select("feature", F.col("percentiles")[0].alias("median"))
    # rounding must not carry the mean of a constant feature off its value
    inside = F.greatest("low", F.least("high", "mean"))
    return spread.withColumn("mean", inside).join(common, "feature").join(median, "feature")


def preprocess(df: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """Long table of (ids, feature, imputation, scaling, value), nine rows per id and feature.

    Constant features become 0 when scaled; a feature without values stays NULL.
    """
    long = to_long(df, ids, features, "feature", "value")
    # one row per feature on the joined side: its size is set by the column list
    filled = long.join(F.broadcast(fill_values(long)), "feature", "left").select(
        *ids, "feature", "value", "low", "high", F.explode(F.create_map(
            F.lit("median"), F.col("median"), F.lit("mean"), F.col("mean"),
            F.lit("most_frequent"), F.col("most_frequent"))).alias("imputation", "fill")) \
        .withColumn("value", F.coalesce("value", "fill"))
    moments = filled.groupBy("feature", "imputation").agg(F.avg("value").alias("centre"), F.stddev_pop("value").alias("deviation"))

    x, constant = F.col("value"), F.col("low") == F.col("high")
    standard = F.when(constant, 0.0).otherwise(F.try_divide(x - F.col("centre"), F.col("deviation")))
    minmax = F.when(constant, 0.0).otherwise(F.try_divide(x - F.col("low"), F.col("high") - F.col("low")))
    return filled.join(F.broadcast(moments), ["feature", "imputation"]).select(
        *ids, "feature", "imputation", F.explode(F.create_map(
            F.lit("none"), x, F.lit("standard"), standard, F.lit("minmax"), minmax)).alias("scaling", "value"))


def feature_preprocessing_options(spark: SparkSession, base: str) -> DataFrame:
    """Every model feature of every area under each imputation and scaling."""
    df, features = model_input(spark, base)
    return preprocess(df, KEYS, features)
