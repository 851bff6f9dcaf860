"""Training corpus from raw documents: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.near_duplicates import near_duplicate_groups
from ortsblick.llm.repeated_passages import remove_repeated_passages
from ortsblick.llm.shared import stored, table
from ortsblick.llm.source_mix import mix_sources
from ortsblick.llm.subwords import encode_texts, read_model
from ortsblick.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    toxic = score_toxicity(docs, table(spark, sf_dir, "labels")).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cleaned = remove_repeated_passages(docs)
    left = (F.col("removed_lines") == 0) | (F.trim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the source mix takes it."""
    taken = mix_sources(docs).where("times > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "times"))).select("doc_id")
    return docs.join(taken, "doc_id").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their subword ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("subwords", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
