"""Mixing document sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget.  Budgets beyond a source's size are met by complete
passes over it; the rest is drawn without replacement: documents are ordered by an
exponential key divided by their quality weight, and taken until the budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored, table

#: Source weights in order of source name, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and the most passes over one source.
MIX_SHARE, MOST_PASSES = 1.5, 2.0
#: Documents are summed in key ranges, so many for every factor e between keys.
KEY_RANGES = 256

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of a text's characters that are letters or spaces."""
    share = F.length(F.regexp_replace(text, r"[^\p{L} ]+", "")) / F.nullif(F.length(text), F.lit(0))
    return F.greatest(F.lit(0.05), F.coalesce(share, F.lit(0.05)))


def key_range(key: Column) -> Column:
    """Number of the range that a sampling key falls into, ascending with the key.

    The logarithm of an exponential key has a density of at most 1/e, and a weight only
    shifts it.  So no range holds much more than 1 / (e * KEY_RANGES) of a source's
    documents, however they are weighted.
    """
    return F.floor(F.log(key) * KEY_RANGES).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_PASSES) -> DataFrame:
    """Word budget ``target`` of each row of ``sizes`` (``source``, ``source_size``).

    Sources share ``share`` of all words by weight; what exceeds ``most`` times a
    source's size goes to the others by weight.  With sources ordered by the size they
    can take per unit of weight, those before the first that isn't filled are full, so
    running sums give the final level in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    room = F.col("source_size") * most
    filling = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    leveled = sizes.withColumn("weight", weight).withColumn("level", level)
    # Behind the first source that isn't filled the levels fall, before it they are too high for the source.
    final = F.max(F.when(F.col("level") * F.col("weight") <= room, F.col("level"))).over(everything)
    return leveled.select("source", "source_size",
                          F.least(room, F.coalesce(final * F.col("weight"), room)).alias("target"))


def mix_sources(documents: DataFrame, quality: Column | None = None, seed: int = 17, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from the source), ``times`` and ``taken`` (words).  Whole documents
    are taken, so a source misses its target by at most half of one document.  Null
    and empty texts have size 0 and are never drawn; null is a source of its own.  The
    draw depends on seed, id and text only, so reruns agree; repeated rows are drawn
    next to each other.
    """
    text = F.col(text_column)
    weight = letter_weight(text) if quality is None else quality
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(2**52)) + 1) / F.lit(2.0**52 + 1)
    items = stored(documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                                    word_count(text).alias("size"), (-F.log(uniform) / weight).alias("key"))
                   .withColumn("range", key_range(F.col("key"))), "mix-items")
    sums = items.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    in_ranges = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("before", F.coalesce(F.sum("range_size").over(in_ranges), F.lit(0)))
               .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
               .select(F.col("source").alias("name"), F.col("range").alias("key_range"), "before", "source_size", "target"))
    by_key = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    # The document that crosses the budget is taken if at least half of it fits.
    middle = F.col("before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    return (items.join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("key_range")))
            .withColumn("times", F.when(F.col("size") == 0, 0).otherwise(
                passes + (middle <= F.col("target") - passes * F.col("source_size")).cast("long")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "times",
                    (F.col("times") * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document of the ``documents`` table."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times")
