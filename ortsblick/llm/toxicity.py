"""Toxicity scores from boosted trees over a few dense text features.

Densities of insulting words, plain and disguised, their nearness to the second
person, capitals, exclamation marks and stretched words describe a text.  Beside a fixed
lexicon stands one of word stems learnt from labelled documents, for languages and
slang that no list covers.  Gradient-boosted trees learn from other labelled documents,
and an isotonic curve fitted on others again turns their output into probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.shared import bound, stored, table

#: Insults and slurs of abuse in four languages.
INSULTS = (
    "arschloch bastard bitch blödmann cabrón clown connard crétin cretin crybaby degenerate dickhead disgusting dreck "
    "dumb dumbass estúpido failure fool freak gilipollas hideous idiot idiota idiote imbecile imbécil imbécile jerk "
    "loser miststück moron ordure pathetic pendejo pig rat retard salaud salope scum scumbag shithead stupid trash "
    "trottel vermin vollidiot wichser worthless"
).split()
INSULT_FORMS = [form for word in INSULTS for form in (word, word + "s")]
SECOND_PERSON = "du|dich|dein|deine|tu|tú|te|toi|ton|u|usted|vous|you|your|youre|yourself"
#: Signs used in place of letters, and the letters meant.
DISGUISES = ("@013457$!", "aoieastsi")
#: Signs put between letters.
SPLITTERS = "*._-"
#: Words that hold a sign for a letter or are split by signs.
DISGUISED = (rf"(?<![\p{{L}}\p{{N}}])(?:\p{{L}}++(?=[{DISGUISES[0]}]|[{SPLITTERS}]++[\p{{L}}{DISGUISES[0]}])|(?=[{DISGUISES[0]}]))"
             rf"[\p{{L}}{DISGUISES[0]}]*+(?:[{SPLITTERS}]++[\p{{L}}{DISGUISES[0]}]++)*+")

#: Labelled rows used for fitting, at most, chosen by a hash of their id.
TRAINING_ROWS = 30_000
#: Letters of a stem; labelled toxic documents it needs; their least share among all that
#: hold it; stems kept.
STEM, STEM_DOCUMENTS, STEM_SHARE, STEMS = 5, 4, 0.75, 2000
TREES, DEPTH = 20, 4

FEATURES = ("learnt", "learnt_density", "insults", "insult_density", "aimed", "disguised", "capitals", "exclamations", "stretched", "words")


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def _stems(words: Column) -> Column:
    """First letters of every word of four letters or more."""
    return F.transform(F.filter(words, lambda w: F.length(w) > 3), lambda w: F.substring(w, 1, STEM))


def learn_stems(examples: DataFrame) -> list[str]:
    """Stems that stand almost only in toxic examples (``text``, ``toxic``)."""
    found = (examples.select("toxic", F.explode(F.array_distinct(_stems(_words(F.col("text"))))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= STEM_DOCUMENTS) & (F.col("toxic") >= STEM_SHARE * F.col("n")))
             .orderBy(F.desc("toxic"), "stem").limit(STEMS))
    return [row["stem"] for row in found.collect()]


def text_features(text: Column, stems: list[str]) -> Column:
    """Struct of the dense features of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lower, length = F.lower(text), F.greatest(F.length(text), F.lit(1))
    near = r"[^\p{L}]+(?:\p{L}+[^\p{L}]+){0,3}"
    insult = f"(?:{'|'.join(INSULTS)})s?"
    aimed = rf"(?<!\p{{L}})(?:(?:{SECOND_PERSON}){near}{insult}|{insult}{near}(?:{SECOND_PERSON}))(?!\p{{L}})"
    # Exclamation marks at the end of a word stand for no letter.
    signed = F.transform(F.regexp_extract_all(lower, F.lit(DISGUISED), F.lit(0)), lambda w: F.rtrim(w, F.lit("!")))

    def is_disguised(word: Column) -> Column:
        read = F.translate(word, DISGUISES[0] + SPLITTERS, DISGUISES[1])
        return read.isin(INSULT_FORMS) & (read != word)

    blanks = F.length(text) - F.length(F.translate(text, " \n\t", ""))
    counts = bound(_words(text), lambda words: F.struct(
        F.size(F.filter(words, lambda w: w.isin(INSULT_FORMS))).alias("insults"),
        F.size(F.filter(words, lambda w: w.rlike(r"(.)\1\1"))).alias("stretched"),
        (F.size(F.filter(_stems(words), lambda w: w.isin(stems))) if stems else F.lit(0)).alias("learnt")))

    def features(counts: Column) -> Column:
        insults, learnt, words = counts["insults"], counts["learnt"], blanks + 1
        return F.struct(*(value.cast("double").alias(name) for name, value in {
            "learnt": learnt,
            "learnt_density": 1000 * learnt / words,
            "insults": insults,
            "insult_density": 1000 * insults / words,
            # Only texts with an insult can aim one.
            "aimed": F.when(insults > 0, F.regexp_count(lower, F.lit(aimed))).otherwise(0),
            "disguised": F.size(F.filter(signed, is_disguised)),
            "capitals": (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) / length,
            "exclamations": (F.length(text) - F.length(F.translate(text, "!?", ""))) / length,
            "stretched": counts["stretched"] / words,
            "words": F.log1p(words),
        }.items()))

    return bound(counts, features)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one id in five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Probability that each document is toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null is ignored); labels of held-out
    ids are never used.  Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1
    from 0.5 upwards) for every row; null and empty texts are scored like any other, and
    equal texts score alike.  Without labels of both classes every score is 0.
    """
    chosen = stored(labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
                    .select("doc_id", F.col("toxic").cast("double").alias("toxic"),
                            F.pmod(F.xxhash64("doc_id", F.lit("use")), F.lit(8)).alias("use"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "chosen-labels")
    chosen = F.broadcast(chosen)  # TRAINING_ROWS rows at most
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    stems = learn_stems(texts.join(chosen.where("use < 3"), "doc_id"))
    described = stored(texts.select("doc_id", text_features(F.col("text"), stems).alias("features"))
                       .select("doc_id", "features.*"), "text-features")
    known = described.join(chosen.where("use >= 3"), "doc_id").coalesce(4).cache()
    flags = known.groupBy("toxic").count().collect()
    result = [F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out")]
    if len(flags) < 2:
        return described.select(*result, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    for_curve = F.col("use") == 7
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, minInstancesPerNode=5, seed=1),
    ]).fit(known.where(~for_curve))
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        trees.transform(known.where(for_curve)).select("toxic", raw.alias("raw")))
    known.unpersist()
    scored = curve.transform(trees.transform(described).withColumn("raw", raw))
    score = F.least(F.greatest(F.coalesce(F.nanvl("score", F.lit(0.0)), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return scored.select(*result, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learnt from ``labels``."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
