"""Language of texts by logistic regression on character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters.  A multinomial
logistic regression is trained on a bounded sample with follow-the-regularised-leader
updates, whose elastic-net penalties leave most weights at zero.  A temperature fitted on
further labelled texts makes its probabilities honest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.llm.shared import table

#: Hash buckets of n-grams; longest n-gram; characters handled at a time.
BUCKETS, LONGEST, SLICE = 2**16, 3, 200_000
#: Labelled texts used for fitting, at most, shared evenly among languages.
TRAINING_ROWS = 4000
#: Step size and its damping; L1 and L2 penalties; passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.01, 3
#: Factor that brings term shares to the size of single counts in a short text.
SCALE = 20.0
UNDETERMINED = "und"


def ngram_buckets(text: str):
    """Buckets of all n-grams of a text, slice by slice; signs and digits of ASCII count as spaces."""
    for at in range(0, len(text), SLICE):
        # A slice begins early enough for the n-grams that reach into it.
        lead = min(at, LONGEST - 1)
        points = np.frombuffer(f" {text[at - lead:at + SLICE].lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        points = np.where((points < 128) & ~((points >= 97) & (points <= 122)), np.uint64(32), points)
        rolled, found = np.zeros(len(points), np.uint64), []
        for n in range(1, LONGEST + 1):
            rolled = (rolled[:len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            rolled ^= rolled >> np.uint64(29)
            # Those that lie in the lead as a whole belong to the slice before.
            found.append((rolled[max(0, lead - n + 1):] >> np.uint64(40)).astype(np.uint16))
        yield np.concatenate(found)


def _document_counts(frames):
    """Number of texts with each bucket, once for each task; the first row counts the texts."""
    held, texts = np.zeros(BUCKETS, np.int64), 0
    for frame in frames:
        for text in frame["text"]:
            seen = np.zeros(BUCKETS, bool)
            for buckets in ngram_buckets(text):
                seen[buckets] = True
            held += seen
            texts += 1
    full = np.flatnonzero(held)
    yield pd.DataFrame({"bucket": np.concatenate([[-1], full]), "texts": np.concatenate([[texts], held[full]])})


def _bags(frames):
    """Distinct buckets of each text and their shares of its n-grams."""
    for frame in frames:
        counts = [sum(np.bincount(b, minlength=BUCKETS) for b in ngram_buckets(text)) for text in frame["text"]]
        held = [np.flatnonzero(c) for c in counts]
        yield frame.drop(columns="text").assign(buckets=held, shares=[c[h] / c.sum() for c, h in zip(counts, held, strict=True)])


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis."""
    risen = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return risen / risen.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights (buckets, classes) fitted to sparse texts by follow-the-regularised-leader."""
    gradients, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(rows):
        z, n = gradients[rows], squares[rows]
        pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pull / ((BETA + np.sqrt(n)) / ALPHA + L2)

    draw = np.random.default_rng(1)
    for _ in range(PASSES):
        for k in draw.permutation(len(bags)):
            rows, values = bags[k]
            w = weights(rows)
            miss = probabilities(values @ w)
            miss[labels[k]] -= 1
            step = values[:, None] * miss
            n = squares[rows]
            gradients[rows] += step - (np.sqrt(n + step**2) - np.sqrt(n)) / ALPHA * w
            squares[rows] = n + step**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 200)
    chance = [np.log(probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmax(chance))])


def predict_languages(documents: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text",
                      language_column: str = "lang") -> DataFrame:
    """Most likely language of each text, with its probability.

    Where ``may_learn`` holds, text and language of ``documents`` are learnt from: n-gram
    frequencies from all such rows, weights and temperature from ``TRAINING_ROWS`` of them
    at most.  Returns ``doc_id``, ``lang_pred`` and ``score`` for every row.  Texts that are
    null or have no letter, and all texts if no language is known, are ``und`` with score 0.
    Long texts are read whole, in slices; equal texts get equal results.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.col(language_column).alias("lang"), may_learn.alias("may_learn"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    examples = texts.where(F.col("may_learn") & F.col("lang").isNotNull() & lettered)
    sizes = dict(examples.groupBy("lang").count().orderBy("lang").collect())
    languages = list(sizes)
    if not languages:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    held = (examples.select("text").mapInPandas(_document_counts, "bucket int, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())  # one row per bucket at most
    frequency = np.zeros(BUCKETS + 1)
    frequency[held["bucket"]] = held["texts"]
    rarity = SCALE * np.log((1 + frequency[-1]) / (1 + frequency[:-1]))

    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    share = max(2, TRAINING_ROWS // len(languages))
    # Of frequent languages, about twice the wanted rows are drawn by a hash before any is moved.
    drawn = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (2 * share + 50) / n))))[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * drawn
    sample = (examples.where(drawn).select("doc_id", "lang", "text")
              .withColumn("place", F.row_number().over(turn)).where(F.col("place") <= share)
              .mapInPandas(_bags, "doc_id long, lang string, place int, buckets array<int>, shares array<double>")
              .orderBy("place", "lang").toPandas())
    bags = [(b, s * rarity[b]) for b, s in zip(sample["buckets"], sample["shares"], strict=True)]
    labels = np.searchsorted(languages, sample["lang"])
    for_temperature = (sample["place"] % 5 == 0).to_numpy()
    fitting = np.flatnonzero(~for_temperature)
    weights = train([bags[k] for k in fitting], labels[fitting], len(languages))
    checked = np.flatnonzero(for_temperature)
    scores = np.array([bags[k][1] @ weights[bags[k][0]] for k in checked]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, labels[checked])

    used = np.flatnonzero(weights.any(axis=1))
    row_of = np.zeros(BUCKETS, np.int32)
    row_of[used] = 1 + np.arange(len(used))
    effect = np.concatenate([np.zeros((1, len(languages))), weights[used] * rarity[used, None] / temperature])

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        sums = np.zeros((len(texts), len(languages)))
        for k, text in enumerate(texts):
            count = 0
            for buckets in ngram_buckets(text or ""):
                sums[k] += np.bincount(row_of[buckets], minlength=len(effect)) @ effect
                count += len(buckets)
            sums[k] /= max(count, 1)
        chance = probabilities(sums)
        return pd.DataFrame({"lang_pred": np.array(languages, object)[chance.argmax(axis=1)], "score": chance.max(axis=1)})

    found = texts.select("doc_id", lettered.alias("lettered"), language("text").alias("found"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is kept out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = table(spark, folder, "documents")
    return (predict_languages(documents, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
