"""Personal data in texts: exact patterns, and spans found by weak supervision.

Patterns for e-mail addresses, IP addresses, payment cards and phone numbers give the
certain spans.  Every other group of words with digits or an at sign is a candidate on
which four labelers vote: the patterns, a gazetteer of announcing words, the
punctuation before it and its shape.  Expectation-maximisation estimates how reliable
each labeler is; a logistic classifier, trained on the resulting probabilities, then
decides every candidate by its own features.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.shared import bound, stored, table

#: A match starts where a run of its first characters starts or where the last match
#: ended, and repeats don't backtrack: the same matches, in time linear in the text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Neighbouring words that hold a digit or an at sign.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"

ANNOUNCING = ("account|address|api|bank|birth|born|call|card|cell|contact|email|iban|id|ip|key|licence|login|mail|mobile|"
              "passport|password|phone|secret|ssn|tel|telephone|token|user")
COUNTING = "chapter|figure|no|page|part|section|since|table|version|vol|volume|year"
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string>>"


def spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Array of (start, end, value, before) of the leftmost non-overlapping matches.

    Positions count code points; ``before`` is the text between the previous match and
    this one.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("before"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>").alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.length(piece["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["before"].alias("before")))).alias("found"))

    found = F.aggregate(pieces, start, add)["found"]
    return F.filter(found, lambda s: keep(s["value"])) if keep else found


def is_ip(value: Column) -> Column:
    """Whether all parts are at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))


def is_card(value: Column) -> Column:
    """Whether 14 to 19 digits pass the Luhn test."""

    def passes(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, i, F.lit(1)).cast("int")
            doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
            return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

        right_length = F.length(digits).between(14, 19)
        return F.when(right_length, F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(False)

    return bound(F.regexp_replace(value, r"[\x20-]", ""), passes)


def is_phone(value: Column) -> Column:
    """Whether it has 10 to 15 digits."""
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15)


KINDS = (("email", EMAIL, None), ("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone))


def _votes(value: Column, before: Column) -> dict[str, Column]:
    """1 for personal data, 0 against, -1 for no opinion."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    matched = value.rlike(EMAIL) | value.rlike(PHONE) | value.rlike(IP)
    return {
        "pattern": F.when(matched, 1).otherwise(-1),
        "gazetteer": F.when(before.rlike(rf"(?i)\b(?:{ANNOUNCING})\b\W*$"), 1)
        .when(before.rlike(rf"(?i)\b(?:{COUNTING})\b\W*$"), 0).otherwise(-1),
        "context": F.when(before.rlike(r"[:=]\s*$"), 1).otherwise(-1),
        "shape": F.when(digits >= 8, 1).when(digits <= 4, 0).otherwise(-1),
    }


LABELERS = ("pattern", "gazetteer", "context", "shape")


def _features(value: Column, before: Column) -> dict[str, Column]:
    """Yes-or-no features of a candidate, so that their combinations are few."""
    digits, length = F.length(F.regexp_replace(value, "[^0-9]", "")), F.length(value)
    yes = {
        "many_digits": digits >= 8, "some_digits": digits >= 5, "mostly_digits": digits * 2 >= length,
        "at_sign": F.contains(value, F.lit("@")), "quoted": value.rlike("^[\"']"), "long": length >= 16,
        "assigned": before.rlike(r"[:=]\s*$"), "announced": before.rlike(rf"(?i)\b(?:{ANNOUNCING})\b\W*$"),
    }
    return {name: F.coalesce(test, F.lit(False)).cast("int") for name, test in yes.items()}


FEATURES = ("many_digits", "some_digits", "mostly_digits", "at_sign", "quoted", "long", "assigned", "announced")


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for every vote pattern, by expectation-maximisation.

    Each labeler votes 1, 0 or -1 with its own unknown rates in either class; the
    majority of the votes is the starting point.
    """
    yes, no = (votes == 1).sum(axis=1), (votes == 0).sum(axis=1)
    p = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        log_odds = np.log((counts @ p + 1) / (counts @ (1 - p) + 1)) * np.ones(len(votes))
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                said = votes[:, k] == vote
                rate = [(counts[said] @ q[said] + 1) / (counts @ q + 3) for q in (p, 1 - p)]
                log_odds[said] += np.log(rate[0] / rate[1])
        p = 1 / (1 + np.exp(-log_odds))
    return p


def fit_logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Intercept and weights of a ridge-regularised logistic regression on weighted rows."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (target - p)) - w
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return w


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``; ``found``, an
    array of (start, kind_no, end, kind) of the pattern matches sorted by start and kind;
    and ``further``, the candidates the classifier accepts, of kind ``other``, which
    never overlap a pattern match.  Positions are code points.  Null and empty texts
    hold nothing; repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast(SPAN)

    def of_kind(number: int, kind: str, pattern: str, keep) -> Column:
        return F.transform(spans(text, pattern, keep), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.array_sort(F.concat(*(of_kind(k, *kind) for k, kind in enumerate(KINDS))))
    candidates = F.transform(spans(text, CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.struct(
            *(v.cast("int").alias(k) for k, v in _votes(s["value"], s["before"]).items())).alias("votes"), F.struct(
            *(v.alias(k) for k, v in _features(s["value"], s["before"]).items())).alias("features")))
    holds = text.rlike("[0-9@]")
    empty = F.array().cast("array<struct<start:int,end:int,votes:struct<" + ",".join(f"{k}:int" for k in LABELERS)
                           + ">,features:struct<" + ",".join(f"{k}:int" for k in FEATURES) + ">>>")
    marked = stored(documents.select(F.col(id_column).alias("doc_id"), F.when(holds, base).otherwise(none).alias("found"),
                                     F.when(holds, candidates).otherwise(empty).alias("candidates")), "marked-texts")
    # Combinations of votes and features are at most 3^4 * 2^8 rows, whatever the corpus holds.
    combined = (marked.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count().collect())
    further = none
    if combined:
        votes, features = (np.array([list(r[k]) for r in combined], float) for k in ("votes", "features"))
        counts = np.array([r["count"] for r in combined], float)
        weights = fit_logistic(features, label_probabilities(votes, counts), counts)

        def accepted(c: Column) -> Column:
            score = F.lit(float(weights[0]))
            for name, weight in zip(FEATURES, weights[1:], strict=True):
                score += c["features"][name] * float(weight)
            clear = ~F.exists("found", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
            return (score >= 0) & clear

        further = F.transform(F.filter("candidates", accepted), lambda c: F.struct(
            c["start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"), c["end"].alias("end"), F.lit("other").alias("kind")))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return marked.select("doc_id", *(count_of(kind) for kind, *_ in KINDS), "found", further.alias("further"))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document of the ``documents`` table."""
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("found", "further"))).alias("spans"))
