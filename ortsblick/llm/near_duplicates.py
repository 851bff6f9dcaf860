"""Near-duplicate documents by b-bit MinHash signatures.

Every text becomes the set of its distinct five-word shingles.  192 minima per set
form 32 bands of six; documents that agree in a band are candidates.  Only two bits
of each minimum are kept for the estimate that decides which candidates are compared
on their full sets: chance agreements of the short codes are subtracted from the
share of equal codes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.components import connected_components
from ortsblick.llm.shared import stored, table
from ortsblick.llm.wordhash import U64, mixed, shingle_sets

WIDTH = 5
SIMILARITY = 0.75
BANDS, ROWS = 32, 6
BITS = 2
#: Four standard deviations of the estimate for a pair at the threshold.
ESTIMATE_SLACK = 0.15
#: Ids of compared documents are sent to all tasks up to this many, joined by a shuffle beyond.
BROADCAST_IDS = 2_000_000

_MINIMA = BANDS * ROWS
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, _MINIMA, dtype=U64) * U64(2) + U64(1)


def _signatures(batches):
    """Arrow batches of (id, text) to set sizes, set keys, band keys and packed low bits."""
    per_long = 64 // BITS
    shifts = (np.arange(per_long, dtype=U64) * U64(BITS))[None, None, :]
    band_salt = np.arange(1, BANDS + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)
    for batch in batches:
        at = 0
        for sets in shingle_sets(batch.column(1), WIDTH):
            ids = batch.column(0).slice(at, len(sets))
            at += len(sets)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            if not len(full):
                yield _signature_batch(ids, sizes, np.zeros((len(sets), 2), U64), [None] * len(sets), [None] * len(sets))
                continue
            values = np.concatenate(sets)
            first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            minima = np.empty((len(full), _MINIMA), U64)
            for k, factor in enumerate(_MULTIPLIERS):
                minima[:, k] = np.minimum.reduceat(values * factor, first)
            minima = mixed(minima)
            bands = np.broadcast_to(band_salt, (len(full), BANDS)).copy()
            for k in range(ROWS):
                bands = mixed(bands + minima[:, k::ROWS])
            low = (minima & U64(2**BITS - 1)).reshape(len(full), -1, per_long)
            packed = np.bitwise_or.reduce(low << shifts, axis=2)
            keys = np.zeros((len(sets), 2), U64)
            keys[full, 0] = np.add.reduceat(mixed(values), first)
            keys[full, 1] = np.add.reduceat(mixed(values ^ U64(0xA5A5A5A5A5A5A5A5)), first)
            band_lists, bit_lists = [None] * len(sets), [None] * len(sets)
            for k, row in enumerate(full):
                band_lists[row], bit_lists[row] = bands[k].view(np.int64), packed[k].view(np.int64)
            yield _signature_batch(ids, sizes, keys, band_lists, bit_lists)


def _signature_batch(ids, sizes, keys, bands, bits) -> pa.RecordBatch:
    keys = keys.view(np.int64)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
         pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
        ["doc_id", "n_shingles", "key1", "key2", "bands", "bits"])


def estimated_similarity(bits: Column, other: Column) -> Column:
    """Jaccard similarity estimated from packed two-bit codes, chance agreements removed."""
    pairs_mask = F.lit(0x5555555555555555)

    def unequal(x: Column) -> Column:
        return F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(pairs_mask))

    different = sum(unequal(bits[k].bitwiseXOR(other[k])) for k in range(_MINIMA * BITS // 64))
    equal = 1 - different / F.lit(float(_MINIMA))
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def _confirmed(batches):
    """Keep the pairs whose full shingle sets reach the threshold."""
    for frame in batches:
        if frame.empty:
            continue
        found = {}
        for ids, texts in (("a", "text_a"), ("b", "text_b")):
            once = frame.drop_duplicates(ids)
            once = once[~once[ids].isin(found.keys())]
            sets = (s for part in shingle_sets(pa.array(once[texts], pa.large_string()), WIDTH) for s in part)
            found.update(zip(once[ids], sets, strict=True))
        keep = []
        for a, b in zip(frame["a"], frame["b"], strict=True):
            x, y = found[a], found[b]
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= round(100 * SIMILARITY) * (len(x) + len(y) - common))
        yield pd.DataFrame({"a": frame["a"][keep], "b": frame["b"][keep]})


def _likely(bits: str, other: str) -> Column:
    """Whether two signatures allow a similarity at the threshold."""
    return estimated_similarity(F.col(bits), F.col(other)) >= SIMILARITY - ESTIMATE_SLACK


def _of_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; few ids leave the texts where they are."""
    ids = stored(ids.distinct(), "compared-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _confirmed_links(likely: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    texts = stored(_of_ids(docs, likely.select(F.col("a").alias("doc_id")).union(likely.select("b"))), "compared-texts")
    return stored(
        likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(_confirmed, "a long, b long"), "confirmed-links")


def _shingle_lists(frames):
    for frame in frames:
        texts = pa.array(frame["text"], pa.large_string())
        found = [s.view(np.int64) for part in shingle_sets(texts, WIDTH) for s in part]
        yield pd.DataFrame({"a": frame["a"], "shingles": found})


def _links_between_groups(members: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between documents of one band bucket that are still in different groups.

    ``members`` holds ``band``, ``a`` and ``group``.  In each bucket the members outside
    its most frequent group meet the others, so a large group is never paired with
    itself.  Signatures first tell which members have a likely partner at all; only their
    shingles are fetched.  The full sets are compared in the join's own condition, so pairs
    below the threshold never become rows.
    """
    mixed_buckets = (members.groupBy("band")
                     .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.mode("group").alias("main"))
                     .where("low < high").select("band", "main"))
    signatures = signed.select(F.col("doc_id").alias("a"), "bits", F.col("n_shingles").alias("size"))
    open_members = stored(members.join(mixed_buckets, "band").join(signatures, "a"), "open-members")

    def may_link(left: str, right: str) -> Column:
        one, two = F.col(f"{left}.size"), F.col(f"{right}.size")
        return ((F.col(f"{left}.band") == F.col(f"{right}.band")) & (F.col(f"{left}.group") != F.col(f"{right}.group"))
                & (F.least(one, two) >= SIMILARITY * F.greatest(one, two)) & _likely(f"{left}.bits", f"{right}.bits"))

    partnered = stored(open_members.alias("l").join(open_members.alias("r"), may_link("l", "r"), "left_semi"), "partnered-members")
    sets = stored(_of_ids(docs, partnered.select(F.col("a").alias("doc_id"))).select(F.col("doc_id").alias("a"), "text")
                  .mapInPandas(_shingle_lists, "a long, shingles array<long>"), "open-sets")
    held = partnered.join(sets, "a")
    left, right = held.where("group <> main").alias("l"), held.alias("r")
    common, sizes = F.size(F.array_intersect("l.shingles", "r.shingles")), F.col("l.size") + F.col("r.size")
    return stored(
        left.join(right, may_link("l", "r") & ((F.col("r.group") == F.col("r.main")) | (F.col("l.a") > F.col("r.a")))
                  & (common >= SIMILARITY * (sizes - common)))
        .select(F.col("l.a").alias("a"), F.col("r.a").alias("b")).distinct(), "open-links")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least 0.75.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` for every row with an id.  Null, empty and blank texts have
    no shingles and stay alone; equal texts always share a group; further columns of
    the input are ignored.

    Identical sets are reduced to one representative first.  In each band bucket all
    members are compared with the smallest one.  Where a
    bucket still holds different groups afterwards, their members are compared with each
    other, so that no link is skipped although no bucket is expanded into all its pairs.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sizes = "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, bits array<long>"
    signed = stored(docs.mapInArrow(_signatures, sizes), "signatures")

    classes = stored(signed.where("n_shingles > 0").groupBy("key1", "key2", "n_shingles")
                     .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "set-classes")
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    in_bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("size")).where("size > 1")
    members = stored(in_bands.join(buckets, "band").select("band", F.col("doc_id").alias("a"), "b"), "bucket-members")
    likely = stored(
        members.where("a <> b").select("a", "b").distinct()
        .join(signed.select(F.col("doc_id").alias("a"), F.col("bits").alias("bits_a")), "a")
        .join(signed.select(F.col("doc_id").alias("b"), F.col("bits").alias("bits_b")), "b")
        .where(_likely("bits_a", "bits_b")).select("a", "b"), "likely-pairs")
    links = _confirmed_links(likely, docs)
    groups = connected_components(links)

    placed = (members.select("band", "a").join(groups.withColumnRenamed("node", "a"), "a", "left")
              .select("band", "a", F.coalesce("component_id", "a").alias("group")))
    more = _links_between_groups(placed, signed, docs)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    classed = signed.join(classes, ["key1", "key2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("node"))
    return (classed.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(table(spark, folder, "documents"))
