"""Compressing vectors into short codes by ball k-means over their parts.

Vectors are cut into equal parts, and each part is replaced by the index of the nearest
entry of a codebook for its position.  Codebooks are fitted on all rows.  An entry and
the parts assigned to it form a ball: another entry can only win a part if half its
distance to the ball's entry lies within the part's own distance.  Parts nearer than half
the way to the closest other entry form the stable core and are skipped; those further out
lie in rings, and each ring has only the entries within its reach as candidates.  All
arithmetic is on integers, so results are the same however rows are split over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored, table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit of a component.
STEPS = 256
#: Components count as at most this many steps, so that sums of squares fit into 64 bits.
LARGEST = 2**20


def squared(x: np.ndarray) -> np.ndarray:
    """Sum of squares over the last axis."""
    return np.einsum("...k,...k->...", x, x)


def nearest_entries(parts: np.ndarray, book: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for every part, and the squared distance to it.

    ``own`` holds an entry for each part to start from.  Any will do; the nearer it is, the
    fewer others are compared.  Equal distances go to the lower index.
    """
    apart = squared(book[:, None] - book[None])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]  # other entries, nearest first
    gaps = np.take_along_axis(apart, order, axis=1)
    reach = squared(parts - book[own])
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, own, reach)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)
    best, error = own.copy(), reach.copy()
    open_parts = np.arange(len(parts))
    for ring in range(neighbours.max(initial=0)):
        entry = own[open_parts]
        # Beyond half the way to its next neighbour a part may belong to that one.
        open_parts = open_parts[gaps[entry, ring] <= 4 * reach[open_parts]]
        if not len(open_parts):
            break
        rival = order[own[open_parts], ring]
        away = squared(parts[open_parts] - book[rival])
        wins = (away < error[open_parts]) | ((away == error[open_parts]) & (rival < best[open_parts]))
        best[open_parts[wins]], error[open_parts[wins]] = rival[wins], away[wins]
    return best, error


def encode(vectors: np.ndarray, books: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New codes of ``vectors`` (rows, positions, components) from earlier ones, and the error of each row."""
    found = [nearest_entries(vectors[:, k], book, codes[:, k]) for k, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (positions, entries, components).

    The table has ``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error``
    (squared distance between the vector and what its code stands for, in steps).  Vectors
    that are null or hold null or non-finite components are left out, as are those whose
    length isn't that of the smallest id's vector or can't be cut into ``parts``.  Books
    start from the vectors with the smallest ids; an entry without parts stays as it is.
    Rows that repeat an id are coded one by one.  Without usable vectors both are empty.
    """
    spark = vectors.sparkSession
    step = lambda x: F.least(F.greatest(F.floor(x.cast("double") * STEPS), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                           F.col(vector_column).alias("vector"))
            .where(finite & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
            .withColumn("vector", F.transform("vector", step)))
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length], np.int64).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    empty = spark.createDataFrame([], "vec_id long, codes binary, error long").select("vec_id", F.lit(None).cast(
        rows.schema["label"].dataType).alias("label"), "codes", "error")
    if not first:
        return empty, books

    def coded(batches, books):
        """Each batch with its parts, and their codes and errors under ``books``."""
        for batch in batches:
            if batch.num_rows:
                x = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                yield batch, x, *encode(x, books, codes.astype(np.int64))

    def as_binary(codes):
        return pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())

    def first_codes(batches, books=books):
        for batch, _, codes, _ in coded(batches, books):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], as_binary(codes)], batch.schema.names)

    def totals(batches, books):
        """Number and component sums of the parts of every entry: one set of rows for each task."""
        count, width = books.shape[1], 1 + books.shape[2]
        sums = np.zeros((parts * count, width), np.int64)
        for _, x, codes, _ in coded(batches, books):
            slots = (codes + count * np.arange(parts)).ravel()
            np.add.at(sums, slots, np.concatenate([np.ones((len(slots), 1), np.int64), x.reshape(len(slots), -1)], axis=1))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    def final_codes(batches, books):
        for batch, _, codes, error in coded(batches, books):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], as_binary(codes), pa.array(error)],
                                             ["vec_id", "label", "codes", "error"])

    usable = rows.where(F.size("vector") == length).withColumn("codes", F.lit(bytes(parts)))
    placed = stored(usable.mapInArrow(first_codes, usable.schema), "first-codes")
    for _ in range(rounds):
        # Entries times components, whatever the number of rows.
        summed = (placed.mapInArrow(lambda batches, books=books: totals(batches, books), "cell long, total long")
                  .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
        sums = np.zeros(books.shape[0] * books.shape[1] * (1 + books.shape[2]), np.int64)
        sums[summed["cell"].to_numpy(np.int64)] = summed["total"]
        sums = sums.reshape(*books.shape[:2], -1)
        members = sums[..., :1]
        books = np.where(members > 0, sums[..., 1:] // np.maximum(members, 1), books)
    result = stored(placed.mapInArrow(lambda batches: final_codes(batches, books), empty.schema), "vector-codes")
    return result, books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table with errors by vector and label, and a digest of the codebooks."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
