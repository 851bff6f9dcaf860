"""Vector columns: which rows can be compared, bounded fitting samples and k-means codebooks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows a codebook is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 20_000


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, *further: Column) -> DataFrame:
    """``id``, ``vector`` and ``further`` columns of the rows whose vector can be compared.

    Left out are vectors that are null, empty or all zero, or that hold null or
    non-finite components.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), *further)
            .where(finite & F.exists("vector", lambda x: x != 0)))


def fitting_sample(vectors: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``rows`` vectors as a float matrix, the same ones at every run.

    Vectors whose length isn't the most frequent one are left out.
    """
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("vector").toPandas()["vector"]
    lengths = drawn.map(len)
    if not len(lengths):
        return np.empty((0, 0))
    return np.stack(drawn[lengths == lengths.mode()[0]].to_list()).astype(np.float64)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Index of the Euclidean-nearest centroid of every point."""
    return np.argmax(points @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)


def fit_centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids of a bounded sample; fewer if it has fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(1).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        members = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, points[:, k], len(centroids)) for k in range(points.shape[1])], axis=1)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids)
    return centroids
