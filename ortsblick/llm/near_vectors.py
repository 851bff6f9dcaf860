"""Near-duplicate vectors by product quantisation.

Vectors lie in coarse inverted lists; within a list their residuals are coded per
subspace.  A vector is compared with the coded vectors of every list that may hold a near
duplicate, and what the codes cannot rule out is decided by the exact cosine.  Lists are
joined to a few regions of equal size, and a task compares two regions, so a vector is
shuffled once per region and not once per list.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ortsblick.llm.components import connected_components
from ortsblick.llm.shared import stored, table
from ortsblick.llm.vectors import fit_centroids, fitting_sample, nearest_centroid, usable_vectors

COSINE = 0.9
SUBSPACES, CODES = 16, 64
#: Least number of regions, most vectors of one, and vectors that are compared at a time.
REGIONS, LARGEST_REGION, BLOCK = 6, 131_072, 2048


def list_count(vectors: int) -> int:
    """Coarse lists for a table size: about half the square root, as a power of two, 16 to 4096."""
    return 2 ** min(12, max(4, math.ceil(math.log2(math.sqrt(max(vectors, 1)) / 2))))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids that the links from ``a`` to ``b`` touch, and the smallest id that each is connected with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:  # smallest label over links until nothing changes
        before = root.copy()
        np.minimum.at(root, u, before[v])
        np.minimum.at(root, v, root[u])
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what links connect.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept``.  Vectors that are null, zero,
    not finite or of an unusual length link with nothing.  Equal vectors are compared
    once, as one entry with a count.  Links leave a task only as counts and as a
    spanning forest of its regions, so a group of n copies costs n rows, not n squared.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    usable = usable_vectors(vectors, id_column, vector_column)
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    sample = fitting_sample(classes)
    if len(sample) == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    length = sample.shape[1]
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    lists = fit_centroids(sample, list_count(classes.count()))
    residuals = sample - lists[nearest_centroid(sample, lists)]
    parts = np.array_split(np.arange(length), min(SUBSPACES, length))
    books = [fit_centroids(residuals[:, part], CODES) for part in parts]
    radius = math.sqrt(2 - 2 * cosine)
    gaps = np.sqrt(((lists[:, None] - lists[None]) ** 2).sum(axis=2))

    def encode(frames):
        """List, subspace codes and coding error."""
        for frame in frames:
            if frame.empty:
                continue
            x = np.stack(frame["vector"].to_list()).astype(np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            own = nearest_centroid(x, lists)
            rest = x - lists[own]
            codes = np.stack([nearest_centroid(rest[:, p], b) for p, b in zip(parts, books, strict=True)], axis=1)
            coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(books)], axis=1)
            yield frame.assign(list=own, codes=list(codes.astype(np.int16)),
                               error=np.linalg.norm(rest - coded, axis=1))

    coded = stored(classes.where(F.size("vector") == length).mapInPandas(
        encode, f"{classes._jdf.schema().toDDL()}, list int, codes array<smallint>, error double"),
        "coded-vectors")
    # One row per coarse list, 4096 at most; lists near each other in one direction share a region.
    sizes = dict(coded.groupBy("list").count().collect())
    along = lists @ np.linalg.svd(lists - lists.mean(axis=0), full_matrices=False)[2][0]
    in_order = [int(k) for k in np.argsort(along) if k in sizes]
    starts = np.cumsum([0] + [sizes[k] for k in in_order]).tolist()
    regions = max(REGIONS, -(-starts[-1] // LARGEST_REGION))
    places = coded.sparkSession.createDataFrame(
        [(k, start, sizes[k]) for k, start in zip(in_order, starts, strict=False)], "list int, start long, size long")
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))
    other = F.explode(F.sequence(F.lit(0), F.lit(regions - 1)))
    pairs = (coded.join(F.broadcast(places), "list").withColumn("region", F.floor(place * regions / starts[-1]).cast("int"))
             .drop("start", "size").withColumn("other", other)
             .withColumns({"low": F.least("region", "other"), "high": F.greatest("region", "other")}).drop("other"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["list", "id"])
        ids, own, region, copies, error = (rows[c].to_numpy() for c in ("id", "list", "region", "copies", "error"))
        x = np.stack(rows["vector"].to_list()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        codes = np.stack(rows["codes"].to_list())
        to_own = (lists[own]**2).sum(axis=1) - 2 * (x * lists[own]).sum(axis=1)
        links, forest = np.zeros(len(ids), np.int64), []
        visitors, entries = np.flatnonzero(region == key[0]), np.flatnonzero(region == key[1])
        held, first = np.unique(own[entries], return_index=True)
        for there, members in zip(held, np.split(entries, first[1:]), strict=False):
            # No near duplicate lies further away than the radius, whatever the direction.
            away = (lists[there]**2).sum() - 2 * x[visitors] @ lists[there] - to_own[visitors]
            visiting = visitors[away / np.maximum(2 * gaps[own[visitors], there], 1e-12) <= radius + 1e-9]
            for e in range(0, len(members), BLOCK):
                some = members[e:e + BLOCK]
                coded = lists[there] + np.concatenate([b[codes[some, k]] for k, b in enumerate(books)], axis=1)
                # The triangle inequality: a coding error moves an entry no further than its own length.
                least = (1 + (coded**2).sum(axis=1) - (radius + error[some] + 1e-9) ** 2) / 2 - 1e-12
                for v in range(0, len(visiting), BLOCK):
                    these = visiting[v:v + BLOCK]
                    a, b = np.nonzero(x[these] @ coded.T >= least)
                    a, b = these[a], some[b]
                    if key[0] == key[1]:
                        a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
                    same = [(x[a[k:k + 100_000]] * x[b[k:k + 100_000]]).sum(axis=1) >= cosine for k in range(0, len(a), 100_000)]
                    if not same or not np.any(same := np.concatenate(same)):
                        continue
                    a, b = a[same], b[same]
                    links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                    forest.append(spanning_forest(ids[a], ids[b]))
        if not forest:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        nodes, roots = spanning_forest(*map(np.concatenate, zip(*forest, strict=True)))
        return pd.DataFrame({"id": nodes, "links": pd.Series(links, ids)[nodes].to_numpy(), "root": roots})

    found = stored(pairs.groupBy("low", "high").applyInPandas(compare, "id long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classed = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", F.col("id").alias("first_id"), "component_id",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(classed, "vector", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "first_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every row of the ``embeddings`` table."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
