"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut in two halves, and each half is quantised with its own codebook.
A pair of centroids, one per half, names a cell.  A query visits cells in the order of
the summed nearness of its halves to the two centroids, found with a heap, until they
hold a set share of all vectors; the entries of these cells are ranked exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.llm.shared import stored, table
from ortsblick.llm.vectors import fit_centroids, fitting_sample, nearest_centroid, usable_vectors

#: Centroids of each half: 64 cells.
HALF_CENTROIDS = 8
#: Share of all vectors in the visited cells.  Vectors without any cluster structure
#: need this much for a recall above 0.9.
VISITED_SHARE = 0.75
#: Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


def cells_by_nearness(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in falling order of ``first[i] + second[j]`` until they hold ``wanted`` entries.

    A heap holds the frontier of centroid pairs: after a pair, its successors in
    either half become candidates.
    """
    order1, order2 = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, visited, held = [(-(first[order1[0]] + second[order2[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order1[i]) * len(second) + int(order2[j])
        visited.append(cell)
        held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(first[order1[a]] + second[order2[b]]), a, b))
    return visited


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding", visited_share: float = VISITED_SHARE) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, a row is no neighbour of itself, and fewer candidates give fewer rows.
    Vectors that are null, zero, not finite or of an unusual length take no part; an
    empty table gives an empty result.  The codebooks are fitted on a bounded sample,
    every row is indexed.  Rows are dealt into equal blocks by a hash of their id, each
    with its own lists, so repeated vectors cannot fill one task.
    """
    usable = usable_vectors(vectors, id_column, vector_column, is_query.alias("is_query"))
    sample = fitting_sample(usable)
    cut = max(1, sample.shape[1] // 2)
    if len(sample) == 0:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                             F.lit(0.0).alias("score")).where("false")
    length = sample.shape[1]
    halves = (fit_centroids(sample[:, :cut], HALF_CENTROIDS),
              fit_centroids(sample[:, cut:], HALF_CENTROIDS) if length > 1 else np.zeros((1, 0)))

    def cells(frames):
        for frame in frames:
            if len(frame):
                x = np.stack(frame["vector"].to_list()).astype(np.float64)
                frame["cell"] = (nearest_centroid(x[:, :cut], halves[0]) * len(halves[1])
                                 + nearest_centroid(x[:, cut:], halves[1]))
                yield frame

    indexed = stored(usable.where(F.size("vector") == length)
                     .mapInPandas(cells, f"{usable._jdf.schema().toDDL()}, cell int"), "indexed-vectors")
    counts = indexed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).toPandas()
    sizes = np.bincount(counts["cell"], counts["n"], len(halves[0]) * len(halves[1]))
    blocks = int(-(-counts["n"].sum() // BLOCK_VECTORS))
    query_blocks = int(-(-max(1, counts["queries"].sum()) // BLOCK_QUERIES))

    def search(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        """Best entries of one block for one block of queries."""
        if queries.empty or entries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q = np.stack(queries["vector"].to_list()).astype(np.float64)
        first, second = q[:, :cut] @ halves[0].T, q[:, cut:] @ halves[1].T
        visits = np.zeros((len(q), len(sizes)), bool)
        for row in range(len(q)):
            visits[row, cells_by_nearness(first[row], second[row], sizes, visited_share * sizes.sum())] = True
        entries = entries.sort_values(["cell", "id"])
        ids, x = entries["id"].to_numpy(), np.stack(entries["vector"].to_list()).astype(np.float64)
        scores = np.full((len(q), len(x)), -np.inf)
        edges = np.searchsorted(entries["cell"], np.arange(len(sizes) + 1))
        for cell in np.flatnonzero(np.diff(edges)):
            rows, span = np.flatnonzero(visits[:, cell]), slice(edges[cell], edges[cell + 1])
            scores[rows, span] = q[rows] @ x[span].T
        out = []
        for query, line in zip(queries["id"].to_numpy(), scores, strict=True):
            line[ids == query] = -np.inf
            least = np.partition(line, -neighbours)[-neighbours] if len(line) > neighbours else -np.inf
            near = np.flatnonzero((line >= least) & (line > -np.inf))
            near = near[np.lexsort((ids[near], -line[near]))][:neighbours]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": line[near]}))
        return pd.concat(out)

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    entries = dealt(indexed, "block", blocks, "query_block", query_blocks)
    queries = dealt(indexed.where("is_query"), "query_block", query_blocks, "block", blocks)
    found = (queries.groupBy("query_block", "block").cogroup(entries.groupBy("query_block", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every ``embeddings`` row whose id is divisible by 20."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
