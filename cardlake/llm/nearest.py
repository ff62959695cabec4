"""Approximate nearest neighbours by collision counting.

Query-aware hashing: all vectors are projected on random lines, and each
projection is kept as a sorted array. A query opens a window around its own
place on every line and widens all windows step by step (virtual rehashing).
A vector that lies within the windows of enough lines is verified by its exact
cosine. A query is done when enough verified vectors lie within the distance
that the windows stand for; no count limits the candidates, and in the last
step the windows hold every vector.

The table is dealt into blocks, each with its own sorted arrays, and the
queries into chunks; every chunk meets every block, and the best of all blocks
are merged. Memory is bounded by the sizes of a block and a chunk.

Vectors that are null, zero or hold null or non-finite components take no
part; vectors are compared with those of the same length only. A query has
fewer neighbours where there are fewer candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.vectors import matrix, unit, usable

LINES = 64
BLOCK_ROWS = 4096
CHUNK_QUERIES = 8192
# Half a window's width, as a multiple of the distance it stands for: a vector
# at that distance is within it on 68 % of all lines.
HALF_WIDTH = 1.0
# Share of lines on which a candidate collides.
COLLISIONS = 0.6
# First distance, and the factor from step to step.
FIRST_DISTANCE, WIDER = 0.3, 1.15
SEED = 11


def search_block(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """For each query: the rows of ``vectors`` found nearest and their cosines.
    Row ``own[q]`` (-1: none) is no candidate of query q."""
    lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], LINES))
    directions, wanted = unit(vectors), unit(queries)
    placed = directions @ lines
    order = np.argsort(placed, axis=0).T.astype(np.int32)
    placed = np.sort(placed, axis=0).T
    centres = wanted @ lines
    steps = [FIRST_DISTANCE]
    while steps[-1] < 2:  # the largest distance of two unit vectors
        steps.append(steps[-1] * WIDER)
    halves = [*(HALF_WIDTH * s for s in steps[:-1]), np.inf]
    # Ends of every window in every step: steps x lines x queries.
    low = np.array([[np.searchsorted(p, c - h, "left") for p, c in zip(placed, centres.T)] for h in halves])
    high = np.array([[np.searchsorted(p, c + h, "right") for p, c in zip(placed, centres.T)] for h in halves])
    lengths, n = np.sqrt((vectors * vectors).sum(axis=1)), len(vectors)
    for q in range(len(queries)):
        hits = np.zeros(n, np.int64)
        cosines = np.full(n, -np.inf)
        seen = np.zeros(n, bool)
        if own[q] >= 0:
            seen[own[q]] = True
        left = right = low[0, :, q]
        for step, distance in enumerate(steps):
            lo, hi = low[step, :, q], high[step, :, q]
            entered = [o[a:b] for o, a, b in zip(order, lo, left)] + [o[a:b] for o, a, b in zip(order, right, hi)]
            hits += np.bincount(np.concatenate(entered), minlength=n)
            left, right = lo, hi
            fresh = np.flatnonzero((hits >= COLLISIONS * LINES) & ~seen)
            seen[fresh] = True
            cosines[fresh] = (vectors[fresh] * queries[q]).sum(axis=1) / lengths[fresh] / np.sqrt((queries[q] ** 2).sum())
            if (2 - 2 * cosines <= distance * distance).sum() >= k:
                break
        found = np.flatnonzero(cosines > -np.inf)
        # All that tie with the k-th stay: ids decide among them later.
        if len(found) > k:
            found = found[cosines[found] >= np.partition(cosines[found], -k)[-k]]
        yield found, cosines[found]


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            block_rows: int = BLOCK_ROWS, chunk_queries: int = CHUNK_QUERIES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the ``k`` nearest
    rows found for each row that ``is_query`` selects, ties to the smaller id.
    Rows with the query's own id are no candidates."""
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("asked"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if(F.col("asked"))).first()
    blocks, chunks = max(1, -(-n // block_rows)), max(1, -(-asked // chunk_queries))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    table = rows.select("id", "vector", "size", dealt(blocks, 1).alias("block"), every(chunks).alias("chunk"))
    queries = rows.where("asked").select("id", "vector", "size", dealt(chunks, 2).alias("chunk"), every(blocks).alias("block"))

    def meet(part: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(asking):
            part = part.sort_values("id", ignore_index=True)
            ids = part["id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, asking["id"]), len(ids) - 1)
            own = np.where(ids[at] == asking["id"], at, -1)
            results = search_block(matrix(part["vector"]), matrix(asking["vector"]), own, k)
            found = [pd.DataFrame({"query_id": q, "vec_id": ids[rows_], "score": scores})
                     for q, (rows_, scores) in zip(asking["id"], results)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "chunk"]
    best = (table.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInPandas(meet, "query_id bigint, vec_id bigint, score double").where("query_id <> vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
