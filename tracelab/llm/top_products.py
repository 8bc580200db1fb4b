"""Exact top-k search by inner product, with block-at-a-time pruning.

Every dimension is two terms, one for its positive and one for its negative
values.  The vectors of a shard are put in an order that brings similar ones
together and cut into blocks, and each block keeps the maximum of every term.  A
query weighs the terms and sums their maxima: no vector of the block can score
more.  It visits the blocks from the largest bound on, scores their vectors
exactly, and stops once the next bound lies below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.llm.blocks import EXACT, against_all, best, integer_vectors, longs, matrix

SCALE = 1024
ROWS_PER_BLOCK = 32


def similar_order(vectors: np.ndarray, size: int = ROWS_PER_BLOCK) -> np.ndarray:
    """Row numbers with similar vectors side by side: halves along the widest direction, again and again."""

    def split(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= size:
            return [rows]
        around = vectors[rows] - vectors[rows].mean(0)
        around /= np.abs(around).max() or 1.0
        direction = around[(around * around).sum(1).argmax()]
        for _ in range(3):  # power iteration
            direction = around.T @ (around @ direction)
            direction /= np.linalg.norm(direction) or 1.0
        rows = rows[np.argsort(around @ direction, kind="stable")]
        half = -(-len(rows) // (2 * size)) * size
        return [*split(rows[:half]), *split(rows[half:])]

    return np.concatenate(split(np.arange(len(vectors))))


class BlockIndex:
    """Forward index of vectors in blocks, with the term maxima of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, size: int = ROWS_PER_BLOCK):
        order = similar_order(vectors.astype(float), size)
        self.ids, self.vectors, self.size = ids[order], vectors[order], size
        starts = np.arange(0, len(ids), size)
        self.most = np.maximum.reduceat(self.vectors, starts)
        self.least = np.minimum.reduceat(self.vectors, starts)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own``, best first, ties by smaller id."""
        bounds = longs(self.most @ np.maximum(query, 0) + self.least @ np.minimum(query, 0))
        blocks = np.argsort(-bounds, kind="stable")
        ids, scores, done, step = self.ids[:0], bounds[:0], 0, 1
        while done < len(blocks) and (len(ids) < k or bounds[blocks[done]] >= scores[-1]):
            rows = (blocks[done : done + step, None] * self.size + np.arange(self.size)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, longs(self.vectors[rows] @ query)])
            kept = best(scores, ids, k)
            ids, scores = ids[kept], scores[kept]
            done, step = done + step, 2 * step  # ever more blocks at once: few bounds are checked too late
        return ids, scores


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` of largest inner product with each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``, whose components become
    floor(scale * component), so scores are exact integers.  A query never finds
    its own id; ties go to the smaller id; with fewer than ``k`` candidates all
    are returned.  Rows without an id or with a vector that is null, empty or
    holds a null or non-finite component take no part, repeated rows count once,
    and only vectors of equal length are compared.
    """

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(shard):
            queries, vectors = matrix(asked), matrix(shard)
            largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(vectors.astype(float)).max())
            exact = float if largest * queries.shape[1] < EXACT else object
            index = BlockIndex(shard["vec_id"].to_numpy(), vectors.astype(exact))
            for own, query in zip(asked["vec_id"].to_numpy(), queries.astype(exact)):
                ids, scores = index.search(query, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = against_all(integer_vectors(queries, scale), integer_vectors(vectors, scale), search,
                       "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
