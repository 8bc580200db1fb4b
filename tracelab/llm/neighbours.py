"""Nearest neighbours by cosine, with a vantage-point tree in every shard.

Vectors of unit length are compared by their distance, which obeys the triangle
inequality: a subtree whose vectors all differ from the query, in their distance
to the vantage point, by more than the k-th best distance cannot improve it.
``slack`` multiplies that difference before it is compared; 1 prunes only what
cannot matter and gives exact results, more visits fewer vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192
LEAF = 512
# Vectors that every query meets first, for a bound on its k-th distance.
PROBES = 1_024
# Cosines that agree to so many digits are ties.
DIGITS = 12
# Error of the distance between unit vectors that nearly coincide.
ROUNDING = 1e-7


class VantageTree:
    """Unit vectors, in the order that settles ties, split by their distance to a vantage point down to leaves of ``LEAF``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        self.points = points
        self.rows = np.arange(len(points)) if rows is None else rows
        self.leaf = len(self.rows) <= LEAF
        if not self.leaf:
            self.vantage = points[self.rows[0]]
            away = distances(points[self.rows], self.vantage[None])[:, 0]
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            self.ranges = [(away[h[0]], away[h[-1]]) for h in halves]
            self.halves = [VantageTree(points, self.rows[h]) for h in halves]

    def search(self, queries: np.ndarray, which: np.ndarray, best: np.ndarray, found: np.ndarray, slack: float) -> None:
        """Update the ``best`` cosines, largest first, and the rows ``found`` of the queries ``which``."""
        if self.leaf:
            near = np.concatenate([best[which], np.round(queries[which] @ self.points[self.rows].T, DIGITS)], 1)
            rows = np.concatenate([found[which], np.broadcast_to(self.rows, (len(which), len(self.rows)))], 1)
            order = np.lexsort((rows, -near), axis=1)[:, : best.shape[1]]
            best[which], found[which] = np.take_along_axis(near, order, 1), np.take_along_axis(rows, order, 1)
            return
        away = distances(queries[which], self.vantage[None])[:, 0]
        gaps = np.stack([np.maximum(np.maximum(low - away, away - high), 0) for low, high in self.ranges], 1)
        for turn in (0, 1):  # the nearer half first
            for half in (0, 1):
                mine = (gaps.argmin(1) == half) == (turn == 0)
                mine &= gaps[:, half] * slack <= np.sqrt(np.maximum(2 - 2 * best[which, -1], 0)) + ROUNDING
                if mine.any():
                    self.halves[half].search(queries, which[mine], best, found, slack)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that no square overflows or vanishes
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    return dot(a, b) / (np.sqrt(dot(a, a)) * np.sqrt(dot(b, b)))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, every component a finite number."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, slack: float = 1.0,
            vectors_per_shard: int = VECTORS_PER_SHARD) -> DataFrame:
    """The ``k`` rows of ``vectors`` of largest cosine to each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``.  A query is not its own
    neighbour, ties (cosines equal to ``DIGITS`` digits) go to the smaller id, repeated rows count once, vectors
    without a direction take no part, and only vectors of equal length are
    compared.  With fewer than ``k`` candidates, all are returned.
    """
    vectors = usable(vectors.select("vec_id", F.col("embedding").cast("array<double>"))).dropDuplicates()
    queries = usable(queries.select("vec_id", F.col("embedding").cast("array<double>"))).dropDuplicates()
    # of equal vectors, a query can only ever be given the k smallest ids besides its own
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    size = F.size("embedding").alias("size")
    shards = -(-max(1, vectors.count()) // vectors_per_shard)
    blocks = -(-max(1, queries.count()) // QUERIES_PER_BLOCK)
    probes = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    known = {n: _unit(_matrix(rows)) for n, rows in probes["embedding"].groupby(probes["embedding"].map(len))}
    kept = 2 * k + 1

    @F.pandas_udf("double")
    def first_bound(embedding: pd.Series) -> pd.Series:
        """Cosine that a query surely finds enough times, itself and copies included."""
        out = np.full(len(embedding), -1.0)
        for n, part in embedding.groupby(embedding.map(len)):
            if len(known.get(n, ())) > kept:
                out[part.index] = -np.partition(-(_unit(_matrix(part)) @ known[n].T), kept, 1)[:, kept]
        return pd.Series(out)

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=float)})
        if asked.empty or shard.empty:
            return out
        shard = shard.sort_values("vec_id")
        asks, points, ids = _matrix(asked["embedding"]), _matrix(shard["embedding"]), shard["vec_id"].to_numpy()
        best = np.repeat(asked["bound"].to_numpy()[:, None] - 2 * 10.0**-DIGITS, kept, 1)
        found = np.full(best.shape, len(ids))  # nothing yet
        VantageTree(_unit(points)).search(_unit(asks), np.arange(len(asks)), best, found, slack)
        row, column = np.nonzero(found < len(ids))
        chosen = found[row, column]
        out = pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[row], "vec_id": ids[chosen], "score": cosine(asks[row], points[chosen])})
        out = out[out["query_id"] != out["vec_id"]].assign(rounded=lambda x: -x["score"].round(DIGITS))
        return out.sort_values(["query_id", "rounded", "vec_id"]).groupby("query_id").head(k).drop(columns="rounded")

    # under names of their own, for queries that come from the same rows
    vectors = vectors.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"))
    dealt = vectors.select("vec_id", "embedding", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("vec_id", "embedding", first_bound("embedding").alias("bound")).select(
        "*", size, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    keys = ["size", "shard", "block"]
    near = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
