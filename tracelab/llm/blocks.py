"""Integer vectors, and searches of every query against every vector in blocks.

Vectors and queries are dealt by a hash of their id, so that no key is hot, and
each task meets one shard of vectors with one block of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 8_192
# A vector is sent out once for every so many queries.
QUERIES_PER_BLOCK = 16_384
# Largest absolute value up to which doubles hold every integer.
EXACT = 2**53


def integer_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """(vec_id, values, ``columns``) with values = floor(scale * component) of ``embedding``.

    Rows without an id, and vectors null, empty or holding a null or non-finite
    component, are left out.  Products beyond the range of a long count as its end.
    """
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *columns)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = known.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return known.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("values"), *columns)


def matrix(table: pa.Table) -> np.ndarray:
    """The column ``values`` as one row per vector."""
    values = table["values"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def distinct_rows(table: pa.Table) -> pa.Table:
    """``table`` ordered by id, each repeated row once."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    if (ids[1:] != ids[:-1]).all():
        return table
    seen, keep = set(), []
    for i, row in enumerate(zip(*(table[name].to_pylist() for name in table.column_names))):
        if (row := repr(row)) not in seen:
            seen.add(row)
            keep.append(i)
    return table.take(keep)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def longs(scores: np.ndarray) -> np.ndarray:
    """Scores as longs; those beyond the range of a long, which only object arrays can hold, count as its end."""
    return (np.clip(scores, 1 - 2**63, 2**63 - 1) if scores.dtype == object else scores).astype(np.int64)


def against_all(queries: DataFrame, vectors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                rows_per_shard: int = ROWS_PER_SHARD, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """All rows that ``work`` returns for a block of queries and a shard of vectors, over all pairs of them.

    Both inputs have ``vec_id`` and ``values``; only vectors of equal length
    meet.  ``work`` gets them ordered by id and without repeated rows.
    """
    shards = -(-max(1, vectors.count()) // rows_per_shard)
    blocks = -(-max(1, queries.count()) // queries_per_block)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["_length", "_shard", "_block"]
    length = F.size("values").alias("_length")
    asked = queries.select("*", length, part(blocks).alias("_block"), every(shards).alias("_shard"))
    # under names of their own, for queries that come from the same rows
    vectors = vectors.select(*[F.col(c).alias(c) for c in vectors.columns])
    dealt = vectors.select("*", length, part(shards).alias("_shard"), every(blocks).alias("_block"))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return work(distinct_rows(block.drop_columns(keys)), distinct_rows(shard.drop_columns(keys)))

    return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(search, schema)
