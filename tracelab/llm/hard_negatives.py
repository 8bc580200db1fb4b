"""Hard negatives for contrastive training, scored with tables of subset sums.

An anchor is cut into groups of eight dimensions.  For each group a table holds
the sum of every subset of its eight components, so one look-up adds up to eight
of them.  A candidate is cut into bit planes: byte g of plane b holds bit b of
the eight components of group g, and is the place to look up.  Summed over the
groups, shifted by b and added over the planes, the look-ups give the exact inner
product, without a multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import materialize
from tracelab.llm.blocks import against_all, best, integer_vectors, longs, matrix

SCALE = 256
# Anchors whose tables are in use at once, so that a table fits in a processor's cache.
ANCHORS_AT_ONCE = 64


def bit_planes(vectors: np.ndarray) -> list[np.ndarray]:
    """Two's complement bits of integer vectors, lowest plane first, as (group of eight dimensions, vector) bytes."""
    highest = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
    return [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T.copy() for b in range(highest + 1)]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group, byte, anchor): the sum of the anchor's components whose bits are set in the byte."""
    count, size = anchors.shape
    padded = np.zeros((count, -(-size // 8) * 8), anchors.dtype)
    padded[:, :size] = anchors
    parts = padded.T.reshape(-1, 8, 1, count)
    table = np.zeros((len(parts), 256, count), anchors.dtype)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + parts[:, bit]
    return table


def products(table: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Inner products (vector, anchor) by shifts and additions of looked-up sums."""
    total = None
    for plane in reversed(planes):
        found = table[0][plane[0]]
        for group in range(1, len(table)):
            found += table[group][plane[group]]
        total = -found if total is None else total + total + found  # the highest bit counts negative
    return total


def _scored(anchors: np.ndarray, vectors: np.ndarray):
    """(place of an anchor, its products with all vectors), a few anchors at a time."""
    largest = float(np.abs(anchors.astype(float)).max()) * float(np.abs(vectors.astype(float)).max())
    anchors = anchors.astype(np.int64 if largest * anchors.shape[1] < 2**61 else object)
    planes = bit_planes(vectors)
    for i in range(0, len(anchors), ANCHORS_AT_ONCE):
        scores = products(subset_sums(anchors[i : i + ANCHORS_AT_ONCE]), planes).T
        yield from enumerate(np.ascontiguousarray(longs(scores)), i)


def _table(names: tuple[str, ...], rows: list[tuple]) -> pa.Table:
    """Rows of equally long arrays, put end to end."""
    return pa.table(dict(zip(names, [np.concatenate(x) for x in zip(*rows)] or [np.zeros(0, np.int64)] * len(names))))


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = SCALE) -> DataFrame:
    """Training triples: for each anchor and each of its positives, the hardest allowed negatives.

    Both inputs have ``vec_id``, ``embedding`` and ``label``; components become
    floor(scale * component), so scores are exact integers.  An anchor's
    positives are the ``positives`` best scoring other rows of its label.  Each
    gets the ``negatives`` best rows of other labels whose score lies between
    the given percentages of the positive's; a negative this close is hard, and
    one closer still is likely to be an unlabelled positive.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Ties go to the smaller id, and fewer rows come back where
    fewer exist.  Rows without an id or label or with a vector that is null,
    empty or holds a null or non-finite component take no part; repeated rows
    count once; only vectors of equal length are compared.
    """
    anchors, vectors = (integer_vectors(x.where(F.col("label").isNotNull()), scale, "label") for x in (anchors, vectors))

    def same_label(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        values, candidates = (matrix(x) if len(x) else None for x in (asked, shard))
        own, ids = asked["vec_id"].to_numpy(), shard["vec_id"].to_numpy()
        own_labels, labels = asked["label"].to_numpy(), shard["label"].to_numpy()
        for label in np.intersect1d(own_labels, labels):
            mine, theirs = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
            for place, scores in _scored(values[mine], candidates[theirs]):
                anchor = own[mine[place]]
                others = np.flatnonzero(ids[theirs] != anchor)
                kept = others[best(scores[others], ids[theirs][others], positives)]
                found.append((np.full(len(kept), anchor), ids[theirs][kept], scores[kept]))
        return _table(("anchor_id", "positive_id", "positive_score"), found)

    near = against_all(anchors, vectors, same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))

    def other_labels(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        own, ids = asked["vec_id"].to_numpy(), shard["vec_id"].to_numpy()
        own_labels, labels = asked["label"].to_numpy(), shard["label"].to_numpy()
        wanted = asked["positives"].to_pylist()
        for place, scores in _scored(matrix(asked), matrix(shard)) if len(asked) and len(shard) else ():
            others = labels != own_labels[place]
            for pair in wanted[place]:
                score = pair["positive_score"]
                allowed = others & (scores >= -(-least_percent * score // 100)) & (scores <= most_percent * score // 100)
                allowed = np.flatnonzero(allowed)
                kept = allowed[best(scores[allowed], ids[allowed], negatives)]
                same = lambda x: np.full(len(kept), x, np.int64)
                found.append((same(own[place]), same(pair["positive_id"]), same(score), ids[kept], scores[kept]))
        return _table(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), found)

    asked = materialize(anchors.join(pairs, "vec_id"))  # read for their number and for the search
    hard = against_all(asked, vectors, other_labels,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
