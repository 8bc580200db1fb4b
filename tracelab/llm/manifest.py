"""Merkle manifest of a dataset: one root for all rows, and a proof for each row.

Every row's digest is a leaf.  Leaves are ordered within their group and hashed in
runs of ``FANOUT`` until one node is left, the group's subroot; the subroots are
hashed to the root in the same way.  A run becomes one row: conditional aggregates
spread its nodes over ``FANOUT`` slot columns.  All columns concatenated give the
parent's hash, and without a node's own column they give its siblings.  So only
digests are shuffled, and a level has a sixteenth of the rows of the one below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, join_null_safe, materialize

FANOUT = 16
PATH = "array<struct<before: string, after: string>>"


def digest(*fields: Column) -> Column:
    """Hex SHA-256 of the fields: ``-`` for null, else length in bytes, colon, value as text."""
    text = [F.coalesce(F.concat(F.octet_length(x.cast("string")).cast("string"), F.lit(":"), x.cast("string")), F.lit("-"))
            for x in fields]
    return F.sha2(F.concat(*text), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings on the way up hash to."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def _tree(nodes: DataFrame, by: list[str], order: Sequence[str]) -> list[DataFrame]:
    """The levels of one tree for each group of ``nodes`` (``by``, ``hash`` and further columns), lowest first.

    A row of a level is one run: its slot columns ``s0``, ``s1``, ... hold the
    nodes of the level below, ``_nodes`` how many of those its group has.
    """
    columns = [c for c in nodes.columns if c not in by]
    level = OrderedGroups(nodes, by, order[0]).rank(order, "_place").frame()
    sizes = level.groupBy(*by).agg(F.max("_place").alias("_nodes"))
    level = level.select(*by, (F.col("_place") - 1).alias("_place"), F.struct(*columns).alias("_node"))
    left, levels = sizes.agg(F.max("_nodes")).first()[0] or 1, []
    while not levels or left > 1:
        slot = F.col("_place") % FANOUT
        parents = level.groupBy(*by, F.floor(F.col("_place") / FANOUT).alias("_place")).agg(
            *[F.first(F.when(slot == i, F.col("_node")), ignorenulls=True).alias(f"s{i}") for i in range(FANOUT)],
            *([F.max("_nodes").alias("_nodes")] if levels else []))
        if not levels:
            parents = join_null_safe(parents, sizes, by)
        together = F.sha2(F.concat_ws("", *[f"s{i}.hash" for i in range(FANOUT)]), 256)
        parents = materialize(parents.withColumn("hash", F.when(F.col("_nodes") > 1, together).otherwise(F.col("s0.hash"))))
        levels.append(parents)
        level = parents.select(*by, "_place", F.ceil(F.col("_nodes") / FANOUT).alias("_nodes"), F.struct("hash").alias("_node"))
        left = -(-left // FANOUT)
    return levels


def _nodes_with_paths(runs: DataFrame, by: list[str]) -> DataFrame:
    """One row per node of ``runs``, its path being its siblings followed by the path of the run (``path``)."""
    hashes = [F.col(f"s{i}.hash") for i in range(FANOUT)]
    slots = [F.struct(F.lit(i).alias("slot"), F.col(f"s{i}").alias("node"), F.concat_ws("", *hashes[:i]).alias("before"),
                      F.concat_ws("", *hashes[i + 1 :]).alias("after")) for i in range(FANOUT)]
    kept = [c for c in runs.columns if c not in {f"s{i}" for i in range(FANOUT)} | {"hash"}]
    nodes = runs.select(*kept, F.explode(F.filter(F.array(*slots), lambda x: x["node"].isNotNull())).alias("_at"))
    own = F.array(F.struct("_at.before", "_at.after")).cast(PATH)
    path = F.when(F.col("_nodes") > 1, F.concat(own, "path")).otherwise(F.col("path"))  # a lone node is not hashed again
    place = F.col("_place") * FANOUT + F.col("_at.slot")
    return nodes.withColumns({"path": path, "_place": place}).select(*[c for c in kept if c != "_nodes"], "_at.node.*")


def _descend(levels: list[DataFrame], tops: DataFrame, by: list[str]) -> DataFrame:
    """The nodes that ``levels`` were built from, with their paths; ``tops`` has the path of each group's last node."""
    known = [c for c in tops.columns if c not in by]
    runs = join_null_safe(levels[-1], tops, by)
    for below in reversed(levels[:-1]):
        above = _nodes_with_paths(runs, by).select(*by, "_place", *known)
        runs = join_null_safe(below, above, [*by, "_place"])
    return _nodes_with_paths(runs, by).drop("_place")


def prove(rows: DataFrame, leaf: Column, group: str, key: str, *carried: str) -> DataFrame:
    """Leaf, subroot, root and path of every row: (key, leaf, subroot, root, path, ``carried``).

    ``leaf`` is the digest of a row.  Rows are ordered by ``key`` within each
    ``group`` (null first in both), repeated keys by their leaf, so the root
    depends on the rows alone and repeated rows are all proven.  ``path`` holds
    the siblings before and after the row's node on every level, for ``fold``.
    ``carried`` columns of ``rows`` come back with their row.
    """
    names = [f"_c{i}" for i in range(len(carried))]
    leaves = rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"), leaf.alias("hash"),
                         *[F.col(c).alias(n) for c, n in zip(carried, names)])
    groups = _tree(leaves, ["_group"], ["_key", "hash"])
    whole = _tree(groups[-1].select(F.lit(0).alias("_all"), "_group", "hash"), ["_all"], ["_group"])
    top = whole[-1].select("_all", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _descend(whole, top, ["_all"]).drop("_all").withColumnRenamed("hash", "subroot")
    return _descend(groups, tops, ["_group"]).select(
        F.col("_key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "path",
        *[F.col(n).alias(c) for c, n in zip(carried, names)])


def verify(proofs: DataFrame, received: str) -> DataFrame:
    """``proofs`` with ``folded_root``, recomputed from the digest ``received``, and ``verified``: whether it is the root."""
    return proofs.withColumn("folded_root", fold(F.col(received), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
