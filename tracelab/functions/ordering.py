"""Ranks and running aggregates inside groups of any size.

A capture analysis ranks rows inside a trace (jobs by send time, packets by
sequence number, latencies for a CDF) and takes running sums over time (packets
in flight).  A plain ``Window.partitionBy(trace)`` sends a whole trace to one
task, and one trace may hold a large share of all rows.  ``OrderedGroups``
works on ranges of the rows instead:

1. Spark's range partitioner deals the rows by (group, ordering key) into even
   ranges, and each row keeps the number of its range.  A big group covers many
   ranges, a range holds many small groups, and equal keys stay together;
2. window functions run per (group, range);
3. what a group has in earlier ranges (its rows, its sum, its minimum) is added.
   Of all groups in a range only the first can have begun before it, so this
   table has at most one row per range, and is broadcast.

The dealt rows are written to the checkpoint folder once: the number of a range
then means the same to every later step, and the rows outlive lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelab.session import checkpoint_root

RANGE = "_ord_range"
ROWS_A_TASK = 500_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating two nulls as equal; the right key columns are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    A reliable checkpoint computes upstream joins once, keeps the query plan
    small and, being on shared storage, survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(*frames: DataFrame) -> int:
    """Number of partitions in which a task gets about ``ROWS_A_TASK`` of all rows of ``frames``, and every core has work.

    What a task sorts or aggregates then stays the same size however large the
    captures are.  Counting the rows of a parquet table reads its footers only.
    """
    spark = frames[0].sparkSession
    return max(spark.sparkContext.defaultParallelism, math.ceil(sum(f.count() for f in frames) / ROWS_A_TASK))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


class OrderedGroups:
    """Rows of ``df`` grouped by ``by`` and dealt into ranges of ``key``.

    ``key`` must be the first ordering column of every rank or running
    aggregate computed through this object; later ordering columns only break
    ties inside a range.  ``ranges`` sets the number of ranges; by default
    Spark chooses it by the size of the data.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], key: str, ranges: int | None = None, _dealt: bool = False):
        self.by = list(by)
        self.key = key
        if not _dealt:
            columns = [*self.by, key]
            df = df.repartitionByRange(*columns) if ranges is None else df.repartitionByRange(ranges, *columns)
            df = materialize(df.withColumn(RANGE, F.spark_partition_id()))
        self.df = df

    def _with(self, df: DataFrame) -> "OrderedGroups":
        return OrderedGroups(df, self.by, self.key, _dealt=True)

    def _window(self, order: Sequence):
        return Window.partitionBy(*self.by, RANGE).orderBy(*[_col(c) for c in order])

    def _carry(self, df: DataFrame, value: Column, agg: str, name: str) -> DataFrame:
        """``df`` with the aggregate of ``value`` over all earlier ranges of the group (null in its first range)."""
        fn = _AGGREGATES[agg]
        ranges = Window.partitionBy(*self.by).orderBy(RANGE)
        earlier = (
            df.groupBy(*self.by, RANGE)
            .agg(fn(value).alias("_ord_v"))
            .select(
                *self.by, RANGE, F.row_number().over(ranges).alias("_ord_i"),
                fn("_ord_v").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias(name),
            )
            .where(F.col("_ord_i") > 1)
            .drop("_ord_i")
        )
        return join_null_safe(df, F.broadcast(earlier), [*self.by, RANGE], "left")

    def rank(self, order: Sequence, name: str) -> "OrderedGroups":
        """1-based position of each row in its group by ``order`` (row_number semantics)."""
        df = self._carry(self.df, F.lit(1), "sum", "_ord_off")
        position = F.coalesce(F.col("_ord_off"), F.lit(0)) + F.row_number().over(self._window(order))
        return self._with(df.withColumn(name, position.cast("long")).drop("_ord_off"))

    def running(
        self,
        order: Sequence,
        value,
        name: str,
        agg: str = "sum",
        frame: str = "rows",
        exclusive: bool = False,
    ) -> "OrderedGroups":
        """Running ``agg`` of ``value`` in group order.

        ``frame='rows'``: over the rows up to this one (or before it with
        ``exclusive``).  ``frame='range'``: over all rows whose key is at most
        this row's key, so rows with equal keys share one value.
        """
        value = _col(value)
        df = self._carry(self.df, value, agg, "_ord_carry")
        if frame == "range":
            w = self._window([self.key]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        else:
            w = self._window(order).rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
        local = _AGGREGATES[agg](value).over(w)
        carry = F.col("_ord_carry")
        if agg == "sum":
            combined = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
        else:
            combined = {"min": F.least, "max": F.greatest}[agg](carry, local)
        return self._with(df.withColumn(name, combined).drop("_ord_carry"))

    def following(self, order: Sequence, value, name: str) -> "OrderedGroups":
        """``value`` of the next row of the group in ``order`` (null on the last row).

        Inside a range this is a plain ``lead``; the last row of a range takes
        the value of the group's first row in its next range.
        """
        value = _col(value)
        # a struct tells "no next row" apart from a null value
        boxed = F.struct(value.alias("v"))
        ranges = Window.partitionBy(*self.by).orderBy(RANGE)
        later = (
            self.df.groupBy(*self.by, RANGE)
            .agg(F.min_by(boxed, F.struct(*[_col(c) for c in order])).alias("_ord_first"))
            .select(*self.by, RANGE, F.lead("_ord_first").over(ranges).alias("_ord_next"))
            .where(F.col("_ord_next").isNotNull())  # one group at most goes on beyond a range
        )
        df = join_null_safe(self.df, F.broadcast(later), [*self.by, RANGE], "left")
        df = df.withColumn("_ord_local", F.lead(boxed).over(self._window(order)))
        return self._with(
            df.withColumn(name, F.coalesce("_ord_local", "_ord_next")["v"]).drop("_ord_local", "_ord_next"))

    def frame(self) -> DataFrame:
        """The rows with the computed columns, without the number of their range."""
        return self.df.drop(RANGE)


def rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence, name: str, ranges: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based row number of each row within ``by`` in ``order``.

    The first entry of ``order`` must be a plain column name (ascending); it is
    the key that big groups are split by.
    """
    key = order[0] if isinstance(order[0], str) else None
    if key is None:
        raise ValueError("the first ordering column must be given by name")
    return OrderedGroups(df, by, key, ranges).rank(order, name).frame()


def rank_copies(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str, ranges: int | None = None) -> DataFrame:
    """``rank_within`` for groups that are small by nature, as the copies of one segment are.

    They need no ranges, so one plain window ranks them.  Captures that hold a
    single segment over and over can be split all the same, into ``ranges``.
    """
    if ranges is not None:
        return rank_within(df, by, order, name, ranges)
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"))
