"""Sequence numbers that wrap: continuous numbers restored from those on the wire.

A 32-bit number starts over every 4 GiB, so in a long transfer one number stands
for many segments.  Captures are nearly in order, so each row's number is taken
as the one closest to the row before it; the steps add up to a continuous number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups
from tracelab.operators.latency import MAX_DELAY, first_times

BY = ("trace_id",)
ORDER = ("timestamp", "framenumber", "dsn")


def unroll(frames: DataFrame, start: DataFrame, by: Sequence[str] = BY, bits: int = 32, ranges: int | None = None) -> DataFrame:
    """``frames`` with continuous numbers in place of the ``bits`` wide ones in ``dsn``.

    ``start`` (by..., _start) has the number that the first row of each pair is
    compared with; pairs without one are left out.  Steps and their sums run
    over ranges of a pair, so its rows need not fit in one task.
    """
    by, whole = list(by), 1 << bits
    rows = OrderedGroups(frames.join(start, by), by, "timestamp", ranges).running(ORDER, F.struct(*ORDER), "_last", "max", exclusive=True)
    change = F.col("dsn") - F.coalesce("_last.dsn", "_start")
    rows.df = rows.df.withColumn("_step", F.pmod(change + whole // 2, F.lit(whole)) - whole // 2)
    out = rows.running(ORDER, "_step", "_steps").frame()
    return out.withColumn("dsn", F.col("_start") + F.col("_steps")).drop("_start", "_last", "_step", "_steps")


def latency_across_wraps(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, max_delay: float = MAX_DELAY, bits: int = 32, ranges: int | None = None
) -> DataFrame:
    """``latency_multipath`` of captures whose ``dsn`` wraps, with the continuous number ``seq`` in its place.

    Both captures continue from the first send of the pair, so that their numbers
    agree.  Numbers may wrap any number of times, as long as neighbouring rows
    are less than half the number range apart; resent segments keep theirs.
    """
    by = list(by)
    keep = "proto = 6 and dsn is not null and dack is not null"
    start = src.where(keep).groupBy(*by).agg(F.min(F.struct(*ORDER)).alias("_first")).select(*by, F.col("_first.dsn").alias("_start"))
    sides = [unroll(x.where(keep), start, by, bits, ranges) for x in (src, dst)]
    delay = F.col("dst_timestamp") - F.col("src_timestamp")
    return first_times(*sides, by).where((delay > 0) & (delay < max_delay)).withColumn("latency", delay).withColumnRenamed("dsn", "seq")
