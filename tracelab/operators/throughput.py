"""Goodput and redundant throughput at the receiver, inter-packet gaps, sequence jumps.

Received journey rows are split by ``rxnum``: the first reception of a job is
goodput (``throughput``), later ones are ``redundant`` copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, materialize
from tracelab.operators.journey import received_with_rxnum, trace_start

BY = ("trace_id",)
MICROS = 1_000_000


def _kept_receptions(
    journey_df: DataFrame, start: float, end: float, by: list[str], destination: str | None, starts: DataFrame | None = None
) -> DataFrame:
    """Received rows with t0, relative time, integer microseconds and title, in [start, end]."""
    rows = journey_df.select(
        *by, "jobid", "tasknum", "framelen", "dst", "src_timestamp", "dst_timestamp", "dst_framenumber")
    if starts is None:
        rows = materialize(rows)  # read for the start of the trace and for the receptions
        starts = trace_start(rows, by)
    rx = received_with_rxnum(rows, by).join(starts, by)
    rx = rx.where(
        (F.col("dst_timestamp") >= F.col("t0") + start) & (F.col("dst_timestamp") <= F.col("t0") + end)
    )
    if destination is not None:
        rx = rx.where(F.col("dst") == destination)
    rel = F.col("dst_timestamp") - F.col("t0")
    return rx.select(
        *by,
        rel.alias("_t"),
        F.floor(rel * MICROS).cast("long").alias("_us"),
        F.when(F.col("rxnum") == 1, F.lit("throughput")).otherwise(F.lit("redundant")).alias("title"),
        F.col("framelen"),
    )


def throughput(
    journey_df: DataFrame,
    window: float = 1.0,
    start: float = 0.0,
    end: float = 600.0,
    by: Sequence[str] = BY,
    destination: str | None = None,
) -> DataFrame:
    """Forward-looking sliding sums at every received row: by..., title, x, y, pktcount.

    For a row at u microseconds (relative to the pair's first send), y sums
    the lengths of rows of the same pair and title with u' in [u, u + W] divided
    by W, and pktcount counts them.

    With time buckets W wide, [u, u + W] covers the rest of the row's bucket b
    and the start of bucket b + 1.  Every row is also placed in bucket b - 1 as
    a copy at u - W, so bucket b holds its own rows and the next bucket's rows
    shifted onto its own time axis.  The first part is then a sum over own rows
    at or after u, the second over copies at or before u: two cumulative frames
    of one ordering per (pair, title, bucket), computed in one shuffle without
    a join.  The work is linear in the rows, and a bucket holds two windows'
    worth of one link's traffic however large the pair is.
    """
    by = list(by)
    width = int(round(window * MICROS))
    rows = _kept_receptions(journey_df, start, end, by, destination).withColumn(
        "_b", F.floor(F.col("_us") / width).cast("long")
    )
    part = [*by, "title", "_b"]
    # each row also goes, shifted back by W, to the previous bucket as a copy
    own = F.struct(F.col("_b").alias("_b"), F.col("_us").alias("_v"), F.col("framelen").alias("_len"),
                   F.lit(False).alias("_copy"))
    copy = F.struct((F.col("_b") - 1).alias("_b"), (F.col("_us") - width).alias("_v"),
                    F.col("framelen").alias("_len"), F.lit(True).alias("_copy"))
    both = (
        rows.select(*by, "title", "_t", F.explode(F.array(own, copy)).alias("_e"))
        .select(*by, "title", "_t", "_e.*")
        .repartition(*part)
    )
    # [u, u + W] = own rows of the bucket at or after u (the bucket total minus
    # those before u, on integer microseconds) + copies (rows of the next
    # bucket at u' <= u + W) at or before u.  All frames are cumulative over
    # one ordering or the whole bucket, so one sort serves them linearly.
    w = Window.partitionBy(*part).orderBy("_v")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_copy = F.col("_copy")
    own_len, own_one = F.when(~is_copy, F.col("_len")), F.when(~is_copy, 1)
    copy_len, copy_one = F.when(is_copy, F.col("_len")), F.when(is_copy, 1)
    out = both.select(
        *by, "title", "_t", "_copy",
        F.sum(own_len).over(whole).alias("_st"), F.count(own_one).over(whole).alias("_ct"),
        F.sum(own_len).over(before).alias("_sb"), F.count(own_one).over(before).alias("_cb"),
        F.sum(copy_len).over(upto).alias("_s2"), F.count(copy_one).over(upto).alias("_c2"),
        # lengths present in the window: a window of null lengths sums to null
        (F.count(own_len).over(whole) - F.count(own_len).over(before)
         + F.count(copy_len).over(upto)).alias("_nl"),
    ).where(~is_copy)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return out.select(
        *by, "title", F.col("_t").alias("x"),
        F.when(F.col("_nl") > 0, (z("_st") - z("_sb") + z("_s2")) / window).cast("double").alias("y"),
        (F.col("_ct") - F.col("_cb") + F.col("_c2")).cast("long").alias("pktcount"),
    )


def rolling_throughput(
    journey_df: DataFrame,
    window: float = 1.0,
    slide: float = 0.1,
    start: float = 0.0,
    end: float = 600.0,
    by: Sequence[str] = BY,
    destination: str | None = None,
    fill: bool = False,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Sliding-window goodput and redundant throughput: by..., title, x, y, pktcount.

    Windows [ws, ws + W) with ws a multiple of the slide on the relative time
    axis (whole microseconds); windows starting before 0 are dropped.  Rows are
    summed once, in panes that every window is made of; only the panes are
    copied to their windows.  With ``fill``, every window start from 0 to the
    pair's last busy window gets a row for both titles, empty ones with zeros.
    With ``starts``, the ``trace_start`` of the journey, the journey is read only
    once and not stored for it.
    """
    by = list(by)
    if window < 1e-6 or slide < 1e-6:
        raise ValueError("window and slide must be at least one microsecond")
    rows = _kept_receptions(journey_df, start, end, by, destination, starts)
    w_us = int(round(window * MICROS))
    s_us = int(round(slide * MICROS))
    pane = math.gcd(w_us, s_us)
    panes = rows.groupBy(*by, "title", F.floor(F.col("_us") / pane).alias("_pane")).agg(
        F.sum("framelen").alias("_bytes"), F.count(F.lit(1)).alias("_n"))
    ts = F.timestamp_micros((F.col("_pane") * pane).cast("long"))
    agg = (
        panes.groupBy(*by, "title", F.window(ts, f"{w_us} microseconds", f"{s_us} microseconds").alias("_w"))
        .agg(F.sum("_bytes").alias("_bytes"), F.sum("_n").alias("pktcount"))
    )
    agg = agg.select(
        *by, "title", F.unix_micros(F.col("_w.start")).alias("_ws"), "_bytes", "pktcount"
    ).where(F.col("_ws") >= 0)
    if fill:
        last = agg.groupBy(*by).agg(F.max("_ws").alias("_last"))
        grid = last.select(
            *by,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"), F.lit(s_us).cast("long"))).alias("_ws"),
        ).withColumn("title", F.explode(F.array(F.lit("throughput"), F.lit("redundant"))))
        agg = grid.join(agg, [*by, "title", "_ws"], "left").select(
            *by, "title", "_ws",
            F.coalesce(F.col("_bytes"), F.lit(0)).alias("_bytes"),
            F.coalesce(F.col("pktcount"), F.lit(0)).alias("pktcount"),
        )
    return agg.select(
        *by, "title",
        (F.col("_ws") / MICROS).alias("x"),
        (F.col("_bytes") / window).cast("double").alias("y"),
        F.col("pktcount").cast("long").alias("pktcount"),
    )


def interpacket_src(
    journey_df: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Gaps between consecutive transmissions per (pair, sending address).

    Order: send time, then sender frame number, then receiver frame number
    (nulls first).  Rows repeated by several receptions give zero gaps.  The
    previous time is a running max over the rows before, which
    ``OrderedGroups`` can carry across the ranges of a big group.
    """
    by = list(by)
    order = ["src_timestamp", "src_framenumber", F.col("dst_framenumber").asc_nulls_first()]
    rows = journey_df.select(*by, "src", "framelen", "src_timestamp", "src_framenumber", "dst_framenumber")
    og = OrderedGroups(rows, [*by, "src"], "src_timestamp", ranges)
    og = og.running(order, "src_timestamp", "_prev", agg="max", exclusive=True)
    out = og.frame().where(F.col("_prev").isNotNull())
    return out.select(
        *by, "src", F.col("src_timestamp").alias("timestamp"), "framelen",
        (F.col("src_timestamp") - F.col("_prev")).alias("ipt"),
    )


def interpacket_dst(
    journey_df: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Gaps between consecutive receptions per (pair, receiving address); null dst is a group."""
    by = list(by)
    rx = journey_df.where(F.col("dst_timestamp").isNotNull()).select(
        *by, "dst", "framelen", "dst_timestamp", "dst_framenumber", "src_framenumber")
    order = ["dst_timestamp", "dst_framenumber", "src_framenumber"]
    og = OrderedGroups(rx, [*by, "dst"], "dst_timestamp", ranges)
    og = og.running(order, "dst_timestamp", "_prev", agg="max", exclusive=True)
    out = og.frame().where(F.col("_prev").isNotNull())
    return out.select(
        *by, "dst", F.col("dst_timestamp").alias("timestamp"), "framelen",
        (F.col("dst_timestamp") - F.col("_prev")).alias("ipt"),
    )


def sequence_jumps(
    src: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Per (pair, sending address): the dsn expected after the previous frame, and the jump.

    nextseq = dsn + framelen; expectedseq = previous row's nextseq in (time,
    frame number) order, 0 for the first row; jump = dsn - expectedseq.
    """
    by = list(by)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
    rows = src.where(keep).withColumn("nextseq", F.col("dsn") + F.col("framelen"))
    # the latest earlier row by (time, frame number) is the previous one
    order = ["timestamp", "framenumber"]
    latest = F.struct(*order, "nextseq")
    out = OrderedGroups(rows, [*by, "src"], "timestamp", ranges).running(order, latest, "_prev", "max", exclusive=True).frame()
    expected = F.when(F.col("_prev").isNull(), F.lit(0).cast("long")).otherwise(F.col("_prev.nextseq"))
    return out.select(
        *by, "framenumber", "timestamp", "src", "srcport", "dst", "dstport", "proto", "framelen",
        "tcpseq", "tcpack", "dsn", "dack", "nextseq",
        expected.alias("expectedseq"),
        (F.col("dsn") - expected).alias("jump"),
    )
