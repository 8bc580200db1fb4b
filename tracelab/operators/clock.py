"""Clock differences between the two ends of a capture, and what can be measured in spite of them.

A frame's time at the receiver minus its time at the sender is its delay plus the
clock offset towards the server, and minus its delay plus the offset on the way
back.  The smallest difference one way and the largest the other way therefore
enclose the offset, the more tightly the faster the fastest frames were.  Round
trips are timed at one end alone and need no correction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, tasks_for
from tracelab.operators.latency import MAX_DELAY, first_times

BY = ("trace_id",)
FLOW = ("src", "srcport", "dst", "dstport")


def clock_offsets(src: DataFrame, dst: DataFrame, servers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per pair, how far the receiver's clock is ahead: (by..., clock_offset).

    ``servers`` has the receiving address of each pair (``server``).  TCP frames
    of both directions are matched by their addresses, ports and numbers.  Every
    address that exchanged frames with the server gives an interval for the
    offset; the middle of the narrowest one is taken.  Pairs without a valid
    interval are left out.
    """
    by = list(by)
    keys = [*by, *FLOW, "tcpseq", "tcpack"]

    def seen(frames: DataFrame, sent: Column, received: Column) -> DataFrame:
        return frames.where("proto = 6").dropna(subset=keys).select(*keys, sent.alias("_sent"), received.alias("_received"))

    # One aggregate of both captures matches the frames: neither has to be held sorted for a join.  Hardly two frames of
    # a capture share a key, so they are dealt out first: combining them before would only hold every key once more.
    never = F.lit(None).cast("double")
    both = seen(src, F.col("timestamp"), never).unionByName(seen(dst, never, F.col("timestamp")))
    dealt = both.repartition(tasks_for(src, dst), *keys)
    matched = dealt.groupBy(*keys).agg(F.min("_sent").alias("_sent"), F.min("_received").alias("_received"))
    matched = matched.where("_sent is not null and _received is not null").join(servers.select(*by, "server").distinct(), by)
    difference = F.col("_received") - F.col("_sent")
    outward = F.col("dst") == F.col("server")
    intervals = (
        matched.where(outward | (F.col("src") == F.col("server")))
        .groupBy(*by, F.when(outward, F.col("src")).otherwise(F.col("dst")).alias("address"))
        .agg(F.min(F.when(outward, difference)).alias("out"), F.max(F.when(~outward, difference)).alias("back"))
        .where("out >= back")
    )
    narrowest = F.min(F.struct((F.col("out") - F.col("back")).alias("width"), "address",
                               ((F.col("out") + F.col("back")) / 2).alias("clock_offset")))
    return intervals.groupBy(*by).agg(narrowest.alias("_best")).select(*by, "_best.clock_offset")


def latency_clock_corrected(
    src: DataFrame, dst: DataFrame, offsets: DataFrame, by: Sequence[str] = BY, max_delay: float = MAX_DELAY
) -> DataFrame:
    """``latency_multipath`` with the clock offset of each pair taken off, so that wrong clocks lose no segment.

    The delay band applies to the corrected latency; ``dst_timestamp`` stays as
    captured.  A pair without an offset keeps its latency and has a null
    ``clock_offset``.
    """
    by = list(by)
    latency = F.col("dst_timestamp") - F.col("src_timestamp") - F.coalesce("clock_offset", F.lit(0.0))
    return (
        first_times(src, dst, by).join(offsets, by, "left")
        .withColumn("latency", latency)
        .where((F.col("latency") > 0) & (F.col("latency") < max_delay))
    )


def round_trip_times(frames: DataFrame, by: Sequence[str] = BY, ranges: int | None = None) -> DataFrame:
    """Round-trip time of every data frame sent once, up to the first acknowledgement that covers it.

    An acknowledgement covers all data up to its number, so a frame's is the
    earliest of those at or above its end.  Frames and acknowledgements of a flow
    are put in one descending order of these numbers, in which that is a running
    minimum: no frame is joined with all later acknowledgements.  Frames sent
    again are left out, since their acknowledgement may be for either copy;
    exactly repeated rows are one frame.
    """
    by = list(by)
    tcp = frames.where("proto = 6")
    row = F.struct("framenumber", "timestamp", "framelen", "tcpack", "dsn", "dack")
    sent = (
        tcp.where("framelen > 0").dropna(subset=["tcpseq", *FLOW])
        .groupBy(*by, *FLOW, "tcpseq").agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
        .where(F.col("_row").eqNullSafe(F.col("_other")))
        .select(*by, *FLOW, (-(F.col("tcpseq").cast("long") + F.col("_row.framelen"))).alias("_back"), "tcpseq", "_row.framenumber",
                "_row.timestamp", "_row.framelen", F.lit(None).cast("double").alias("_acked"))
    )
    back = dict(zip(FLOW, ("dst", "dstport", "src", "srcport")))
    acks = (
        tcp.dropna(subset=["tcpack", *FLOW])
        .select(*by, *[F.col(theirs).alias(own) for own, theirs in back.items()], (-F.col("tcpack").cast("long")).alias("_back"), "timestamp")
        .groupBy(*by, *FLOW, "_back").agg(F.min("timestamp").alias("_acked"))
    )
    both = sent.unionByName(acks, allowMissingColumns=True)
    first = OrderedGroups(both, [*by, *FLOW], "_back", ranges).running(["_back"], "_acked", "ack_timestamp", "min", "range").frame()
    return first.where("framenumber is not null and ack_timestamp > timestamp").select(
        *by, "framenumber", "timestamp", *FLOW, "tcpseq", "framelen", "ack_timestamp",
        (F.col("ack_timestamp") - F.col("timestamp")).alias("rtt"))
