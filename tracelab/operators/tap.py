"""Multi-port tap captures: packets in flight and per-sequence-number latency.

Port (``cap``) 0 sees packets leave the sender, port 3 sees them arrive; 1 and
2 carry the acks.  A packet is identified by (run, tcpseq).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, join_null_safe

BY = ("trace_id",)
SEND_PORT = 0
RECEIVE_PORT = 3


def packets_in_flight(
    tap: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """For every tap frame: change (+1 first sight at the send port, -1 first
    sight at the receive port, else 0) and inflight = sum of changes over the
    run's frames at or before this frame's time (equal times share a value).

    First sightings come from a map-side combined minimum per (run, tcpseq,
    cap) joined back on the exact frame, so the acks of a run, which all share
    one tcpseq, never form one big window group.  The running sum is a range
    frame split by ``OrderedGroups``.
    """
    by = list(by)
    firsts = (
        tap.where(F.col("cap").isin(SEND_PORT, RECEIVE_PORT))
        .groupBy(*by, "tcpseq", "cap")
        .agg(F.min(F.struct("timestamp", "framenumber")).alias("_f"))
        .select(*by, "tcpseq", "cap", F.col("_f.timestamp").alias("timestamp"),
                F.col("_f.framenumber").alias("framenumber"),
                F.when(F.col("cap") == SEND_PORT, F.lit(1)).otherwise(F.lit(-1)).alias("_chg"))
    )
    rows = join_null_safe(tap, firsts, [*by, "tcpseq", "cap", "timestamp", "framenumber"], "left")
    # a frame that was ingested twice is one sighting, so only one of its copies counts
    copies = Window.partitionBy(*by, "tcpseq", "cap", "timestamp", "framenumber").orderBy(F.lit(0))
    first_copy = F.row_number().over(copies) == 1
    rows = rows.withColumn("change", F.when(first_copy & F.col("_chg").isNotNull(), F.col("_chg")).otherwise(0).cast("int")).drop("_chg")
    og = OrderedGroups(rows, by, "timestamp", ranges)
    og = og.running(["timestamp"], "change", "inflight", agg="sum", frame="range")
    return og.frame().withColumn("inflight", F.col("inflight").cast("long"))


def inflight_series(in_flight: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One point per distinct (run, timestamp) with its packets in flight."""
    by = list(by)
    return in_flight.groupBy(*by, "timestamp").agg(F.max("inflight").alias("inflight"))


def _send_receive_times(tap: DataFrame, by: list[str]) -> DataFrame:
    return (
        tap.where(F.col("tcpseq").isNotNull())
        .groupBy(*by, "tcpseq")
        .agg(
            F.min(F.when(F.col("cap") == SEND_PORT, F.col("timestamp"))).alias("_tx"),
            F.min(F.when(F.col("cap") == RECEIVE_PORT, F.col("timestamp"))).alias("_rx"),
        )
        .withColumn("latency", F.col("_rx") - F.col("_tx"))
    )


def tap_latency(tap: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Every tap frame with the latency of its (run, tcpseq): first sight at the
    receive port minus first sight at the send port; null when either is missing."""
    by = list(by)
    lat = _send_receive_times(tap, by).select(*by, "tcpseq", "latency")
    return tap.join(lat, [*by, "tcpseq"], "left").select(*tap.columns, "latency")


def tap_latency_series(
    tap: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """One latency per (run, tcpseq), with packetnum = rank of tcpseq in the run."""
    by = list(by)
    lat = _send_receive_times(tap, by).select(*by, "tcpseq", "latency")
    return (
        OrderedGroups(lat, by, "tcpseq", ranges).rank(["tcpseq"], "packetnum").frame()
        .select(*by, "tcpseq", "latency", "packetnum")
    )


def tap_run_summary(tap: DataFrame, in_flight: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per run: packets sent, received, never received, retransmitted, and the most in flight."""
    by = list(by)
    per_seq = (
        tap.where(F.col("tcpseq").isNotNull())
        .groupBy(*by, "tcpseq")
        .agg(
            F.count(F.when(F.col("cap") == SEND_PORT, 1)).alias("_sends"),
            F.count(F.when(F.col("cap") == RECEIVE_PORT, 1)).alias("_recvs"),
        )
    )
    counts = per_seq.groupBy(*by).agg(
        F.count(F.when(F.col("_sends") > 0, 1)).alias("sent"),
        F.count(F.when(F.col("_recvs") > 0, 1)).alias("received"),
        F.count(F.when((F.col("_sends") > 0) & (F.col("_recvs") == 0), 1)).alias("never_received"),
        F.count(F.when(F.col("_sends") > 1, 1)).alias("retransmitted"),
    )
    peak = in_flight.groupBy(*by).agg(F.max("inflight").alias("max_inflight"))
    runs = tap.select(*by).distinct()
    out = runs.join(counts, by, "left").join(peak, by, "left")
    return out.select(
        *by,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["sent", "received", "never_received", "retransmitted"]],
        F.col("max_inflight").cast("long"),
    )
