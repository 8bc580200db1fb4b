"""How data reaches the receiver when one stream is spread over two paths.

Multipath TCP hands data to the application in data sequence order: a segment
that arrives early over the short path waits in the receive buffer until every
segment before it has arrived, possibly over the long path.  The time a
segment waits is its head-of-line delay, the cost of spreading one stream over
paths of different delay.  Both of its times come from the receiver capture
alone, so the offset between the sender and receiver clocks cancels out.

Further views explain those waits: reordering inside each subflow (told
apart from resends with the sender capture), which resends were spurious,
and the latency gap between the long and the short path for segments that
were carried on both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, join_null_safe

BY = ("trace_id",)


def first_receptions(dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per received multipath segment (pair, dsn) with its first reception time.

    Keeps TCP frames that carry data and a data sequence number; later copies
    of a segment (retransmissions, duplicates, re-ingested rows) do not move
    its first reception.  The aggregate is combined on the map side.
    """
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & (F.col("framelen") > 0)
    return dst.where(keep).groupBy(*by, "dsn").agg(F.min("timestamp").alias("first_rx"))


def head_of_line_delay(
    dst: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Per received segment: first reception, in-order delivery time and the wait between them.

    The delivery time of a segment is the latest first reception among the
    segments of its pair at or below its dsn (a running maximum in dsn order),
    so ``hol_delay`` is zero for a segment that arrived after all earlier
    ones.  Segments never received do not take part: their successors are
    counted as delivered once everything that did arrive before them has.
    Big pairs are split into dsn ranges by ``OrderedGroups``.
    """
    by = list(by)
    first = first_receptions(dst, by)
    delivered = (
        OrderedGroups(first, by, "dsn", ranges)
        .running(["dsn"], "first_rx", "delivered", agg="max")
        .frame()
    )
    return delivered.select(
        *by, "dsn", "first_rx", "delivered", (F.col("delivered") - F.col("first_rx")).alias("hol_delay")
    )


def head_of_line_summary(hol: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per pair: received segments, those that waited, their share and the mean and largest wait."""
    by = list(by)
    waited = F.col("hol_delay") > 0
    return (
        hol.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.count(F.when(waited, True)).alias("blocked_segments"),
            F.avg("hol_delay").alias("mean_hol_delay"),
            F.max("hol_delay").alias("max_hol_delay"),
        )
        .withColumn("blocked_share", F.col("blocked_segments") / F.col("segments"))
        .select(*by, "segments", "blocked_segments", "blocked_share", "mean_hol_delay", "max_hol_delay")
    )


# A TCP subflow is named by its 4-tuple.
SUBFLOW = ("src", "srcport", "dst", "dstport")


def _subflow_data(df: DataFrame, by: list[str]) -> DataFrame:
    """TCP frames carrying data, reduced to the columns used, with exact repeats of a row removed."""
    keep = (F.col("proto") == 6) & (F.col("framelen") > 0) & F.col("tcpseq").isNotNull()
    return df.where(keep).select(*by, "framenumber", "timestamp", *SUBFLOW, "tcpseq").dropDuplicates()


def reordering_per_subflow(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Per pair and subflow (its TCP 4-tuple): receptions that arrive behind a later sequence number.

    Receptions of a subflow are taken in capture order (time, then frame
    number).  A reception is out of order when its ``tcpseq`` is below the
    largest ``tcpseq`` received before it on the same subflow; its depth is
    the difference in bytes.  The sender capture tells the two causes apart:
    a sequence number sent more than once on the subflow was retransmitted
    (a loss or a spurious timeout), one sent once was reordered on the path
    (or sent once and not found in the sender capture).
    The running maximum goes through ``OrderedGroups``, so a big subflow is
    split into time ranges.
    """
    by = list(by)
    keys = [*by, *SUBFLOW]
    received = _subflow_data(dst, by)
    ordered = (
        OrderedGroups(received, keys, "timestamp", ranges)
        .running(["timestamp", "framenumber"], "tcpseq", "prior_max", agg="max", exclusive=True)
        .frame()
    )
    # sends per (subflow, tcpseq): distinct frame numbers, counted in two map-side combined steps
    sends = (
        _subflow_data(src, by)
        .select(*keys, "tcpseq", "framenumber").distinct()
        .groupBy(*keys, "tcpseq").agg(F.count(F.lit(1)).alias("sends"))
    )
    behind = F.col("tcpseq") < F.col("prior_max")
    resent = F.coalesce(F.col("sends"), F.lit(1)) > 1
    return (
        join_null_safe(ordered, sends, [*keys, "tcpseq"], "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("receptions"),
            F.count(F.when(behind, True)).alias("out_of_order"),
            F.count(F.when(behind & ~resent, True)).alias("reordered"),
            F.count(F.when(behind & resent, True)).alias("retransmitted"),
            F.max(F.when(behind & ~resent, F.col("prior_max") - F.col("tcpseq"))).alias("max_reorder_depth"),
        )
        .select(*keys, "receptions", "out_of_order", "reordered", "retransmitted", "max_reorder_depth")
    )


def _first_per_path(df: DataFrame, hosts: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Per (pair, dsn): first time the segment was seen on the long and on the short path.

    The path is the role of the sending interface (``src``) in the host table,
    at either end of the path.
    """
    keep = (F.col("proto") == 6) & (F.col("framelen") > 0) & F.col("dsn").isNotNull()
    roles = F.broadcast(hosts.select(F.col("address").alias("_addr"), "role"))
    tagged = df.where(keep).join(roles, F.col("src") == F.col("_addr"), "inner")
    return tagged.groupBy(*by, "dsn").agg(
        F.min(F.when(F.col("role") == "long", F.col("timestamp"))).alias(f"{prefix}_long"),
        F.min(F.when(F.col("role") == "short", F.col("timestamp"))).alias(f"{prefix}_short"),
    )


def latency_by_path_pair(src: DataFrame, dst: DataFrame, hosts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per segment sent and received on both paths: the latency on each path and the gap between them.

    A redundant scheduler (or a re-injection) puts one segment on the long and
    the short path; comparing the two copies measures the path difference
    directly.  Each latency is first reception minus first send on that path,
    so it carries the offset between the two clocks, but ``path_gap`` (long
    minus short) does not: the offset cancels.  ``arrival_gap`` is the
    difference of the two first receptions on the receiver clock alone.
    The host table has one row per testbed interface, a fixed size, so it is
    broadcast; both captures are reduced to one row per segment before the
    join on the segment key.
    """
    by = list(by)
    sent = _first_per_path(src, hosts, by, "tx")
    received = _first_per_path(dst, hosts, by, "rx")
    both = sent.join(received, [*by, "dsn"], "inner").where(
        F.col("tx_long").isNotNull() & F.col("tx_short").isNotNull()
        & F.col("rx_long").isNotNull() & F.col("rx_short").isNotNull()
    )
    long_lat = F.col("rx_long") - F.col("tx_long")
    short_lat = F.col("rx_short") - F.col("tx_short")
    return both.select(
        *by, "dsn", "tx_long", "rx_long", "tx_short", "rx_short",
        long_lat.alias("latency_long"), short_lat.alias("latency_short"),
        (long_lat - short_lat).alias("path_gap"),
        (F.col("rx_long") - F.col("rx_short")).alias("arrival_gap"),
    )


def spurious_resends_per_subflow(src: DataFrame, dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per pair and subflow: sequence numbers sent more than once, by how many copies arrived.

    A sequence number resent on its subflow and received more than once was
    resent although an earlier copy got through (spurious); received exactly
    once, the resend repaired a loss; never received, it stayed lost.  Copies
    are counted as distinct frame numbers, so repeated rows do not count; a
    copy duplicated by the network counts as a reception.
    """
    by = list(by)
    keys = [*by, *SUBFLOW]

    def copies(df: DataFrame, name: str) -> DataFrame:
        return (
            _subflow_data(df, by)
            .select(*keys, "tcpseq", "framenumber").distinct()
            .groupBy(*keys, "tcpseq").agg(F.count(F.lit(1)).alias(name))
        )

    resent = copies(src, "sends").where(F.col("sends") > 1)
    rx = F.coalesce(F.col("receptions"), F.lit(0))
    return (
        join_null_safe(resent, copies(dst, "receptions"), [*keys, "tcpseq"], "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("resent_segments"),
            F.count(F.when(rx > 1, True)).alias("spurious"),
            F.count(F.when(rx == 1, True)).alias("repaired"),
            F.count(F.when(rx == 0, True)).alias("unrecovered"),
        )
    )


def delivery_stalls(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, least: float = 0.2, ranges: int | None = None
) -> DataFrame:
    """Periods of ``least`` seconds or more in which a transfer handed no data over in order.

    Segments are delivered in dsn order, each at the latest first reception up
    to it.  A long gap between two delivery times of a pair is a stall: it ends
    with the arrival of the segment waited for (``dsn``), which releases the
    segments queued behind it.  ``first_sent_by`` and ``sends`` tell how that
    segment was sent; both ends of a stall are on the receiver's clock.
    """
    by = list(by)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & (F.col("framelen") > 0)
    first = dst.where(keep).groupBy(*by, "dsn").agg(F.min(F.struct("timestamp", "framenumber", "src", "framelen")).alias("rx"))
    first = first.select(*by, "dsn", F.col("rx.timestamp").alias("first_rx"), "rx.src", "rx.framelen")
    delivered = OrderedGroups(first, by, "dsn", ranges).running(["dsn"], "first_rx", "end_time", agg="max").frame()
    released = delivered.groupBy(*by, "end_time").agg(
        F.min(F.struct("dsn", "src")).alias("waited_for"), F.count("*").alias("segments"), F.sum("framelen").alias("bytes"))
    later = F.struct("end_time", "waited_for", "segments", "bytes")
    gaps = OrderedGroups(released, by, "end_time", ranges).following(["end_time"], later, "later").frame()
    duration = F.col("later.end_time") - F.col("end_time")
    stalls = gaps.where(duration >= least).select(*by, F.col("later.waited_for.dsn").alias("dsn"), F.struct(
        F.col("end_time").alias("start_time"), F.col("later.end_time").alias("end_time"), duration.alias("duration"),
        F.col("later.waited_for.src").alias("arrived_by"), F.col("later.segments").alias("released_segments"),
        F.col("later.bytes").alias("released_bytes")).alias("stall"))
    sent = src.where(keep).select(*by, "dsn", "timestamp", "framenumber", F.col("src").alias("sent_by"))
    send = F.when(F.col("framenumber").isNotNull(), F.struct("timestamp", "framenumber", "sent_by"))
    return stalls.join(sent, [*by, "dsn"], "left").groupBy(*by, "dsn").agg(
        F.any_value("stall").alias("stall"), F.min(send)["sent_by"].alias("first_sent_by"), F.count_distinct("framenumber").alias("sends"),
    ).select(*by, "stall.start_time", "stall.end_time", "stall.duration", "dsn", "stall.arrived_by", "first_sent_by", "sends",
             "stall.released_segments", "stall.released_bytes")
