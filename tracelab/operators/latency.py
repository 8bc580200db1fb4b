"""One-way latency of data segments from the sender and receiver captures.

All operators take the two captures as DataFrames with the frame columns
(``framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq,
tcpack, dsn, dack``) plus the columns in ``by`` that name a capture pair
(``trace_id`` for the campaign tables, a run folder for text captures).  Frames
of different pairs never match.

Each side is first reduced to one row per segment with an aggregate, which Spark
combines on the map side, and only then joined, so repeated rows and hot
segments never multiply join work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY = ("trace_id",)
# Upper bound of a plausible one-way delay, in seconds: a sequence number seen
# again later than this is taken as a different segment.
MAX_DELAY = 10.0
SECONDS_PER_DAY = 86400


def _tcp_data(df: DataFrame) -> DataFrame:
    return df.where(F.col("proto") == 6)


def first_times(src: DataFrame, dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Segments that both captures have, with their first send and first reception.

    Both sides keep TCP frames with a data sequence number and a data ack.  Per
    (pair, dsn) the sender side gives the first send time, the smallest
    destination address and length, the receiver side the first reception time
    and smallest length.
    """
    by = list(by)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
    s = (
        src.where(keep)
        .groupBy(*by, "dsn")
        .agg(
            F.min("timestamp").alias("src_timestamp"),
            F.min("dst").alias("dst"),
            F.min("framelen").alias("src_len"),
        )
    )
    r = (
        dst.where(keep)
        .groupBy(*by, "dsn")
        .agg(F.min("timestamp").alias("dst_timestamp"), F.min("framelen").alias("dst_len"))
    )
    return s.join(r, [*by, "dsn"], "inner")


def latency_multipath(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, max_delay: float = MAX_DELAY
) -> DataFrame:
    """Latency of each multipath segment: first send to first reception.

    A segment gives a row when both sides have it and the receiver time lies
    strictly between the send time and the send time plus ``max_delay``.
    """
    delay = F.col("dst_timestamp") - F.col("src_timestamp")
    return first_times(src, dst, by).where((delay > 0) & (delay < max_delay)).withColumn("latency", delay)


def _tcp_groups(df: DataFrame, by: Sequence[str], time_name: str) -> DataFrame:
    keep = (F.col("proto") == 6) & F.col("tcpseq").isNotNull() & F.col("tcpack").isNotNull()
    return (
        df.where(keep)
        .groupBy(*by, "tcpseq", "srcport", "dstport", "framelen")
        .agg(F.min("timestamp").alias(time_name), F.min("dst").alias("_dst"))
    )


def latency_tcp(
    src: DataFrame,
    dst: DataFrame,
    by: Sequence[str] = BY,
    max_delay: float = MAX_DELAY,
    full_key: bool = False,
) -> DataFrame:
    """Latency of plain TCP segments matched by subflow sequence number.

    Each side is grouped by (pair, tcpseq, srcport, dstport, framelen).  By
    default a sender group matches every receiver group with the same tcpseq,
    whatever the ports and length, as captures without multipath numbers
    were analysed; ``full_key=True`` also requires equal ports and length and
    keeps those columns.
    """
    by = list(by)
    s = _tcp_groups(src, by, "src_timestamp").withColumnRenamed("_dst", "dst")
    r = _tcp_groups(dst, by, "dst_timestamp").drop("_dst")
    delay = F.col("dst_timestamp") - F.col("src_timestamp")
    if full_key:
        keys = [*by, "tcpseq", "srcport", "dstport", "framelen"]
        return (
            s.join(r, keys, "inner")
            .where((delay > 0) & (delay < max_delay))
            .select(*keys, "src_timestamp", "dst", "dst_timestamp", delay.alias("latency"))
        )
    s = s.select(*by, "tcpseq", "src_timestamp", "dst", F.col("framelen").alias("src_len"))
    r = r.select(*by, "tcpseq", "dst_timestamp", F.col("framelen").alias("dst_len"))
    return (
        s.join(r, [*by, "tcpseq"], "inner")
        .where((delay > 0) & (delay < max_delay))
        .select(*by, "tcpseq", "src_timestamp", "dst", "src_len", "dst_timestamp", "dst_len",
                delay.alias("latency"))
    )


HEADER_KEYS = ("dsn", "src", "srcport", "dst", "dstport", "tcpseq", "tcpack")


def latency_careful(src: DataFrame, dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Multipath latency where each first reception must match a sent header.

    Receiver side: the first reception per (pair, dst, dsn) by time, then frame
    number.  It is kept once per sender frame with an equal header (dsn,
    addresses, ports, tcpseq, tcpack; a null never equals), so repeated sender
    rows repeat the output row, and joined to the sender's first send of the
    dsn.  No time bound: negative and large latencies stay.
    """
    by = list(by)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull()
    s = src.where(keep)
    first_send = s.groupBy(*by, "dsn").agg(
        F.min("timestamp").alias("src_timestamp"),
        F.min("dst").alias("dst"),
        F.min("framelen").alias("src_len"),
    )
    # first reception per (pair, dst, dsn): the minimum of (timestamp, framenumber)
    # carries the rest of that row along, combined on the map side
    first_rx = (
        dst.where(keep)
        .groupBy(*by, "dst", "dsn")
        .agg(F.min(F.struct("timestamp", "framenumber", "src", "srcport", "dstport",
                            "tcpseq", "tcpack", "framelen")).alias("f"))
        .select(*by, "dst", "dsn", "f.*")
        .withColumnRenamed("timestamp", "dst_timestamp")
        .withColumnRenamed("framelen", "dst_len")
        .drop("framenumber")
    )
    headers = s.select(*by, *HEADER_KEYS)
    matched = first_rx.join(headers, [*by, *HEADER_KEYS], "inner").select(
        *by, "dsn", "dst_timestamp", "dst_len"
    )
    return matched.join(first_send, [*by, "dsn"], "inner").select(
        *by, "dsn", "src_timestamp", "dst", "src_len", "dst_timestamp", "dst_len",
        (F.col("dst_timestamp") - F.col("src_timestamp")).alias("latency"),
    )


def _seconds_of_day(h: str, m: str, s: str):
    return (F.col(h) * 3600 + F.col(m) * 60).cast("double") + F.col(s)


def latency_generator(log: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Latency of each packet of a traffic-generator receiver log.

    Send and receive times are times of day; their difference is the latency.
    With ``wrap_midnight`` a difference below minus half a day is taken as a
    packet received after midnight and one day is added; small negative values
    from clock offsets stay.
    """
    src_ts = _seconds_of_day("tx_hour", "tx_minute", "tx_second")
    dst_ts = _seconds_of_day("rx_hour", "rx_minute", "rx_second")
    out = log.withColumn("src_timestamp", src_ts).withColumn("dst_timestamp", dst_ts)
    diff = F.col("dst_timestamp") - F.col("src_timestamp")
    if wrap_midnight:
        diff = F.when(diff < -SECONDS_PER_DAY / 2, diff + SECONDS_PER_DAY).otherwise(diff)
    return out.withColumn("latency", diff)


def latency_sanity(datasets: dict[str, DataFrame], by: Sequence[str] = BY) -> DataFrame:
    """Rows and negative latencies per (data set, pair), to spot clock problems."""
    by = list(by)
    parts = [
        df.select(F.lit(name).alias("dataset"), *by, "latency") for name, df in datasets.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("dataset", *by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("latency") < 0, 1)).alias("negative"),
    )


def negative_latencies(latency: DataFrame) -> DataFrame:
    """Latency rows received before they were sent by the capture clocks."""
    return latency.where(F.col("latency") < 0)


def trim(
    latency: DataFrame, start_trim: float = 5.0, end_trim: float = 5.0, by: Sequence[str] = BY,
    time_col: str = "src_timestamp",
) -> DataFrame:
    """Drop the start and the end of each pair: keep lo + start < t < hi - end.

    lo and hi are the pair's first and last send times among the rows.  Both
    bounds are strict, so zero trims still drop the end points.  The bounds are
    a per-pair aggregate joined back, not a driver round trip.
    """
    by = list(by)
    bounds = latency.groupBy(*by).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    t = F.col(time_col)
    return (
        latency.join(bounds, by, "inner")
        .where((t > F.col("_lo") + start_trim) & (t < F.col("_hi") - end_trim))
        .drop("_lo", "_hi")
    )


def first_send_role(src: DataFrame, hosts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per (pair, dsn): role of the interface that sent the segment first.

    The first send is the earliest multipath data frame (ties by frame
    number); the role comes from the host table, ``unknown`` when absent.
    """
    by = list(by)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
    first = (
        src.where(keep)
        .groupBy(*by, "dsn")
        .agg(F.min(F.struct("timestamp", "framenumber", "src")).alias("f"))
        .select(*by, "dsn", F.col("f.src").alias("src"))
    )
    roles = F.broadcast(hosts.select(F.col("address").alias("src"), "role"))
    return first.join(roles, "src", "left").select(
        *by, "dsn", F.coalesce(F.col("role"), F.lit("unknown")).alias("role")
    )

