"""Loss and cross-path repair statistics of multipath transfers.

``tx_rx`` matches every data send to the receptions it caused; ``loss_report``
turns that into per-pair counts in a single pass: per segment, 0/1 flags
with ``max``, then sums per pair.  No chain of distinct-key joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, rank_copies

BY = ("trace_id",)
INF = float("inf")
# Receptions later than this after the send are not credited to it (seconds).
MATCH_WINDOW = 1.0
# Frames of at most this many payload bytes are not counted as data sends.
MIN_DATA_LEN = 100

SENDER_COLUMNS = [
    "framenumber", "timestamp", "src", "srcport", "dst", "dstport", "proto", "framelen",
    "tcpseq", "tcpack", "dsn", "dack",
]


def tx_rx(
    src: DataFrame,
    dst: DataFrame,
    by: Sequence[str] = BY,
    max_delay: float = MATCH_WINDOW,
    min_len: int = MIN_DATA_LEN,
    ranges: int | None = None,
    on_duplicate: str = "drop",
) -> DataFrame:
    """Match data sends to receptions, mark losses, arrival and send order per segment.

    next_ts is the time of the next send of the same (dsn, tcpseq) (+inf if
    none).  A send pairs with each reception of the same dsn, src and dst with
    send < rx < next_ts and rx - send < ``max_delay``; without one it keeps a
    single row with rx_timestamp = +inf.  A send that ends up in more than one
    row (matched twice, or repeated in the capture) is dropped entirely, or
    keeps its first reception with ``on_duplicate='first'``.
    rx_order / tx_order rank rows of a segment by reception / send time.
    """
    if on_duplicate not in ("drop", "first"):
        raise ValueError("on_duplicate must be 'drop' or 'first'")
    by = list(by)
    keep = (
        (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
        & (F.col("framelen") > min_len)
    )
    sends = src.where(keep).select(*by, *SENDER_COLUMNS)
    # A segment is sent few times, so plain windows serve, unless the caller asks for ranges.
    order = ["timestamp", "framenumber"]
    if ranges is None:
        next_send = F.lead("timestamp").over(Window.partitionBy(*by, "dsn", "tcpseq").orderBy(*order))
        sends = sends.withColumn("next_ts", next_send)
    else:
        sends = OrderedGroups(sends, [*by, "dsn", "tcpseq"], "timestamp", ranges).following(order, "timestamp", "next_ts").frame()
    sends = sends.withColumn("next_ts", F.coalesce(F.col("next_ts"), F.lit(INF)))
    rx = dst.where(keep).select(
        *by, "dsn", "src", "dst",
        F.col("timestamp").alias("rx_timestamp"), F.col("framenumber").alias("rx_framenumber"),
    )
    s, r = sends.alias("s"), rx.alias("r")
    cond = [F.col(f"s.{k}") == F.col(f"r.{k}") for k in [*by, "dsn", "src", "dst"]]
    cond += [
        F.col("r.rx_timestamp") > F.col("s.timestamp"),
        F.col("r.rx_timestamp") < F.col("s.next_ts"),
        (F.col("r.rx_timestamp") - F.col("s.timestamp")) < max_delay,
    ]
    joined = s.join(r, cond, "left").select(
        "s.*", F.coalesce(F.col("r.rx_timestamp"), F.lit(INF)).alias("rx_timestamp"), "r.rx_framenumber"
    )
    same_send = Window.partitionBy(*by, "timestamp", "framenumber")
    if on_duplicate == "drop":
        single = joined.withColumn("_rows", F.count(F.lit(1)).over(same_send)).where("_rows = 1").drop("_rows")
    else:
        first = same_send.orderBy("rx_timestamp", "rx_framenumber")
        single = joined.withColumn("_row", F.row_number().over(first)).where("_row = 1").drop("_row")
    single = rank_copies(single, [*by, "dsn"], ["rx_timestamp", "framenumber", "rx_framenumber"], "rx_order", ranges)
    single = rank_copies(single, [*by, "dsn"], ["timestamp", "framenumber", "rx_framenumber"], "tx_order", ranges)
    return single.select(
        *by, *SENDER_COLUMNS, "next_ts", "rx_timestamp", "rx_framenumber",
        F.col("rx_order").cast("int").alias("rx_order"), F.col("tx_order").cast("int").alias("tx_order"),
        (F.col("rx_timestamp") - F.col("timestamp")).alias("latency"),
    )


def with_roles(df: DataFrame, hosts: DataFrame, address: str = "src") -> DataFrame:
    """Attach ``role`` of ``address`` from the testbed host table.

    The host table lists the interfaces of a fixed testbed, a bounded size,
    so it is broadcast.
    """
    roles = F.broadcast(hosts.select(F.col("address").alias("_addr"), F.col("role")))
    return df.join(roles, F.col(address) == F.col("_addr"), "left").drop("_addr")


def loss_report(txrx: DataFrame, hosts: DataFrame, src: DataFrame, by: Sequence[str] = BY,
                min_len: int = MIN_DATA_LEN) -> DataFrame:
    """Per pair: losses per path and how often the short path repaired the long one.

    A row is long or short by the role of its sending address.  All counts are
    of distinct segments (dsn).  ``resent_segments`` counts dsn sent more than
    once, from the sender capture under the same data-frame filter.
    """
    by = list(by)
    t = with_roles(txrx, hosts)
    is_long = F.col("role") == "long"
    is_short = F.col("role") == "short"
    lost = F.col("rx_framenumber").isNull()
    first_rx = F.col("rx_order") == 1
    first_tx = F.col("tx_order") == 1

    def flag(c):
        return F.max(F.when(c, 1).otherwise(0))

    per_seg = t.groupBy(*by, "dsn").agg(
        flag(lost).alias("lost"),
        flag(lost & is_long).alias("long_lost"),
        (F.max("tcpseq") != F.min("tcpseq")).cast("int").alias("both"),
        flag(is_short & first_rx).alias("short_first"),
        flag(is_long & first_rx).alias("long_first"),
        flag(is_short).alias("short"),
        flag(is_long).alias("long"),
        flag(is_short & first_tx).alias("short_first_send"),
        flag(is_long & first_tx).alias("long_first_send"),
    )
    counts = per_seg.groupBy(*by).agg(
        F.sum("lost").alias("losses"),
        F.sum("long_lost").alias("long_losses"),
        F.sum(F.col("long_lost") * F.coalesce(F.col("both"), F.lit(0)) * F.col("short_first")).alias(
            "short_corrections"),
        F.sum("short").alias("short_segments"),
        F.sum("short_first").alias("short_first_arrivals"),
        F.sum("long").alias("long_segments"),
        F.sum("long_first").alias("long_first_arrivals"),
        F.sum("short_first_send").alias("short_first_sends"),
        F.sum(F.col("long_first_send") * F.col("short_first")).alias("long_sent_short_arrived"),
    )
    keep = (
        (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
        & (F.col("framelen") > min_len)
    )
    resent = (
        src.where(keep).groupBy(*by, "dsn").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(*by).agg(F.count(F.when(F.col("_c") > 1, 1)).alias("resent_segments"))
    )
    out = counts.join(resent, by, "left")

    def pct(a, b):
        return F.try_divide(F.col(a) * 100.0, F.col(b).cast("double"))

    return out.select(
        *by,
        F.col("losses").cast("long"),
        F.col("long_losses").cast("long"),
        F.col("short_corrections").cast("long"),
        pct("short_corrections", "long_losses").alias("short_correction_pct"),
        (F.col("long_losses") - F.col("short_corrections")).cast("long").alias("long_uncorrected"),
        F.col("short_segments").cast("long"),
        F.col("short_first_arrivals").cast("long"),
        pct("short_first_arrivals", "short_segments").alias("short_first_arrival_pct"),
        F.col("long_segments").cast("long"),
        F.col("long_first_arrivals").cast("long"),
        F.col("short_first_sends").cast("long"),
        F.col("long_sent_short_arrived").cast("long"),
        F.coalesce(F.col("resent_segments"), F.lit(0)).cast("long").alias("resent_segments"),
    )


def loss_per_subflow(txrx: DataFrame, hosts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per (pair, sending address): role, sends, lost sends and their ratio."""
    by = list(by)
    return (
        with_roles(txrx, hosts)
        .groupBy(*by, "src")
        .agg(
            F.first("role").alias("role"),
            F.count(F.lit(1)).alias("sends"),
            F.count(F.when(F.col("rx_framenumber").isNull(), 1)).alias("lost"),
        )
        .withColumn("loss_ratio", F.try_divide(F.col("lost").cast("double"), F.col("sends")))
    )
