"""Per-trace, per-server and per-scheduler summaries of the campaign.

All of these are aggregates with map-side combine; where an exact order
statistic is needed (medians, tail quantiles) it goes through the
distributed rank of ``functions.ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, join_null_safe
from tracelab.functions.text import strip_blanks
from tracelab.operators.distribution import tail_quantile, tail_quantiles
from tracelab.operators.journey import received_with_rxnum

BY = ("trace_id",)
SCHEDULERS = ("minrtt", "roundrobin", "redundant", "blest")  # known multipath schedulers
KINDS = ("mptcp", "tcp", "tap", "generator")  # kinds of trace in the catalogue


def normalised_scheduler(col: str = "scheduler") -> F.Column:
    """Scheduler names as typed by hand, without surrounding blanks, lower case."""
    return F.lower(strip_blanks(F.col(col)))


def redundancy_per_trace(journey_df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per pair: bytes delivered first and bytes delivered again, and the redundant share."""
    by = list(by)
    rx = received_with_rxnum(journey_df, by)
    out = rx.groupBy(*by).agg(
        F.sum(F.when(F.col("rxnum") == 1, F.col("framelen")).otherwise(0)).cast("long").alias("first_bytes"),
        F.sum(F.when(F.col("rxnum") > 1, F.col("framelen")).otherwise(0)).cast("long").alias("redundant_bytes"),
    )
    total = F.col("first_bytes") + F.col("redundant_bytes")
    return out.withColumn(
        "redundant_share",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("redundant_bytes") / total),
    )


def latency_summary(latency: DataFrame, traces: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per trace: kind, scheduler, count, mean, extremes and the 0.999 tail quantile."""
    by = list(by)
    stats = latency.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("latency").alias("mean_latency"),
        F.min("latency").alias("min_latency"),
        F.max("latency").alias("max_latency"),
    )
    q = tail_quantile(latency, 0.001, by=by).select(*by, F.col("quantile").alias("q999"))
    cat = traces.select("trace_id", "kind", normalised_scheduler().alias("scheduler"))
    return (
        stats.join(q, by, "left").join(cat, "trace_id", "left")
        .select(*by, "kind", "scheduler", "n", "mean_latency", "min_latency", "max_latency", "q999")
    )


def latency_by_server(latency: DataFrame, eps: float = 0.01) -> DataFrame:
    """Per receiving server: segments, mean, tail quantile (position rule) and max latency.

    The tail quantile needs exact ranks within a server; the hot server's
    rows are ranked in key ranges by ``OrderedGroups``, so it does not end up
    in one task.
    """
    stats = latency.groupBy("dst").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("latency").alias("mean_latency"),
        F.max("latency").alias("max_latency"),
    )
    q = tail_quantiles(latency, [eps], by=["dst"]).select("dst", F.col("q_0").alias("q001"))
    return join_null_safe(stats, q, ["dst"], "left").select(
        "dst", "segments", "mean_latency", "q001", "max_latency"
    )


def approx_distinct_segments(src: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per trace: number of distinct dsn sent.

    Counted exactly in two aggregation steps (distinct (trace, dsn), then a
    count per trace), both combined on the map side.  A HyperLogLog sketch
    with 1% standard error would miss a 2% error bound on a few small traces.
    """
    by = list(by)
    return (
        src.where(F.col("dsn").isNotNull())
        .select(*by, "dsn").distinct()
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("segments"))
    )


def min_delay_per_subflow(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Clock diagnostics per (trace, first-send interface): smallest and lower-median
    raw send-to-receive difference and how many are negative."""
    by = list(by)
    keep = (F.col("proto") == 6) & (F.col("framelen") > 0) & F.col("dsn").isNotNull()
    first_send = (
        src.where(keep).groupBy(*by, "dsn")
        .agg(F.min(F.struct("timestamp", "framenumber", "src")).alias("_f"))
        .select(*by, "dsn", F.col("_f.timestamp").alias("_tx"), F.col("_f.src").alias("src"))
    )
    first_rx = dst.where(keep).groupBy(*by, "dsn").agg(F.min("timestamp").alias("_rx"))
    diffs = first_send.join(first_rx, [*by, "dsn"]).select(
        *by, "src", (F.col("_rx") - F.col("_tx")).alias("diff")
    )
    stats = diffs.groupBy(*by, "src").agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("diff").alias("min_diff"),
        F.count(F.when(F.col("diff") < 0, 1)).alias("negative"),
    )
    ranked = OrderedGroups(diffs, [*by, "src"], "diff", ranges).rank(["diff"], "_r").frame()
    med = ranked.join(stats.select(*by, "src", "segments"), [*by, "src"]).where(
        F.col("_r") - 1 == F.floor((F.col("segments") - 1) / 2)
    ).select(*by, "src", F.col("diff").alias("median_diff"))
    return stats.join(med, [*by, "src"], "left").select(
        *by, "src", "segments", "min_diff", "median_diff", "negative"
    )


def subflow_share_over_time(src: DataFrame, dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per trace, second since the first send, and sending interface: bytes and
    segments of first arrivals."""
    by = list(by)
    keep = (F.col("proto") == 6) & (F.col("framelen") > 0) & F.col("dsn").isNotNull()
    first = (
        dst.where(keep).groupBy(*by, "dsn")
        .agg(F.min(F.struct("timestamp", "framenumber", "src", "framelen")).alias("_f"))
        .select(*by, "_f.timestamp", "_f.src", "_f.framelen")
    )
    t0 = src.groupBy(*by).agg(F.min("timestamp").alias("_t0"))
    second = F.floor(F.col("timestamp") - F.col("_t0")).cast("long")
    return (
        first.join(t0, by).withColumn("second", second).where(F.col("second") >= 0)
        .groupBy(*by, "second", "src")
        .agg(F.sum("framelen").cast("long").alias("bytes"), F.count(F.lit(1)).alias("segments"))
    )


def goodput_per_trace(src: DataFrame, dst: DataFrame, traces: DataFrame) -> DataFrame:
    """Per mptcp or tcp transfer: segments sent and received, bytes delivered once,
    first send, last reception and average goodput."""
    kinds = traces.select("trace_id", "kind").where(F.col("kind").isin("mptcp", "tcp"))
    data = (F.col("proto") == 6) & (F.col("framelen") > 0)
    seg = F.when(F.col("kind") == "mptcp", F.col("dsn")).otherwise(F.col("tcpseq").cast("long"))

    def side(df):
        return df.join(kinds, "trace_id").where(data).withColumn("_seg", seg).where(F.col("_seg").isNotNull())

    s = side(src)
    r = side(dst)
    sent = s.groupBy("trace_id", "kind").agg(
        F.countDistinct("_seg").alias("segments_sent"), F.min("timestamp").alias("first_send")
    )
    rx_seg = r.groupBy("trace_id", "_seg").agg(F.min("framelen").alias("_len"))
    sent_seg = s.select("trace_id", "_seg").distinct()
    received = rx_seg.join(sent_seg, ["trace_id", "_seg"], "left_semi").groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("segments_received"), F.sum("_len").cast("long").alias("bytes")
    )
    last = r.groupBy("trace_id").agg(F.max("timestamp").alias("last_receive"))
    out = sent.join(received, "trace_id", "left").join(last, "trace_id", "left")
    dur = F.col("last_receive") - F.col("first_send")
    return out.select(
        "trace_id", "kind", "segments_sent",
        F.coalesce(F.col("segments_received"), F.lit(0)).cast("long").alias("segments_received"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        "first_send", "last_receive",
        F.when(dur > 0, F.coalesce(F.col("bytes"), F.lit(0)) / dur).alias("goodput"),
    )


def scheduler_comparison(src: DataFrame, dst: DataFrame, traces: DataFrame, latency: DataFrame) -> DataFrame:
    """Per multipath scheduler: traces, segments sent, lost, extra receptions, mean latency."""
    sched = traces.select("trace_id", normalised_scheduler().alias("scheduler")).where(
        F.col("scheduler").isNotNull()
    )
    data = (F.col("proto") == 6) & (F.col("framelen") > 0)
    segs = src.where(data & F.col("dsn").isNotNull()).select("trace_id", "dsn").distinct()
    rx_rows = dst.where(data & F.col("dsn").isNotNull()).distinct()
    rx_counts = rx_rows.groupBy("trace_id", "dsn").agg(F.count(F.lit(1)).alias("_rx"))
    per_seg = segs.join(rx_counts, ["trace_id", "dsn"], "left")
    per_trace = per_seg.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("_segments"),
        F.count(F.when(F.col("_rx").isNull(), 1)).alias("_lost"),
        F.sum(F.coalesce(F.col("_rx") - 1, F.lit(0))).alias("_extra"),
    )
    lat = latency.groupBy("trace_id").agg(F.sum("latency").alias("_ls"), F.count(F.lit(1)).alias("_ln"))
    joined = sched.join(per_trace, "trace_id", "left").join(lat, "trace_id", "left")
    out = joined.groupBy("scheduler").agg(
        F.count(F.lit(1)).alias("traces"),
        F.coalesce(F.sum("_segments"), F.lit(0)).cast("long").alias("segments"),
        F.coalesce(F.sum("_lost"), F.lit(0)).cast("long").alias("lost"),
        F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("extra_receptions"),
        F.sum("_ls").alias("_ls"),
        F.sum("_ln").alias("_ln"),
    )
    return out.select(
        "scheduler", "traces", "segments", "lost",
        F.try_divide(F.col("lost").cast("double"), F.col("segments")).alias("lost_ratio"),
        "extra_receptions",
        F.try_divide(F.col("_ls"), F.col("_ln").cast("double")).alias("mean_latency"),
    )


def generator_loss_per_flow(log: DataFrame) -> DataFrame:
    """Per generator flow: packets received, duplicated and lost, from sequence numbers."""
    per_packet = log.groupBy("trace_id", "framenumber").agg(F.count(F.lit(1)).alias("_c"))
    out = per_packet.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum("_c").alias("_rows"),
        F.max("framenumber").alias("expected"),
    )
    return out.select(
        "trace_id", "received",
        (F.col("_rows") - F.col("received")).cast("long").alias("duplicates"),
        F.col("expected").cast("long"),
        (F.col("expected") - F.col("received")).cast("long").alias("lost"),
        F.try_divide((F.col("expected") - F.col("received")).cast("double"), F.col("expected")).alias("loss_ratio"),
    )


def capture_quality_report(src: DataFrame, dst: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per trace, for both captures: rows, repeated rows, timestamp backsteps, data frames lacking dsn.

    A backstep is a distinct frame number whose time is below the time of the
    next smaller frame number of the trace; the previous frame comes from a
    rank and a join on rank - 1.
    """
    by = list(by)

    def one(df, prefix):
        rows = df.groupBy(*by).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when((F.col("proto") == 6) & (F.col("framelen") > 0) & F.col("dsn").isNull(), 1)).alias("null_dsn"),
        )
        distinct = df.distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_d"))
        frames = df.groupBy(*by, "framenumber").agg(F.min("timestamp").alias("_ts"))
        ranked = OrderedGroups(frames, by, "framenumber").rank(["framenumber"], "_r").frame()
        prev = ranked.select(*by, (F.col("_r") + 1).alias("_r"), F.col("_ts").alias("_pts"))
        back = ranked.join(prev, [*by, "_r"]).groupBy(*by).agg(
            F.count(F.when(F.col("_ts") < F.col("_pts"), 1)).alias("backsteps")
        )
        out = rows.join(distinct, by, "left").join(back, by, "left")
        return out.select(
            *by,
            F.col("rows").alias(f"{prefix}_rows"),
            (F.col("rows") - F.col("_d")).alias(f"{prefix}_repeated"),
            F.coalesce(F.col("backsteps"), F.lit(0)).alias(f"{prefix}_backsteps"),
            F.col("null_dsn").alias(f"{prefix}_null_dsn"),
        )

    s = one(src, "sender")
    r = one(dst, "receiver")
    out = s.join(r, by, "full")
    cols = [c for c in out.columns if c not in by]
    return out.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def clean_trace_catalogue(traces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid catalogue rows with normalised scheduler, and the rest with a reason."""
    sched = normalised_scheduler()
    kind_ok = F.col("kind").isin(*KINDS)
    sched_ok = F.when(F.col("kind") == "mptcp", sched.isin(*SCHEDULERS)).otherwise(sched.isNull())
    reason = (
        F.when(F.col("kind").isNull() | ~kind_ok, F.lit("unknown kind"))
        .when(~F.coalesce(sched_ok, F.lit(False)),
              F.when(F.col("kind") == "mptcp", F.lit("unknown scheduler for mptcp"))
              .otherwise(F.lit("scheduler on a trace that is not mptcp")))
    )
    tagged = traces.withColumn("scheduler", sched).withColumn("_reason", reason)
    cols = ["trace_id", "kind", "scheduler", "sender_node", "server", "started_at", "notes", "tags"]
    valid = tagged.where(F.col("_reason").isNull()).select(*cols)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(*cols, F.col("_reason").alias("reason"))
    return valid, quarantine


def experiment_summary(
    journey: DataFrame, paths: DataFrame, curves: DataFrame, src_gaps: DataFrame, dst_gaps: DataFrame, by: Sequence[str] = BY
) -> DataFrame:
    """Per pair of a journey: its size, path points, peak throughputs and mean packet gaps.

    The other inputs are what was derived from the journey.  Curve titles end in
    ``throughput`` or ``redundant``.  Peaks and means without rows are null.
    """
    by = list(by)
    received = F.when(F.col("dst_timestamp").isNotNull(), F.col("tasknum"))
    peak = lambda title: F.max(F.when(F.col("title").endswith(title), F.col("y")))
    # jobs and tasks are numbered from 1 without gaps
    out = journey.groupBy(*by).agg(
        F.coalesce(F.max("jobid"), F.lit(0)).cast("long").alias("jobs"), F.max("tasknum").alias("transmissions"), F.count_distinct(received).alias("received"))
    out = out.join(paths.groupBy(*by).agg(F.count("*").alias("path_points")), by, "left").fillna(0, ["path_points"])
    out = out.join(curves.groupBy(*by).agg(peak("throughput").alias("peak_goodput"), peak("redundant").alias("peak_redundant")), by, "left")
    for gaps, name in ((src_gaps, "mean_src_gap"), (dst_gaps, "mean_dst_gap")):
        out = out.join(gaps.groupBy(*by).agg(F.avg("ipt").alias(name)), by, "left")
    return out


def aggregation_benefit(src: DataFrame, goodput: DataFrame, traces: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per multipath transfer over several paths: the share of the capacity beyond its best path that it used.

    ``benefit`` is 1 if the goodput reaches the nominal rates of all paths
    together, 0 if it equals the best path alone, and -1 if nothing arrived.
    The host table has a fixed size, so it is broadcast.
    """
    rates = hosts.where(F.col("role").isin("long", "short") & (F.col("rate_mbps") > 0)).select(
        F.col("address").alias("src"), F.col("rate_mbps").cast("long").alias("rate"))
    used = src.where("proto = 6 and framelen > 0 and dsn is not null").select("trace_id", "src").distinct()
    paths = used.join(F.broadcast(rates), "src").groupBy("trace_id").agg(
        F.count("*").alias("paths"), F.max("rate").alias("best_mbps"), F.sum("rate").alias("total_mbps")).where("paths >= 2")
    multipath = traces.where("kind = 'mptcp'").select("trace_id", normalised_scheduler().alias("scheduler"))
    reached = goodput.select("trace_id", (F.col("goodput") * 8 / 1_000_000).alias("goodput_mbps"))
    beyond = F.col("goodput_mbps") - F.col("best_mbps")
    benefit = F.when(beyond >= 0, beyond / (F.col("total_mbps") - F.col("best_mbps"))).otherwise(beyond / F.col("best_mbps"))
    return paths.join(multipath, "trace_id").join(reached, "trace_id", "left").select(
        "trace_id", "scheduler", "paths", "best_mbps", "total_mbps", "goodput_mbps", benefit.alias("benefit"))
