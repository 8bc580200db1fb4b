"""The journey of segments: jobs, their transmissions (tasks) and receptions.

A job is one segment, identified by (dst, dsn) for multipath TCP or (dst,
tcpseq) for plain TCP, numbered by its first send.  Every sender frame of the
job is a task numbered within the job, and ``tasknum`` numbers all tasks of a
pair in (jobid, taskid) order.  Each task is joined to the receiver frames
with the same header, so lost tasks keep null receiver fields and a task
received twice gives two rows.

Numbering over a pair runs through ``OrderedGroups``, so no window spans a
whole pair; numbering inside a job is a plain window over the copies of one
segment, unless the caller asks for ``ranges``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, rank_copies

BY = ("trace_id",)
RECEPTION_ORDER = ("dst_timestamp", "dst_framenumber", "tasknum")


def _journey(
    src: DataFrame,
    dst: DataFrame,
    by: list[str],
    seg: str,
    match: list[str],
    ranges: int | None,
) -> DataFrame:
    keep = (F.col("proto") == 6) & F.col(seg).isNotNull()
    # sends without a destination (or pair) have no job: null keys, which match no row of a join
    has_job = F.col("dst").isNotNull()
    for c in by:
        has_job = has_job & F.col(c).isNotNull()
    job = ["_job_dst", "_job_seg"]
    # exact repeated rows stay separate transmissions: nothing below deduplicates
    sends = src.where(keep).withColumns({"_job_dst": F.when(has_job, F.col("dst")), "_job_seg": F.when(has_job, F.col(seg))})
    # one row per job: its first send (min of time, frame number) and its number of sends;
    # the sends of a pair that have no job make one more row
    counts = sends.groupBy(*by, *job).agg(
        F.min(F.struct("timestamp", "framenumber")).alias("_f"), F.count(F.lit(1)).alias("_ntasks"))
    counts = counts.select(
        *by, *job, F.col("_job_dst").isNull().alias("_no_job"),
        F.col("_f.timestamp").alias("_jts"), F.col("_f.framenumber").alias("_jfn"), "_ntasks")
    # jobid, and the sends of all earlier jobs, in one pass over the jobs in send order
    counts = (
        OrderedGroups(counts, [*by, "_no_job"], "_jts", ranges)
        .rank(["_jts", "_jfn"], "jobid")
        .running(["_jts", "_jfn"], "_ntasks", "_before", agg="sum", exclusive=True)
        .frame()
    )
    jobs = counts.where(~F.col("_no_job")).select(*by, *job, "jobid", "_before")
    # they come first in tasknum order
    jobless = counts.where("_no_job").select(*by, F.col("_ntasks").alias("_jobless"))
    # taskid: rank by send time within the job; it leaves the rows dealt and sorted as the join needs them
    tasks = rank_copies(sends, [*by, *job], ["timestamp", "framenumber"], "taskid", ranges)
    tasks = tasks.join(jobs, [*by, *job], "left").join(jobless, by, "left")
    earlier = F.coalesce(F.col("_jobless"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    tasknum = F.when(F.col("jobid").isNull(), F.col("taskid")).otherwise(earlier + F.col("taskid"))
    tasks = tasks.withColumn("tasknum", tasknum.cast("long"))
    rx = dst.where(keep).select(
        *by, *match, F.col("timestamp").alias("dst_timestamp"), F.col("framenumber").alias("dst_framenumber")
    )
    joined = tasks.join(rx, [*by, *match], "left")
    return joined.select(
        *by,
        F.col("timestamp").alias("src_timestamp"),
        "src", "srcport", "dst", "dstport", "proto", "framelen", "tcpseq", "tcpack", "dsn", "dack",
        "jobid", "taskid", "tasknum",
        F.col("framenumber").alias("src_framenumber"),
        "dst_timestamp", "dst_framenumber",
    )


def journey(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Multipath journey: jobs by (dst, dsn); receptions matched on dst, dstport, dsn, dack, tcpseq, tcpack."""
    return _journey(src, dst, list(by), "dsn", ["dst", "dstport", "dsn", "dack", "tcpseq", "tcpack"],
                    ranges)


def journey_tcp(
    src: DataFrame, dst: DataFrame, by: Sequence[str] = BY, ranges: int | None = None
) -> DataFrame:
    """Plain TCP journey: jobs by (dst, tcpseq); receptions matched on dst, dstport, tcpseq, tcpack."""
    return _journey(src, dst, list(by), "tcpseq", ["dst", "dstport", "tcpseq", "tcpack"], ranges)


def trace_start(journey_df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per pair, t0 = the earliest send time of its journey."""
    return journey_df.groupBy(*by).agg(F.min("src_timestamp").alias("t0"))


def _label(kind: str) -> F.Column:
    return F.concat_ws(" ", F.lit(kind + ":"), F.col("src"), F.lit("->"), F.col("dst"))


def _points(rows: DataFrame, by: list[str]) -> DataFrame:
    # both points of a row come from one scan; one that was not received has no second
    received = F.when(F.col("dst_timestamp").isNotNull(), _label("dst"))
    both = F.stack(F.lit(2), _label("src"), F.col("src_timestamp"), received, F.col("dst_timestamp"))
    points = rows.select(*by, "tasknum", "t0", both.alias("ip", "_at")).where(F.col("ip").isNotNull())
    return points.select(*by, "ip", F.col("tasknum").alias("pktnum"), (F.col("_at") - F.col("t0")).alias("t"))


def paths(
    journey_df: DataFrame, start_job: int = 0, end_job: int = 1500, by: Sequence[str] = BY,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Send and receive points of jobs start_job..end_job, for plotting segment paths.

    One ``src: A -> B`` point per journey row and one ``dst: A -> B`` point per
    received row; t is relative to the pair's first send; pktnum = tasknum.
    ``starts`` is the ``trace_start`` of the journey, if the caller has it.
    """
    by = list(by)
    starts = trace_start(journey_df, by) if starts is None else starts
    rows = journey_df.where(F.col("jobid").between(start_job, end_job)).join(starts, by)
    return _points(rows, by)


def paths_time(
    journey_df: DataFrame, start: float = 100.0, end: float = 200.0, strict: bool = False,
    by: Sequence[str] = BY,
) -> DataFrame:
    """Paths of the jobs first sent between t0 + start and t0 + end.

    start_job / end_job are the smallest and largest such jobid.  With
    ``strict``, end_job is one less than the first job with any activity after
    t0 + end (the last job when none).  Pairs with no such jobs, or
    start_job >= end_job, give no rows.  Bounds are per-pair aggregates joined
    back, never driver round trips.
    """
    by = list(by)
    j = journey_df.join(trace_start(journey_df, by), by)
    in_range = (F.col("taskid") == 1) & (F.col("src_timestamp") >= F.col("t0") + start) & (
        F.col("src_timestamp") <= F.col("t0") + end)
    aggs = [
        F.min(F.when(in_range, F.col("jobid"))).alias("_start_job"),
        F.max(F.when(in_range, F.col("jobid"))).alias("_end_job"),
    ]
    if strict:
        latest = F.greatest(F.col("src_timestamp"), F.col("dst_timestamp"))
        aggs += [
            F.min(F.when(latest > F.col("t0") + end, F.col("jobid"))).alias("_past"),
            F.max("jobid").alias("_last"),
        ]
    bounds = j.groupBy(*by).agg(*aggs)
    if strict:
        bounds = bounds.withColumn(
            "_end_job", F.coalesce(F.col("_past") - 1, F.col("_last"))
        )
    bounds = bounds.where(
        F.col("_start_job").isNotNull() & F.col("_end_job").isNotNull()
        & (F.col("_start_job") < F.col("_end_job"))
    ).select(*by, "_start_job", "_end_job")
    rows = j.join(bounds, by).where(F.col("jobid").between(F.col("_start_job"), F.col("_end_job")))
    return _points(rows, by)


def received_with_rxnum(journey_df: DataFrame, by: Sequence[str] = BY,
                        ranges: int | None = None) -> DataFrame:
    """Received journey rows with rxnum: rank of the reception within its job.

    Order: reception time, then receiver frame number, then tasknum.  rxnum = 1
    is the first delivery of the segment; later ones are redundant copies.
    """
    rx = journey_df.where(F.col("dst_timestamp").isNotNull())
    return rank_copies(rx, [*by, "jobid"], RECEPTION_ORDER, "rxnum", ranges)
