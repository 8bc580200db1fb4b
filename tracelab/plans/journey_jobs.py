"""Journey, path, throughput, gap and loss jobs over the campaign tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.functions.ordering import materialize
from tracelab.operators import delivery
from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.operators import loss
from tracelab.operators import repair
from tracelab.operators import summary
from tracelab.operators import throughput as tp
from tracelab.plans.latency_jobs import clock_offsets
from tracelab.sources import tables as T


def journey(spark: SparkSession, folder: str) -> DataFrame:
    """Every multipath transmission numbered by job and task, with its receptions."""
    return jr.journey(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def journey_tcp(spark: SparkSession, folder: str) -> DataFrame:
    """Every plain TCP transmission numbered by job (dst, tcpseq) and task, with receptions."""
    return jr.journey_tcp(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def experiment_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Send and receive points of jobs 0 to 1500 of every trace."""
    return jr.paths(materialize(journey(spark, folder)), 0, 1500)


def experiment_paths_time(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the jobs first sent 100 to 200 s into each trace."""
    return jr.paths_time(materialize(journey(spark, folder)), 100.0, 200.0, strict=False)


def experiment_paths_time_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the jobs of 100 to 200 s, ending before the first job active past 200 s."""
    return jr.paths_time(materialize(journey(spark, folder)), 100.0, 200.0, strict=True)


def experiment_paths_tcp(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of jobs 0 to 1500 of the plain TCP traces, from the TCP journey."""
    tcp = T.traces(spark, folder).where(F.col("kind") == "tcp").select("trace_id")
    src = T.sender_frames(spark, folder).join(tcp, "trace_id", "left_semi")
    dst = T.receiver_frames(spark, folder).join(tcp, "trace_id", "left_semi")
    return jr.paths(materialize(jr.journey_tcp(src, dst)), 0, 1500)


def experiment_paths_by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of jobs 0 to 1500 of every trace with a scheduler, labelled by it."""
    sched = T.schedulers(spark, folder)
    src = T.sender_frames(spark, folder).join(sched, "trace_id", "left_semi")
    dst = T.receiver_frames(spark, folder).join(sched, "trace_id", "left_semi")
    pts = jr.paths(materialize(jr.journey(src, dst)), 0, 1500)
    return pts.join(sched, "trace_id").select("scheduler", "trace_id", "ip", "pktnum", "t")


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-looking 1 s goodput and redundant throughput at each reception, 0 to 600 s."""
    return tp.throughput(journey(spark, folder), 1.0, 0.0, 600.0)


def rolling_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Goodput and redundant throughput in 1 s windows sliding by 0.1 s, 0 to 600 s."""
    return tp.rolling_throughput(journey(spark, folder), 1.0, 0.1, 0.0, 600.0)


def rolling_throughput_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window throughput with empty windows reported as zero."""
    return tp.rolling_throughput(journey(spark, folder), 1.0, 0.1, 0.0, 600.0, fill=True)


def rolling_throughput_by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window throughput curves of traces with a scheduler, titled by scheduler and trace."""
    sched = T.schedulers(spark, folder)
    src = T.sender_frames(spark, folder).join(sched, "trace_id", "left_semi")
    dst = T.receiver_frames(spark, folder).join(sched, "trace_id", "left_semi")
    rows = tp.rolling_throughput(jr.journey(src, dst), 1.0, 0.1, 0.0, 600.0).join(sched, "trace_id")
    title = F.concat_ws(" ", F.col("scheduler"), F.col("trace_id").cast("string"), F.col("title"))
    return rows.select(title.alias("title"), "x", "y", "pktcount")


def interpacket_src(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive transmissions per trace and sending address."""
    return tp.interpacket_src(journey(spark, folder))


def interpacket_dst(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive receptions per trace and receiving address."""
    return tp.interpacket_dst(journey(spark, folder))


def interpacket_gap_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the kernel density of sender-side gaps on a 100-step grid."""
    return dist.pdf(interpacket_src(spark, folder), "ipt", 100)


def sequence_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and sending address, expected next dsn and the jump from it."""
    return tp.sequence_jumps(T.sender_frames(spark, folder))


def redundancy_per_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, bytes delivered first versus again as redundant copies."""
    return summary.redundancy_per_trace(journey(spark, folder))


def tx_rx(spark: SparkSession, folder: str) -> DataFrame:
    """Every multipath data send matched to its reception within one second."""
    return loss.tx_rx(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, lost segments per path and repairs of long-path losses by the short path."""
    src = T.sender_frames(spark, folder)
    txrx = loss.tx_rx(src, T.receiver_frames(spark, folder))
    return loss.loss_report(txrx, T.testbed_hosts(spark, folder), src)


def loss_report_by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    """The loss report of every trace with its scheduler."""
    report = loss_report(spark, folder)
    sched = T.traces(spark, folder).select("trace_id", summary.normalised_scheduler().alias("scheduler"))
    return report.join(sched, "trace_id", "left").select("scheduler", *report.columns)


def loss_per_subflow(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and sending address: sends, lost sends and loss ratio."""
    return loss.loss_per_subflow(tx_rx(spark, folder), T.testbed_hosts(spark, folder))


def head_of_line_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per received multipath segment: first reception, in-order delivery time and the wait between."""
    return delivery.head_of_line_delay(T.receiver_frames(spark, folder))


def head_of_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace: how many received segments waited for an earlier one, and how long."""
    return delivery.head_of_line_summary(head_of_line_delay(spark, folder))


def reordering_per_subflow(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and subflow: receptions behind a later sequence number, split into reordering and resends."""
    return delivery.reordering_per_subflow(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def latency_by_subflow_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment carried on both paths: latency on the long and the short path and their gap."""
    return delivery.latency_by_path_pair(
        T.sender_frames(spark, folder), T.receiver_frames(spark, folder), T.testbed_hosts(spark, folder)
    )


def spurious_resends_per_subflow(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and subflow: resent sequence numbers that were spurious, repaired a loss or stayed lost."""
    return delivery.spurious_resends_per_subflow(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def subflow_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace and sending interface: segments delivered first, lost, repaired, and sent again for the other path."""
    return repair.subflow_delivery(
        T.sender_frames(spark, folder), T.receiver_frames(spark, folder), clock_offsets(spark, folder))


def delivery_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Every period of 0.2 s or more in which a multipath transfer delivered nothing in order."""
    return delivery.delivery_stalls(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))
