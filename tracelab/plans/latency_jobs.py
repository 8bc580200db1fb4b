"""Latency jobs over the campaign tables in a folder.

Each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.operators import clock
from tracelab.operators import distribution as dist
from tracelab.operators import latency as lat
from tracelab.operators import summary
from tracelab.operators.tap import tap_latency as tap_latency_op
from tracelab.sources import tables as T


def _multipath(spark: SparkSession, folder: str) -> DataFrame:
    return lat.latency_multipath(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def latency_multipath(spark: SparkSession, folder: str) -> DataFrame:
    """One-way latency of every multipath segment: first send to first reception."""
    return _multipath(spark, folder)


def latency_tcp(spark: SparkSession, folder: str) -> DataFrame:
    """Plain TCP latency, matched on sequence number only."""
    return lat.latency_tcp(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def latency_tcp_full_key(spark: SparkSession, folder: str) -> DataFrame:
    """Plain TCP latency, matched on sequence number, ports and length."""
    return lat.latency_tcp(T.sender_frames(spark, folder), T.receiver_frames(spark, folder), full_key=True)


def latency_careful(spark: SparkSession, folder: str) -> DataFrame:
    """Multipath latency of first receptions whose header matches a sent frame."""
    return lat.latency_careful(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def latency_generator(spark: SparkSession, folder: str) -> DataFrame:
    """Generator-log latency from times of day, without midnight correction."""
    return lat.latency_generator(T.generator_log(spark, folder))


def latency_generator_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Generator-log latency with midnight crossings corrected."""
    return lat.latency_generator(T.generator_log(spark, folder), wrap_midnight=True)


def latency_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and negative latencies per trace of the careful and generator latency sets."""
    return lat.latency_sanity(
        {"careful": latency_careful(spark, folder), "generator": latency_generator(spark, folder)}
    )


def negative_latencies(spark: SparkSession, folder: str) -> DataFrame:
    """Careful-match latency rows received before they were sent."""
    return lat.negative_latencies(latency_careful(spark, folder))


def trim_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Multipath latency without the first and last five seconds of each trace."""
    return lat.trim(_multipath(spark, folder), 5.0, 5.0)


def latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the thinned latency CDF (about 100 points)."""
    return dist.cdf(_multipath(spark, folder), "latency", 100)


def latency_ccdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the thinned latency CCDF with the full top 0.3 percent."""
    return dist.ccdf(_multipath(spark, folder), "latency", 100)


def latency_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the Gaussian kernel density of latency on 251 grid points."""
    return dist.pdf(_multipath(spark, folder), "latency", 250)


def kernel_ccdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the CCDF integrated from the latency density."""
    return dist.kernel_ccdf(latency_pdf(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the 50-bin latency histogram with empty bins."""
    return dist.histogram(_multipath(spark, folder), "latency", 50)


def tail_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the latency exceeded by 0.1 percent of segments."""
    return dist.tail_quantile(_multipath(spark, folder), 0.001)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, approximate latency percentiles 50, 90, 99 and 99.9."""
    return dist.approx_quantiles(_multipath(spark, folder), [0.5, 0.9, 0.99, 0.999])


def approx_server_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiving server, approximate latency quantiles and exact row counts."""
    return dist.approx_quantiles(
        _multipath(spark, folder), [0.5, 0.9, 0.99, 0.999], by=["dst"], p_name="q", with_count=True
    ).select("dst", "q", "latency", "n")


def latency_cdf_per_subflow(spark: SparkSession, folder: str) -> DataFrame:
    """Latency CDF curves by the role of the interface that sent each segment first."""
    src = T.sender_frames(spark, folder)
    roles = lat.first_send_role(src, T.testbed_hosts(spark, folder))
    rows = _multipath(spark, folder).join(roles, ["trace_id", "dsn"]).withColumnRenamed("role", "title")
    return labelled_curves(dist.cdf(rows, "latency", 100, by=["title"]))


def labelled_curves(curves: DataFrame, label: str = "title") -> DataFrame:
    """Drop curves of fewer than two points; keep (label, x, y)."""
    sizes = curves.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return curves.join(sizes, label, "left_semi").select(label, "x", "y")


def generator_latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per generator flow, the thinned latency CDF with midnight correction."""
    return dist.cdf(latency_generator_wrapped(spark, folder), "latency", 100)


def tcp_latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per plain TCP trace, the thinned latency CDF of sequence-number matching."""
    tcp = T.traces(spark, folder).where(F.col("kind") == "tcp").select("trace_id")
    rows = latency_tcp(spark, folder).join(tcp, "trace_id", "left_semi")
    return dist.cdf(rows, "latency", 100)


def trimmed_latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, the thinned latency CDF after trimming five seconds at both ends."""
    return dist.cdf(trim_latency(spark, folder), "latency", 100)


def _by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    return _multipath(spark, folder).join(T.schedulers(spark, folder), "trace_id")


def latency_cdf_by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    """Per multipath scheduler, the thinned latency CDF over all its traces."""
    rows = _by_scheduler(spark, folder).withColumnRenamed("scheduler", "title")
    return labelled_curves(dist.cdf(rows, "latency", 100, by=["title"]))


def latency_ccdf_by_scheduler(spark: SparkSession, folder: str) -> DataFrame:
    """Per multipath scheduler, the thinned latency CCDF over all its traces."""
    rows = _by_scheduler(spark, folder).withColumnRenamed("scheduler", "title")
    return labelled_curves(dist.ccdf(rows, "latency", 100, by=["title"]))


def compare_latency_curves(spark: SparkSession, folder: str) -> DataFrame:
    """CDF curves of the four capture sources, each over its whole latency set."""
    sets = {
        "multipath": _multipath(spark, folder),
        "tcp": latency_tcp(spark, folder),
        "generator": latency_generator(spark, folder),
        "tap": tap_latency_op(T.tap_frames(spark, folder)).where(F.col("latency").isNotNull()),
    }
    curves = None
    for title, df in sets.items():
        c = labelled_curves(dist.cdf(df.withColumn("title", F.lit(title)), "latency", 100, by=["title"]))
        curves = c if curves is None else curves.unionByName(c)
    return curves


def latency_summary_per_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace: kind, scheduler and the latency count, mean, extremes and 0.999 tail."""
    return summary.latency_summary(_multipath(spark, folder), T.traces(spark, folder))


def latency_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiving server: segments, mean, 0.99 tail quantile and max latency."""
    return summary.latency_by_server(_multipath(spark, folder), 0.01)


def generator_mean_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per generator flow, mean latency (s) and tail quantiles (ms), midnight corrected."""
    return dist.mean_quantiles(latency_generator_wrapped(spark, folder))


def min_delay_per_subflow(spark: SparkSession, folder: str) -> DataFrame:
    """Clock diagnostics per trace and first-send interface."""
    return summary.min_delay_per_subflow(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, how far the receiver's clock is ahead of the sender's."""
    return clock.clock_offsets(T.sender_frames(spark, folder), T.receiver_frames(spark, folder), T.traces(spark, folder))


def clock_corrected_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Multipath latency of all traces, wrong clocks included, with each trace's clock offset removed."""
    corrected = clock.latency_clock_corrected(
        T.sender_frames(spark, folder), T.receiver_frames(spark, folder), clock_offsets(spark, folder))
    return corrected.select("trace_id", "dsn", "src_timestamp", "dst", "src_len", "dst_timestamp", "dst_len", "clock_offset", "latency")


def round_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip time of every data frame sent once, timed at the sender alone."""
    return clock.round_trip_times(T.sender_frames(spark, folder))
