"""Tap and campaign-summary jobs over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.operators import distribution as dist
from tracelab.operators import latency as lat
from tracelab.operators import summary
from tracelab.operators import tap
from tracelab.sources import tables as T


def packets_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Every tap frame with its in-flight change and the packets in flight at its time."""
    return tap.packets_in_flight(T.tap_frames(spark, folder))


def inflight_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per tap run, packets in flight at every distinct capture time."""
    return tap.inflight_series(packets_in_flight(spark, folder))


def tap_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Every tap frame with the latency of its sequence number between the ports."""
    return tap.tap_latency(T.tap_frames(spark, folder))


def tap_latency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per tap run, one latency per sequence number, numbered in sequence order."""
    return tap.tap_latency_series(T.tap_frames(spark, folder))


def tap_latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Per tap run, the thinned CDF of per-sequence-number latency."""
    rows = tap_latency_series(spark, folder).where(F.col("latency").isNotNull())
    return dist.cdf(rows, "latency", 100)


def tap_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tap run: sent, received, never received, retransmitted, most in flight."""
    frames = T.tap_frames(spark, folder)
    return tap.tap_run_summary(frames, tap.packets_in_flight(frames))


def approx_distinct_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, an approximate count of distinct data segments sent."""
    return summary.approx_distinct_segments(T.sender_frames(spark, folder))


def capture_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, repeated rows, timestamp backsteps and data frames lacking dsn in both captures."""
    return summary.capture_quality_report(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def goodput_per_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per transfer: segments sent and received, bytes delivered once, duration and goodput."""
    return summary.goodput_per_trace(
        T.sender_frames(spark, folder), T.receiver_frames(spark, folder), T.traces(spark, folder)
    )


def scheduler_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per multipath scheduler: traces, segments, losses, extra receptions and mean latency."""
    src, dst = T.sender_frames(spark, folder), T.receiver_frames(spark, folder)
    return summary.scheduler_comparison(src, dst, T.traces(spark, folder), lat.latency_multipath(src, dst))


def subflow_share_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, second and sending interface: bytes and segments of first arrivals."""
    return summary.subflow_share_over_time(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))


def generator_loss_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per generator flow: packets received, duplicated and lost."""
    return summary.generator_loss_per_flow(T.generator_log(spark, folder))


def aggregation_benefit(spark: SparkSession, folder: str) -> DataFrame:
    """Per multipath transfer, how much of the capacity beyond its best single path it gained."""
    return summary.aggregation_benefit(
        T.sender_frames(spark, folder), goodput_per_trace(spark, folder), T.traces(spark, folder), T.testbed_hosts(spark, folder))
