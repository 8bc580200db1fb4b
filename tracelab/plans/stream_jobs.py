"""Streaming jobs over the campaign tables in a folder.

Each function runs its stream over everything present (``availableNow``),
with checkpoint and output in a new folder below the session's checkpoint
root, and returns the job's result table as it stands afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracelab.session import work_folder
from tracelab.sources import tables as T
from tracelab.streaming import incremental as inc


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = T.read_table(spark, folder, name).schema
    return inc.read_stream(spark, T.table_path(folder, name), schema)


def stream_latency_match(spark: SparkSession, folder: str) -> DataFrame:
    """Multipath segment latency maintained from the two captures read as streams."""
    work = work_folder(spark, "stream_latency_match")
    inc.run_latency_match(spark, _stream(spark, folder, "sender_frames"), _stream(spark, folder, "receiver_frames"),
                          os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    return inc.read_latency_match(spark, os.path.join(work, "out"))


def stream_goodput_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Goodput of first receptions per trace and epoch second, from the receiver capture stream."""
    work = work_folder(spark, "stream_goodput_windows")
    inc.run_goodput_windows(spark, _stream(spark, folder, "receiver_frames"), os.path.join(work, "out"),
                            os.path.join(work, "checkpoint"))
    return inc.read_goodput_windows(spark, os.path.join(work, "out"))


def stream_packets_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Packets in flight per tap run, maintained over the tap capture stream."""
    work = work_folder(spark, "stream_packets_in_flight")
    inc.run_per_trace(spark, {"tap": _stream(spark, folder, "tap_frames")}, inc.inflight_of,
                      os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    return inc.read_per_trace(spark, os.path.join(work, "out")).select("trace_id", "timestamp", "inflight")


def stream_rolling_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window goodput and redundant throughput per trace from the two capture streams."""
    work = work_folder(spark, "stream_rolling_throughput")
    streams = {"sender": _stream(spark, folder, "sender_frames"),
               "receiver": _stream(spark, folder, "receiver_frames")}
    inc.run_per_trace(spark, streams, inc.rolling_throughput_of, os.path.join(work, "out"),
                      os.path.join(work, "checkpoint"))
    return inc.read_per_trace(spark, os.path.join(work, "out")).select("trace_id", "title", "x", "y", "pktcount")


def stream_generator_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per-packet generator latency appended to a table as log rows arrive."""
    work = work_folder(spark, "stream_generator_latency")
    out = os.path.join(work, "out")
    inc.run_generator_latency(spark, _stream(spark, folder, "generator_log"), out, os.path.join(work, "checkpoint"))
    return spark.read.parquet(out)


def incremental_capture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed frames of capture lines, ingested as a restartable stream."""
    work = work_folder(spark, "incremental_capture_ingest")
    inc.run_capture_ingest(spark, _stream(spark, folder, "capture_lines"), os.path.join(work, "out"),
                           os.path.join(work, "checkpoint"))
    return inc.read_capture_ingest(spark, os.path.join(work, "out"))
