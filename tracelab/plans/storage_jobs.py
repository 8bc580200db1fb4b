"""Jobs that write their results as tables or text for later use.

Outputs go to a new folder below the session's checkpoint root; each function
returns the written result read back, so what is returned is what was stored.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.operators import latency as lat
from tracelab.operators import summary
from tracelab.operators import throughput as tp
from tracelab.plans.text_jobs import ingest_to_tables
from tracelab.session import work_folder
from tracelab.sinks import tables as table_sinks
from tracelab.sinks import text as text_sinks
from tracelab.sources import tables as T
from tracelab.sources import text_captures as tc

MOST_JOBS = 2**63 - 1
LATENCY_SCHEMA = (
    "trace_id bigint, dsn bigint, src_timestamp double, dst string, src_len int, "
    "dst_timestamp double, dst_len int, latency double"
)


def save_latency_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Multipath latency written as ordered tab-separated text and read back.

    A rerun with the same ``path`` (by default a new working folder) replaces the output.
    """
    path = path or os.path.join(work_folder(spark, "save_latency_table"), "latency")
    latency = lat.latency_multipath(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))
    text_sinks.save_table(latency, path, order=["trace_id", "dsn"])
    return text_sinks.read_table(spark, path, LATENCY_SCHEMA)


def save_mean_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace mean latency (s) and tail quantiles (ms), also written as one text report per trace."""
    work = work_folder(spark, "save_mean_quantiles")
    latency = lat.latency_multipath(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))
    rows = dist.mean_quantiles(latency)
    rows.write.mode("overwrite").parquet(os.path.join(work, "rows"))
    stored = spark.read.parquet(os.path.join(work, "rows"))
    text_sinks.save_mean_quantiles(stored, os.path.join(work, "reports"))
    return stored


def journey_table_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The multipath journey stored as a table partitioned by trace, read back.

    Other jobs find it at ``path`` (by default a new working folder); writing
    there again replaces the traces that ``folder`` holds and no others.
    """
    path = path or os.path.join(work_folder(spark, "journey_table_write"), "journey")
    journey = jr.journey(T.sender_frames(spark, folder), T.receiver_frames(spark, folder))
    table_sinks.write_partitioned(journey, path, ["trace_id"])
    return table_sinks.read_partitioned(spark, path, journey.schema)


def experiment_report(spark: SparkSession, folder: str, path: str | None = None, trace_ids: Sequence[int] | None = None) -> DataFrame:
    """The whole analysis of an experiment from one stored journey; returns its summary, one row per trace.

    Below ``path`` (by default a new working folder) lie the tables ``journey``,
    ``paths`` (points of all jobs), ``curves`` (throughput, titled by scheduler),
    ``src_gaps``, ``dst_gaps`` and ``summary``, all partitioned by trace.  The
    journey is built once and everything else is read from its table.  With
    ``trace_ids`` only those traces are analysed, and the files of all others
    stay as they are.
    """
    path = path or work_folder(spark, "experiment_report")
    chosen = F.lit(True) if trace_ids is None else F.col("trace_id").isin(*trace_ids)

    def stored(name: str, rows: DataFrame, small: bool = False) -> DataFrame:
        table_sinks.write_partitioned(rows, os.path.join(path, name), ["trace_id"], small)
        return table_sinks.read_partitioned(spark, os.path.join(path, name), rows.schema).where(chosen)

    journey = stored("journey", jr.journey(T.sender_frames(spark, folder).where(chosen), T.receiver_frames(spark, folder).where(chosen)))
    # the first sends are a small file, whose size tells Spark to broadcast it instead of shuffling the journey
    first_sends = os.path.join(work_folder(spark, "experiment_report"), "first_sends")
    jr.trace_start(journey).write.parquet(first_sends)
    starts = spark.read.parquet(first_sends)
    labels = T.schedulers(spark, folder).groupBy("trace_id").agg(F.min("scheduler").alias("scheduler"))
    curves = tp.rolling_throughput(journey, end=float("inf"), starts=starts).join(labels, "trace_id", "left")
    curves = curves.withColumn("title", F.concat_ws(" ", "scheduler", "title")).drop("scheduler")
    report = summary.experiment_summary(
        journey, stored("paths", jr.paths(journey, 1, MOST_JOBS, starts=starts)), stored("curves", curves, small=True),
        stored("src_gaps", tp.interpacket_src(journey)), stored("dst_gaps", tp.interpacket_dst(journey)))
    report = report.join(labels, "trace_id", "left").select("trace_id", "scheduler", *report.columns[1:])
    stored("summary", report, small=True)
    return table_sinks.read_partitioned(spark, os.path.join(path, "summary"), report.schema)


def upsert_frames(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Both captures merged into a frame table keyed by (end, trace, frame number).

    The table lies at ``path`` (by default a new working folder) and keeps what
    earlier batches brought; applying a batch again changes nothing.
    """
    path = path or os.path.join(work_folder(spark, "upsert_frames"), "frames")
    for end, frames in (("sender", T.sender_frames(spark, folder)), ("receiver", T.receiver_frames(spark, folder))):
        table_sinks.merge_new_keys(spark, frames.withColumn("end", F.lit(end)), path,
                                   keys=["end", "trace_id", "framenumber"], partition_by=["end", "trace_id"])
    schema = frames.withColumn("end", F.lit(end)).select("end", *T.FRAME_COLUMNS).schema
    return table_sinks.read_partitioned(spark, path, schema)


def clean_trace_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The trace catalogue validated, written with its quarantine, valid rows read back."""
    work = work_folder(spark, "clean_trace_catalogue")
    valid, quarantine = summary.clean_trace_catalogue(T.traces(spark, folder))
    valid.write.mode("overwrite").parquet(os.path.join(work, "traces"))
    quarantine.write.mode("overwrite").parquet(os.path.join(work, "quarantine"))
    return spark.read.parquet(os.path.join(work, "traces"))


def capture_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file ingest report, written as a table and read back."""
    path = os.path.join(work_folder(spark, "capture_file_summary"), "summary")
    tc.capture_file_summary(T.capture_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _ingest(spark: SparkSession, folder: str, name: str, fn) -> DataFrame:
    paths = ingest_to_tables(T.capture_lines(spark, folder), work_folder(spark, name))
    return spark.read.parquet(paths[fn])


def ingest_frame_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed frames of well-formed capture lines, written with the quarantine and read back."""
    return _ingest(spark, folder, "ingest_frame_captures", "frames")


def ingest_tap_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tap frames of well-formed tap lines, written with the quarantine and read back."""
    return _ingest(spark, folder, "ingest_tap_captures", "tap")


def ingest_generator_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed generator-log rows of well-formed lines, written with the quarantine and read back."""
    return _ingest(spark, folder, "ingest_generator_logs", "generator")
