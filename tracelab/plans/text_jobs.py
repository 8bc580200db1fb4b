"""Jobs over raw capture text: ingest with quarantine, and whole analyses per run.

The text comes as rows (file, line_no, line); ``sources.text_captures`` reads
the same rows from files on storage.  A run is the folder of a capture file:
it holds a sender/receiver pair, a tap capture or a generator log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracelab.functions.ordering import materialize
from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.operators import latency as lat
from tracelab.operators import loss
from tracelab.operators import tap
from tracelab.operators import throughput as tp
from tracelab.session import work_folder
from tracelab.sinks import text as sinks
from tracelab.sources import tables as T
from tracelab.sources import text_captures as tc


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.capture_lines(spark, folder)


def malformed_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture or log line that the ingest jobs reject."""
    return tc.malformed_lines(_lines(spark, folder))


def ingest_to_tables(lines: DataFrame, out: str) -> dict[str, str]:
    """Write typed frames, tap frames, generator rows and the quarantine below ``out``.

    The quarantine keeps each rejected line with its file and line number.
    Returns the paths written.
    """
    paths = {
        "frames": os.path.join(out, "frames"),
        "tap": os.path.join(out, "tap"),
        "generator": os.path.join(out, "generator"),
        "quarantine": os.path.join(out, "quarantine"),
    }
    tc.ingest_frames(lines).write.mode("overwrite").parquet(paths["frames"])
    tc.ingest_tap(lines).write.mode("overwrite").parquet(paths["tap"])
    tc.ingest_generator(lines).write.mode("overwrite").parquet(paths["generator"])
    tc.malformed_lines(lines).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def text_latency_report_to(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Per run: latency CDF points (returned and written), latency table and mean/tail text."""
    snd, rcv = tc.paired_runs(lines)
    tc.malformed_lines(lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    latency = materialize(lat.latency_multipath(snd, rcv, by=["run"]))  # every output below reads it
    sinks.save_table(latency, os.path.join(out, "latency"), order=["run", "dsn"])
    sinks.save_mean_quantiles(dist.mean_quantiles(latency, by=["run"]), os.path.join(out, "mean_quantiles"),
                              by=["run"])
    cdf = dist.cdf(latency, "latency", 100, by=["run"])
    cdf.write.mode("overwrite").parquet(os.path.join(out, "cdf"))
    return spark.read.parquet(os.path.join(out, "cdf"))


def text_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole latency job from raw capture text: CDF points per run."""
    return text_latency_report_to(spark, _lines(spark, folder), work_folder(spark, "text_latency_report"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table at ``path`` and read back, so that later steps use what was stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _start(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, str]:
    """The capture lines, and the output folder of ``job`` with the rejected lines in ``quarantine``."""
    lines, out = _lines(spark, folder), work_folder(spark, job)
    _stored(tc.malformed_lines(lines), os.path.join(out, "quarantine"))
    return lines, out


def text_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole loss job from raw capture text: loss and repair counts per run, as stored in ``report``."""
    lines, out = _start(spark, folder, "text_loss_report")
    snd, rcv = tc.paired_runs(lines)
    txrx = loss.tx_rx(snd, rcv, by=["run"])
    return _stored(loss.loss_report(txrx, T.testbed_hosts(spark, folder), snd, by=["run"]), os.path.join(out, "report"))


def text_rolling_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Whole throughput job from raw capture text: sliding-window throughput per run.

    Stores the typed frames in ``sent`` and ``received``, the journey in ``journey``
    and computes the series in ``throughput`` from it.
    """
    lines, out = _start(spark, folder, "text_rolling_throughput")
    snd, rcv = tc.paired_runs(lines, _stored(tc.complete_runs(lines), os.path.join(out, "runs")))
    # the journey reads and filters the frames several times, and would parse the text each time
    snd, rcv = _stored(snd, os.path.join(out, "sent")), _stored(rcv, os.path.join(out, "received"))
    journey = _stored(jr.journey(snd, rcv, by=["run"]), os.path.join(out, "journey"))
    series = tp.rolling_throughput(journey, 1.0, 0.1, 0.0, 600.0, by=["run"], starts=jr.trace_start(journey, ["run"]))
    return _stored(series, os.path.join(out, "throughput"))


def tap_text_inflight(spark: SparkSession, folder: str) -> DataFrame:
    """Whole tap job from raw tap text: packets in flight over time per file, as stored in ``series``."""
    lines, out = _start(spark, folder, "tap_text_inflight")
    frames = tc.ingest_tap(lines).drop("line_no")
    return _stored(tap.inflight_series(tap.packets_in_flight(frames, by=["file"]), by=["file"]), os.path.join(out, "series"))


def generator_text_latency_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Whole generator job from raw logs: thinned latency CDF per log file, as stored in ``cdf``."""
    lines, out = _start(spark, folder, "generator_text_latency_cdf")
    latency = lat.latency_generator(tc.ingest_generator(lines), wrap_midnight=True)
    return _stored(dist.cdf(latency, "latency", 100, by=["file"]), os.path.join(out, "cdf"))
