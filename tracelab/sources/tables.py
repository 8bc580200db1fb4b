"""Reading the campaign tables.

Every table lives in one folder as ``<name>.parquet``.  Column lists are fixed
here so that a scan reads only what a job needs: the parquet reader prunes the
rest and takes the filters of the job as pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelab.functions.text import strip_blanks

FRAME_COLUMNS = [
    "trace_id", "framenumber", "timestamp", "src", "srcport", "dst", "dstport",
    "proto", "framelen", "tcpseq", "tcpack", "dsn", "dack",
]
TAP_COLUMNS = [
    "trace_id", "framenumber", "timestamp", "cap", "src", "srcport", "dst", "dstport",
    "proto", "framelen", "tcpseq", "tcpack",
]
GENERATOR_COLUMNS = [
    "trace_id", "framenumber", "tx_hour", "tx_minute", "tx_second",
    "rx_hour", "rx_minute", "rx_second", "datasize",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sender_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sender_frames").select(*FRAME_COLUMNS)


def receiver_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receiver_frames").select(*FRAME_COLUMNS)


def tap_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tap_frames").select(*TAP_COLUMNS)


def generator_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generator_log").select(*GENERATOR_COLUMNS)


def capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_lines").select("file", "line_no", "line")


def traces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traces")


def testbed_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The host table of the testbed: a fixed list of interfaces (about 160 rows)."""
    return read_table(spark, folder, "testbed_hosts")


def schedulers(spark: SparkSession, folder: str) -> DataFrame:
    """trace_id and its normalised scheduler name, for traces that have one."""
    return (
        traces(spark, folder)
        .select("trace_id", F.lower(strip_blanks(F.col("scheduler"))).alias("scheduler"))
        .where(F.col("scheduler").isNotNull())
    )
