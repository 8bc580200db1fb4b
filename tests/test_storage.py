"""Written tables and text read back to the rows that were written."""

import os
import tempfile

from pyspark.sql import functions as F

from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.operators import latency as lat
from tracelab.plans import storage_jobs
from tracelab.sinks import tables as table_sinks
from tracelab.sinks import text as text_sinks
from tracelab.sources import tables as T

LATENCY_SCHEMA = (
    "trace_id bigint, dsn bigint, src_timestamp double, dst string, src_len int, "
    "dst_timestamp double, dst_len int, latency double"
)


def _rows(df):
    return sorted((tuple((x is None, x if x is not None else 0) for x in r) for r in df.collect()))


def test_latency_text_round_trip_and_order(spark, small_folder):
    path = os.path.join(tempfile.mkdtemp(), "latency")
    latency = lat.latency_multipath(T.sender_frames(spark, small_folder), T.receiver_frames(spark, small_folder))
    latency = latency.withColumn("dst", F.when(F.col("dsn") % 7 == 0, F.lit(None)).otherwise(F.col("dst")))
    text_sinks.save_table(latency, path, order=["trace_id", "dsn"])
    text_sinks.save_table(latency, path, order=["trace_id", "dsn"])  # a rerun replaces the output
    back = text_sinks.read_table(spark, path, LATENCY_SCHEMA)
    assert _rows(back) == _rows(latency)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                lines += fh.read().splitlines()
    keys = [(int(line.split("\t")[0]), int(line.split("\t")[1])) for line in lines]
    assert keys == sorted(keys) and len(keys) == latency.count()
    assert any("\tnull\t" in line for line in lines)


def test_mean_quantile_reports(spark):
    rows = spark.createDataFrame(
        [(1, 0.5, 1.0, None, None, None), (2, 0.25, 3.0, 2.0, 1.0, None)],
        "trace_id long, mean_s double, q01_ms double, q001_ms double, q0001_ms double, q00001_ms double",
    )
    path = os.path.join(tempfile.mkdtemp(), "reports")
    text_sinks.save_mean_quantiles(rows, path)
    folder = os.path.join(path, "trace_id=1")
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    assert text.splitlines() == ["% mean\t0.01\t0.001\t0.0001\t0.00001", "0.5\t1.0\t-1000.0\t-1000.0\t-1000.0"]


def test_journey_table_rerun_replaces_one_trace(spark, small_folder):
    path = os.path.join(tempfile.mkdtemp(), "journey")
    src, dst = T.sender_frames(spark, small_folder), T.receiver_frames(spark, small_folder)
    journey = jr.journey(src, dst)
    table_sinks.write_partitioned(journey, path, ["trace_id"])
    one = journey.select("trace_id").distinct().orderBy("trace_id").first()[0]
    # rerun for one trace only: its rows are replaced, the others stay
    table_sinks.write_partitioned(journey.where(F.col("trace_id") == one), path, ["trace_id"])
    back = table_sinks.read_partitioned(spark, path, journey.schema)
    assert _rows(back) == _rows(journey)


def test_small_partitions_are_written_by_several_tasks(spark, tmp_path, small_folder):
    storage_jobs.experiment_report(spark, small_folder, str(tmp_path))
    for table in ("summary", "curves"):
        files = [f for _, _, names in os.walk(tmp_path / table) for f in names if f.endswith(".parquet")]
        traces = [d for d in os.listdir(tmp_path / table) if d.startswith("trace_id=")]
        assert len(files) == len(traces)
        assert len({f.split("-")[1] for f in files}) > 1  # part-<task>-...


def test_upsert_is_idempotent_in_any_split_and_order(spark, small_folder):
    frames = T.sender_frames(spark, small_folder).withColumn("end", F.lit("sender"))
    keys = ["end", "trace_id", "framenumber"]
    want = frames.dropDuplicates(keys)
    a = os.path.join(tempfile.mkdtemp(), "a")
    b = os.path.join(tempfile.mkdtemp(), "b")
    table_sinks.merge_new_keys(spark, frames, a, keys, ["end", "trace_id"])
    half1, half2 = frames.where(F.col("framenumber") % 2 == 0), frames.where(F.col("framenumber") % 2 == 1)
    for batch in (half2, half1, half2, frames):
        table_sinks.merge_new_keys(spark, batch, b, keys, ["end", "trace_id"])
    cols = want.columns
    assert _rows(spark.read.parquet(a).select(*cols)) == _rows(want)
    assert _rows(spark.read.parquet(b).select(*cols)) == _rows(want)


def test_mean_quantiles_small_groups_are_null(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(50)], "trace_id long, latency double")
    row = dist.mean_quantiles(df).collect()[0]
    assert row.q01_ms is None and row.q001_ms is None
    one = spark.createDataFrame([(1, float(v)) for v in range(100)], "trace_id long, latency double")
    r = dist.mean_quantiles(one).collect()[0]
    # p = 100 * 0.99 = 99.0 (as a double: just below), i = 98 or 99 of 0..99
    assert r.q01_ms is not None and 98000.0 <= r.q01_ms <= 99000.0
