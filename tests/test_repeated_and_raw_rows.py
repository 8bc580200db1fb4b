"""Repeated frames, line ends, hand-typed names and stored types, on small made-up rows."""
import os

from pyspark.sql import functions as F

from tracelab.operators import distribution, tap
from tracelab.operators import journey as journeys
from tracelab.plans import text_jobs
from tracelab.sinks import tables as sinks
from tracelab.sources import tables, text_captures

TAP = "trace_id long, framenumber long, timestamp double, cap int, tcpseq int"


def test_a_repeated_frame_is_in_flight_once(spark):
    rows = [(1, 1, 1.0, 0, 10), (1, 1, 1.0, 0, 10), (1, 2, 2.0, 0, 20), (1, 3, 3.0, 3, 10), (1, 4, 4.0, 0, 20)]
    got = tap.packets_in_flight(spark.createDataFrame(rows, TAP)).orderBy("timestamp", F.desc("change")).collect()
    assert [(r.change, r.inflight) for r in got] == [(1, 1), (0, 1), (1, 2), (-1, 1), (0, 1)]


def test_tap_latency_keeps_the_column_order(spark):
    frames = spark.createDataFrame([(1, 1, 1.0, 0, 10), (1, 2, 1.5, 3, 10)], TAP)
    assert tap.tap_latency(frames).columns == [*frames.columns, "latency"]


def test_only_newlines_end_a_capture_line(spark, tmp_path):
    path = tmp_path / "itg.log"
    path.write_bytes(b"a\r\r\nb\rc\nd\n")
    got = text_captures.read_capture_files(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(1, "a\r\r"), (2, "b\rc"), (3, "d")]


def test_schedulers_lose_all_surrounding_white_space(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\tMinRTT "), (2, "minrtt"), (3, None)], "trace_id long, scheduler string")
    rows.write.parquet(os.path.join(tmp_path, "traces.parquet"))
    got = tables.schedulers(spark, str(tmp_path))
    assert {(r.trace_id, r.scheduler) for r in got.collect()} == {(1, "minrtt"), (2, "minrtt")}


def test_partition_columns_keep_their_type_and_reruns_replace(spark, tmp_path):
    path = os.path.join(tmp_path, "t")
    rows = spark.createDataFrame([(1, 5), (2, 6)], "trace_id long, x long")
    sinks.write_partitioned(rows, path, ["trace_id"])
    sinks.write_partitioned(rows.where("trace_id = 2").withColumn("x", F.col("x") + 1), path, ["trace_id"])
    back = sinks.read_partitioned(spark, path, rows.schema)
    assert back.dtypes == rows.dtypes and sorted(back.collect()) == [(1, 5), (2, 7)]


def test_text_jobs_store_what_they_reject_and_return(spark, small_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(text_jobs, "work_folder", lambda spark, job: os.path.join(tmp_path, job))
    stored = {"text_loss_report": "report", "text_rolling_throughput": "throughput", "tap_text_inflight": "series",
              "generator_text_latency_cdf": "cdf"}
    for job, table in stored.items():
        rows = getattr(text_jobs, job)(spark, small_folder)
        assert rows.count() == spark.read.parquet(os.path.join(tmp_path, job, table)).count() > 0
        assert spark.read.parquet(os.path.join(tmp_path, job, "quarantine")).count() > 0


def test_the_latency_report_matches_segments_once(spark, small_folder, tmp_path, monkeypatch, capsys):
    taken, cdf, quantiles = [], distribution.cdf, distribution.mean_quantiles
    monkeypatch.setattr(distribution, "cdf", lambda rows, *a, **b: taken.append(rows) or cdf(rows, *a, **b))
    monkeypatch.setattr(distribution, "mean_quantiles", lambda rows, *a, **b: taken.append(rows) or quantiles(rows, *a, **b))
    text_jobs.text_latency_report_to(spark, tables.capture_lines(spark, small_folder), str(tmp_path))
    capsys.readouterr()
    for latency in taken:
        latency.explain()
    plans = capsys.readouterr().out
    assert len(taken) == 2 and plans.count("Scan") == 2 and "Join" not in plans


def test_the_throughput_job_parses_each_capture_once(spark, small_folder, monkeypatch, capsys):
    taken, journey = [], journeys.journey
    monkeypatch.setattr(journeys, "journey", lambda *sides, **b: taken.extend(sides) or journey(*sides, **b))
    text_jobs.text_rolling_throughput(spark, small_folder)
    capsys.readouterr()
    for frames in taken:
        frames.explain()
    plans = capsys.readouterr().out
    assert len(taken) == 2 and plans.count("FileScan") == 2 and "split(" not in plans and "Join" not in plans


def test_runs_are_complete_with_a_line_in_both_files_even_a_malformed_one(spark):
    # Lines made up for the test; none is well-formed.
    lines = [("a/sender.tsv", 1, "x"), ("a/receiver.tsv", 1, None), ("b/sender.tsv", 1, "x"), ("b/itg.log", 1, "x"),
             ("c/receiver.tsv", 1, "x"), ("c/receiver.tsv", 1, "x"), ("sender.tsv", 1, "x"), ("receiver.tsv", 1, "x"), (None, 1, "x")]
    lines = spark.createDataFrame(lines, "file string, line_no long, line string")
    assert sorted(r.run for r in text_captures.complete_runs(lines).collect()) == ["", "a"]
