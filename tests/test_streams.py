"""Streaming jobs give the batch results, also when stopped and restarted with more input."""

import os
import tempfile

from pyspark.sql import functions as F

from tracelab.operators import latency as lat
from tracelab.operators import tap
from tracelab.sources import tables as T
from tracelab.sources import text_captures as tc
from tracelab.streaming import incremental as inc


def _split_input(df, folder, parts):
    """Write ``df`` as several files, split by trace so that some traces arrive later."""
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.where(F.abs(F.hash("trace_id")) % parts == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, inbox, upto):
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(inbox, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latency_match_survives_restart(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, dst = T.sender_frames(spark, small_folder), T.receiver_frames(spark, small_folder)
    sp = _split_input(src, os.path.join(work, "s"), 3)
    rp = _split_input(dst, os.path.join(work, "r"), 3)
    sin, rin = os.path.join(work, "sin"), os.path.join(work, "rin")
    os.makedirs(sin)
    os.makedirs(rin)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for upto in (1, 2, 3):
        _feed(sp, sin, upto)
        _feed(rp, rin, min(upto, 2) if upto < 3 else 3)
        s = inc.read_stream(spark, sin, src.schema, files_per_batch=1)
        r = inc.read_stream(spark, rin, dst.schema, files_per_batch=1)
        inc.run_latency_match(spark, s, r, out, ckpt)
    got = inc.read_latency_match(spark, out)
    want = lat.latency_multipath(src, dst)
    table = spark.read.parquet(os.path.join(out, "latency"))
    assert table.count() == table.select("trace_id", "dsn").distinct().count() > want.count()
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_packets_in_flight_stream_equals_batch(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-")
    frames = T.tap_frames(spark, small_folder)
    parts = _split_input(frames, os.path.join(work, "t"), 2)
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for upto in (1, 2):
        _feed(parts, inbox, upto)
        stream = inc.read_stream(spark, inbox, frames.schema, files_per_batch=1)
        inc.run_per_trace(spark, {"tap": stream}, inc.inflight_of, out, ckpt)
    got = inc.read_per_trace(spark, out).select("trace_id", "timestamp", "inflight")
    want = tap.inflight_series(tap.packets_in_flight(frames))
    assert _rows(got) == _rows(want)


def test_goodput_windows_count_every_first_reception(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-")
    dst = T.receiver_frames(spark, small_folder)
    parts = _split_input(dst, os.path.join(work, "r"), 2)
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for upto in (1, 2):
        _feed(parts, inbox, upto)
        inc.run_goodput_windows(spark, inc.read_stream(spark, inbox, dst.schema), out, ckpt)
    got = inc.read_goodput_windows(spark, out)
    data = dst.where((F.col("proto") == 6) & F.col("dsn").isNotNull() & (F.col("framelen") > 0))
    firsts = data.groupBy("trace_id", "dsn").agg(F.min(F.struct("timestamp", "framenumber", "framelen")).alias("f"))
    want = (
        firsts.select("trace_id", F.floor("f.timestamp").alias("k"), "f.framelen")
        .groupBy("trace_id", "k").agg(F.sum("framelen").alias("bytes"), F.count(F.lit(1)).alias("segments"))
        .select("trace_id", F.timestamp_seconds("k").alias("window_start"), "bytes", "segments")
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def _many_traces(spark, folder):
    """Made-up frames of 20 traces with 50 segments each, as a stream."""
    rows = spark.range(1000).selectExpr(
        "id % 20 as trace_id", "id as framenumber", "cast(id as double) / 100 as timestamp", "'10.0.0.2' as dst", "6 as proto",
        "1000 as framelen", "id as dsn", "1L as dack")
    rows.write.parquet(folder)
    return inc.read_stream(spark, folder, rows.schema)


def _files_per_trace(table):
    return {len([f for f in os.listdir(os.path.join(table, d)) if f.endswith(".parquet")])
            for d in os.listdir(table) if d.startswith("trace_id=")}


def test_goodput_stream_writes_one_file_per_small_trace(spark, tmp_path):
    out = str(tmp_path / "out")
    inc.run_goodput_windows(spark, _many_traces(spark, str(tmp_path / "in")), out, str(tmp_path / "ckpt"))
    assert _files_per_trace(os.path.join(out, "first_receptions")) == _files_per_trace(os.path.join(out, "windows")) == {1}
    assert inc.read_goodput_windows(spark, out).agg(F.sum("segments")).first()[0] == 1000


def test_latency_stream_writes_one_file_per_small_trace(spark, tmp_path):
    sent, received = (_many_traces(spark, str(tmp_path / end)) for end in ("sender", "receiver"))
    received = received.withColumn("timestamp", F.col("timestamp") + 0.5)
    out = str(tmp_path / "out")
    inc.run_latency_match(spark, sent, received, out, str(tmp_path / "ckpt"))
    assert _files_per_trace(os.path.join(out, "latency")) == {1}
    assert inc.read_latency_match(spark, out).count() == 1000


def test_segment_minima_are_kept_in_the_table_alone(spark, tmp_path):
    """A later batch lowers them, whatever it repeats, and no streaming state holds them a second time."""
    out, ckpt, inbox = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "in")
    sent = _many_traces(spark, str(tmp_path / "sent"))
    frames = spark.read.parquet(str(tmp_path / "sent"))
    for late in (0.75, 0.25, 0.5):  # the earliest reception arrives in the second batch
        frames.withColumn("timestamp", F.col("timestamp") + late).write.mode("append").parquet(inbox)
        received = inc.read_stream(spark, inbox, frames.schema)
        inc.run_latency_match(spark, sent, received, out, ckpt)
        inc.run_goodput_windows(spark, received, out, ckpt + "-windows")
    got = inc.read_latency_match(spark, out)
    assert got.count() == 1000 and got.where("abs(latency - 0.25) > 1e-9").isEmpty()
    assert inc.read_goodput_windows(spark, out).agg(F.sum("segments")).first()[0] == 1000
    assert not os.path.exists(os.path.join(ckpt, "state")) and not os.path.exists(os.path.join(ckpt + "-windows", "state"))


def test_generator_latency_and_capture_ingest_streams(spark, small_folder):
    work = tempfile.mkdtemp(prefix="stream-test-")
    log = T.generator_log(spark, small_folder)
    out = os.path.join(work, "gen")
    inc.run_generator_latency(spark, inc.read_stream(spark, T.table_path(small_folder, "generator_log"), log.schema),
                              out, os.path.join(work, "gen-ckpt"))
    # a second run over the same input adds nothing
    inc.run_generator_latency(spark, inc.read_stream(spark, T.table_path(small_folder, "generator_log"), log.schema),
                              out, os.path.join(work, "gen-ckpt"))
    want = lat.latency_generator(log, wrap_midnight=True)
    assert _rows(spark.read.parquet(out).select(*want.columns)) == _rows(want)

    lines = T.capture_lines(spark, small_folder)
    cout = os.path.join(work, "cap")
    inc.run_capture_ingest(spark, inc.read_stream(spark, T.table_path(small_folder, "capture_lines"), lines.schema),
                           cout, os.path.join(work, "cap-ckpt"))
    want = tc.ingest_frames(lines)
    assert _rows(inc.read_capture_ingest(spark, cout).select(*want.columns)) == _rows(want)
