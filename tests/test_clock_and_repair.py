"""Clock correction, round trips, path repairs and the stored experiment, on made-up captures."""
import os

import pytest
from pyspark.sql import functions as F

from test_edge_cases import FRAME, D, L, S, frame
from tracelab.functions import ordering
from tracelab.operators import clock, repair
from tracelab.plans import storage_jobs
from tracelab.sources import tables as T


def ack(fn, ts, number, dst=L):
    return (1, fn, ts, D, 443, dst, 40000, 6, 0, 1, number, None, 5)


@pytest.mark.parametrize("ahead", [0.0, -0.2, 3600.0])
def test_a_wrong_receiver_clock_changes_no_latency(spark, ahead):
    # delays of 30 and 40 ms towards the server, 30 ms back; the other path is slower
    src = [frame(1, 1.0, dsn=1, tcpseq=1), frame(2, 2.0, dsn=2, tcpseq=2), frame(3, 3.0, dsn=3, src=S, tcpseq=3), ack(4, 1.06, 9), ack(5, 3.2, 9, S)]
    dst = [frame(1, 1.03, dsn=1, tcpseq=1), frame(2, 2.04, dsn=2, tcpseq=2), frame(3, 3.1, dsn=3, src=S, tcpseq=3), ack(4, 1.03, 9), ack(5, 3.1, 9, S)]
    src = spark.createDataFrame(src, FRAME)
    dst = spark.createDataFrame(dst + dst[:1], FRAME).withColumn("timestamp", F.col("timestamp") + ahead)
    servers = spark.createDataFrame([(1, D)], "trace_id long, server string")
    offsets = clock.clock_offsets(src, dst, servers)
    assert offsets.first().clock_offset == pytest.approx(ahead, abs=1e-6)
    got = {r.dsn: r.latency for r in clock.latency_clock_corrected(src, dst, offsets).collect()}
    assert got == pytest.approx({1: 0.03, 2: 0.04, 3: 0.1}, abs=1e-6)


def test_frames_of_both_captures_are_matched_without_a_join(spark, capsys):
    frames = spark.createDataFrame([frame(1, 1.0)], FRAME)
    clock.clock_offsets(frames, frames, spark.createDataFrame([(1, D)], "trace_id long, server string")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("tcpseq" in line for line in joins)


def test_without_traffic_back_there_is_no_offset(spark):
    src, dst = spark.createDataFrame([frame(1, 1.0)], FRAME), spark.createDataFrame([frame(1, 1.5)], FRAME)
    offsets = clock.clock_offsets(src, dst, spark.createDataFrame([(1, D)], "trace_id long, server string"))
    row = clock.latency_clock_corrected(src, dst, offsets).first()
    assert offsets.count() == 0 and row.clock_offset is None and row.latency == 0.5


@pytest.mark.parametrize("ranges", [None, 6])
def test_round_trips_end_at_the_first_covering_acknowledgement(spark, ranges):
    rows = [frame(i, float(i), tcpseq=100 * i, length=100) for i in range(1, 6)]
    rows += [rows[0], frame(6, 5.5, tcpseq=300, length=100)]                # a repeated row, and frame 3 sent again
    rows += [ack(7, 3.5, 250), ack(8, 3.6, 300), ack(9, 3.7, 299), ack(10, 6.0, 600), ack(11, 1.2, 900, S)]
    rows += [frame(12, 9.0, tcpseq=700, length=100)]                        # never acknowledged
    got = {r.framenumber: r.ack_timestamp for r in clock.round_trip_times(spark.createDataFrame(rows, FRAME), ranges=ranges).collect()}
    assert got == {1: 3.5, 2: 3.6, 4: 6.0, 5: 6.0}


def test_a_loss_is_repaired_by_the_other_path(spark):
    src = [frame(1, 1.0, dsn=1), frame(2, 1.5, dsn=1, src=S),                # lost on the long path, sent again on the short one
           frame(3, 2.0, dsn=2), frame(4, 2.0, dsn=2, src=S),                # on both paths, the short one is faster
           frame(5, 3.0, dsn=3), frame(6, 3.4, dsn=3),                       # lost, then repaired on the same path
           frame(7, 4.0, dsn=4)]                                             # arrives a second and more later: lost
    dst = [frame(1, 1.52, dsn=1, src=S), frame(2, 2.01, dsn=2, src=S), frame(3, 2.05, dsn=2), frame(4, 3.45, dsn=3), frame(5, 5.5, dsn=4)]
    offsets = spark.createDataFrame([(1, 10.0)], "trace_id long, clock_offset double")
    late = spark.createDataFrame(dst + dst[:2], FRAME).withColumn("timestamp", F.col("timestamp") + 10)
    report = {r.src: r for r in repair.subflow_delivery(spark.createDataFrame(src + src[:2], FRAME), late, offsets).collect()}
    names = ("segments", "first_delivered", "shared", "shared_first", "lost", "lost_repaired", "repairs", "loss_share")
    assert [report[L][x] for x in names] == [4, 2, 2, 0, 3, 1, 0, 0.75]
    assert [report[S][x] for x in names] == [2, 2, 2, 2, 0, 0, 1, 0.0]


def test_larger_captures_are_matched_by_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_A_TASK", 10)
    frames = spark.createDataFrame([frame(i, float(i), dsn=i, tcpseq=i) for i in range(1, 201)], FRAME)
    offsets = clock.clock_offsets(frames, frames, spark.createDataFrame([(1, D)], "trace_id long, server string"))
    repair.subflow_delivery(frames, frames, offsets).explain()
    deals = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(deals) == 2 and all(", 40)" in line for line in deals)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_rerun_of_one_trace_leaves_the_files_of_others_alone(spark, small_folder, tmp_path):
    first = storage_jobs.experiment_report(spark, small_folder, str(tmp_path))
    rows, before = sorted(first.collect()), files(tmp_path)
    chosen = rows[0].trace_id
    again = storage_jobs.experiment_report(spark, small_folder, str(tmp_path), [chosen])
    after = files(tmp_path)
    assert sorted(again.collect()) == rows
    changed = {path for path in before.keys() ^ after.keys()}
    assert changed and all(f"trace_id={chosen}/" in path for path in changed)
    assert {name for name in os.listdir(tmp_path)} == {"journey", "paths", "curves", "src_gaps", "dst_gaps", "summary"}
    assert spark.read.parquet(f"{tmp_path}/curves").where("title like '% throughput'").count() > 0


def test_upserted_frames_stay_between_batches(spark, small_folder, tmp_path):
    path = str(tmp_path / "frames")
    once = storage_jobs.upsert_frames(spark, small_folder, path).count()
    assert once == storage_jobs.upsert_frames(spark, small_folder, path).count() > T.sender_frames(spark, small_folder).select("trace_id", "framenumber").distinct().count()
