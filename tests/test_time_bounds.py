"""Operators that cut captures by time, on hand-built rows at and around the bounds."""

import pytest
from pyspark.sql import functions as F

from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.operators import latency as lat

FRAME = ("trace_id long, framenumber long, timestamp double, src string, srcport int, dst string, dstport int, "
         "proto int, framelen int, tcpseq int, tcpack int, dsn long, dack long")


def frames(spark, rows):
    """Frames of one transfer from (frame number, time, dsn)."""
    return spark.createDataFrame(
        [(1, n, t, "10.40.1.2", 40000, "10.30.0.1", 443, 6, 1428, dsn, 1, dsn, 5) for n, t, dsn in rows], FRAME)


def points(df, start):
    return sorted((round(r.t, 6), r.pktnum) for r in df.collect() if r.ip.startswith(start))


def test_trim_drops_both_ends_and_the_bounds(spark):
    times = [0.0, 5.0, 5.1, 9.0, 14.9, 15.0, 20.0]
    rows = spark.createDataFrame([(1, t) for t in times] + [(2, 3.0)], "trace_id long, src_timestamp double")
    assert sorted(tuple(r) for r in lat.trim(rows).collect()) == [(1, 5.1), (1, 9.0), (1, 14.9)]
    curve = dist.cdf(lat.trim(rows).withColumn("latency", F.col("src_timestamp"))).collect()
    assert [r.trace_id for r in curve] == [1, 1, 1]
    assert lat.trim(rows, 0.0, 0.0).count() == 5  # the first and the last send go even without a margin


def test_generator_latency_over_midnight(spark):
    log = spark.createDataFrame(
        [(1, 23, 59, 59.5, 0, 0, 0.25), (2, 12, 0, 1.0, 12, 0, 0.5), (3, 12, 0, 1.0, 12, 0, 1.5)],
        "n int, tx_hour int, tx_minute int, tx_second double, rx_hour int, rx_minute int, rx_second double")
    got = {wrap: [r.latency for r in lat.latency_generator(log, wrap).orderBy("n").collect()] for wrap in (False, True)}
    assert got == {False: [-86399.25, -0.5, 0.5], True: [0.75, -0.5, 0.5]}


def test_paths_by_time_end_at_the_last_start_or_before_later_activity(spark):
    src = frames(spark, [(1, 1000.0, 1), (2, 1100.0, 2), (3, 1150.0, 3), (4, 1200.0, 4), (5, 1201.0, 5)])
    dst = frames(spark, [(1, 1000.5, 1), (2, 1100.5, 2), (4, 1200.5, 4), (5, 1201.5, 5)])
    rows = jr.journey(src, dst)
    loose, strict = jr.paths_time(rows, 100.0, 200.0), jr.paths_time(rows, 100.0, 200.0, strict=True)
    assert points(loose, "src") == [(100.0, 2), (150.0, 3), (200.0, 4)]
    assert points(loose, "dst") == [(100.5, 2), (200.5, 4)]
    # the segment sent at 200 s arrives later, so the strict range ends before it
    assert points(strict, "src") == [(100.0, 2), (150.0, 3)]
    assert points(strict, "dst") == [(100.5, 2)]


@pytest.mark.parametrize("strict", [False, True])
def test_paths_by_time_need_two_jobs(spark, strict):
    rows = jr.journey(frames(spark, [(1, 0.0, 1), (2, 150.0, 2)]), frames(spark, [(1, 0.5, 1)]))
    assert jr.paths_time(rows, 100.0, 200.0, strict=strict).count() == 0
