"""Delivery stalls and the benefit of several paths, on made-up transfers."""
import pytest

from test_edge_cases import FRAME, L, S, frame
from tracelab.operators import delivery, summary


@pytest.mark.parametrize("ranges", [None, 5])
def test_a_stall_ends_with_the_segment_waited_for(spark, ranges):
    # segment 2 is lost on the long path and comes over the short one, after 3 and 4 have arrived
    src = [frame(i, 0.9 + i / 100, dsn=i) for i in range(1, 6)] + [frame(6, 1.9, dsn=2, src=S)]
    dst = [frame(1, 1.0, dsn=1), frame(2, 1.1, dsn=3), frame(3, 1.2, dsn=4), frame(4, 2.0, dsn=2, src=S), frame(5, 2.1, dsn=5), frame(6, 3.0, dsn=6)]
    stalls = delivery.delivery_stalls(spark.createDataFrame(src + src[1:2], FRAME), spark.createDataFrame(dst + dst[:3], FRAME), ranges=ranges)
    got = {r.dsn: r for r in stalls.collect()}
    assert set(got) == {2, 6}
    assert (got[2].start_time, got[2].end_time, got[2].duration) == (1.0, 2.0, 1.0)
    assert (got[2].arrived_by, got[2].first_sent_by, got[2].sends, got[2].released_segments) == (S, L, 2, 3)
    assert (got[6].first_sent_by, got[6].sends, got[6].released_segments) == (None, 0, 1)


@pytest.mark.parametrize("mbps, benefit", [(40.0, 1.0), (35.0, 0.5), (30.0, 0.0), (15.0, -0.5), (0.0, -1.0), (None, None)])
def test_the_benefit_of_a_second_path(spark, mbps, benefit):
    src = spark.createDataFrame([frame(1, 1.0, dsn=1), frame(2, 1.0, dsn=1, src=S), frame(3, 1.1, dsn=2)], FRAME)
    hosts = spark.createDataFrame([(L, "long", 10), (S, "short", 30)], "address string, role string, rate_mbps int")
    traces = spark.createDataFrame([(1, "mptcp", " MinRTT ")], "trace_id long, kind string, scheduler string")
    goodput = spark.createDataFrame([(1, None if mbps is None else mbps * 125_000)], "trace_id long, goodput double")
    row = summary.aggregation_benefit(src, goodput, traces, hosts).first()
    assert (row.scheduler, row.paths, row.best_mbps, row.total_mbps, row.benefit) == ("minrtt", 2, 30, 40, benefit)
