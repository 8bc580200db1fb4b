"""Hand-built captures with repeated rows, losses, duplicates, ties and nulls."""

from pyspark.sql import functions as F

from tracelab.operators import distribution as dist
from tracelab.operators import latency as lat
from tracelab.operators import loss
from tracelab.operators import tap

FRAME = ("trace_id long, framenumber long, timestamp double, src string, srcport int, dst string, dstport int, "
         "proto int, framelen int, tcpseq int, tcpack int, dsn long, dack long")
TAP = ("trace_id long, framenumber long, timestamp double, cap int, src string, srcport int, dst string, "
       "dstport int, proto int, framelen int, tcpseq int, tcpack int")
L, S, D = "10.40.1.2", "10.41.1.2", "10.30.0.1"


def frame(fn, ts, src=L, dsn=1000, tcpseq=1, length=1428, dack=5, dst=D, proto=6):
    return (1, fn, ts, src, 40000, dst, 443, proto, length, tcpseq, 1, dsn, dack)


def test_latency_multipath_band_repeats_and_nulls(spark):
    src = spark.createDataFrame([
        frame(1, 10.0, dsn=1), frame(1, 10.0, dsn=1),          # repeated row
        frame(2, 10.5, dsn=1, src=S, tcpseq=7),                 # re-injection on the other path
        frame(3, 11.0, dsn=2), frame(4, 12.0, dsn=3),
        frame(5, 13.0, dsn=4, dack=None),                       # no data ack: ignored
        frame(6, 14.0, dsn=5, proto=17),                        # not TCP
    ], FRAME)
    dst = spark.createDataFrame([
        frame(1, 10.2, dsn=1), frame(2, 10.6, dsn=1, src=S, tcpseq=7),
        frame(3, 10.9, dsn=2),                                  # before the send: negative, dropped
        frame(4, 22.0, dsn=3),                                  # 10 s later: outside the band
        frame(5, 13.1, dsn=4), frame(6, 14.1, dsn=5),
    ], FRAME)
    rows = lat.latency_multipath(src, dst).collect()
    assert [(r.dsn, round(r.latency, 6)) for r in rows] == [(1, 0.2)]
    careful = lat.latency_careful(src, dst).collect()
    # dsn 1: the first reception matches two identical sender rows; dsn 2 stays with a negative latency
    assert sorted((r.dsn, round(r.latency, 6)) for r in careful) == [(1, 0.2), (1, 0.2), (2, -0.1), (3, 10.0),
                                                                       (4, 0.1)]


def test_tx_rx_duplicate_reception_drops_the_send(spark):
    src = spark.createDataFrame([
        frame(1, 1.0, dsn=1), frame(2, 1.1, dsn=2), frame(3, 1.2, dsn=3), frame(4, 1.3, dsn=3, src=S, tcpseq=9),
    ], FRAME)
    dst = spark.createDataFrame([
        frame(1, 1.05, dsn=1), frame(2, 1.06, dsn=1),           # dsn 1 received twice: send dropped
        frame(3, 1.15, dsn=2),
        frame(4, 1.35, dsn=3, src=S, tcpseq=9),                 # long send of dsn 3 lost, short one arrives
    ], FRAME)
    t = loss.tx_rx(src, dst).orderBy("framenumber").collect()
    assert [r.framenumber for r in t] == [2, 3, 4]
    assert t[1].rx_framenumber is None and t[1].rx_timestamp == float("inf")
    hosts = spark.createDataFrame([(L, "n", "long", "x", 1), (S, "n", "short", "y", 1)],
                                  "address string, node string, role string, link string, rate_mbps int")
    rep = loss.loss_report(loss.tx_rx(src, dst), hosts, src).collect()[0]
    assert (rep.losses, rep.long_losses, rep.short_corrections, rep.long_uncorrected) == (1, 1, 1, 0)
    assert rep.short_correction_pct == 100.0 and rep.resent_segments == 1


def test_distribution_corner_cases(spark):
    same = spark.createDataFrame([(1, 0.5)] * 5 + [(2, 1.0), (2, 3.0)], "trace_id long, latency double")
    hist = {(r.trace_id, r.bin): r for r in dist.histogram(same).collect()}
    assert hist[(1, 0)].n == 5 and hist[(1, 0)].lo == hist[(1, 0)].hi == 0.5
    assert len([k for k in hist if k[0] == 2]) == 50 and hist[(2, 49)].n == 1 and hist[(2, 49)].hi == 3.0
    assert dist.pdf(same).where(F.col("trace_id") == 1).count() == 0
    q = {r.trace_id: r for r in dist.tail_quantile(same, 0.001).collect()}
    assert q[1].quantile is None and q[1].n == 5
    curve = dist.cdf(same).where(F.col("trace_id") == 1).collect()
    assert sorted(r.y for r in curve) == [0.0, 0.2, 0.4, 0.6, 0.8]


def test_kernel_ccdf_skips_negative_previous_points(spark):
    density = spark.createDataFrame([(1, -1.0, 0.5), (1, 0.0, 0.25), (1, 1.0, 0.25), (1, 2.0, 0.5)],
                                    "trace_id long, x double, y double")
    got = [(r.x, r.y) for r in dist.kernel_ccdf(density).orderBy("x").collect()]
    assert got == [(-1.0, 1.0), (0.0, 1.0), (1.0, 0.75), (2.0, 0.25)]


def test_packets_in_flight_counts_first_sightings(spark):
    rows = [
        (1, 1, 1.0, 0, L, 1, D, 2, 6, 100, 1, 1),
        (1, 2, 1.0, 0, L, 1, D, 2, 6, 100, 101, 1),   # same time: both share one inflight value
        (1, 3, 2.0, 0, L, 1, D, 2, 6, 100, 1, 1),     # retransmission: no change
        (1, 4, 2.5, 3, L, 1, D, 2, 6, 100, 1, 1),
        (1, 5, 2.6, 1, D, 2, L, 1, 6, 0, 1, 201),     # ack port
        (1, 6, 3.0, None, L, 1, D, 2, 6, 100, 301, 1),
    ]
    df = spark.createDataFrame(rows, TAP)
    got = {r.framenumber: (r.change, r.inflight) for r in tap.packets_in_flight(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (0, 2), 4: (-1, 1), 5: (0, 1), 6: (0, 1)}
    lat_rows = {r.framenumber: r.latency for r in tap.tap_latency(df).collect()}
    assert lat_rows[1] == 1.5 and lat_rows[2] is None


def test_approx_quantiles_within_rank_error(spark):
    vals = [float((i * 7919) % 5000) for i in range(5000)]
    df = spark.createDataFrame([(1, v) for v in vals] + [(None, v) for v in vals[:700]],
                               "dst_id long, latency double").withColumn("dst", F.col("dst_id").cast("string"))
    got = dist.approx_quantiles(df, [0.5, 0.9, 0.99, 0.999], by=["dst"], with_count=True).collect()
    for r in got:
        group = sorted(vals if r.dst == "1" else vals[:700])
        n = len(group)
        ranks = [i + 1 for i, v in enumerate(group) if v == r.latency]
        target = -(-r.p * n // 1)
        assert r.n == n and any(abs(k - target) <= int(0.001 * n) for k in ranks)


def test_head_of_line_delay_matches_brute_force_when_split(spark):
    from tracelab.operators import delivery

    # made-up receptions of two traces: out-of-order arrivals, a repeated row,
    # a later duplicate, a lost segment (dsn 4), reverse acks and a UDP lookup
    rows = [
        frame(1, 1.00, dsn=1), frame(2, 1.30, dsn=3, src=S), frame(3, 1.10, dsn=2),
        frame(3, 1.10, dsn=2), frame(4, 1.50, dsn=2), frame(5, 1.20, dsn=5, src=S),
        frame(6, 1.60, dsn=6), frame(7, 1.40, dsn=7, src=S), frame(8, 1.70, dsn=None, length=0),
        frame(9, 1.80, dsn=None, proto=17, length=None),
    ]
    other = [(2,) + r[1:] for r in [frame(1, 5.0, dsn=10), frame(2, 4.0, dsn=20), frame(3, 6.0, dsn=30)]]
    dst = spark.createDataFrame(rows + other, FRAME)
    plain = delivery.head_of_line_delay(dst).collect()
    split = delivery.head_of_line_delay(dst, ranges=5).collect()

    first = {}
    for r in rows + other:
        if r[7] == 6 and r[11] is not None and r[8]:
            first[(r[0], r[11])] = min(first.get((r[0], r[11]), r[2]), r[2])
    want = {}
    for (t, d), ts in first.items():
        done = max(v for (t2, d2), v in first.items() if t2 == t and d2 <= d)
        want[(t, d)] = (ts, done, done - ts)
    for got in (plain, split):
        assert {(r.trace_id, r.dsn): (r.first_rx, r.delivered, r.hol_delay) for r in got} == want
    assert want[(1, 2)] == (1.10, 1.10, 0.0) and want[(1, 5)][2] > 0
    summary = {r.trace_id: r for r in delivery.head_of_line_summary(delivery.head_of_line_delay(dst)).collect()}
    assert (summary[1].segments, summary[1].blocked_segments) == (6, 2)
    assert (summary[2].segments, summary[2].blocked_segments) == (3, 1)


def test_reordering_per_subflow_separates_reordering_from_resends(spark):
    from tracelab.operators import delivery

    # made-up sender capture: tcpseq 4 is sent twice on the long path
    src = spark.createDataFrame([
        frame(1, 1.0, tcpseq=1), frame(2, 1.0, tcpseq=2), frame(3, 1.0, tcpseq=3), frame(4, 1.0, tcpseq=4),
        frame(5, 1.2, tcpseq=4), frame(6, 1.0, tcpseq=5),
        frame(7, 1.0, src=S, tcpseq=10), frame(8, 1.0, src=S, tcpseq=20),
    ], FRAME)
    # made-up receiver capture with a repeated row, a pure ack and a UDP lookup
    dst = spark.createDataFrame([
        frame(1, 1.10, tcpseq=1), frame(2, 1.11, tcpseq=3), frame(3, 1.12, tcpseq=2),
        frame(4, 1.13, tcpseq=5), frame(5, 1.30, tcpseq=4), frame(5, 1.30, tcpseq=4),
        frame(6, 1.10, src=S, tcpseq=20), frame(7, 1.11, src=S, tcpseq=10),
        frame(8, 1.20, src=D, dst=L, length=0, dsn=None), frame(9, 1.30, proto=17, length=None, tcpseq=None),
    ], FRAME)
    for ranges in (None, 7):
        got = {r.src: (r.receptions, r.out_of_order, r.reordered, r.retransmitted, r.max_reorder_depth)
               for r in delivery.reordering_per_subflow(src, dst, ranges=ranges).collect()}
        assert got == {L: (5, 2, 1, 1, 1), S: (2, 1, 1, 0, 10)}


def test_latency_by_path_pair_cancels_clock_offset(spark):
    from tracelab.operators import delivery

    hosts = spark.createDataFrame([(L, "n1", "long"), (S, "n1", "short"), (D, "s0", "server")],
                                  "address string, node string, role string")
    # made-up captures; the receiver clock runs 0.5 s behind the sender's
    src = spark.createDataFrame([
        frame(1, 1.00, dsn=1), frame(2, 1.00, dsn=1, src=S, tcpseq=9), frame(2, 1.00, dsn=1, src=S, tcpseq=9),
        frame(3, 1.10, dsn=2),                                  # long path only: no pair
        frame(4, 1.20, dsn=3), frame(5, 1.21, dsn=3, src=S, tcpseq=10),
        frame(6, 1.30, dsn=4), frame(7, 1.30, dsn=4, src=S, tcpseq=11),
    ], FRAME)
    dst = spark.createDataFrame([
        frame(1, 0.52, dsn=1, src=S, tcpseq=9), frame(2, 0.58, dsn=1), frame(3, 0.70, dsn=1),  # later duplicate
        frame(4, 0.65, dsn=2),
        frame(5, 0.79, dsn=3), frame(6, 0.73, dsn=3, src=S, tcpseq=10),
        frame(7, 0.86, dsn=4),                                  # short copy of dsn 4 lost: no pair
    ], FRAME)
    got = {r.dsn: (round(r.latency_long, 6), round(r.latency_short, 6), round(r.path_gap, 6), round(r.arrival_gap, 6))
           for r in delivery.latency_by_path_pair(src, dst, hosts).collect()}
    assert got == {1: (-0.42, -0.48, 0.06, 0.06), 3: (-0.41, -0.48, 0.07, 0.06)}


def test_spurious_resends_per_subflow(spark):
    from tracelab.operators import delivery

    # made-up captures: tcpseq 1 sent once; 2 resent and both copies arrive (spurious);
    # 3 resent after a loss (repaired); 4 resent and never received; a repeated sender row
    src = spark.createDataFrame([
        frame(1, 1.0, tcpseq=1), frame(2, 1.1, tcpseq=2), frame(3, 1.2, tcpseq=3), frame(4, 1.3, tcpseq=4),
        frame(5, 1.5, tcpseq=2), frame(6, 1.6, tcpseq=3), frame(7, 1.7, tcpseq=4), frame(7, 1.7, tcpseq=4),
        frame(8, 1.0, src=S, tcpseq=9), frame(8, 1.0, src=S, tcpseq=9),   # repeated row is not a resend
    ], FRAME)
    dst = spark.createDataFrame([
        frame(1, 1.05, tcpseq=1), frame(2, 1.15, tcpseq=2), frame(3, 1.55, tcpseq=2), frame(4, 1.65, tcpseq=3),
        frame(4, 1.65, tcpseq=3), frame(5, 1.05, src=S, tcpseq=9),
    ], FRAME)
    got = {(r.src, r.resent_segments, r.spurious, r.repaired, r.unrecovered)
           for r in delivery.spurious_resends_per_subflow(src, dst).collect()}
    assert got == {(L, 3, 1, 1, 1)}
