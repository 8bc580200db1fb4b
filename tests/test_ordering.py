"""Split-group ranks and running aggregates equal plain whole-group windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups
from tracelab.operators import distribution as dist
from tracelab.operators import journey as jr
from tracelab.sources import tables as T


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holds most rows; keys repeat so ties and equal keys occur
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        key = float(rnd.randint(0, 60))
        rows.append((g, key, i, rnd.choice([1, -1, 0, 2])))
    return rows


def test_rank_and_running_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "g string, k double, fn long, v long")
    og = OrderedGroups(df, ["g"], "k", ranges=16)
    og = og.rank(["k", "fn"], "r")
    og = og.running(["k", "fn"], "v", "rs", agg="sum")
    og = og.running(["k"], "v", "rr", agg="sum", frame="range")
    og = og.running(["k", "fn"], "v", "mn", agg="min", exclusive=True)
    got = og.frame()
    w = Window.partitionBy("g").orderBy("k", "fn")
    want = df.select(
        "g", "k", "fn", "v",
        F.row_number().over(w).cast("long").alias("r"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.sum("v").over(Window.partitionBy("g").orderBy("k")).alias("rr"),
        F.min("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mn"),
    )
    cols = ["g", "k", "fn", "v", "r", "rs", "rr", "mn"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())
    # the hot group really was split into several ranges
    assert got.where(F.col("g") == "hot").count() > 20


def test_one_group_is_dealt_into_even_ranges(spark):
    from tracelab.functions.ordering import RANGE

    df = spark.range(50_000).select(F.lit("only").alias("g"), F.rand(3).alias("k"), "id")
    dealt = OrderedGroups(df, ["g"], "k", ranges=10)
    sizes = [r["count"] for r in dealt.df.groupBy(RANGE).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2 * 50_000 / 10
    assert dealt.rank(["k"], "r").frame().agg(F.count_distinct("r"), F.min("r"), F.max("r")).first() == (50_000, 1, 50_000)


def _walk(values, points=100, complementary=False):
    xs = sorted(values)
    n = len(xs)
    steps = points + 1 if points > 0 else n + 1
    xstep = (xs[-1] - xs[0]) / steps
    ystep = n // steps
    tail = n * 997 // 1000
    nx, ny, out = xs[0], 0, []
    for i, x in enumerate(xs):
        if x >= nx or i >= ny or (complementary and i >= tail):
            out.append((x, 1 - i / n if complementary else i / n))
            nx += xstep
            ny += ystep
    return out


def test_thinned_curves_match_the_sequential_walk_on_split_groups(spark):
    rnd = random.Random(3)
    # integer-valued latencies keep thresholds away from rounding ties
    rows = [("t1", float(int(rnd.expovariate(1 / 40)))) for _ in range(3000)]
    rows += [("t2", float(v)) for v in range(50)] + [("t3", 5.0)] * 7
    df = spark.createDataFrame(rows, "trace_id string, latency double")
    for comp in (False, True):
        got = dist.thinned_curve(df, "latency", 20, ["trace_id"], comp, ranges=30).collect()
        for t in ("t1", "t2", "t3"):
            mine = sorted((r.x, r.y) for r in got if r.trace_id == t)
            want = sorted(_walk([v for g, v in rows if g == t], 20, comp))
            assert mine == want, (t, comp)


def test_journey_is_the_same_with_split_groups(spark, small_folder):
    src, dst = T.sender_frames(spark, small_folder), T.receiver_frames(spark, small_folder)
    plain = jr.journey(src, dst)
    split = jr.journey(src, dst, ranges=40)
    assert _sorted(plain.collect()) == _sorted(split.collect())


def test_tail_quantile_is_the_same_with_split_groups(spark, small_folder):
    from tracelab.plans import latency_jobs

    lat = latency_jobs.latency_multipath(spark, small_folder)
    a = dist.tail_quantiles(lat, [0.01, 0.001], by=["dst"])
    b = dist.tail_quantiles(lat, [0.01, 0.001], by=["dst"], ranges=20)
    assert sorted(a.collect()) == sorted(b.collect())


def test_following_matches_lead_on_split_groups(spark):
    rows = _rows(seed=11)
    # a null value in the hot group: "no next row" and "next value is null" must stay apart
    rows.append(("hot", 30.0, 10_000, None))
    df = spark.createDataFrame(rows, "g string, k double, fn long, v long")
    got = OrderedGroups(df, ["g"], "k", ranges=16).following(["k", "fn"], "v", "nv").frame()
    want = df.withColumn("nv", F.lead("v").over(Window.partitionBy("g").orderBy("k", "fn")))
    cols = ["g", "k", "fn", "v", "nv"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def _hot_segment_frames(spark, small_folder):
    """The sf0.001 captures plus many resends and receptions of one segment.

    Made up for the test: the first data frame of the first trace is sent
    again 60 times, with tied send times, receptions for two sends in three
    and one repeated row, so that its segment group is far above the split
    threshold used below.
    """
    from tracelab.operators import loss

    src, dst = T.sender_frames(spark, small_folder), T.receiver_frames(spark, small_folder)
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & (F.col("framelen") > loss.MIN_DATA_LEN)
    seed = src.where(keep).orderBy("trace_id", "timestamp", "framenumber").limit(1).collect()[0].asDict()
    base_t, base_fn = seed["timestamp"], 10_000_000
    extra_src, extra_dst = [], []
    for i in range(60):
        r = dict(seed)
        r["framenumber"] = base_fn + i
        r["timestamp"] = base_t + 0.001 * (i // 2)  # pairs of sends share a timestamp
        extra_src.append(r)
        if i % 3:
            d = dict(r)
            d["framenumber"] = base_fn + 1000 + i
            d["timestamp"] = r["timestamp"] + 0.0004
            extra_dst.append(d)
    extra_src.append(dict(extra_src[5]))  # an exact repeated row
    src_all = src.unionByName(spark.createDataFrame(extra_src, src.schema))
    dst_rows = [{k: v for k, v in d.items() if k in dst.columns} for d in extra_dst]
    dst_all = dst.unionByName(spark.createDataFrame(dst_rows, dst.schema))
    return src_all, dst_all


def test_tx_rx_is_the_same_with_split_segments(spark, small_folder):
    from tracelab.operators import loss

    src, dst = _hot_segment_frames(spark, small_folder)
    plain = loss.tx_rx(src, dst)
    split = loss.tx_rx(src, dst, ranges=40)
    assert _sorted(plain.collect()) == _sorted(split.collect())
    assert plain.count() > 0


def test_rxnum_is_the_same_with_split_jobs(spark, small_folder):
    src, dst = _hot_segment_frames(spark, small_folder)
    j = jr.journey(src, dst)
    plain = jr.received_with_rxnum(j)
    split = jr.received_with_rxnum(j, ranges=40)
    assert _sorted(plain.collect()) == _sorted(split.collect())


def test_journey_is_the_same_with_a_split_hot_job(spark, small_folder):
    src, dst = _hot_segment_frames(spark, small_folder)
    plain = jr.journey(src, dst)
    split = jr.journey(src, dst, ranges=40)
    assert _sorted(plain.collect()) == _sorted(split.collect())
