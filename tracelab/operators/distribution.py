"""Latency distributions: thinned CDF and CCDF, kernel density, histogram, tail quantiles.

Every operator works per group (``by``; an empty list means the whole input
as one curve) and returns a DataFrame of points, so only the few hundred
points of a curve ever need to reach a plotting client.

Thinned curves.  The curve walk keeps point i of the ascending values when
x_i >= X or i >= Y, and each kept point raises X by xstep and Y by ystep.
With g_i = max(floor((x_i - min) / xstep), i div ystep) the number of points
kept before i is k_i = i + min(0, min_{j<i} (g_j - j)) (g is non-decreasing),
and i is kept iff k_i <= g_i.  So the walk is a rank, a per-row formula and a
running minimum, all of which run distributed (see ``functions.ordering``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import OrderedGroups, join_null_safe

BY = ("trace_id",)
TAIL_PER_MILLE = 997  # the CCDF keeps every point of the top 0.3 percent


def _group_stats(df: DataFrame, by: list[str], col: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(col).alias("_min"), F.max(col).alias("_max")
    )


def _join_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group statistics; a null group key is a group of its own."""
    if by:
        return join_null_safe(df, stats, by, "inner")
    return df.crossJoin(stats)  # one-row statistics of the whole input


def _ranked(df: DataFrame, by: list[str], col: str, ranges: int | None) -> OrderedGroups:
    """Values of ``col`` (nulls dropped) with 0-based rank ``_i`` and group stats."""
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_x"))
    stats = _group_stats(values, by, "_x")
    values = _join_stats(values, stats, by)
    grouping = by if by else []
    og = OrderedGroups(values, grouping, "_x", ranges)
    og = og.rank(["_x"], "_rank")
    og.df = og.df.withColumn("_i", F.col("_rank") - 1).drop("_rank")
    return og


def thinned_curve(
    df: DataFrame,
    col: str = "latency",
    points: int = 100,
    by: Sequence[str] = BY,
    complementary: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Thinned empirical CDF (or CCDF) of ``col`` per group: columns by..., x, y.

    Point i (0-based, ascending) has y = i/N, or 1 - i/N for the CCDF.  With
    n = points + 1 (N + 1 when points <= 0), xstep = (max - min)/n and
    ystep = N div n; a zero step keeps every point.  The CCDF also keeps every
    point with i >= N*997 div 1000.
    """
    by = list(by)
    og = _ranked(df, by, col, ranges)
    n = F.col("_n")
    steps = F.when(F.lit(points) > 0, F.lit(points + 1)).otherwise(n + 1)
    xstep = (F.col("_max") - F.col("_min")) / steps
    ystep = F.floor(n / steps).cast("long")
    i = F.col("_i")
    g = F.greatest(
        F.floor((F.col("_x") - F.col("_min")) / xstep).cast("long"),
        F.floor(i / ystep).cast("long"),
    )
    zero_step = (xstep == 0) | (ystep == 0)
    og.df = og.df.withColumn("_g", F.when(zero_step, F.lit(None).cast("long")).otherwise(g))
    og.df = og.df.withColumn("_h", F.col("_g") - i)
    og = og.running(["_x", "_i"], "_h", "_hmin", agg="min", exclusive=True)
    out = og.frame()
    k = i + F.least(F.lit(0).cast("long"), F.coalesce(F.col("_hmin"), F.lit(0).cast("long")))
    keep = zero_step | (k <= F.col("_g"))
    y = i / n
    if complementary:
        keep = keep | (i >= F.floor(n * TAIL_PER_MILLE / 1000))
        y = F.lit(1.0) - y
    return out.where(keep).select(*by, F.col("_x").alias("x"), y.cast("double").alias("y"))


def cdf(df, col="latency", points=100, by=BY, ranges=None):
    """Thinned empirical CDF per group."""
    return thinned_curve(df, col, points, by, False, ranges)


def ccdf(df, col="latency", points=100, by=BY, ranges=None):
    """Thinned complementary CDF per group, with the top 0.3 percent in full."""
    return thinned_curve(df, col, points, by, True, ranges)


# Gaussian factors (x/h)^2/2 above this give exp() == 0.0 in double precision,
# so grid points further than this many bandwidths from a value get nothing.
_KERNEL_REACH = 40


def pdf(df: DataFrame, col: str = "latency", points: int = 250, by: Sequence[str] = BY) -> DataFrame:
    """Gaussian kernel density per group on the grid min, min+h, ..., max.

    h = (max - min)/points is both the grid step and the bandwidth.  Each value
    contributes only to grid points within reach of its kernel (the rest would
    add exact zeros), and contributions are summed with a map-side combined
    aggregate, so no group is ever gathered in one place.  Groups whose values
    are all equal give no rows; null values are ignored.
    """
    by = list(by)
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_v"))
    stats = _group_stats(values, by, "_v").where(F.col("_max") > F.col("_min"))
    stats = stats.withColumn("_h", (F.col("_max") - F.col("_min")) / points)
    rows = _join_stats(values, stats, by)
    pos = (F.col("_v") - F.col("_min")) / F.col("_h")
    lo = F.greatest(F.lit(0), F.ceil(pos - _KERNEL_REACH).cast("int"))
    hi = F.least(F.lit(points), F.floor(pos + _KERNEL_REACH).cast("int"))
    grid_x = F.col("_min") + F.col("_k") * F.col("_h")
    z = (grid_x - F.col("_v")) / F.col("_h")
    norm = 1.0 / math.sqrt(2 * math.pi)
    contrib = F.exp(-(z * z) / 2) * F.lit(norm) / F.col("_h")
    sums = (
        rows.select(*by, "_v", "_min", "_h", F.explode(F.sequence(lo, hi)).alias("_k"))
        .groupBy(*by, "_k")
        .agg(F.sum(contrib).alias("_s"))
    )
    grid = stats.select(
        *by, "_n", "_min", "_max", "_h", F.explode(F.sequence(F.lit(0), F.lit(points))).alias("_k")
    ).where(F.col("_min") + F.col("_k") * F.col("_h") <= F.col("_max"))
    out = join_null_safe(grid, sums, [*by, "_k"], "left")
    return out.select(
        *by,
        (F.col("_min") + F.col("_k") * F.col("_h")).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("_n")).alias("y"),
    )


def kernel_ccdf(density: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Complementary CDF integrated from a density curve (x, y) per group.

    y_0 = 1; each later point subtracts (x_k - x_{k-1}) * f_k (right
    rectangles), except while x_{k-1} < 0.  A density curve has a few hundred
    points per group, so a window per group is cheap.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy("x")
    prev = F.lag("x").over(w)
    step = F.when(prev.isNotNull() & (prev >= 0), (F.col("x") - prev) * F.col("y")).otherwise(0.0)
    run = Window.partitionBy(*by).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return (
        density.withColumn("_d", step)
        .select(*by, "x", (F.lit(1.0) - F.sum("_d").over(run)).alias("y"))
    )


def histogram(df: DataFrame, col: str = "latency", bins: int = 50, by: Sequence[str] = BY) -> DataFrame:
    """Equal-width histogram per group, empty bins included: by..., bin, lo, hi, n.

    Bin of v = min(bins - 1, floor((v - min)/w)), w = (max - min)/bins; the last
    bin is closed on the right.  A group of equal values gives one bin.
    """
    by = list(by)
    values = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_v"))
    stats = _group_stats(values, by, "_v").withColumn(
        "_w", (F.col("_max") - F.col("_min")) / bins
    )
    rows = _join_stats(values, stats, by)
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("_v") - F.col("_min")) / F.col("_w")).cast("int"))
    )
    counts = rows.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    last = F.when(F.col("_w") == 0, F.lit(0)).otherwise(F.lit(bins - 1))
    grid = stats.select(*by, "_min", "_max", "_w", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    out = join_null_safe(grid, counts, [*by, "bin"], "left")
    hi = F.when(F.col("bin") == last, F.col("_max")).otherwise(
        F.col("_min") + (F.col("bin") + 1) * F.col("_w")
    )
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_min") + F.col("bin") * F.col("_w")).alias("lo"),
        hi.alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def tail_quantiles(
    df: DataFrame,
    epsilons: Sequence[float],
    col: str = "latency",
    by: Sequence[str] = BY,
    ranges: int | None = None,
) -> DataFrame:
    """The values exceeded by a fraction eps of each group, for several eps at once.

    Position rule: p = N(1 - eps), i = floor(p), value = v_i + (p - i)(v_j - v_i)
    with j = min(i + 1, N - 1) on the ascending values v_0..v_(N-1); null when
    N * eps < 1.  Columns: by..., n, then q_0, q_1, ... in the order of
    ``epsilons``.  The values are ranked once; only the rows at the needed
    positions are kept before the final per-group aggregate.
    """
    by = list(by)
    for eps in epsilons:
        if not 0 < eps < 1:
            raise ValueError("eps must lie strictly between 0 and 1")
    og = _ranked(df, by, col, ranges)
    ranked = og.frame()
    n = F.col("_n").cast("double")
    needed = []
    for e, eps in enumerate(epsilons):
        p = n * (1.0 - eps)
        i = F.floor(p).cast("long")
        j = F.least(i + 1, F.col("_n") - 1)
        ranked = ranked.withColumn(f"_p{e}", p).withColumn(f"_i{e}", i).withColumn(f"_j{e}", j)
        needed += [F.col(f"_i{e}"), F.col(f"_j{e}")]
    at = ranked.where(F.array_contains(F.array(*needed), F.col("_i")))
    aggs = [F.first("_n").alias("n")]
    for e, _ in enumerate(epsilons):
        aggs += [
            F.max(F.when(F.col("_i") == F.col(f"_i{e}"), F.col("_x"))).alias(f"_vi{e}"),
            F.max(F.when(F.col("_i") == F.col(f"_j{e}"), F.col("_x"))).alias(f"_vj{e}"),
            F.first(f"_p{e}").alias(f"_p{e}"),
            F.first(f"_i{e}").alias(f"_i{e}"),
        ]
    grouped = at.groupBy(*by).agg(*aggs) if by else at.agg(*aggs)
    cols = [*by, F.col("n").cast("long").alias("n")]
    for e, eps in enumerate(epsilons):
        q = F.col(f"_vi{e}") + (F.col(f"_p{e}") - F.col(f"_i{e}")) * (F.col(f"_vj{e}") - F.col(f"_vi{e}"))
        cols.append(F.when(F.col("n") * eps < 1, F.lit(None).cast("double")).otherwise(q).alias(f"q_{e}"))
    return grouped.select(*cols)


def tail_quantile(df, eps=0.001, col="latency", by=BY, ranges=None):
    """Per group: n and the latency exceeded by a fraction ``eps`` (see ``tail_quantiles``)."""
    return tail_quantiles(df, [eps], col, by, ranges).withColumnRenamed("q_0", "quantile")


MEAN_QUANTILE_EPSILONS = (0.01, 0.001, 0.0001, 0.00001)
MEAN_QUANTILE_COLUMNS = ("q01_ms", "q001_ms", "q0001_ms", "q00001_ms")


def mean_quantiles(df: DataFrame, col: str = "latency", by: Sequence[str] = BY) -> DataFrame:
    """Per group: mean in seconds and the tail quantiles for eps 0.01 .. 0.00001 in ms."""
    by = list(by)
    q = tail_quantiles(df, MEAN_QUANTILE_EPSILONS, col, by)
    means = df.groupBy(*by).agg(F.avg(col).alias("mean_s"))
    out = join_null_safe(means, q, by, "inner") if by else means.crossJoin(q)
    return out.select(
        *by, "mean_s",
        *[(F.col(f"q_{e}") * 1000.0).alias(name) for e, name in enumerate(MEAN_QUANTILE_COLUMNS)],
    )


# Relative accuracy parameter of the quantile sketches: the rank error is at
# most 1/ACCURACY of a group's rows (sketches stay exact below ACCURACY/2 rows).
APPROX_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame, probabilities: Sequence[float], col: str = "latency", by: Sequence[str] = BY,
    p_name: str = "p", with_count: bool = False,
) -> DataFrame:
    """Approximate quantiles per group in one aggregate pass (one row per p).

    A quantile sketch per group and input partition is merged on the way up,
    so a hot group costs no more than an ordinary one.
    """
    by = list(by)
    probs = list(probabilities)
    aggs = [F.percentile_approx(col, probs, APPROX_ACCURACY).alias("_q")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    grouped = df.groupBy(*by).agg(*aggs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("q"))
    out = grouped.select(*by, *(["n"] if with_count else []), F.explode(pairs).alias("_pq"))
    cols = [*by, F.col("_pq.p").alias(p_name), F.col("_pq.q").alias(col)]
    if with_count:
        cols.append(F.col("n"))
    return out.select(*cols)
