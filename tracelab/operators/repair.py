"""How the sending interfaces of a multipath transfer share, lose and repair its segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelab.functions.ordering import tasks_for
from tracelab.operators.loss import MATCH_WINDOW, MIN_DATA_LEN

BY = ("trace_id",)


def subflow_delivery(
    src: DataFrame, dst: DataFrame, offsets: DataFrame, by: Sequence[str] = BY,
    max_delay: float = MATCH_WINDOW, min_len: int = MIN_DATA_LEN,
) -> DataFrame:
    """Per pair and sending address: segments sent, delivered first, lost, repaired and sent again for another path.

    Sends and receptions of a segment form one timeline, on the sender's clock
    by the pair's ``offsets``.  A reception belongs to the latest send before it
    from the same address, if that went to the same destination less than
    ``max_delay`` ago; a send without one is lost.  Everything follows from a
    single deal of the rows by segment, and repeated rows change nothing.

    ``lost_repaired`` counts lost segments that another address delivered first,
    ``repairs`` those sent from here after another address had lost them.
    """
    by = list(by)
    columns = [*by, "dsn", "src", "dst", "timestamp", "framenumber"]

    def data(frames: DataFrame) -> DataFrame:
        return frames.where(f"proto = 6 and dsn is not null and dack is not null and framelen > {min_len}").select(*columns)

    received = data(dst).join(offsets, by, "left").select(
        *columns, (F.col("timestamp") - F.coalesce("clock_offset", F.lit(0.0))).alias("time"), F.lit(False).alias("sent"))
    events = data(src).select(*columns, F.col("timestamp").alias("time"), F.lit(True).alias("sent")).unionByName(received)
    events = events.repartition(tasks_for(src, dst), *by, "dsn")  # every window and sum below is within a segment
    segment = [*by, "dsn"]

    so_far = Window.partitionBy(*segment, "src").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("send", F.max(F.when(F.col("sent"), F.col("time"))).over(so_far))
    hit = ~F.col("sent") & (F.col("send") < F.col("time")) & (F.col("time") - F.col("send") < max_delay)
    arrived = F.max(hit).over(Window.partitionBy(*segment, "src", "dst", "send"))
    lost = F.col("sent") & ~(arrived & F.col("dst").isNotNull())
    reception = F.when(~F.col("sent"), F.struct("timestamp", "framenumber", "src"))
    per_source = events.withColumn("lost", lost).groupBy(*segment, "src").agg(
        F.max(F.when(F.col("sent"), F.col("time"))).alias("last_sent"),
        F.min(F.when(F.col("lost"), F.col("time"))).alias("lost_at"),
        F.min(reception).alias("reception"))

    whole = Window.partitionBy(*segment)
    sources = F.filter(F.collect_list(F.struct("src", "last_sent", "lost_at")).over(whole),
                       lambda x: x["last_sent"].isNotNull() & (x["src"] != F.col("src")))
    per_source = per_source.select(
        *by, "src", "last_sent", "lost_at", sources.alias("others"), F.min("reception").over(whole)["src"].alias("first"),
    ).where("last_sent is not null")
    first = F.coalesce(F.col("first") == F.col("src"), F.lit(False))
    was_lost, shared = F.col("lost_at").isNotNull(), F.size("others") > 0
    repair = F.exists("others", lambda x: F.coalesce(x["lost_at"] < F.col("last_sent"), F.lit(False)))
    report = per_source.groupBy(*by, "src").agg(
        F.count("*").alias("segments"), F.count_if(first).alias("first_delivered"), F.count_if(shared).alias("shared"),
        F.count_if(shared & first).alias("shared_first"), F.count_if(was_lost).alias("lost"),
        F.count_if(was_lost & (F.col("first") != F.col("src"))).alias("lost_repaired"), F.count_if(repair).alias("repairs"))
    return report.withColumn("loss_share", F.col("lost") / F.col("segments"))
