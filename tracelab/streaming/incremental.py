"""Continuous versions of the capture jobs with Structured Streaming.

Capture tables arrive as files; each job reads them with a file stream
source (fixed schema, no inference) and keeps its progress and state in a
checkpoint folder, so a stopped job resumes where it left off.

Results go to tables keyed by trace and, within it, by segment or window, and
partitioned by trace.  A micro-batch is folded into the rows of its own keys, so
one replayed after a failure changes nothing, and it reads no traces but its own.

Exactness despite late data: the frames of a trace may arrive hours after
other traces' frames, so nothing here drops rows by watermark.  Per-segment
minima are kept in the result table alone, which a batch can only lower, so no
second copy of every segment has to be kept as streaming state; results that
depend on a whole trace (packets in flight, sliding windows) are recomputed for
the traces a batch touches, from a raw table the stream appends to.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelab.functions.ordering import materialize
from tracelab.operators import journey as jr
from tracelab.operators import latency as lat
from tracelab.operators import tap
from tracelab.operators import throughput as tp
from tracelab.session import setting
from tracelab.sinks.tables import fold_keys, partitions_of, read_partitioned, write_partitioned
from tracelab.sources import text_captures as tc

BATCH = "batch_id"
ADAPTIVE = "spark.sql.adaptive.enabled"
LATENCY = ("trace_id long, dsn long, src_timestamp double, dst string, src_len int, dst_timestamp double, "
           "dst_len int, latency double")
WINDOWS = "trace_id long, window_start timestamp, bytes long, segments long"


def stream_path(path: str) -> str:
    """A path a file stream source accepts: a single local file becomes a one-file glob."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files at ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as ``base/batch_id=<n>``, replacing a replayed batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(base, f"{BATCH}={batch_id}"))


def _read_batches(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.option("basePath", base).parquet(base)


def for_each_batch(apply: Callable[[DataFrame, int], None], store: bool = True) -> Callable[[DataFrame, int], None]:
    """``apply`` on every batch that has rows; with ``store`` the batch is stored first, so its input is read once.

    Spark may turn adaptive execution off in the session of a stream, and with
    it the clustering of rows before a partitioned write: every task would then
    write a file for every trace.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch) if store else batch
        with setting(batch.sparkSession, ADAPTIVE, "true"):
            if not batch.isEmpty():
                apply(batch, batch_id)

    return each


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


# --- segment latency from two streams ---------------------------------------------------------

def latency_match_stream(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Frames of both captures in the columns of a segment, those of the other end being null."""
    keep = (F.col("proto") == 6) & F.col("dsn").isNotNull() & F.col("dack").isNotNull()
    s = src.where(keep).select("trace_id", "dsn", F.col("timestamp").alias("src_timestamp"), "dst", F.col("framelen").alias("src_len"))
    r = dst.where(keep).select("trace_id", "dsn", F.col("timestamp").alias("dst_timestamp"), F.col("framelen").alias("dst_len"))
    return s.unionByName(r, allowMissingColumns=True)


def run_latency_match(spark: SparkSession, src: DataFrame, dst: DataFrame, out: str, checkpoint: str,
                      once: bool = True, max_delay: float = lat.MAX_DELAY):
    """Run the streaming match into the table ``out/latency``, which has one row per (trace_id, dsn).

    ``latency`` is null until both ends have the segment, and while its delay is
    outside the band of the batch job.
    """
    delay = F.col("dst_timestamp") - F.col("src_timestamp")

    def matched(rows: DataFrame) -> DataFrame:
        firsts = rows.groupBy("trace_id", "dsn").agg(
            *[F.min(c).alias(c) for c in ("src_timestamp", "dst", "src_len", "dst_timestamp", "dst_len")])
        return firsts.withColumn("latency", F.when((delay > 0) & (delay < max_delay), delay))

    table = os.path.join(out, "latency")
    put = for_each_batch(lambda batch, _: fold_keys(spark, batch, table, matched, ["trace_id"]), store=False)
    return _run(latency_match_stream(src, dst).writeStream.foreachBatch(put), checkpoint, once)


def read_latency_match(spark: SparkSession, out: str) -> DataFrame:
    """The matched segments, as the batch job returns them."""
    return read_partitioned(spark, os.path.join(out, "latency"), StructType.fromDDL(LATENCY)).where("latency is not null")


# --- goodput of first receptions in one-second windows -------------------------------------

def run_goodput_windows(spark: SparkSession, dst: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Keep the first reception per (trace, dsn) in the table ``out/first_receptions``;
    after each batch, rewrite the windows of the traces it touched."""
    firsts_table, windows_table = os.path.join(out, "first_receptions"), os.path.join(out, "windows")
    data = (F.col("proto") == 6) & F.col("dsn").isNotNull() & (F.col("framelen") > 0)
    receptions = dst.where(data).select("trace_id", "dsn", "timestamp", "framenumber", "framelen")

    def firsts(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("timestamp", "framenumber", "framelen")).alias("_f")
        return rows.groupBy("trace_id", "dsn").agg(first).select("trace_id", "dsn", "_f.*")

    def each(batch: DataFrame, batch_id: int) -> None:
        fold_keys(spark, batch, firsts_table, firsts, ["trace_id"])
        touched = read_partitioned(spark, firsts_table, batch.schema).where(partitions_of(batch, ["trace_id"]))
        write_partitioned(goodput_windows(touched), windows_table, ["trace_id"], small=True)

    return _run(receptions.writeStream.foreachBatch(for_each_batch(each, store=False)), checkpoint, once)


def goodput_windows(first_receptions: DataFrame) -> DataFrame:
    """Bytes and segments of first receptions per (trace, whole epoch second)."""
    second = F.floor(F.col("timestamp")).cast("long")
    return (
        first_receptions.groupBy("trace_id", second.alias("_k"))
        .agg(F.sum("framelen").cast("long").alias("bytes"), F.count(F.lit(1)).alias("segments"))
        .select("trace_id", F.timestamp_seconds(F.col("_k")).alias("window_start"), "bytes", "segments")
    )


def read_goodput_windows(spark: SparkSession, out: str) -> DataFrame:
    return read_partitioned(spark, os.path.join(out, "windows"), StructType.fromDDL(WINDOWS))


# --- whole-trace results recomputed for touched traces ----------------------------------------

def run_per_trace(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    compute: Callable[[dict[str, DataFrame]], DataFrame],
    out: str,
    checkpoint: str,
    once: bool = True,
):
    """Append every stream's rows to a raw table and recompute ``compute`` for touched traces.

    Several inputs are unioned into one stream tagged with ``_input``; the raw
    rows of each batch are written idempotently under ``out/raw``, by trace; the
    result replaces that of the batch's traces in the table ``out/result``.
    """
    raw_base = os.path.join(out, "raw")
    result_base = os.path.join(out, "result")
    names = list(streams)
    cols = sorted({c for df in streams.values() for c in df.columns})
    tagged = None
    for name, df in streams.items():
        t = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]).withColumn(
            "_input", F.lit(name))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    schemas = {name: df.schema for name, df in streams.items()}

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, raw_base, batch_id, ["trace_id"])
        touched = _read_batches(spark, raw_base).where(partitions_of(batch, ["trace_id"]))
        inputs = {n: touched.where(F.col("_input") == n).select(*[F.col(f.name).cast(f.dataType) for f in schemas[n].fields])
                  for n in names}
        write_partitioned(compute(inputs), result_base, ["trace_id"])

    return _run(tagged.writeStream.outputMode("append").foreachBatch(for_each_batch(each)), checkpoint, once)


def read_per_trace(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out, "result"))
    return rows.withColumn("trace_id", F.col("trace_id").cast("long"))


def inflight_of(inputs: dict[str, DataFrame]) -> DataFrame:
    return tap.inflight_series(tap.packets_in_flight(inputs["tap"]))


def rolling_throughput_of(inputs: dict[str, DataFrame]) -> DataFrame:
    journey = jr.journey(inputs["sender"], inputs["receiver"])
    return tp.rolling_throughput(journey, 1.0, 0.1, 0.0, 600.0)


# --- row-by-row jobs: plain file sinks ---------------------------------------------------------

def run_generator_latency(spark: SparkSession, log: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Per-packet generator latency appended to a parquet table (exactly-once file sink)."""
    rows = lat.latency_generator(log, wrap_midnight=True)
    builder = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    return _run(builder, checkpoint, once)


def run_capture_ingest(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Parse capture lines as they arrive: typed frames and the quarantine, per batch."""
    frames_base = os.path.join(out, "frames")
    quarantine_base = os.path.join(out, "quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(tc.ingest_frames(batch), frames_base, batch_id)
        write_batch(tc.malformed_lines(batch), quarantine_base, batch_id)

    builder = lines.writeStream.outputMode("append").foreachBatch(for_each_batch(each))
    return _run(builder, checkpoint, once)


def read_capture_ingest(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, os.path.join(out, "frames")).drop(BATCH)
