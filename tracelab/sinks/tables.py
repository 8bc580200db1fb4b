"""Partitioned parquet tables: replaced by partition, folded by key, or grown by new keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelab.session import setting

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], small: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rerunning the job for one trace therefore rewrites that trace alone.
    Rows are clustered by partition first, so each task writes few files; a
    partition too big for one task is shared by several.

    Tasks are then as many as the rows need.  With ``small`` partitions, as of a
    summary, the files take the time instead: all cores share the partitions,
    each of which goes to one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    clustered = df.repartition(cores, *partition_by) if small else df.hint("rebalance", *partition_by)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with the columns and types it was written with.

    Its folders are listed by one task per core, as a task for each takes longer than the listing.
    """
    with setting(spark, LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def partitions_of(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    """Condition that holds in the partitions ``rows`` belong to, stated by value so that a scan skips all others.

    The values name folders that a writer of ``rows`` has to list anyway.
    """
    values = rows.agg(*[F.collect_set(c).alias(c) for c in partition_by]).first()
    condition = F.lit(True)
    for c in partition_by:
        condition = condition & (F.col(c).isin(values[c]) | F.col(c).isNull())
    return condition


def merge_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Insert the rows of ``batch`` whose key is not yet in the table at ``path``.

    Rows with equal keys are copies, so one per key is kept; existing keys are
    left alone, which makes applying a batch again, or batches in any order,
    leave the same table.  Only partitions the batch touches are read.
    """
    keys = list(keys)
    new = batch.dropDuplicates(keys)
    if _exists(spark, path):
        existing = spark.read.schema(batch.schema).parquet(path).where(partitions_of(batch, partition_by)).select(*keys)
        new = new.join(existing, keys, "left_anti")
    new.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def fold_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    fold: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str],
) -> None:
    """Fold the rows of ``batch`` into the table at ``path``, which has one row per key.

    ``fold`` reduces rows with the columns of ``batch`` to one per key, by minima
    or other aggregates that do not change when a row comes again.  The table is
    then all the state there is: applying a batch again, or batches in any order,
    leaves the same table.  The touched partitions are rewritten and no others
    are read.
    """
    rows = batch
    if _exists(spark, path):
        rows = batch.unionByName(read_partitioned(spark, path, batch.schema).where(partitions_of(batch, partition_by)))
    write_partitioned(fold(rows), path, partition_by)
