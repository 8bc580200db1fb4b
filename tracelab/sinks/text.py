"""Text outputs for tools outside Spark (plotting, spreadsheets, numeric packages).

Writers are distributed: rows are sorted by Spark's range partitioning and
written part file by part file, so no result passes through the driver.
Each write replaces its target folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelab.operators.distribution import MEAN_QUANTILE_COLUMNS

# Header line of the mean/tail-quantile report: mean, then the tail fractions.
MEAN_QUANTILE_HEADER = "% mean\t0.01\t0.001\t0.0001\t0.00001"
# Written in place of a quantile that the sample is too small for (-1 s in ms).
MISSING_QUANTILE_MS = -1000.0


def save_table(df: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """Write ``df`` as tab-separated text without header, nulls as ``null``.

    Lines are ordered by ``order`` (default: the first column) across the part
    files in name order.  Doubles are written in Java's shortest round-trip
    form, so reading back with the same schema gives the same values.
    """
    order = list(order) if order else [df.columns[0]]
    (
        df.orderBy(*order)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("nullValue", "null")
        .option("header", "false")
        .csv(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text written by ``save_table`` with a fixed schema."""
    return spark.read.schema(schema).option("sep", "\t").option("nullValue", "null").csv(path)


def save_mean_quantiles(rows: DataFrame, path: str, by: Sequence[str] = ("trace_id",)) -> None:
    """Write one small report per group: the header line and one line of values.

    ``rows`` comes from ``operators.distribution.mean_quantiles``; a null
    quantile is written as -1000.0.  Reports land in ``path/<by>=<value>/``.
    """
    by = list(by)
    values = F.concat_ws(
        "\t",
        F.col("mean_s").cast("string"),
        *[F.coalesce(F.col(c), F.lit(MISSING_QUANTILE_MS)).cast("string") for c in MEAN_QUANTILE_COLUMNS],
    )
    lines = rows.select(*by, F.lit(0).alias("_line"), F.lit(MEAN_QUANTILE_HEADER).alias("value")).unionByName(
        rows.select(*by, F.lit(1).alias("_line"), values.alias("value"))
    )
    (
        lines.repartition(*by)
        .sortWithinPartitions(*by, "_line")
        .drop("_line")
        .write.mode("overwrite")
        .partitionBy(*by)
        .text(path)
    )
