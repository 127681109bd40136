"""Helpers shared by the text operators: staging, row order without a single task, sums of
everything before a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotsight.session import new_work_dir


BATCH_BYTES = 16 << 20
"""Most bytes that Spark hands to a Python worker at once, however long the texts are."""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of a folder of Parquet tables. Also sets the session's limit on the bytes of an
    Arrow batch to ``BATCH_BYTES``, so a batch of very long texts can't exhaust a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps neither repeat its
    work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)  # texts take a third less room than by default
    return spark.read.schema(df.schema).parquet(path)


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks that the session plans for a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_number(value: Column, bounds: Sequence[float]) -> Column:
    """How many of the ascending ``bounds`` lie at or below ``value`` (null: all of them, so
    nulls come last).

    Bounds are grouped, and only the first of each group and then one group are compared: a
    few hundred comparisons a row for tens of thousands of ranges."""
    bounds = sorted(set(bounds))
    if not bounds:
        return F.lit(0)
    width = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    below = lambda values: F.size(F.filter(values, lambda b: b <= value))
    array = lambda values: F.array(*[F.lit(float(v)) for v in values])
    group = below(array([g[0] for g in groups]))
    inside = below(F.element_at(F.array(*[array(g) for g in groups]), group))
    return (
        F.when(value.isNull(), len(bounds))
        .when(value < bounds[0], 0)
        .otherwise((group - 1) * width + inside)
        .cast("int")
    )


def sum_before(
    df: DataFrame, group: str, chunk: str, order: Sequence[Column], value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the row's group.

    Rows of a group are in order of ``chunk``, then ``order``. Each chunk is summed by itself
    and moved by the total of earlier chunks, so a group of any size spreads over many tasks.
    ``group`` and ``chunk`` must not be null; ``df`` is read twice, so it should be staged."""
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    moved = totals.select(group, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_moved"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(moved, [group, chunk])
        .withColumn(out, F.col(out) + F.col("_moved"))
        .drop("_moved")
    )
