"""Answers for any span of receipt months from stored monthly summaries, without reading lots again.

A summary table has one row for each hospital and month. Spans are pairs of a hospital's months, so
their number follows the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotsight.sources.writers import create_namespaces, table_replace_as_select

SKETCH_SIZE = 4096
"""Size of the stored quantile sketches: ranks are off by well under 1% of a span's lots."""


def _stored(summary: DataFrame, table: str, root: str) -> DataFrame:
    spark = summary.sparkSession
    create_namespaces(spark, [table.rpartition(".")[0]], root)
    table_replace_as_select(summary, table, f"{root}/{table.replace('.', '/')}")
    return spark.table(table)


def _with_first_months(summary: DataFrame) -> DataFrame:
    """Each month's summary once for every month from which a span up to it can start."""
    months = summary.groupBy("hospital_name").agg(F.collect_list("month").alias("_months"))
    starts = F.explode(F.filter("_months", lambda m: m <= F.col("month")))
    return summary.join(months, "hospital_name").withColumn("from_month", starts).drop("_months")


def _up_to_month() -> WindowSpec:
    return Window.partitionBy("hospital_name", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)


def store_item_months(fact: DataFrame, table: str, root: str) -> DataFrame:
    """Write the monthly item summaries as ``table``: hospital_name, month and ``items``, how many
    items it took in by the month in which it had last taken them in before (null: never)."""
    month = F.date_format("received_date", "yyyy-MM").alias("month")
    taken = fact.select("hospital_name", "item_name", month).distinct()
    before = F.lag("month").over(Window.partitionBy("hospital_name", "item_name").orderBy("month"))
    counts = taken.withColumn("last", before).groupBy("hospital_name", "month", "last").agg(F.count(F.lit(1)).alias("n"))
    return _stored(counts.groupBy("hospital_name", "month").agg(F.collect_list(F.struct("last", "n")).alias("items")), table, root)


def items_stocked_between(summary: DataFrame) -> DataFrame:
    """Exact number of different items that each hospital took in, for every span of its months.

    An item counts in the first month of the span in which it came: where it had last come before
    the span, or never. So months add up, however often an item came."""
    new = F.filter("items", lambda i: i["last"].isNull() | (i["last"] < F.col("from_month")))
    count = F.reduce(new, F.lit(0).cast("bigint"), lambda total, i: total + i["n"])
    return _with_first_months(summary).select(
        "hospital_name", "from_month", F.col("month").alias("to_month"), F.sum(count).over(_up_to_month()).alias("items")
    )


def store_waste_months(fact: DataFrame, table: str, root: str) -> DataFrame:
    """Write the monthly waste summaries as ``table``: hospital_name, month, the number of lots with
    waste, and a KLL sketch of their waste."""
    wasted = fact.where("waste_value_usd > 0")
    month = F.date_format("received_date", "yyyy-MM").alias("month")
    sketch = F.kll_sketch_agg_double("waste_value_usd", F.lit(SKETCH_SIZE)).alias("sketch")
    return _stored(wasted.groupBy("hospital_name", month).agg(F.count(F.lit(1)).alias("lots"), sketch), table, root)


def period_waste_quantiles(summary: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of lot waste per hospital, for every span of its months with
    waste. The number of lots is exact; each value is the waste of one of them."""
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(_up_to_month())
    spans = _with_first_months(summary).select(
        "hospital_name", "from_month", F.col("month").alias("to_month"), F.sum("lots").over(_up_to_month()).alias("lots"), merged.alias("sketch")
    )
    quantile = lambda percent: F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(f"p{percent}")
    return spans.select("hospital_name", "from_month", "to_month", "lots", *map(quantile, (50, 90, 99)))
