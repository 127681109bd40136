"""What a landing changed, by joining its lots with the stored table of current lots.

The stored table is bucketed by ``record_id``, so the join moves only the landed lines, however
large the stock grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.operators.dedup import current_lots
from lotsight.sources.writers import create_namespaces


def store_by_lot(lines: DataFrame, table: str, root: str) -> DataFrame:
    """Write the newest line of each lot as ``table``, bucketed and sorted by ``record_id``.

    There are as many buckets as the session has shuffle partitions: lines are dealt out so before the
    newest are chosen, and each bucket becomes one file without another shuffle. Set
    that number for the size of the stock; joins in sessions with the same setting leave the table
    where it is."""
    spark = lines.sparkSession
    create_namespaces(spark, [table.rpartition(".")[0]], root)
    (
        current_lots(lines.repartition("record_id"))
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "record_id")
        .sortBy("record_id")
        .option("path", f"{root}/{table.replace('.', '/')}")
        .saveAsTable(table)
    )
    return spark.table(table)


def split_last_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines landed before the last day (UTC) with a landing, and those of that day."""
    last = lines.agg(F.date_trunc("day", F.max("loaded_at")).alias("day")).first().day
    on_last = F.col("loaded_at") >= F.lit(last)
    return lines.where(~on_last), lines.where(on_last)


def landing_changes(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Lots that ``landed`` lines add to the ``stored`` ones, or whose remaining units or waste they
    change: record_id, the batch, whether the lot is new, and both values before and after.

    Lots sent again with equal values are left out."""
    before = stored.select(
        "record_id", F.lit(True).alias("_known"), F.col("qty_remaining").alias("qty_before"), F.col("waste_value_usd").alias("waste_before_usd")
    )
    same = F.col("qty_before").eqNullSafe(F.col("qty_remaining")) & F.col("waste_before_usd").eqNullSafe(F.col("waste_value_usd"))
    return (
        current_lots(landed)
        .join(before, "record_id", "left")
        .where(F.col("_known").isNull() | ~same)
        .select(
            "record_id", "batch_id", F.col("_known").isNull().alias("is_new"),
            "qty_before", F.col("qty_remaining").alias("qty_after"),
            "waste_before_usd", F.col("waste_value_usd").alias("waste_after_usd"),
        )
    )
