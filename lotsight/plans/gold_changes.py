"""Gold KPI tables kept up to date from changed lots alone.

Every figure of the three Gold tables is a sum over lots, so a lot that changes is taken out of
the groups of its old version and added to those of its new one. A refresh adds the sums of these
changes to the sums published last. So it reads the new files and the old versions of their lots,
and groups nothing else.

Landed lines are stored by the refresh that took them in, and the published sums carry the number
of the last refresh they count. After a stop between the two, the next refresh counts all lines
beyond that number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotsight.functions.expiry import is_at_risk_band, is_critical, is_within_risk
from lotsight.functions.money import exact, round_exact, stock_value
from lotsight.functions.predicates import is_true
from lotsight.operators.dedup import current_lots, has_all_names
from lotsight.operators.star import sized_broadcast
from lotsight.plans.refresh import Warehouse, new_run_id
from lotsight.schemas import LOT_SCHEMA
from lotsight.session import stage
from lotsight.sources.tables import read_if_written
from lotsight.sources.writers import create_namespaces, few_partitions, safe_publish
from lotsight.streaming.lots import append_landed, lot_stream

GROUPS = {
    "kpi_waste_summary": ["procurement_month"],
    "kpi_waste_by_location": ["hospital_name", "ward"],
    "kpi_supplier_item": ["supplier_name", "item_name", "category"],
}
"""The columns that each Gold table is grouped by."""

MOST_LANDED_IDS = 1_000_000
"""Up to so many ids of landed lots are brought to the earlier lines as they are."""

_KEYS = [column for columns in GROUPS.values() for column in columns]
_STORED_LINES = T.StructType([*LOT_SCHEMA.fields, T.StructField("refresh", T.IntegerType())])


def _amounts() -> dict[str, Column]:
    """What a lot adds to a group; null where it is unknown."""
    return {
        "waste": exact("waste_value_usd"),
        "expired_stock": F.when(is_true("is_expired"), stock_value("unit_cost_usd", "qty_remaining")),
        "cost": exact("unit_cost_usd"),
        "quantity": F.col("qty_remaining"),
    }


def _marks() -> dict[str, Column]:
    """What a lot may be counted as."""
    days = F.col("days_until_expiry")
    return {
        "lots": F.lit(True),
        "expired": is_true("is_expired"),
        "critical": is_critical(days),
        "at_risk": is_at_risk_band(days),
        "within_risk": is_within_risk(days),
    }


def _change_sums(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change of every sum in every group that the lots leave (``before``) or join
    (``after``), for all three tables in one pass."""
    lots = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1))).where(has_all_names())
    signed = lambda amount: F.when(F.col("_sign") > 0, amount).otherwise(-amount)
    sums = [F.sum(F.when(mark, F.col("_sign")).otherwise(0)).alias(name) for name, mark in _marks().items()]
    for name, amount in _amounts().items():
        sums.append(F.coalesce(F.sum(signed(amount.cast("decimal(38,6)"))), F.lit(0).cast("decimal(38,6)")).alias(name))
        sums.append(F.sum(F.when(amount.isNotNull(), F.col("_sign")).otherwise(0)).alias(f"{name}_known"))
    table = reduce(
        lambda chosen, name: chosen.when(F.grouping(GROUPS[name][0]) == 0, name), list(GROUPS)[1:],
        F.when(F.grouping("procurement_month") == 0, "kpi_waste_summary"),
    )
    return lots.groupingSets([GROUPS[name] for name in GROUPS], *_KEYS).agg(table.alias("table_name"), *sums)


def _sums_table(wh: Warehouse) -> str:
    return f"{wh.gold}.kpi_sums"


def _added_up(changes: DataFrame) -> DataFrame:
    sums = [c for c in changes.columns if c not in ("table_name", *_KEYS)]
    return changes.groupBy("table_name", *_KEYS).agg(*[F.sum(c).alias(c) for c in sums])


def _lines_of_lots_again(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The ``earlier`` lines of lots that have ``later`` lines too.

    The ids that landed come to the earlier lines, so these are read once and stay where they are. If
    very many landed, ids without an earlier line are dropped first, which reads the earlier ids as well.
    Without any earlier lines, as in the first refresh, the later ones are not read."""
    landed = later.select("record_id").distinct()
    again = stage(landed.limit(0) if earlier.isEmpty() else landed, "lots-again")
    if again.count() > MOST_LANDED_IDS:
        again = stage(again.join(earlier.select("record_id"), "record_id", "left_semi"), "lots-again")
    return earlier.join(sized_broadcast(again), "record_id", "left_semi").select(*earlier.columns)


def refresh_gold(spark: SparkSession, source: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Take in the landed files of ``source`` not taken before and update the Gold tables.

    Repeating a refresh changes nothing. Warehouses in one catalog need Gold namespaces of their own."""
    create_namespaces(spark, [wh.gold], wh.root)
    name, lines_path = _sums_table(wh), f"{wh.root}/lots_by_refresh"
    published = spark.table(name) if spark.catalog.tableExists(name) else None
    done = 0 if published is None else published.agg(F.max("refresh")).first()[0] or 0
    numbered = lot_stream(spark, source).withColumn("refresh", F.lit(done + 1))
    with few_partitions(spark):
        append_landed(numbered, lines_path, f"{wh.root}/_lots_checkpoint", partition_by=["refresh"])
    lines = read_if_written(spark, lines_path, _STORED_LINES)
    earlier, later = lines.where(F.col("refresh") <= done), lines.where(F.col("refresh") > done)
    if published is None or not later.isEmpty():
        touched = stage(_lines_of_lots_again(earlier, later), "changed-lots")
        sums = _change_sums(current_lots(touched, wide=True), current_lots(touched.unionByName(later), wide=True))
        if published is not None:
            sums = _added_up(published.drop("refresh").unionByName(sums))
        # Groups left without lots stay in the sums, so that these always tell the last refresh.
        safe_publish(sums.withColumn("refresh", F.lit(done + 1)), name, new_run_id(), wh.root, wh.fmt)
    return gold_tables(spark, wh)


def gold_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The Gold tables by name, equal to a full rebuild; groups without lots are left out."""
    groups = spark.table(_sums_table(wh)).where("lots > 0")
    money = lambda name: F.when(F.col(f"{name}_known") > 0, round_exact(F.col(name)))
    quantity = F.when(F.col("quantity_known") > 0, F.col("quantity").cast("bigint")).alias("total_qty_remaining")
    figures = {
        "kpi_waste_summary": [
            money("waste").alias("total_waste_value_usd"), round_exact(F.col("expired_stock")).alias("expired_stock_value_usd"),
            F.col("expired").alias("expired_item_count"), F.col("critical").alias("critical_zone_count"),
            F.col("at_risk").alias("at_risk_count"), money("cost").alias("total_inventory_value_usd"),
        ],
        "kpi_waste_by_location": [
            money("waste").alias("total_waste_usd"), F.col("expired").alias("expired_count"),
            F.col("within_risk").alias("at_risk_count"), quantity,
        ],
        "kpi_supplier_item": [
            money("waste").alias("total_waste_usd"), F.col("expired").alias("expired_count"), quantity,
            money("cost").alias("total_cost_usd"), F.col("critical").alias("critical_zone_count"),
        ],
    }
    return {name: groups.where(F.col("table_name") == name).select(*GROUPS[name], *figures[name]) for name in GROUPS}


def gold_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Waste and expired lots of every row of the Gold tables, as one table."""

    def rows(name: str) -> DataFrame:
        keys = [F.col(k) if k in GROUPS[name] else F.lit(None).cast("string").alias(k) for k in _KEYS]
        waste, expired = ("total_waste_value_usd", "expired_item_count") if name == "kpi_waste_summary" else ("total_waste_usd", "expired_count")
        return tables[name].select(
            F.lit(name).alias("table_name"), *keys, F.col(waste).alias("total_waste_usd"), F.col(expired).alias("expired_count")
        )

    return reduce(DataFrame.unionByName, map(rows, GROUPS))
