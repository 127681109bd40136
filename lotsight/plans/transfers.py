"""Moves critical stock to the wards of its hospital that will still use it: the plan, and the stock
table after the planned transfers are booked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lotsight.functions.ids import format_record_id, record_number
from lotsight.functions.money import stock_value_cents
from lotsight.operators.dedup import current_lots, has_all_names
from lotsight.operators.ranking import dense_index
from lotsight.operators.star import sized_broadcast
from lotsight.plans.stock import units_used
from lotsight.policy import DEFAULT_POLICY
from lotsight.session import stage
from lotsight.sources.writers import create_namespaces, table_overwrite

PLANNED_COLUMNS = (
    "record_id", "hospital_name", "item_name", "ward", "received_date", "days_until_expiry", "qty_received", "qty_remaining",
)
"""What the transfer plan needs to know of each lot."""

BOOKED_COLUMNS = (
    "hospital_name", "ward", "supplier_name", "category", "item_name", "received_date", "expiry_date",
    "days_until_expiry", "qty_received", "qty_remaining", "unit_cost_usd", "waste_value_usd",
)


def _beyond(total: Column, units: Column, need: Column) -> Column:
    """How many of a row's units lie beyond ``need``, if ``total`` counts them and all before."""
    return F.least(F.greatest(total - need, F.lit(0)), units)


def ward_transfer_plan(
    fact: DataFrame, horizon: int = DEFAULT_POLICY.critical_days, as_of: dt.date = DEFAULT_POLICY.as_of
) -> DataFrame:
    """How many units of each lot with 0..horizon days left move to which ward of its hospital.

    A ward needs what it would use within the horizon at its rate since the first receipt, and
    keeps its own critical units up to that, those that expire first foremost. The units beyond it
    are laid end to end in the same order, and so are the other wards' unmet needs, largest first.
    Where a lot's stretch and a ward's stretch of that line overlap, the units move. Both kinds of
    stretches are marked by where they start, so one window finds all overlaps, and no lot meets a
    ward that it gives nothing to.

    ``fact`` is read for the wards and for their critical lots, so pass a stored table."""
    item, place = ["hospital_name", "item_name"], ["hospital_name", "item_name", "ward"]
    lots = fact.select(*PLANNED_COLUMNS)
    observed = F.greatest(F.datediff(F.lit(as_of), F.min("received_date")), F.lit(1))
    critical = F.col("days_until_expiry").between(0, horizon) & (F.col("qty_remaining") > 0)
    wards = (
        lots.groupBy(*place)
        .agg(F.sum(units_used()).alias("_used"), observed.alias("_days"), F.sum(F.when(critical, F.col("qty_remaining"))).alias("_own"))
        .withColumn("_need", F.expr(f"{int(horizon)} * _used div _days"))
    )
    up_to = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    first_out = ["days_until_expiry", "record_id"]
    units = F.col("qty_remaining").cast("bigint")
    # Only wards with critical stock can spare any. Asking for it here also lets both uses of the wards read
    # the same columns, so Spark sums the lots up once.
    spare = (
        lots.where(critical)
        .join(wards.where("_own is not null").select(*place, "_need"), place)
        .withColumn("_units", _beyond(F.sum(units).over(up_to(*place).orderBy(*first_out)), units, F.col("_need")))
        .where("_units > 0")
        .withColumn("_end", F.sum("_units").over(up_to(*item).orderBy(*first_out)))
        .select(*item, F.struct("record_id", "ward").alias("_lot"), F.lit(None).cast("string").alias("_ward"), "_units", "_end")
    )
    unmet = F.col("_need") - F.coalesce("_own", F.lit(0))
    wanted = (
        wards.withColumn("_units", unmet)
        .where("_units > 0")
        .withColumn("_end", F.sum("_units").over(up_to(*item).orderBy(F.desc("_units"), "ward")))
        .select(*item, F.lit(None).cast(spare.schema["_lot"].dataType).alias("_lot"), F.col("ward").alias("_ward"), "_units", "_end")
    )
    starts = spare.unionByName(wanted).withColumn("_start", F.col("_end") - F.col("_units"))
    along, whole = Window.partitionBy(*item).orderBy("_start"), Window.partitionBy(*item)
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    last = lambda side: F.coalesce(F.max(F.when(F.col(side).isNotNull(), F.col("_end"))).over(whole), F.lit(0))
    ends = F.least(F.coalesce(F.lead("_start").over(along), F.col("_all")), F.col("_all"))
    return (
        starts.withColumn("_all", F.least(last("_lot"), last("_ward")))
        .select(
            *item,
            F.last("_lot", ignorenulls=True).over(so_far).alias("_from"),
            F.last("_ward", ignorenulls=True).over(so_far).alias("to_ward"),
            (ends - F.col("_start")).alias("units"),
        )
        .where("units > 0")
        .select("_from.record_id", *item, F.col("_from.ward").alias("from_ward"), "to_ward", "units")
    )


def transfer_booking(lines: DataFrame, table: str, root: str) -> DataFrame:
    """Book the transfer plan and write the stock after it as ``table``, stored under ``root``.

    Units that leave are taken off their lot. Each row of the plan opens a lot at the ward that gets
    them, a copy of the one they come from but for ward and quantities; its id follows on from the
    highest in ``lines``. Booking starts from the landed lines, never from the stock table, so a job
    that is run again writes the same stock and books no transfer twice."""
    spark = lines.sparkSession
    seen = Observation()
    current = current_lots(lines, wide=True).select("record_id", *BOOKED_COLUMNS)
    current = stage(current.observe(seen, F.max(record_number("record_id")).alias("highest")), "booking")
    plan = stage(ward_transfer_plan(current.where(has_all_names())).select("record_id", "to_ward", "units"), "booking-plan")
    highest = seen.get["highest"] or 0
    numbered = stage(dense_index(plan, [F.col("record_id").asc(), F.col("to_ward").asc()], out="_n"), "booking-numbers")

    # A lot that gives units meets one row with their sum, for itself, and one row for each lot that it opens.
    given = numbered.groupBy("record_id").agg(F.sum("units").alias("units"))
    booked = numbered.unionByName(given, allowMissingColumns=True)
    is_new, units = F.col("_n").isNotNull(), F.col("units").cast("int")
    quantity = lambda c: F.when(is_new, units).otherwise(F.col(c) - F.coalesce(units, F.lit(0))).alias(c)
    changed = {"ward": F.when(is_new, F.col("to_ward")).otherwise(F.col("ward")).alias("ward")}
    changed |= {c: quantity(c) for c in ("qty_received", "qty_remaining")}
    value = stock_value_cents("unit_cost_usd", "qty_remaining")
    stock = (
        current.join(sized_broadcast(booked), "record_id", "left")
        .select(
            F.when(is_new, format_record_id(F.col("_n") + F.lit(highest))).otherwise(F.col("record_id")).alias("record_id"),
            F.when(is_new, F.col("record_id")).alias("source_record_id"),
            *[changed.get(c, c) for c in BOOKED_COLUMNS],
            "units",
        )
        .withColumn("waste_value_usd", F.when(F.col("units").isNull(), F.col("waste_value_usd")).otherwise(value))
        .drop("units")
    )
    create_namespaces(spark, [table.rpartition(".")[0]], root)
    table_overwrite(stock, table, f"{root}/{table.replace('.', '/')}")
    return spark.table(table)
