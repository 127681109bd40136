"""The cleaned lot table: one spelling for each name, missing costs filled, months and expiry
fields worked out anew."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.expiry import (
    derive_days_until_expiry,
    derive_expiry_date,
    derive_is_expired,
    derive_procurement_month,
    derive_waste_value,
)
from lotsight.functions.money import whole_cents
from lotsight.operators.dedup import current_lots
from lotsight.operators.star import sized_broadcast
from lotsight.plans.aging import rounded_mean_cents
from lotsight.plans.quality import lower_letters, stripped
from lotsight.policy import DEFAULT_POLICY
from lotsight.schemas import LOT_SCHEMA, NAME_COLUMNS
from lotsight.session import stage


def replaced_spellings(current: DataFrame) -> DataFrame:
    """Every written name that cleaning changes: column_name, spelling, cleaned_name.

    Outer white space goes, and an empty name becomes null. Of names that then differ only by
    case, all take the spelling that most lots have (ties: the first by code point). Lots are
    counted per spelling first, so the windows see spellings, not lots."""
    names = current.select(*NAME_COLUMNS).unpivot([], list(NAME_COLUMNS), "column_name", "spelling")
    spellings = (
        names.where("spelling is not null")
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("_lots"))
        .withColumn("_bare", F.nullif(stripped(F.col("spelling")), F.lit("")))
    )
    alike = Window.partitionBy("column_name", lower_letters(F.col("_bare"))).orderBy(F.col("_total").desc(), "_bare")
    return (
        spellings.withColumn("_total", F.sum("_lots").over(Window.partitionBy("column_name", "_bare")))
        .withColumn("cleaned_name", F.first("_bare").over(alike))
        .where(~F.col("spelling").eqNullSafe(F.col("cleaned_name")))
        .select("column_name", "spelling", "cleaned_name")
    )


def _with_clean_names(current: DataFrame, replaced: DataFrame) -> DataFrame:
    """Replace the listed spellings; few names are, so the lists are mostly small enough to be
    broadcast, which their measured size decides."""

    def clean(lots: DataFrame, column: str) -> DataFrame:
        listed = replaced.where(F.col("column_name") == column).select(
            F.col("spelling").alias(column), "cleaned_name", F.lit(True).alias("_listed")
        )
        name = F.when(F.col("_listed"), F.col("cleaned_name")).otherwise(F.col(column))
        return lots.join(sized_broadcast(listed), column, "left").withColumn(column, name).drop("cleaned_name", "_listed")

    return reduce(clean, NAME_COLUMNS, current)


def _with_known_costs(lots: DataFrame) -> DataFrame:
    """Fill missing unit costs with the mean known cost of the item, rounded half up to cents.
    Only lots without a cost meet the means."""
    missing = F.col("unit_cost_usd").isNull() & F.col("item_name").isNotNull()
    means = (
        lots.where("unit_cost_usd is not null and item_name is not null")
        .groupBy("item_name")
        .agg(F.sum(whole_cents("unit_cost_usd")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select("item_name", (rounded_mean_cents("_s", "_n") / 100).alias("_mean"))
    )
    filled = lots.where(missing).join(means, "item_name", "left").withColumn("unit_cost_usd", F.col("_mean")).drop("_mean")
    return lots.where(~missing).unionByName(filled)


def cleaned_lot_build(lines: DataFrame, out: str, as_of: dt.date = DEFAULT_POLICY.as_of) -> DataFrame:
    """Write the cleaned current lots to ``<out>/lots`` and every replaced spelling to
    ``<out>/spellings``; returns the lots as stored.

    Expiry date, days left, expired flag, month and waste follow from receipt, shelf life,
    quantity and cost; the landed values of these columns are ignored."""
    spark = lines.sparkSession
    current = stage(current_lots(lines, wide=True).drop("batch_id", "loaded_at"), "cleaning")
    replaced_spellings(current).write.parquet(f"{out}/spellings")
    named = stage(_with_clean_names(current, spark.read.parquet(f"{out}/spellings")), "cleaning-names")
    days = F.col("days_until_expiry")
    cleaned = (
        _with_known_costs(named)
        .withColumn("expiry_date", derive_expiry_date("received_date", "shelf_life_days"))
        .withColumn("days_until_expiry", derive_days_until_expiry("expiry_date", as_of))
        .withColumn("is_expired", derive_is_expired(days))
        .withColumn("procurement_month", derive_procurement_month("received_date"))
        .withColumn("waste_value_usd", derive_waste_value(days, "qty_remaining", "unit_cost_usd"))
    )
    columns = [c for c in LOT_SCHEMA.fieldNames() if c not in ("batch_id", "loaded_at")]
    cleaned.select(*columns).write.parquet(f"{out}/lots")
    return spark.read.parquet(f"{out}/lots")
