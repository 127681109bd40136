"""Stock reports for purchasing and the wards: prices paid against the catalog, where critical
stock is used most, newer stock used before older, what will expire unused, and every lot's
versions over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.expiry import derive_days_until_expiry, derive_expiry_date
from lotsight.functions.money import ratio, stock_value, stock_value_cents, to_double, whole_cents
from lotsight.operators.dedup import current_lots, first_per_key
from lotsight.policy import DEFAULT_POLICY
from lotsight.schemas import LOT_SCHEMA
from lotsight.session import stage


def supplier_price_variance(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per supplier (null is its own row), what its current lots cost and what they would have
    cost at the newest catalog prices. Lots without a cost or a list price are only counted.

    Lots are summed per supplier and item first, so few rows meet the catalog."""
    newest = [F.col("updated_at").desc(), F.col("item_id").desc()]
    prices = first_per_key(catalog.where("item_name is not null"), ["item_name"], newest).select("item_name", "list_price_usd")
    lots = current_lots(
        lines.select("record_id", "batch_id", "loaded_at", "supplier_name", "item_name", "unit_cost_usd", "qty_received")
    )
    has_cost = F.col("unit_cost_usd").isNotNull()
    per_item = lots.groupBy("supplier_name", "item_name").agg(
        F.count(F.lit(1)).alias("_lots"),
        F.count("unit_cost_usd").alias("_with_cost"),
        F.sum(stock_value("unit_cost_usd", "qty_received")).alias("_paid"),
        F.sum(F.when(has_cost, F.col("qty_received").cast("bigint"))).alias("_units"),
    )
    listed = F.col("list_price_usd").isNotNull()
    totals = (
        per_item.join(prices, "item_name", "left")
        .groupBy("supplier_name")
        .agg(
            F.sum("_lots").alias("lots"),
            F.sum(F.col("_lots") - F.when(listed, F.col("_with_cost")).otherwise(0)).alias("unpriced_lots"),
            F.round(F.sum(F.when(listed, F.col("_paid"))), 2).alias("_paid"),
            F.sum((whole_cents("list_price_usd") * F.col("_units")).cast("decimal(20,0)")).alias("_cents"),
        )
        .withColumn("_list", (F.col("_cents") / 100).cast("decimal(32,2)"))
    )
    return totals.select(
        "supplier_name",
        "lots",
        "unpriced_lots",
        to_double(F.col("_paid")).alias("paid_usd"),
        to_double(F.col("_list")).alias("list_usd"),
        ratio(F.col("_paid") - F.col("_list"), F.col("_list"), 100.0).alias("variance_pct"),
    )


def units_used() -> Column:
    """Units of a lot that were used; 0 if the quantity left is unknown or can't be right."""
    plausible = F.col("qty_remaining").between(0, F.col("qty_received"))
    return F.when(plausible, F.col("qty_received") - F.col("qty_remaining")).otherwise(0).cast("bigint")


def critical_stock_redistribution(fact: DataFrame, horizon: int = DEFAULT_POLICY.critical_days) -> DataFrame:
    """For every lot with stock left and 0..horizon days to expiry, the ward of its hospital that
    has used most units of the item; the lot's own ward if it has used as many.

    Use is summed per hospital, item and ward, so the window that finds the best ward sees one
    row per ward. The fact is staged once for the use and the lots."""
    columns = ["record_id", "hospital_name", "ward", "item_name", "days_until_expiry", "qty_remaining", "qty_received"]
    lots = stage(fact.select(*columns), "redistribution")
    place = ["hospital_name", "item_name", "ward"]
    use = lots.groupBy(*place).agg(F.sum(units_used()).alias("_used"))
    best = Window.partitionBy("hospital_name", "item_name").orderBy(F.col("_used").desc(), "ward")
    ranked = use.withColumn("_best", F.first(F.struct("ward", "_used")).over(best))
    critical = lots.where(F.col("days_until_expiry").between(0, horizon) & (F.col("qty_remaining") > 0))
    target = F.when(F.col("_used") == F.col("_best._used"), F.col("ward")).otherwise(F.col("_best.ward"))
    return critical.join(ranked, place).select(
        *columns[:-1], target.alias("target_ward"), F.col("_best._used").alias("target_units_used")
    )


def fifo_breaches(fact: DataFrame) -> DataFrame:
    """Expired lots with stock left although the ward used newer lots of the item that came
    before the expiry: how many such lots, and how many of their units.

    Use is summed per ward, item and day of receipt and added up over the days. The newer lots
    are then the difference between a lot's expiry and its receipt, so no lot meets another and
    a ward's busiest item is a series of days."""
    place = ["hospital_name", "ward", "item_name"]
    columns = ["record_id", *place, "received_date", "shelf_life_days", "is_expired", "qty_received", "qty_remaining", "waste_value_usd"]
    lots = stage(fact.select(*columns), "fifo")
    expiry = derive_expiry_date("received_date", "shelf_life_days")
    left = lots.where(F.col("is_expired") & (F.col("qty_remaining") > 0)).withColumn("_expiry", expiry)
    used = lots.where(units_used() > 0).select(*place, F.col("received_date").alias("_day"), F.lit(1).alias("_lot"), units_used().alias("_units"))
    asked = left.select(*place, F.explode(F.array("received_date", "_expiry")).alias("_day"), F.lit(0).alias("_lot"), F.lit(0).cast("bigint").alias("_units"))
    days = used.unionByName(asked).groupBy(*place, "_day").agg(F.sum("_lot").alias("_lot"), F.sum("_units").alias("_units"))
    so_far = Window.partitionBy(*place).orderBy("_day")
    series = days.select(*place, "_day", F.struct(F.sum("_lot").over(so_far).alias("lots"), F.sum("_units").over(so_far).alias("units")).alias("_sum"))
    at = lambda day, name: series.withColumnsRenamed({"_day": day, "_sum": name})
    both = left.join(at("received_date", "_before"), [*place, "received_date"]).join(at("_expiry", "_after"), [*place, "_expiry"])
    newer = F.col("_after.lots") - F.col("_before.lots")
    return both.where(newer > 0).select(
        "record_id", *place, "received_date", "qty_remaining", "waste_value_usd",
        newer.alias("newer_lots_used"), (F.col("_after.units") - F.col("_before.units")).alias("newer_units_used"),
    )


def unused_stock_forecast(fact: DataFrame, as_of: dt.date = DEFAULT_POLICY.as_of) -> DataFrame:
    """How much of every unexpired lot will expire unused if its ward goes on using the item as
    fast as it has since the first receipt, and what that is worth.

    A ward uses the lot that expires first. Up to a lot's expiry it can use no more than its
    daily rate times the days left, so the units used by then are the smallest of: that bound,
    and every earlier bound plus all stock after it. This is worked out per day of expiry, then
    for the lots of a day, so a ward's busiest item spreads over its days."""
    place = ["hospital_name", "ward", "item_name"]
    days_left = derive_days_until_expiry(derive_expiry_date("received_date", "shelf_life_days"), as_of)
    columns = ["record_id", *place, "received_date", "qty_received", "qty_remaining", "unit_cost_usd"]
    lots = stage(fact.select(*columns, days_left.alias("days_left")), "unused-stock")
    observed = F.greatest(F.datediff(F.lit(as_of), F.min("received_date")), F.lit(1))
    use = lots.groupBy(*place).agg(F.sum(units_used()).alias("_used"), observed.alias("_observed"))
    stock = lots.where((F.col("days_left") >= 0) & (F.col("qty_remaining") > 0))
    per_day = stock.groupBy(*place, "days_left").agg(F.sum("qty_remaining").alias("_stock")).join(use, place)
    so_far = Window.partitionBy(*place).orderBy("days_left")
    bounded = (
        per_day.withColumn("_most", F.expr("_used * days_left div _observed"))
        .withColumn("_all", F.sum("_stock").over(so_far))
        .withColumn("_gone", F.col("_all") + F.least(F.lit(0), F.min(F.col("_most") - F.col("_all")).over(so_far)))
        .withColumn("_gone_before", F.lag("_gone", 1, 0).over(so_far))
        .select(*place, "days_left", (F.col("_gone") - F.col("_gone_before")).alias("_to_use"))
    )
    in_day = Window.partitionBy(*place, "days_left").orderBy("record_id").rowsBetween(Window.unboundedPreceding, 0)
    unused = F.least(F.greatest(F.sum("qty_remaining").over(in_day) - F.col("_to_use"), F.lit(0)), F.col("qty_remaining"))
    return (
        stock.join(bounded, [*place, "days_left"])
        .withColumn("expected_unused", unused.cast("bigint"))
        .select(
            "record_id", "days_left", "qty_remaining", "expected_unused",
            stock_value_cents("unit_cost_usd", "expected_unused").alias("expected_waste_usd"),
        )
    )


def lot_version_history(lines: DataFrame) -> DataFrame:
    """Every version of each lot with the time from which and until which it was current.

    A line starts a version if it differs from the line landed before it in anything but its
    file and landing time, so a file delivered again starts none. Of lines landed at the same
    time the one of the highest batch counts. All windows share one shuffle by lot."""
    content = [c for c in LOT_SCHEMA.fieldNames() if c not in ("record_id", "batch_id", "loaded_at")]
    by_landing = Window.partitionBy("record_id").orderBy("loaded_at", "batch_id")
    by_time = Window.partitionBy("record_id").orderBy("loaded_at")
    superseded = F.lead("loaded_at").over(by_landing).eqNullSafe(F.col("loaded_at"))
    landed = lines.withColumn("_superseded", superseded).where(~F.col("_superseded"))
    same = F.lag(F.struct(*content)).over(by_time).eqNullSafe(F.struct(*content))
    starts = landed.withColumn("_same", same).where(~F.col("_same"))
    return starts.select(
        "record_id",
        F.row_number().over(by_time).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_time).alias("valid_to"),
        *content,
    )
