"""How waste and stock developed: level changes of suppliers, how long lots last, receipt months at
equal age, waste from refresh to refresh, and order sizes that would have been enough.

Windows here run along months, weeks, ages or quantities of one group, after its lots were summed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.money import exact, ratio, round_exact, stock_value, whole_cents
from lotsight.operators.dedup import first_per_key, newest_first
from lotsight.policy import DEFAULT_POLICY
from lotsight.session import stage

WEEK_MICROS = 7 * 86_400_000_000
REFRESH_ORIGIN = dt.datetime(1970, 1, 4, 4, 30, tzinfo=dt.timezone.utc)
"""A refresh, Sunday at 04:30 UTC; the others are whole weeks away."""


def _whole(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def supplier_change_points(fact: DataFrame) -> DataFrame:
    """The receipt month from which each supplier's monthly waste has another level: the split of
    its months into earlier and later ones with the least squared distance from the means.

    With sums s and t of n earlier and m later months, a split explains (m s - n t)^2 / (n m) of the
    squared distance, but for a factor that all splits share. So sums over the months before a split
    are enough, and whole cents keep the comparison exact. Suppliers whose months are all equal have
    no row."""
    month = F.trunc("received_date", "month")
    monthly = fact.groupBy("supplier_name", month.alias("month")).agg(
        F.sum(F.coalesce(whole_cents("waste_value_usd"), F.lit(0))).alias("cents")
    )
    monthly = stage(monthly, "supplier-months")
    every_month = F.explode(F.expr("sequence(min(month), max(month), interval 1 month)"))
    calendar = monthly.groupBy("supplier_name").agg(every_month.alias("month"))
    series = calendar.join(monthly, ["supplier_name", "month"], "left").withColumn("cents", _whole(F.coalesce("cents", F.lit(0))))
    before = Window.partitionBy("supplier_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("supplier_name")
    sums = (
        series.withColumn("n", F.count(F.lit(1)).over(before))
        .withColumn("m", F.count(F.lit(1)).over(whole) - F.col("n"))
        .withColumn("s", _whole(F.sum("cents").over(before)))
        .withColumn("t", _whole(F.sum("cents").over(whole)) - F.coalesce("s", _whole(F.lit(0))))
        .withColumn("squares", F.sum(F.col("cents") * F.col("cents")).over(whole))
    )
    apart = _whole(F.col("m") * F.col("s") - F.col("n") * F.col("t"))
    split = F.struct("month", "n", "m", "s", "t", "squares", (apart * apart).alias("gain"), _whole(F.col("n") * F.col("m")).alias("size"))
    better = lambda best, new: new["gain"] * best["size"] > best["gain"] * new["size"]
    splits = sums.where("n > 0").groupBy("supplier_name").agg(F.array_sort(F.collect_list(split)).alias("splits"))
    chosen = F.reduce("splits", F.get("splits", F.lit(0)), lambda best, new: F.when(better(best, new), new).otherwise(best))
    best = splits.select("supplier_name", chosen.alias("b")).select("supplier_name", "b.*").withColumn("all", F.col("s") + F.col("t"))
    spread = (F.col("n") + F.col("m")) * F.col("squares") - F.col("all") * F.col("all")
    mean = lambda total, months: F.col(total).cast("double") / F.col(months) / 100
    return best.where(spread > 0).select(
        "supplier_name",
        F.date_format("month", "yyyy-MM").alias("change_month"),
        mean("s", "n").alias("mean_before_usd"),
        mean("t", "m").alias("mean_after_usd"),
        (F.col("gain").cast("double") / F.col("size").cast("double") / spread.cast("double")).alias("explained"),
    )


def item_use_survival(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per category, the share of lots still in stock at each age at which one was used up.

    Lots not used up yet count as at risk up to the age at which an extract last showed them (the
    product-limit estimate), so they neither count as used nor drop out. An extract's date gives a
    line's age. Lines with an unknown or negative quantity, or of an unknown file, tell nothing."""
    cut = batches.groupBy("batch_id").agg(F.max("extract_date").alias("extract_date"))
    age = F.greatest(F.datediff("extract_date", "received_date"), F.lit(0))
    columns = ["record_id", "batch_id", "loaded_at", "received_date", "category", "qty_remaining"]
    seen = lines.select(*columns).where("qty_remaining >= 0").join(cut, "batch_id").withColumn("age", age).where("age is not null")
    lot = Window.partitionBy("record_id")
    used_up = F.min(F.when(F.col("qty_remaining") == 0, F.col("age"))).over(lot)
    ages = seen.withColumn("used_up", used_up).withColumn("last_seen", F.max("age").over(lot))
    lots = first_per_key(ages, ["record_id"], newest_first())
    per_age = lots.groupBy("category", F.coalesce("used_up", "last_seen").alias("age_days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count("used_up").alias("used_up")
    )
    older = Window.partitionBy("category").orderBy(F.desc("age_days")).rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.partitionBy("category").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_age.withColumn("at_risk", F.sum("_ended").over(older))
        .where("used_up > 0")
        .withColumn("in_stock_share", F.product(1 - F.col("used_up") / F.col("at_risk")).over(younger))
        .select("category", "age_days", "at_risk", "used_up", "in_stock_share")
    )


def receipt_cohort_waste(fact: DataFrame, step: int = 30, as_of: dt.date = DEFAULT_POLICY.as_of) -> DataFrame:
    """Per receipt month and age in steps of ``step`` days, the share of the received value that had
    expired unused by then. A month has a row for an age once all its lots have reached it.

    Lots are summed per month and the first age by which they have expired, then added up over the
    ages."""
    expired_by = F.greatest((F.floor(F.col("shelf_life_days") / step) + 1) * step, F.lit(step)).cast("int")
    left = F.when(F.col("qty_remaining") > 0, stock_value("unit_cost_usd", "qty_remaining"))
    sums = fact.groupBy(F.trunc("received_date", "month").alias("month"), expired_by.alias("age_days")).agg(
        F.count(F.lit(1)).alias("lots"), F.sum(stock_value("unit_cost_usd", "qty_received")).alias("received"), F.sum(left).alias("expired")
    )
    months = sums.groupBy("month").agg(
        F.sum("lots").alias("lots"),
        F.coalesce(round_exact(F.sum("received")), F.lit(0.0)).alias("received_usd"),
        F.collect_list(F.struct("age_days", "expired")).alias("by_age"),
    )
    oldest = F.datediff(F.lit(as_of), F.last_day("month"))
    ages = months.where(oldest >= step).withColumn("age_days", F.explode(F.sequence(F.lit(step), oldest, F.lit(step))))
    up_to = F.filter("by_age", lambda x: (x["age_days"] <= F.col("age_days")) & x["expired"].isNotNull())
    total = F.reduce(up_to, F.lit(0).cast("decimal(38,6)"), lambda a, x: (a + x["expired"]).cast("decimal(38,6)"))
    return ages.withColumn("expired_usd", round_exact(total)).select(
        F.date_format("month", "yyyy-MM").alias("received_month"),
        "age_days",
        "lots",
        "received_usd",
        "expired_usd",
        ratio(F.col("expired_usd"), F.col("received_usd"), 100.0).alias("expired_pct"),
    )


def weekly_waste_bridge(lines: DataFrame) -> DataFrame:
    """How known waste moved from one weekly refresh to the next: lots landed since, lots corrected
    since, and the new total.

    Of a lot's lines between two refreshes only the last is ever known to one, so a lot has one row
    for each week in which it landed, and the row before it holds what was known until then."""
    origin = int(REFRESH_ORIGIN.timestamp()) * 1_000_000
    week = F.ceil((F.unix_micros("loaded_at") - F.lit(origin)) / F.lit(WEEK_MICROS))
    waste = F.coalesce(exact("waste_value_usd"), exact(F.lit(0)))
    landed = lines.select("record_id", "batch_id", "loaded_at", week.alias("week"), waste.alias("waste"))
    known = first_per_key(landed, ["record_id", "week"], newest_first())
    earlier = F.lag("waste").over(Window.partitionBy("record_id").orderBy("week"))
    steps = known.withColumn("change", F.col("waste") - earlier)
    new, corrected = F.col("change").isNull(), F.col("change") != 0
    weekly = steps.groupBy("week").agg(
        F.count_if(new).alias("new_lots"),
        F.sum(F.when(new, F.col("waste"))).alias("new"),
        F.count_if(corrected).alias("corrected_lots"),
        F.sum("change").alias("corrected"),
    )
    weekly = stage(weekly, "waste-weeks")
    calendar = weekly.agg(F.explode(F.expr("sequence(min(week), max(week))")).alias("week"))
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(weekly, "week", "left").fillna(0)
    added = filled.withColumn("added", F.col("new") + F.col("corrected")).withColumn("closing", F.sum("added").over(so_far))
    return added.select(
        F.date_add(F.lit(REFRESH_ORIGIN.date()), (F.col("week") * 7).cast("int")).alias("refresh_date"),
        round_exact(F.col("closing") - F.col("added")).alias("opening_usd"),
        "new_lots",
        round_exact(F.col("new")).alias("new_usd"),
        "corrected_lots",
        round_exact(F.col("corrected")).alias("corrected_usd"),
        round_exact(F.col("closing")).alias("closing_usd"),
    )


def order_quantity_review(fact: DataFrame, service_percent: int = 90) -> DataFrame:
    """Per hospital and item, the order size that would have been enough for ``service_percent`` of
    its expired lots, and what orders cut to it would have saved and missed.

    Lots are counted per quantity used, so the window that finds the size sees quantities."""
    item = ["hospital_name", "item_name"]
    columns = [*item, "qty_received", "qty_remaining", "unit_cost_usd", (F.col("qty_received") - F.col("qty_remaining")).alias("used")]
    finished = fact.where(F.col("is_expired") & F.col("qty_remaining").between(0, F.col("qty_received"))).select(*columns)
    finished = stage(finished, "finished-lots")
    so_far = Window.partitionBy(*item).orderBy("used").rowsBetween(Window.unboundedPreceding, 0)
    enough = (
        finished.groupBy(*item, "used")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("served", F.sum("n").over(so_far))
        .withColumn("all", F.sum("n").over(Window.partitionBy(*item)))
        .where(F.col("served") * 100 >= F.col("all") * service_percent)
        .groupBy(*item)
        .agg(F.min("used").alias("enough_qty"))
    )
    saved = F.greatest(F.least(F.col("qty_remaining"), F.col("qty_received") - F.col("enough_qty")), F.lit(0))
    return (
        finished.join(enough, item)
        .withColumn("saved", saved)
        .groupBy(*item)
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.first("enough_qty").alias("enough_qty"),
            F.sum("saved").alias("units_saved"),
            F.coalesce(round_exact(F.sum(stock_value("unit_cost_usd", "saved"))), F.lit(0.0)).alias("saved_usd"),
            F.sum(F.greatest(F.col("used") - F.col("enough_qty"), F.lit(0))).alias("units_short"),
        )
    )
