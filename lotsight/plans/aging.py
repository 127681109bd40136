"""Re-aging: expiry fields, waste and KPIs recomputed for any as-of date.

The landed derived fields are frozen at the source's as-of date. These plans recompute them
from ``received_date``, ``shelf_life_days`` and ``expiry_date`` so a report can describe the
stock on any day. Nothing reads the clock; the as-of date is always a parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.expiry import (
    derive_days_until_expiry,
    derive_expiry_date,
    derive_is_expired,
    derive_procurement_month,
    derive_waste_value,
    is_within_risk,
)
from lotsight.functions.money import round_exact, stock_value, sum_money, to_double, whole_cents
from lotsight.functions.predicates import conditional_count
from lotsight.operators.dedup import current_lots
from lotsight.policy import DEFAULT_POLICY, ExpiryPolicy
from lotsight.session import stage


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def recompute_expiry_fields(lines: DataFrame, as_of: dt.date | str = DEFAULT_POLICY.as_of) -> DataFrame:
    """Each current lot's expiry date, days left, expired flag, waste and receipt month,
    recomputed for ``as_of``; the landed derived columns are ignored."""
    as_of = _as_date(as_of)
    cur = current_lots(
        lines.select("record_id", "batch_id", "loaded_at", "received_date", "shelf_life_days", "qty_remaining", "unit_cost_usd")
    )
    expiry = derive_expiry_date("received_date", "shelf_life_days")
    days = derive_days_until_expiry(expiry, as_of)
    return cur.select(
        "record_id",
        expiry.alias("expiry_date"),
        days.alias("days_until_expiry"),
        derive_is_expired(days).alias("is_expired"),
        derive_waste_value(days, "qty_remaining", "unit_cost_usd").alias("waste_value_usd"),
        derive_procurement_month("received_date").alias("procurement_month"),
    )


def shelf_life_policy_check(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Each current lot with its category's shelf-life rule and whether its shelf life lies
    inside it (both ends allowed); null when no rule matches.

    The rule table has one row per category; the planner broadcasts it."""
    cur = current_lots(lines.select("record_id", "batch_id", "loaded_at", "category", "shelf_life_days"))
    joined = cur.join(rules.select("category", "min_days", "max_days"), "category", "left")
    in_policy = F.when(
        F.col("min_days").isNotNull() | F.col("max_days").isNotNull(),
        F.col("shelf_life_days").between(F.col("min_days"), F.col("max_days")),
    )
    return joined.select("record_id", "category", "shelf_life_days", "min_days", "max_days", in_policy.alias("in_policy"))


def rounded_mean_cents(total_cents: str, count: str) -> Column:
    """Mean of whole cents rounded half up (away from zero at .5), computed in integers."""
    s = F.col(total_cents)
    half_up = F.expr(f"(abs({total_cents}) * 2 + {count}) div ({count} * 2)")
    return F.when(s >= 0, half_up).otherwise(-half_up)


def impute_unit_cost(lines: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fill a missing unit cost with the mean known cost of current lots of the same item
    (zero costs included, exact, rounded half up to cents) and recompute waste on the filled
    lots (0 beyond the waste horizon or with unknown days, null with an unknown quantity).
    Lots whose item has no known cost keep a null cost.

    The current lots are staged once for the means and the result. Only lots missing a cost
    meet the per-item means; the others pass through untouched, so the bulk of the lots is
    never shuffled by item (30% of lots are a handful of items)."""
    newest = current_lots(
        lines.select(
            "record_id", "batch_id", "loaded_at", "item_name", "unit_cost_usd", "qty_remaining", "days_until_expiry", "waste_value_usd"
        )
    )
    cur = stage(newest.drop("batch_id", "loaded_at"), "unit-costs")
    missing = F.col("unit_cost_usd").isNull() & F.col("item_name").isNotNull()
    means = (
        cur.where(F.col("unit_cost_usd").isNotNull() & F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.sum(whole_cents("unit_cost_usd")).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select("item_name", (rounded_mean_cents("_s", "_n") / 100).cast("decimal(22,2)").alias("_mean"))
    )
    kept = cur.where(~missing).select(
        "record_id", "item_name", "unit_cost_usd", F.lit(False).alias("cost_imputed"), "waste_value_usd"
    )
    filled = cur.where(missing).join(means, "item_name", "left")
    waste = (
        F.when(F.col("_mean").isNull(), F.col("waste_value_usd"))
        .when(F.col("qty_remaining").isNull(), F.lit(None).cast("double"))
        .when(F.col("days_until_expiry") < policy.waste_horizon, round_exact(F.col("_mean") * F.col("qty_remaining")))
        .otherwise(F.lit(0.0))
    )
    imputed = filled.select(
        "record_id",
        "item_name",
        F.coalesce(F.col("unit_cost_usd"), to_double(F.col("_mean"))).alias("unit_cost_usd"),
        F.col("_mean").isNotNull().alias("cost_imputed"),
        waste.alias("waste_value_usd"),
    )
    return kept.unionByName(imputed)


def weekly_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every seventh day from ``first`` up to ``last`` inclusive."""
    out, d = [], first
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def waste_as_of_series(
    lines: DataFrame,
    first_as_of: dt.date | str = dt.date(2024, 6, 2),
    last_as_of: dt.date | str = DEFAULT_POLICY.as_of,
    policy: ExpiryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Re-age the current lots at every weekly as-of date from ``first_as_of`` to
    ``last_as_of``: lots received by then, expired lots, critical lots and waste (today's
    remaining quantities valued when fewer than 30 days are left).

    Each lot belongs to a contiguous run of as-of weeks for every measure, so it emits at
    most five start/stop events; events are summed per week (map-side combined) and a
    running sum over the weeks, a parameter-bounded series, gives each week's figures.
    No lot is paired with every date."""
    first, last = _as_date(first_as_of), _as_date(last_as_of)
    n = len(weekly_dates(first, last))
    cur = current_lots(
        lines.select("record_id", "batch_id", "loaded_at", "received_date", "expiry_date", "qty_remaining", "unit_cost_usd")
    ).where(F.col("expiry_date").isNotNull())

    def week_from(date_col: Column) -> Column:
        """First week index whose as-of date is on or after ``date_col``."""
        return F.greatest(F.ceil(F.datediff(date_col, F.lit(first)) / 7.0), F.lit(0)).cast("int")

    def week_until(date_col: Column) -> Column:
        """Last week index whose as-of date is on or before ``date_col``."""
        return F.least(F.floor(F.datediff(date_col, F.lit(first)) / 7.0), F.lit(n - 1)).cast("int")

    received, expiry = F.col("received_date"), F.col("expiry_date")
    value = F.coalesce(F.round(stock_value("unit_cost_usd", "qty_remaining"), 2), F.lit(0))
    zero = F.lit(0).cast("decimal(38,2)")

    def event(k: Column, lots: int = 0, expired: int = 0, critical: int = 0, waste: Column | None = None) -> Column:
        return F.struct(
            k.alias("k"),
            F.lit(lots).alias("lots"),
            F.lit(expired).alias("expired"),
            F.lit(critical).alias("critical"),
            (zero if waste is None else waste.cast("decimal(38,2)")).alias("waste"),
        )

    crit_from = week_from(F.greatest(received, F.date_sub(expiry, policy.critical_days)))
    crit_until = week_until(expiry)
    events = F.array(
        event(week_from(received), lots=1),
        event(week_from(F.greatest(received, F.date_add(expiry, 1))), expired=1),
        F.when(crit_from <= crit_until, event(crit_from, critical=1)),
        F.when(crit_from <= crit_until, event(crit_until + 1, critical=-1)),
        event(week_from(F.greatest(received, F.date_sub(expiry, policy.waste_horizon - 1))), waste=value),
    )
    deltas = (
        cur.select(F.explode(events).alias("e"))
        .where(F.col("e").isNotNull() & (F.col("e.k") < n))
        .groupBy(F.col("e.k").alias("k"))
        .agg(
            F.sum("e.lots").alias("lots"),
            F.sum("e.expired").alias("expired"),
            F.sum("e.critical").alias("critical"),
            F.sum("e.waste").alias("waste"),
        )
    )
    spark = lines.sparkSession
    weeks = spark.range(n).select(F.col("id").cast("int").alias("k"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = weeks.join(deltas, "k", "left").na.fill(0, ["lots", "expired", "critical"])
    return series.select(
        F.date_add(F.lit(first), F.col("k") * 7).alias("as_of"),
        F.sum("lots").over(upto).cast("bigint").alias("lots"),
        F.sum("expired").over(upto).cast("bigint").alias("expired_lots"),
        F.sum("critical").over(upto).cast("bigint").alias("critical_lots"),
        to_double(F.coalesce(F.sum("waste").over(upto), zero)).alias("waste_usd"),
    ).orderBy("as_of")


def location_kpis_as_of(fact: DataFrame, as_of: dt.date | str = DEFAULT_POLICY.as_of, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Location KPIs with days, expired flag and waste recomputed for ``as_of`` from the
    expiry date instead of the frozen landed values."""
    as_of = _as_date(as_of)
    days = derive_days_until_expiry("expiry_date", as_of)
    aged = fact.select(
        "hospital_name",
        "ward",
        "qty_remaining",
        days.alias("_days"),
        derive_waste_value(days, "qty_remaining", "unit_cost_usd", policy.waste_horizon).alias("_waste"),
    )
    return aged.groupBy("hospital_name", "ward").agg(
        sum_money("_waste").alias("total_waste_usd"),
        conditional_count(derive_is_expired("_days")).alias("expired_count"),
        conditional_count(is_within_risk("_days", policy)).alias("at_risk_count"),
        F.sum(F.col("qty_remaining").cast("bigint")).alias("total_qty_remaining"),
    )


def expiry_calendar(fact: DataFrame, as_of: dt.date | str = DEFAULT_POLICY.as_of, weeks: int = 8) -> DataFrame:
    """Per hospital and coming week (1..weeks): lots expiring that week and their stock
    value (rounded to cents; null if every value is null)."""
    as_of = _as_date(as_of)
    d = F.datediff(F.col("expiry_date"), F.lit(as_of))
    upcoming = fact.where(F.col("expiry_date").isNotNull() & (d >= 0) & (d < 7 * weeks))
    return upcoming.groupBy(
        "hospital_name", (F.floor(d / 7) + 1).cast("int").alias("week")
    ).agg(
        F.count(F.lit(1)).alias("lots"),
        round_exact(F.sum(stock_value("unit_cost_usd", "qty_remaining"))).alias("stock_value_usd"),
    )


def expiry_value_forecast(fact: DataFrame, as_of: dt.date | str = DEFAULT_POLICY.as_of) -> DataFrame:
    """Per category and week from ``as_of`` on, however far ahead: lots reaching expiry and
    their stock value at today's quantities (rounded to cents; null if every value is null).

    Tells purchasing when stock has to be used up or replaced. The expiry date is recomputed
    from receipt and shelf life, so lots landed without one are counted too."""
    as_of = _as_date(as_of)
    days = F.datediff(derive_expiry_date("received_date", "shelf_life_days"), F.lit(as_of))
    week_start = F.date_add(F.lit(as_of), (F.floor(days / 7) * 7).cast("int"))
    return (
        fact.where(days >= 0)
        .groupBy("category", week_start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("lots"),
            round_exact(F.sum(stock_value("unit_cost_usd", "qty_remaining"))).alias("stock_value_usd"),
        )
    )


__all__ = [
    "recompute_expiry_fields",
    "shelf_life_policy_check",
    "impute_unit_cost",
    "waste_as_of_series",
    "location_kpis_as_of",
    "expiry_calendar",
    "expiry_value_forecast",
    "weekly_dates",
]
