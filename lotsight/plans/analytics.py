"""The analytic questions asked of the fact lots.

Every plan takes fact lots (current lots with all five names, see
``operators.dedup.fact_lots``) and groups on names directly. Sums are exact decimals;
rounded totals are rounded half up to cents; unrounded totals are the exact sum as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.functions.expiry import is_critical
from lotsight.functions.money import exact, sum_money, to_double
from lotsight.functions.predicates import case_label, conditional_count, is_true
from lotsight.operators.ranking import rank_by, running_total, top_k, top_n_per_group
from lotsight.policy import DEFAULT_POLICY, ExpiryPolicy


def record_count(fact: DataFrame) -> DataFrame:
    """Number of fact lots (0 on empty input)."""
    return fact.agg(F.count(F.lit(1)).alias("total_records"))


def records_by_hospital(fact: DataFrame) -> DataFrame:
    """Fact lots per hospital as written (variant spellings are separate), most first."""
    return (
        fact.groupBy("hospital_name")
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.col("total_records").desc(), F.col("hospital_name").asc())
    )


def expiry_status_counts(fact: DataFrame) -> DataFrame:
    """Lots labelled Expired (flag true) or Not Expired (false or null); a label with no lot
    has no row. The label follows the landed flag, not the days."""
    label = case_label(is_true("is_expired"), "Expired", "Not Expired")
    return fact.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("total_count"))


def waste_by_category(fact: DataFrame) -> DataFrame:
    """Waste per category rounded to cents, highest first."""
    return (
        fact.groupBy("category")
        .agg(sum_money("waste_value_usd").alias("total_waste"))
        .orderBy(F.col("total_waste").desc_nulls_last(), F.col("category").asc())
    )


def top_suppliers_by_waste(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` suppliers with the most waste (rounded to cents); ties broken by name."""
    per_supplier = fact.groupBy("supplier_name").agg(sum_money("waste_value_usd").alias("total_waste"))
    return top_k(per_supplier, [F.col("total_waste").desc_nulls_last(), F.col("supplier_name").asc()], k)


def most_critical_hospital(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """The hospital with the most lots 0..critical_days from expiry; no row if there is none."""
    critical = fact.where(is_critical("days_until_expiry", policy))
    per_hospital = critical.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("count_critical_zone_items"))
    return top_k(per_hospital, [F.col("count_critical_zone_items").desc(), F.col("hospital_name").asc()], 1)


def locations_with_waste(fact: DataFrame) -> DataFrame:
    """Hospital-ward locations with positive waste (exact, unrounded) and their expired lots."""
    per_location = fact.groupBy("hospital_name", "ward").agg(
        F.sum(exact("waste_value_usd")).alias("_waste"),
        conditional_count(is_true("is_expired")).alias("expired_count"),
    )
    return (
        per_location.where(F.col("_waste") > 0)
        .select("hospital_name", "ward", to_double(F.col("_waste")).alias("total_waste_usd"), "expired_count")
        .orderBy(F.col("total_waste_usd").desc(), "hospital_name", "ward")
    )


def top_items_per_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """Items with the ``n`` highest distinct waste totals in their category (dense rank, so
    ties can give more rows; zero totals still rank). Ordered by category, then rank."""
    per_item = fact.groupBy("category", "item_name").agg(F.sum(exact("waste_value_usd")).alias("_waste"))
    ranked = top_n_per_group(per_item, ["category"], "_waste", n, out="_rank")
    return ranked.orderBy("category", "_rank", "item_name").select(
        "category", "item_name", to_double(F.col("_waste")).alias("total_waste_usd")
    )


def supplier_waste_rank(fact: DataFrame) -> DataFrame:
    """Every supplier ranked on exact, unrounded waste: equal totals share a rank and the
    next rank skips; a null total ranks last. The ranking is distributed (no single-task
    window over all suppliers)."""
    per_supplier = fact.groupBy("supplier_name").agg(F.sum(exact("waste_value_usd")).alias("_waste"))
    ranked = rank_by(per_supplier, "_waste", out="supplier_rank")
    return ranked.select(
        "supplier_name", to_double(F.col("_waste")).alias("total_waste_value"), "supplier_rank"
    )


def monthly_waste(fact: DataFrame) -> DataFrame:
    """Per procurement month: waste rounded to cents as an exact decimal (``_monthly``)."""
    return fact.groupBy("procurement_month").agg(F.round(F.sum(exact("waste_value_usd")), 2).alias("_monthly"))


def cumulative_monthly_waste(fact: DataFrame) -> DataFrame:
    """Monthly waste by receipt month and the running sum of those rounded totals.

    Months order as text, a null month first; missing months get no row. The running sum is
    a window over the month series, whose length is bounded by the calendar."""
    per_month = monthly_waste(fact)
    order = [F.col("procurement_month").asc_nulls_first()]
    with_total = running_total(per_month, order, "_monthly", "_running")
    return with_total.orderBy(*order).select(
        "procurement_month",
        to_double(F.col("_monthly")).alias("monthly_waste"),
        to_double(F.col("_running")).alias("running_total_waste"),
    )


__all__ = [
    "record_count",
    "records_by_hospital",
    "expiry_status_counts",
    "waste_by_category",
    "top_suppliers_by_waste",
    "most_critical_hospital",
    "locations_with_waste",
    "top_items_per_category",
    "supplier_waste_rank",
    "cumulative_monthly_waste",
]
