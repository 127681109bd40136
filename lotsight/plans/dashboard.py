"""Dashboard reports: executive figures, trends, shares, rankings and heatmap anchors.

Reports built "over the Gold rows" sum the Gold tables' rounded totals, as a dashboard
reading those tables would: per-location totals for hospital and ward views, and
per-supplier-item totals for supplier and category views. Grand totals used for shares and
indexes are scalar subqueries (computed once, used as a value), never cross joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.expiry import derive_procurement_month, is_critical, is_within_risk, risk_band, utc_date
from lotsight.functions.money import exact, ratio, round_exact, stock_value, sum_money, to_double
from lotsight.functions.predicates import conditional_count, is_true
from lotsight.operators.dedup import fact_lots, first_landings, has_all_names, split_repeated
from lotsight.operators.ranking import dense_index, top_k
from lotsight.plans import analytics, gold
from lotsight.plans.gold import expired_stock_value_usd
from lotsight.policy import DEFAULT_POLICY, ExpiryPolicy
from lotsight.schemas import NAME_COLUMNS
from lotsight.session import checkpoint_root, stage


def _cents_sum(col: str) -> Column:
    """Exact sum of a money column, rounded half up to cents, kept as a decimal."""
    return F.round(F.sum(exact(col)), 2)


def location_totals(fact: DataFrame) -> DataFrame:
    """Per hospital and ward: waste rounded to cents as a decimal ``_w`` (a Gold location row)."""
    return fact.groupBy("hospital_name", "ward").agg(_cents_sum("waste_value_usd").alias("_w"))


def supplier_item_totals(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per supplier, item and category: rounded waste ``_w`` and expired / critical lots."""
    return fact.groupBy("supplier_name", "item_name", "category").agg(
        _cents_sum("waste_value_usd").alias("_w"),
        conditional_count(is_true("is_expired")).alias("_expired"),
        conditional_count(is_critical("days_until_expiry", policy)).alias("_critical"),
    )


def _top_one(df: DataFrame, name: str, measure: str) -> DataFrame:
    return top_k(df, [F.col(measure).desc_nulls_last(), F.col(name).asc()], 1)


def highest_risk_supplier(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """The supplier with the most waste (sum of its rounded supplier-item totals), with its
    expired and critical lot counts. Ties by name; no row on empty input."""
    per_supplier = supplier_item_totals(fact, policy).groupBy("supplier_name").agg(
        F.sum("_w").alias("_w"),
        F.sum("_expired").alias("expired_count"),
        F.sum("_critical").alias("critical_zone_count"),
    )
    return _top_one(per_supplier, "supplier_name", "_w").select(
        "supplier_name", to_double(F.col("_w")).alias("total_waste_usd"), "expired_count", "critical_zone_count"
    )


def category_waste_share(fact: DataFrame) -> DataFrame:
    """Each category's waste (sum of its rounded supplier-item totals) and its percentage of
    all waste; shares are null when the grand total is 0 or null."""
    per_category = supplier_item_totals(fact).groupBy("category").agg(F.sum("_w").alias("_w"))
    grand = per_category.agg(F.sum("_w")).scalar()
    return per_category.select(
        "category", to_double(F.col("_w")).alias("total_waste_usd"), ratio(F.col("_w"), grand, 100.0).alias("share_pct")
    )


def supplier_waste_index(fact: DataFrame) -> DataFrame:
    """Each supplier's waste over the mean waste per supplier; 1.0 is average."""
    per_supplier = supplier_item_totals(fact).groupBy("supplier_name").agg(F.sum("_w").alias("_w"))
    mean = per_supplier.agg(to_double(F.sum("_w")) / F.count("_w")).scalar()
    return per_supplier.select(
        "supplier_name", to_double(F.col("_w")).alias("total_waste_usd"), ratio(F.col("_w"), mean).alias("waste_index")
    )


def critical_expiry_watchlist(fact: DataFrame, horizon: int = DEFAULT_POLICY.critical_days) -> DataFrame:
    """Every lot 0..horizon days from expiry with its location, item and stock value,
    soonest first."""
    return (
        fact.where(F.col("days_until_expiry").between(0, horizon))
        .select(
            "record_id",
            "hospital_name",
            "ward",
            "supplier_name",
            "category",
            "item_name",
            "expiry_date",
            "days_until_expiry",
            "qty_remaining",
            "unit_cost_usd",
            round_exact(stock_value("unit_cost_usd", "qty_remaining")).alias("stock_value_usd"),
        )
        .orderBy("days_until_expiry", "record_id")
    )


def executive_kpis(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row: total waste, expired stock value, critical (0..10) and at-risk (0..30) lots."""
    days = F.col("days_until_expiry")
    return fact.agg(
        sum_money("waste_value_usd").alias("total_waste_usd"),
        expired_stock_value_usd().alias("expired_stock_value_usd"),
        conditional_count(is_critical(days, policy)).alias("critical_count"),
        conditional_count(is_within_risk(days, policy)).alias("at_risk_count"),
    )


MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def monthly_waste_trend(fact: DataFrame, base_month: str = "2024-08") -> DataFrame:
    """Monthly waste (months written ``yyyy-MM`` only, ascending) with percent change from
    the previous month present and from ``base_month``. The lag runs over the month
    series, which the calendar bounds."""
    per_month = (
        fact.where(F.col("procurement_month").rlike(MONTH_PATTERN))
        .groupBy("procurement_month")
        .agg(_cents_sum("waste_value_usd").alias("_w"))
    )
    base = per_month.where(F.col("procurement_month") == base_month).agg(F.max("_w")).scalar()
    prev = F.lag("_w").over(Window.orderBy("procurement_month"))
    return (
        per_month.withColumn("_p", prev)
        .select(
            "procurement_month",
            to_double(F.col("_w")).alias("total_waste_value_usd"),
            ratio(F.col("_w") - F.col("_p"), F.col("_p"), 100.0).alias("pct_change_prev"),
            ratio(F.col("_w") - base, base, 100.0).alias("pct_change_base"),
        )
        .orderBy("procurement_month")
    )


def waste_vs_inventory(fact: DataFrame) -> DataFrame:
    """Per receipt month: waste, summed unit cost (the Gold inventory figure), true remaining
    stock value, and waste as a percentage of stock value."""
    per_month = fact.groupBy("procurement_month").agg(
        F.sum(exact("waste_value_usd")).alias("_w"),
        F.sum(exact("unit_cost_usd")).alias("_c"),
        F.sum(stock_value("unit_cost_usd", "qty_remaining")).alias("_s"),
    )
    return per_month.select(
        "procurement_month",
        round_exact(F.col("_w")).alias("total_waste_value_usd"),
        round_exact(F.col("_c")).alias("total_inventory_value_usd"),
        round_exact(F.col("_s")).alias("stock_value_usd"),
        ratio(F.col("_w"), F.col("_s"), 100.0).alias("waste_share_pct"),
    )


def risk_distribution(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Count and share of lots per band of days left (not the landed flag)."""
    per_band = fact.groupBy(risk_band("days_until_expiry", policy).alias("band")).agg(F.count(F.lit(1)).alias("lots"))
    total = per_band.agg(F.sum("lots")).scalar()
    return per_band.select("band", "lots", ratio(F.col("lots"), total, 100.0).alias("share_pct"))


def top_waste_hospital(fact: DataFrame) -> DataFrame:
    """The hospital with the most waste over all its wards (sum of rounded location totals)."""
    per_hospital = location_totals(fact).groupBy("hospital_name").agg(F.sum("_w").alias("_w"))
    return _top_one(per_hospital, "hospital_name", "_w").select(
        "hospital_name", to_double(F.col("_w")).alias("total_waste_usd")
    )


def highest_risk_ward(fact: DataFrame, measure: str = "waste") -> DataFrame:
    """The ward type with the most waste over all hospitals. ``measure`` may also be
    ``expired`` (expired lots) or ``at_risk`` (lots 0..30 days out)."""
    if measure == "waste":
        per_ward = location_totals(fact).groupBy("ward").agg(F.sum("_w").alias("_w"))
        return _top_one(per_ward, "ward", "_w").select("ward", to_double(F.col("_w")).alias("total_waste_usd"))
    cond = is_true("is_expired") if measure == "expired" else is_within_risk("days_until_expiry")
    per_ward = fact.groupBy("ward").agg(conditional_count(cond).alias(f"{measure}_count"))
    return _top_one(per_ward, "ward", f"{measure}_count")


def worst_ward_hospitals(fact: DataFrame) -> DataFrame:
    """Hospital of every location whose rounded waste equals the highest location waste;
    ties all kept. This finds the hospital with the single worst ward."""
    locations = location_totals(fact)
    top = locations.agg(F.max("_w")).scalar()
    return locations.where(F.col("_w") == top).select("hospital_name")


def location_count(fact: DataFrame) -> DataFrame:
    """Number of hospital-ward locations and of distinct hospitals among them. Two grouped
    passes (locations, then hospitals) instead of a distinct count."""
    per_hospital = fact.select("hospital_name", "ward").distinct().groupBy("hospital_name").agg(
        F.count(F.lit(1)).alias("_wards")
    )
    return per_hospital.agg(
        F.coalesce(F.sum("_wards"), F.lit(0)).cast("bigint").alias("location_count"),
        F.count(F.lit(1)).alias("hospital_count"),
    )


def location_waste_scale(fact: DataFrame) -> DataFrame:
    """Minimum, exact median and maximum of the rounded location totals: the anchors of the
    hospital-ward heatmap colour scale. Locations without a total are left out.

    The totals are sorted and numbered over many tasks, and the median is the mean of the one
    or two in the middle, taken over whole cents, so it is exact before the final division."""
    cents = location_totals(fact).select((F.col("_w") * 100).cast("bigint").alias("_cents")).where("_cents is not null")
    numbered = dense_index(cents, [F.col("_cents").asc()], out="_n")
    last = numbered.agg(F.max("_n")).scalar()
    # Of n values the middle ones have numbers from n / 2 to n / 2 + 1: one or two of them.
    placed = numbered.withColumn("_middle", (F.col("_n") * 2 - last).between(0, 2))
    return placed.agg(
        (F.min("_cents") / 100).alias("min_val"),
        (F.avg(F.when(F.col("_middle"), F.col("_cents"))) / 100).alias("mid_val"),
        (F.max("_cents") / 100).alias("max_val"),
    )


def approx_location_waste_scale(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Heatmap anchors for very many locations: exact min and max, approximate median (a
    location total within about 1/accuracy of the middle rank), from mergeable sketches."""
    locations = location_totals(fact).select(to_double(F.col("_w")).alias("_v"))
    return locations.agg(
        F.min("_v").alias("min_val"),
        F.percentile_approx("_v", 0.5, accuracy).alias("mid_val"),
        F.max("_v").alias("max_val"),
    )


def approx_waste_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category, over lots with waste above 0: their count and approximate 50th, 90th and
    99th percentiles of lot waste. Quantile sketches merge map-side, so a category holding a
    third of all lots costs no more than any other."""
    wasted = fact.where(F.col("waste_value_usd") > 0)
    q = F.percentile_approx("waste_value_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        wasted.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lots"), q.alias("_q"))
        .select("category", "lots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def hospital_month_waste(fact: DataFrame) -> DataFrame:
    """Lots, expired lots and rounded waste per hospital and receipt month."""
    return fact.groupBy("hospital_name", "procurement_month").agg(
        F.count(F.lit(1)).alias("lots"),
        conditional_count(is_true("is_expired")).alias("expired_count"),
        sum_money("waste_value_usd").alias("total_waste_usd"),
    )


def waste_total_reconciliation(fact: DataFrame) -> DataFrame:
    """Total waste as five reports see it, and whether each agrees with the monthly Gold
    table to the cent.

    The reports themselves are run and their waste columns summed, so an error in any of them
    shows. They share one staged copy of the fact; each reads only its own columns."""
    staged = stage(
        fact.select(
            "procurement_month", *NAME_COLUMNS, "waste_value_usd", "unit_cost_usd", "qty_remaining", "days_until_expiry", "is_expired"
        ),
        "reconciliation",
    )

    def total(report: DataFrame, name: str, column: str) -> DataFrame:
        return report.agg(_cents_sum(column).alias("_total")).select(F.lit(name).alias("source"), "_total")

    running = analytics.cumulative_monthly_waste(staged)
    last_month = F.struct(F.col("procurement_month").isNotNull(), F.col("procurement_month"))
    reports = [
        total(gold.kpi_waste_summary(staged), "kpi_waste_summary", "total_waste_value_usd"),
        total(gold.kpi_waste_by_location(staged), "kpi_waste_by_location", "total_waste_usd"),
        total(gold.kpi_supplier_item(staged), "kpi_supplier_item", "total_waste_usd"),
        total(analytics.waste_by_category(staged), "waste_by_category", "total_waste"),
        total(running.agg(F.max_by("running_total_waste", last_month).alias("_last")), "cumulative_monthly_waste", "_last"),
    ]
    every = reduce(DataFrame.unionByName, reports)
    reference = F.max(F.when(F.col("source") == "kpi_waste_summary", F.col("_total"))).over(Window.partitionBy(F.lit(0)))
    return every.select(
        "source",
        to_double(F.col("_total")).alias("total_waste_usd"),
        F.coalesce(F.col("_total") == reference, F.lit(False)).alias("matches"),
    )


def _lots_marked_late(lines: DataFrame, late_after_days: int) -> DataFrame:
    """Fact lots, with 1 in ``_late`` if their first line landed more than ``late_after_days`` after receipt.

    Most lots have a single line, which is their first and their newest. Only the lines of the others are
    shuffled; they are stored first, as both their first and their newest lines are looked for."""
    is_late = F.datediff(utc_date("loaded_at"), F.col("received_date")) > late_after_days
    landing = ["record_id", "batch_id", "loaded_at", "received_date"]
    once, again = split_repeated(lines.select(*landing, *NAME_COLUMNS, "waste_value_usd", "is_expired"), ["record_id"])
    if once is not None:
        again = stage(again, "scorecard-landed-again")
    late = first_landings(again.select(*landing)).where(is_late).select("record_id", F.lit(1).alias("_late"))
    marked = fact_lots(again).join(late, "record_id", "left")
    if once is None:
        return marked
    # A line without an id can't be told apart from others, so it is never late.
    mark = F.when(F.col("record_id").isNotNull() & is_late, 1)
    return once.where(has_all_names()).withColumn("_late", mark).unionByName(marked)


def supplier_scorecard(lines: DataFrame, catalog: DataFrame, late_after_days: int = 14) -> DataFrame:
    """One accountability row per supplier: lots, waste, waste relative to the average supplier,
    share of expired lots, lots that first landed more than ``late_after_days`` after receipt,
    and lots whose category the catalog never gives for their item.

    Lots are summed per supplier, item and category before they meet the catalog, so a busy
    supplier or item adds one row per combination. The sums per supplier are stored, since both the
    rows and the average need them."""
    per_item = (
        _lots_marked_late(lines, late_after_days)
        .groupBy("supplier_name", "item_name", "category")
        .agg(
            F.count(F.lit(1)).alias("_lots"),
            F.sum(exact("waste_value_usd")).alias("_w"),
            conditional_count(is_true("is_expired")).alias("_expired"),
            F.count("_late").alias("_late"),
        )
    )
    listed = catalog.groupBy("item_name").agg(F.collect_set("category").alias("_listed"))
    mismatch = F.when(~F.array_contains("_listed", F.col("category")), F.col("_lots")).otherwise(0)
    per_supplier = (
        per_item.join(listed, "item_name", "left")
        .groupBy("supplier_name")
        .agg(
            F.sum("_lots").alias("lots"),
            F.round(F.sum("_w"), 2).alias("_w"),
            F.sum("_expired").alias("_expired"),
            F.sum("_late").alias("late_lots"),
            F.sum(mismatch).alias("category_mismatches"),
        )
    )
    per_supplier = stage(per_supplier, "scorecard")
    mean = per_supplier.agg(to_double(F.sum("_w")) / F.count("_w")).scalar()
    return per_supplier.select(
        "supplier_name",
        "lots",
        to_double(F.col("_w")).alias("total_waste_usd"),
        ratio(F.col("_w"), mean).alias("waste_index"),
        ratio(F.col("_expired"), F.col("lots"), 100.0).alias("expired_share_pct"),
        "late_lots",
        "category_mismatches",
    )


def supplier_waste_trend(fact: DataFrame) -> DataFrame:
    """Per supplier and month of receipt (from the received date): lots, waste rounded to
    cents and percent change from the supplier's previous month present (null for its
    first month or when that month's waste is 0 or null).

    The lag runs in a window per supplier over its aggregated months, so even the busiest
    supplier's window holds one row per month."""
    per_month = (
        fact.withColumn("procurement_month", derive_procurement_month("received_date"))
        .groupBy("supplier_name", "procurement_month")
        .agg(F.count(F.lit(1)).alias("lots"), _cents_sum("waste_value_usd").alias("_w"))
    )
    prev = F.lag("_w").over(Window.partitionBy("supplier_name").orderBy("procurement_month"))
    return per_month.withColumn("_p", prev).select(
        "supplier_name",
        "procurement_month",
        "lots",
        to_double(F.col("_w")).alias("total_waste_usd"),
        ratio(F.col("_w") - F.col("_p"), F.col("_p"), 100.0).alias("pct_change_prev"),
    )


def ward_type_risk(fact: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per ward type over all hospitals: hospitals with the ward, waste (sum of rounded
    location totals), expired lots and lots 0..30 days out, ranked by waste (ties share a
    rank). The ranking sees one row per ward type."""
    per_location = fact.groupBy("hospital_name", "ward").agg(
        _cents_sum("waste_value_usd").alias("_w"),
        conditional_count(is_true("is_expired")).alias("_expired"),
        conditional_count(is_within_risk("days_until_expiry", policy)).alias("_risk"),
    )
    per_ward = per_location.groupBy("ward").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum("_w").alias("_w"),
        F.sum("_expired").alias("expired_count"),
        F.sum("_risk").alias("at_risk_count"),
    )
    ranked = per_ward.withColumn("waste_rank", F.rank().over(Window.orderBy(F.col("_w").desc_nulls_last())))
    return ranked.select(
        "ward", "hospitals", to_double(F.col("_w")).alias("total_waste_usd"), "expired_count", "at_risk_count", "waste_rank"
    )


def _column_values(cells: DataFrame, column: str) -> list[str]:
    """The distinct values of ``column``; an error if there are more than a pivot may have."""
    most = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [r[0] for r in cells.select(column).distinct().limit(most + 1).collect()]
    if len(values) > most:
        raise ValueError(f"more than {most} values of {column}: pass the ones to show")
    return sorted(values)


def _wide(cells: DataFrame, key: str, column: str, values: list[str]) -> DataFrame:
    """One row per ``key`` and one column per value, which may differ from another only in case."""
    cell = lambda value: to_double(F.max(F.when(F.col(column) == value, F.col("_w"))))
    if not values:
        return cells.select(key).distinct()
    return cells.groupBy(key).agg(*[cell(v).alias(v) for v in values])


def location_waste_matrix(fact: DataFrame, wards: list[str] | None = None) -> DataFrame:
    """Hospital x ward table of rounded waste, the data behind the location heatmap. An
    empty cell is null. Pass ``wards`` to fix the columns; otherwise the distinct wards
    (a small, name-bounded set, at most Spark's pivot limit) become the columns."""
    checkpoint_root(fact.sparkSession)
    # The cells are few (one per location); checkpointing them once lets the column list and
    # the pivot read the same rows instead of computing the fact twice.
    cells = location_totals(fact).where(F.col("ward").isNotNull()).checkpoint(eager=True)
    if wards is None:
        wards = _column_values(cells, "ward")
    return _wide(cells, "hospital_name", "ward", wards)


def supplier_category_matrix(fact: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Supplier x category table of rounded waste (sums of supplier-item totals)."""
    checkpoint_root(fact.sparkSession)
    cells = (
        supplier_item_totals(fact)
        .where(F.col("category").isNotNull())
        .groupBy("supplier_name", "category")
        .agg(F.sum("_w").alias("_w"))
        .checkpoint(eager=True)
    )
    if categories is None:
        categories = _column_values(cells, "category")
    return _wide(cells, "supplier_name", "category", categories)

