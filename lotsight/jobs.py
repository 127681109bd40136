"""One entry point per query: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the source tables as ``<name>.parquet`` (``supply_lots``,
``load_batches``, ``supply_catalog``, ``shelf_life_rules``). Each job reads what it needs
with declared schemas and returns its result as a DataFrame. Most are lazy; jobs that stage
a shared step, and those that write (refresh, publish, export, streaming), run Spark jobs at
once and write under the session's ``spark.checkpoint.dir``.

Jobs with a ``state`` argument keep their tables and progress in that folder: called again
with the same folder, they take up only what landed since. Without it each call starts anew.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.operators import dedup, star
from lotsight.operators.dedup import fact_lots
from lotsight.plans import (
    aging, analytics, cleaning, dashboard, gold, gold_changes, history, landing_changes, lasting_star, quality, refresh, spans, stock,
    transfers, write_profiles,
)
from lotsight.policy import DEFAULT_POLICY
from lotsight.schemas import NAME_COLUMNS
from lotsight.session import new_work_dir, stage
from lotsight.sources import writers
from lotsight.sources.tables import read_batches, read_catalog, read_lots, read_rules, table_path
from lotsight.streaming import lots as lots_stream
from lotsight.sources.writers import create_namespaces


def _fact(spark: SparkSession, root: str, wide: bool = False) -> DataFrame:
    return fact_lots(read_lots(spark, root), wide)


# Gold KPI tables --------------------------------------------------------------------------


def kpi_waste_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly waste KPIs by procurement month."""
    return gold.kpi_waste_summary(_fact(spark, root))


def kpi_waste_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Waste KPIs per hospital and ward."""
    return gold.kpi_waste_by_location(_fact(spark, root))


def kpi_supplier_item(spark: SparkSession, root: str) -> DataFrame:
    """Waste KPIs per supplier, item and category."""
    return gold.kpi_supplier_item(_fact(spark, root))


# Analytic questions -----------------------------------------------------------------------


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact lots."""
    return analytics.record_count(_fact(spark, root))


def records_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Fact lots per hospital, most first."""
    return analytics.records_by_hospital(_fact(spark, root))


def expiry_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact lots labelled Expired or Not Expired."""
    return analytics.expiry_status_counts(_fact(spark, root))


def waste_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Waste per category, highest first."""
    return analytics.waste_by_category(_fact(spark, root))


def top_suppliers_by_waste(spark: SparkSession, root: str) -> DataFrame:
    """The five suppliers with the most waste."""
    return analytics.top_suppliers_by_waste(_fact(spark, root), k=5)


def most_critical_hospital(spark: SparkSession, root: str) -> DataFrame:
    """The hospital with the most lots 0 to 10 days from expiry."""
    return analytics.most_critical_hospital(_fact(spark, root))


def locations_with_waste(spark: SparkSession, root: str) -> DataFrame:
    """Hospital-ward locations with positive waste and their expired lots."""
    return analytics.locations_with_waste(_fact(spark, root))


def top_items_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Items with the top three distinct waste totals in each category."""
    return analytics.top_items_per_category(_fact(spark, root), n=3)


def supplier_waste_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier ranked by total waste."""
    return analytics.supplier_waste_rank(_fact(spark, root))


def cumulative_monthly_waste(spark: SparkSession, root: str) -> DataFrame:
    """Monthly waste by receipt month with a running total."""
    return analytics.cumulative_monthly_waste(_fact(spark, root))


# Dashboard reports ------------------------------------------------------------------------


def highest_risk_supplier(spark: SparkSession, root: str) -> DataFrame:
    """The supplier with the most waste, with its expired and critical lot counts."""
    return dashboard.highest_risk_supplier(_fact(spark, root))


def category_waste_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's waste and its percentage of all waste."""
    return dashboard.category_waste_share(_fact(spark, root))


def supplier_waste_index(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's waste relative to the average supplier."""
    return dashboard.supplier_waste_index(_fact(spark, root))


def critical_expiry_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Every lot 0 to 10 days from expiry, soonest first."""
    return dashboard.critical_expiry_watchlist(_fact(spark, root), horizon=10)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row executive summary."""
    return dashboard.executive_kpis(_fact(spark, root))


def monthly_waste_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly waste with percent change from the previous month and from August 2024."""
    return dashboard.monthly_waste_trend(_fact(spark, root), base_month="2024-08")


def waste_vs_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt month, waste against summed unit cost and true stock value."""
    return dashboard.waste_vs_inventory(_fact(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of fact lots per expiry risk band."""
    return dashboard.risk_distribution(_fact(spark, root))


def top_waste_hospital(spark: SparkSession, root: str) -> DataFrame:
    """The hospital with the most waste across all its wards."""
    return dashboard.top_waste_hospital(_fact(spark, root))


def highest_risk_ward(spark: SparkSession, root: str) -> DataFrame:
    """The ward type with the most waste across all hospitals."""
    return dashboard.highest_risk_ward(_fact(spark, root))


def worst_ward_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals owning a ward whose waste equals the highest location waste."""
    return dashboard.worst_ward_hospitals(_fact(spark, root))


def location_count(spark: SparkSession, root: str) -> DataFrame:
    """Hospital-ward locations and distinct hospitals among them."""
    return dashboard.location_count(_fact(spark, root))


def location_waste_scale(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, exact median and maximum of location waste."""
    return dashboard.location_waste_scale(_fact(spark, root))


def approx_location_waste_scale(spark: SparkSession, root: str) -> DataFrame:
    """Heatmap anchors with an approximate median."""
    return dashboard.approx_location_waste_scale(_fact(spark, root))


def approx_waste_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of lot waste per category."""
    return dashboard.approx_waste_quantiles(_fact(spark, root))


def hospital_month_waste(spark: SparkSession, root: str) -> DataFrame:
    """Waste and expired lots per hospital and receipt month."""
    return dashboard.hospital_month_waste(_fact(spark, root))


def waste_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Total waste as five reports see it, checked against the monthly Gold table."""
    return dashboard.waste_total_reconciliation(_fact(spark, root, wide=True))


def location_waste_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Hospital x ward waste table behind the location heatmap."""
    return dashboard.location_waste_matrix(_fact(spark, root))


def supplier_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Supplier x category waste table."""
    return dashboard.supplier_category_matrix(_fact(spark, root))


# Data quality -----------------------------------------------------------------------------


def lot_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and line count of the landed lot table, as its files have them."""
    return quality.lot_schema_profile(spark.read.parquet(table_path(root, "supply_lots")))


def lot_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every landed lot column."""
    return quality.lot_null_profile(read_lots(spark, root))


def lot_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 20 landed lines in a repeatable order."""
    return quality.lot_preview(read_lots(spark, root), n=20)


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Lot ids landed more than once and whether their versions differ."""
    return quality.duplicate_record_report(read_lots(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital, lots whose first landing came more than 14 days after receipt."""
    return quality.late_arrival_report(read_lots(spark, root), late_after_days=14)


def catalog_category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current lots whose category disagrees with the catalog."""
    return quality.catalog_category_mismatch(read_lots(spark, root), read_catalog(spark, root))


def unknown_item_lots(spark: SparkSession, root: str) -> DataFrame:
    """Item names of current lots that match no catalog item."""
    return quality.unknown_item_lots(read_lots(spark, root), read_catalog(spark, root))


def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Hospital and supplier names written several ways."""
    return quality.name_variant_groups(read_lots(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files delivered more than once."""
    return quality.redelivered_files(read_batches(spark, root))


def file_landing_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital, extract files landing more than 2 days late and the worst delay."""
    return quality.file_landing_delays(read_batches(spark, root), late_after_days=2)


def rejected_lots(spark: SparkSession, root: str) -> DataFrame:
    """Current lots the fact drops because a name is missing."""
    return dedup.rejected_lots(read_lots(spark, root))


# Stock and purchasing ---------------------------------------------------------------------


def supplier_price_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, what its lots cost against catalog list prices."""
    return stock.supplier_price_variance(read_lots(spark, root), read_catalog(spark, root))


def critical_stock_redistribution(spark: SparkSession, root: str) -> DataFrame:
    """For every lot 0 to 10 days from expiry, the ward that uses its item most."""
    return stock.critical_stock_redistribution(_fact(spark, root, wide=True), horizon=10)


def fifo_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Expired stock left over although newer lots were used before it expired."""
    return stock.fifo_breaches(_fact(spark, root, wide=True))


def unused_stock_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How much of every unexpired lot will expire unused at its ward's past rate of use."""
    return stock.unused_stock_forecast(_fact(spark, root, wide=True), as_of=DEFAULT_POLICY.as_of)


def lot_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each lot with the period in which it was current."""
    return stock.lot_version_history(read_lots(spark, root))


# Re-aging ---------------------------------------------------------------------------------


def recompute_expiry_fields(spark: SparkSession, root: str) -> DataFrame:
    """Expiry fields of each current lot recomputed as of 2025-06-01."""
    return aging.recompute_expiry_fields(read_lots(spark, root), as_of=DEFAULT_POLICY.as_of)


def shelf_life_policy_check(spark: SparkSession, root: str) -> DataFrame:
    """Each current lot against its category's shelf-life rule."""
    return aging.shelf_life_policy_check(read_lots(spark, root), read_rules(spark, root))


def impute_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Missing unit costs filled with the item's mean cost, waste recomputed."""
    return aging.impute_unit_cost(read_lots(spark, root))


def waste_as_of_series(spark: SparkSession, root: str) -> DataFrame:
    """Current lots re-aged at every Sunday from 2024-06-02 to 2025-06-01."""
    return aging.waste_as_of_series(read_lots(spark, root), "2024-06-02", "2025-06-01")


def location_kpis_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Location KPIs recomputed as of 2025-06-01."""
    return aging.location_kpis_as_of(_fact(spark, root), as_of=DEFAULT_POLICY.as_of)


def expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital, lots and stock value expiring in each of the next 8 weeks."""
    return aging.expiry_calendar(_fact(spark, root), as_of=DEFAULT_POLICY.as_of, weeks=8)


def expiry_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per category and coming week, lots and stock value reaching expiry after 2025-06-01."""
    return aging.expiry_value_forecast(_fact(spark, root), as_of=DEFAULT_POLICY.as_of)


# Star, storage and refresh ----------------------------------------------------------------


def _lot_source(root: str) -> str:
    """Where landed lot files are, for jobs that load only new ones."""
    return table_path(root, "supply_lots")


def _own_namespace(name: str, state: str) -> str:
    """A namespace for the tables of one state folder, so that two folders never share tables."""
    return f"{name}_{zlib.crc32(state.encode()):08x}"


def _warehouse(spark: SparkSession, purpose: str, state: str | None = None) -> refresh.Warehouse:
    return refresh.Warehouse(state or new_work_dir(spark, purpose))


def dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    """The five name dimensions with dense ids, as one long table."""
    lines = read_lots(spark, root)
    return star.dimension_tables(dedup.current_lots(lines.select("record_id", "batch_id", "loaded_at", *NAME_COLUMNS)))


def cleaned_lot_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned lot table and the spellings it replaced; returns the table."""
    return cleaning.cleaned_lot_build(read_lots(spark, root), new_work_dir(spark, "cleaned"))


def silver_star_build(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build and publish the Silver star; returns the published fact table."""
    wh = _warehouse(spark, "silver", state)
    run = refresh.silver_star_build(spark, read_lots(spark, root), wh)
    return spark.table(run.tables[f"{wh.silver}.fact_supply_inventory"])


def gold_kpi_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build Silver, then the three Gold tables from that run; returns the row-count audit."""
    wh = _warehouse(spark, "gold", state)
    run = refresh.silver_star_build(spark, read_lots(spark, root), wh)
    return refresh.gold_kpi_refresh(spark, run, wh)


def bronze_lot_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load every landed file into Bronze; returns the per-file load report."""
    wh = _warehouse(spark, "bronze", state)
    return refresh.bronze_lot_ingest(spark, _lot_source(root), read_batches(spark, root), wh)


def medallion_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bronze, Silver and Gold in order; returns the row counts of the nine tables."""
    wh = _warehouse(spark, "medallion", state)
    return refresh.medallion_refresh(spark, _lot_source(root), read_batches(spark, root), wh)


def observed_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build the Silver star and the Gold tables; returns a profile of every column, taken while writing."""
    wh = _warehouse(spark, "observed", state)
    return write_profiles.observed_refresh(spark, read_lots(spark, root), wh)


def last_landing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lots that the last day with a landing added or changed, against a stored table of the lots
    known before."""
    work = new_work_dir(spark, "landing-changes")
    earlier, landed = landing_changes.split_last_day(read_lots(spark, root))
    stored = landing_changes.store_by_lot(earlier, f"{_own_namespace('stock', work)}.lots_by_id", work)
    return landing_changes.landing_changes(landed, stored)


def safe_publish(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Publish the location KPIs through a per-run table and a view; returns the view."""
    wh = _warehouse(spark, "publish", state)
    create_namespaces(spark, [wh.gold], wh.root)
    name = f"{wh.gold}.kpi_waste_by_location"
    writers.safe_publish(gold.kpi_waste_by_location(_fact(spark, root)), name, refresh.new_run_id(), wh.root)
    return spark.table(name)


def incremental_lot_merge(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge every landed file, in landing order, into a current-lots table."""
    return refresh.incremental_lot_merge(spark, _lot_source(root), state or new_work_dir(spark, "merge"))


def incremental_gold_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Update the Gold tables from the lots that newly landed files changed; returns waste and
    expired lots of every Gold row."""
    work = state or new_work_dir(spark, "gold-changes")
    wh = refresh.Warehouse(work, gold=_own_namespace("gold", work))
    return gold_changes.gold_overview(gold_changes.refresh_gold(spark, _lot_source(root), wh))


def fact_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the Silver fact as CSV and return what reads back."""
    work = new_work_dir(spark, "export")
    fact = refresh.build_star_fact(spark, read_lots(spark, root), f"{work}/star")
    return refresh.fact_csv_export(spark, fact, f"{work}/fact_csv")


def fact_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the Silver fact partitioned by procurement month; rows per partition read back."""
    work = new_work_dir(spark, "partitioned")
    fact = refresh.build_star_fact(spark, read_lots(spark, root), f"{work}/star")
    return refresh.fact_partitioned_write(spark, fact, f"{work}/fact_by_month")


def lot_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every landed line; returns the quarantined lines with their first failed rule."""
    out = new_work_dir(spark, "quarantine")
    return refresh.lot_quality_quarantine(spark, read_lots(spark, root), out)


# Streaming --------------------------------------------------------------------------------


def lot_stream_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream every landed lot line into Bronze once; returns the Bronze table."""
    work = state or new_work_dir(spark, "stream-ingest")
    return lots_stream.lot_stream_ingest(spark, _lot_source(root), f"{work}/bronze", f"{work}/checkpoint")


def stream_critical_alerts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream one alert per landed line 0 to 10 days from expiry; returns the alerts."""
    work = state or new_work_dir(spark, "stream-alerts")
    return lots_stream.stream_critical_alerts(spark, _lot_source(root), f"{work}/alerts", f"{work}/checkpoint")


def stream_monthly_waste(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream monthly waste of fact lots at their newest version; returns the totals."""
    work = state or new_work_dir(spark, "stream-monthly")
    return lots_stream.stream_monthly_waste(spark, _lot_source(root), f"{work}/versions", f"{work}/checkpoint")


def supplier_waste_trend(spark: SparkSession, root: str) -> DataFrame:
    """Waste per supplier and receipt month with change from the supplier's previous month."""
    return dashboard.supplier_waste_trend(_fact(spark, root))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, waste, expired share, late first landings and category mismatches."""
    return dashboard.supplier_scorecard(read_lots(spark, root), read_catalog(spark, root), late_after_days=14)


def ward_type_risk(spark: SparkSession, root: str) -> DataFrame:
    """Ward types ranked by waste over all hospitals, with expired and at-risk lots."""
    return dashboard.ward_type_risk(_fact(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital and failed rule, quarantined lines and their share of the hospital's lines."""
    return quality.quarantine_summary(read_lots(spark, root))


# Transfers between wards ------------------------------------------------------------------


def ward_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units of each lot with 0 to 10 days left that should move to another ward of its hospital."""
    fact = _fact(spark, root, wide=True).select(*transfers.PLANNED_COLUMNS)
    return transfers.ward_transfer_plan(stage(fact, "transfers"))


def transfer_booking(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The stock table after the planned transfers are booked."""
    work = state or new_work_dir(spark, "transfer-booking")
    return transfers.transfer_booking(read_lots(spark, root), f"{_own_namespace('stock', work)}.booked_lots", work)


# History ----------------------------------------------------------------------------------


def supplier_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The receipt month in which each supplier's monthly waste changed level."""
    return history.supplier_change_points(_fact(spark, root))


def item_use_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per category and age, the share of lots still in stock."""
    return history.item_use_survival(read_lots(spark, root), read_batches(spark, root))


def receipt_cohort_waste(spark: SparkSession, root: str) -> DataFrame:
    """Share of each receipt month's value that had expired unused 30, 60, 90 ... days on."""
    return history.receipt_cohort_waste(_fact(spark, root))


def weekly_waste_bridge(spark: SparkSession, root: str) -> DataFrame:
    """How known waste moved from one weekly refresh to the next."""
    return history.weekly_waste_bridge(read_lots(spark, root))


def order_quantity_review(spark: SparkSession, root: str) -> DataFrame:
    """Order sizes that would have been enough per hospital and item, and what they would save."""
    return history.order_quantity_review(_fact(spark, root))


def items_stocked_between(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Different items that each hospital took in, for every span of months."""
    work = state or new_work_dir(spark, "item-months")
    return spans.items_stocked_between(spans.store_item_months(_fact(spark, root), f"{_own_namespace('gold', work)}.item_months", work))


def period_waste_quantiles(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Typical and extreme lot waste of each hospital, for every span of months."""
    work = state or new_work_dir(spark, "waste-months")
    return spans.period_waste_quantiles(spans.store_waste_months(_fact(spark, root), f"{_own_namespace('gold', work)}.waste_months", work))


def lasting_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Waste per name after two refreshes of one star, the first from the lines landed before July
    2024; names keep the ids that the first one gave them."""
    lines, work = read_lots(spark, root), new_work_dir(spark, "lasting-star")
    namespace = _own_namespace("star", work)
    early = lines.where(F.col("loaded_at") < F.lit("2024-07-01T00:00:00Z").cast("timestamp"))
    for run, landed in enumerate((early, lines), start=1):
        lasting_star.refresh_star(landed, namespace, work, str(run))
    return lasting_star.waste_per_name(spark, namespace)
