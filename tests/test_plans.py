"""Plan shape: no Python in the query plans, no cartesian products, pruned scans, the
map-side limit in the newest-version dedup, and distributed global numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.operators.ranking import dense_index
from lotsight.plans import cleaning, dashboard, gold_changes, landing_changes, lasting_star, refresh, stock, transfers
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_lots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
READ_ONLY = [
    "kpi_waste_summary",
    "kpi_waste_by_location",
    "kpi_supplier_item",
    "records_by_hospital",
    "top_items_per_category",
    "supplier_waste_rank",
    "cumulative_monthly_waste",
    "category_waste_share",
    "supplier_waste_index",
    "monthly_waste_trend",
    "waste_total_reconciliation",
    "duplicate_record_report",
    "catalog_category_mismatch",
    "unknown_item_lots",
    "name_variant_groups",
    "impute_unit_cost",
    "waste_as_of_series",
    "dimension_tables",
    "lot_schema_profile",
    "approx_waste_quantiles",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    for node in PYTHON_NODES + ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, (name, node)


def test_dedup_limits_map_side_and_prunes_columns(spark, small_root):
    text = plan_text(jobs.record_count(spark, small_root))
    assert "WindowGroupLimit" in text and "Partial" in text
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    for unused in ("unit_cost_usd", "expiry_date", "qty_received", "procurement_month"):
        assert unused not in scan


def sorted_before_shuffle(plan: str) -> bool:
    """Whether map tasks sort lines before these are dealt out by lot. A map task may hold far more
    lines than a shuffle partition, and would spill them to disk."""
    _, shuffle, below = plan.partition("Exchange hashpartitioning(record_id")
    assert shuffle
    return "Sort" in below


@pytest.mark.parametrize("name", ["quarantine_summary", "lot_stream_ingest", "incremental_lot_merge"])
def test_wide_lines_are_sorted_after_their_shuffle(spark, small_root, name):
    assert not sorted_before_shuffle(plan_text(getattr(jobs, name)(spark, small_root)))


STORING = [
    ("waste_total_reconciliation", dashboard, "stage"),
    ("critical_stock_redistribution", stock, "stage"),
    ("fifo_breaches", stock, "stage"),
    ("unused_stock_forecast", stock, "stage"),
    ("cleaned_lot_build", cleaning, "stage"),
    ("transfer_booking", transfers, "stage"),
    ("lasting_star_refresh", lasting_star, "stage"),
    ("last_landing_changes", landing_changes, "current_lots"),
    ("fact_csv_export", refresh, "current_lots"),
]


@pytest.mark.parametrize("name, module, step", STORING)
def test_wide_lots_are_stored_without_an_early_sort(spark, small_root, monkeypatch, name, module, step):
    plans, original = [], getattr(module, step)

    def watched(df, *args, **kwargs):
        out = original(df, *args, **kwargs)
        plans.append(plan_text(df if step == "stage" else out))
        return out

    monkeypatch.setattr(module, step, watched)
    getattr(jobs, name)(spark, small_root)
    assert not sorted_before_shuffle(plans[0])


def test_few_changes_do_not_shuffle_the_stored_lots(spark, small_root, monkeypatch):
    """Booked transfers, and lots that landed again, come to the large table, not the other way round."""
    plans = {}
    book, keep = transfers.table_overwrite, gold_changes.stage
    monkeypatch.setattr(transfers, "table_overwrite", lambda df, *args: (plans.update(booked=plan_text(df)), book(df, *args)))
    monkeypatch.setattr(gold_changes, "stage", lambda df, purpose: (plans.update({purpose: plan_text(df)}), keep(df, purpose))[1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.transfer_booking(spark, small_root)
        jobs.incremental_gold_refresh(spark, small_root)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for step in ("booked", "changed-lots"):
        assert "BroadcastHashJoin" in plans[step] and "SortMergeJoin" not in plans[step], step


def test_booking_reads_the_stored_lots_three_times(spark, small_root, monkeypatch):
    """Once to sum up the wards, once for the critical lots and once to write the stock."""
    plans = {}
    book, keep = transfers.table_overwrite, transfers.stage
    monkeypatch.setattr(transfers, "table_overwrite", lambda df, *args: (plans.update(booked=plan_text(df)), book(df, *args)))
    monkeypatch.setattr(transfers, "stage", lambda df, purpose: (plans.update({purpose: plan_text(df)}), keep(df, purpose))[1])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that plans show reuse before they run
    try:
        jobs.transfer_booking(spark, small_root)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = lambda step: sum("FileScan" in line and "hospital_name" in line for line in plans[step].splitlines())
    assert (scans("booking-plan"), scans("booked")) == (2, 1)


def test_surrogate_ids_are_dense_over_many_partitions(spark):
    names = spark.range(0, 20_000, 1, 50).select(F.format_string("name %05d", F.col("id") * 7919 % 20_000).alias("name"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        numbered = dense_index(names, [F.col("name").asc()], out="id")
        assert numbered.select(F.spark_partition_id()).distinct().count() > 1
        assert numbered.where("name != format_string('name %05d', id - 1)").count() == 0
        assert numbered.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()[:] == (1, 20_000, 20_000)
    finally:
        spark.conf.set(merging, before)


def test_catalog_join_is_broadcast_when_small(spark, small_root):
    df = jobs.catalog_category_mismatch(spark, small_root)
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_imputed_costs_deduplicate_lots_once(spark, small_root):
    """The result reads the staged lots; the landed lines were read and shuffled before."""
    assert "supply_lots" not in plan_text(jobs.impute_unit_cost(spark, small_root))


def test_scorecard_sums_lots_up_once(spark, small_root):
    """The average supplier comes from the stored sums, not from the lots once more."""
    assert "supply_lots" not in plan_text(jobs.supplier_scorecard(spark, small_root))


def test_scorecard_shuffles_only_lots_that_landed_again(spark, small_root, monkeypatch):
    plans, keep = {}, dashboard.stage
    monkeypatch.setattr(dashboard, "stage", lambda df, purpose: (plans.update({purpose: plan_text(df)}), keep(df, purpose))[1])
    jobs.supplier_scorecard(spark, small_root)
    landed, shuffle, below = plans["scorecard"].partition("Exchange hashpartitioning(record_id")
    assert shuffle and "supply_lots" in landed and "supply_lots" not in below


def test_stored_gold_tables_are_grouped_before_names_are_joined(spark, small_root):
    wh = refresh.Warehouse(new_work_dir(spark, "test-gold-plan"), silver="gold_plan_silver", gold="gold_plan")
    run = refresh.silver_star_build(spark, read_lots(spark, small_root), wh)
    for name, frame in refresh.gold_frames(spark, run, wh).items():
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        if "Join" in plan:
            assert plan.index("Join") < plan.index("Aggregate"), name
