"""Writing jobs: reruns, stops and replays give the same tables; failed writes leave the
previous published version readable; round trips are exact."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lotsight.operators.dedup import current_lots, fact_lots
from lotsight.plans import refresh
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_batches, read_lots, table_path
from tests.helpers import land, same_rows

# Files landing before this time arrive in a first wave, the rest after a restart.
CUTOFF = dt.datetime(2024, 12, 1)


@pytest.fixture(scope="module")
def lines(spark, small_root):
    return read_lots(spark, small_root)


@pytest.fixture(scope="module")
def batches(spark, small_root):
    return read_batches(spark, small_root)


@pytest.fixture(scope="module")
def landed(small_root):
    return table_path(small_root, "supply_lots")


def same_table(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_rerun_loads_nothing_twice(spark, lines, batches, landed):
    wh = refresh.Warehouse(new_work_dir(spark, "test-bronze"))
    first = refresh.bronze_lot_ingest(spark, landed, batches, wh).collect()
    second = refresh.bronze_lot_ingest(spark, landed, batches, wh).collect()
    assert same_rows(first, second)
    assert same_table(refresh.read_bronze(spark, wh), lines)


def test_bronze_resumes_after_a_partial_load(spark, lines, batches):
    work = new_work_dir(spark, "test-bronze-resume")
    wh = refresh.Warehouse(f"{work}/warehouse")
    first_files = batches.orderBy("landed_at", "batch_id").limit(40).select("batch_id")
    landing = land(lines.join(first_files, "batch_id", "left_semi").select(*lines.columns), f"{work}/landing", 3)
    refresh.bronze_lot_ingest(spark, landing, batches, wh)
    land(lines.join(first_files, "batch_id", "left_anti").select(*lines.columns), landing, 3)
    report = refresh.bronze_lot_ingest(spark, landing, batches, wh)
    assert same_table(refresh.read_bronze(spark, wh), lines)
    loaded = {r.batch_id: r.lines_loaded for r in report.collect()}
    expected = {r.batch_id: r["count"] for r in lines.groupBy("batch_id").count().collect()}
    assert all(loaded[b] == n for b, n in expected.items())


def test_load_goes_on_after_a_file_that_cannot_be_read(spark, lines, batches):
    work = new_work_dir(spark, "test-bronze-damaged")
    landing = land(lines.where(F.col("loaded_at") < CUTOFF), f"{work}/landing")
    late = land(lines.where(F.col("loaded_at") >= CUTOFF), f"{work}/late")
    whole = next(Path(late.removeprefix("file:")).glob("part-*.parquet"))
    arriving = Path(landing.removeprefix("file:")) / "arriving.parquet"
    # Made up for the test: a file that is no Parquet until it is delivered anew.
    arriving.write_bytes(b"half a file")
    for _ in range(2):
        with pytest.raises(Exception):
            refresh.incremental_lot_merge(spark, landing, f"{work}/state", max_files_per_trigger=1)
    arriving.write_bytes(whole.read_bytes())
    merged = refresh.incremental_lot_merge(spark, landing, f"{work}/state", max_files_per_trigger=1)
    assert same_table(merged, current_lots(lines))
    assert spark.read.parquet(f"{work}/state/lines").count() == lines.count()


def test_medallion_rerun_same_counts(spark, landed, batches):
    wh = refresh.Warehouse(new_work_dir(spark, "test-medallion-rerun"))
    first = refresh.medallion_refresh(spark, landed, batches, wh).collect()
    second = refresh.medallion_refresh(spark, landed, batches, wh).collect()
    gold_only = refresh.medallion_refresh(spark, landed, batches, wh, layers=("gold",)).collect()
    assert same_rows(first, second) and same_rows(first, gold_only)
    assert len(first) == 9


def test_incremental_merge_takes_up_new_files(spark, lines):
    work = new_work_dir(spark, "test-merge")
    early = lines.where(F.col("loaded_at") < CUTOFF)
    landing = land(early, f"{work}/landing", 3)
    partial = refresh.incremental_lot_merge(spark, landing, f"{work}/state", max_files_per_trigger=2)
    assert same_table(partial, current_lots(early))
    land(lines.where(F.col("loaded_at") >= CUTOFF), landing, 3)
    for _ in range(2):
        final = refresh.incremental_lot_merge(spark, landing, f"{work}/state", max_files_per_trigger=2)
        assert same_table(final, current_lots(lines))


def test_incremental_merge_late_old_version_changes_nothing(spark, lines):
    work = new_work_dir(spark, "test-merge-late")
    newest_first = [F.col("loaded_at") >= CUTOFF, F.col("loaded_at") < CUTOFF]
    for wave in newest_first:
        landing = land(lines.where(wave), f"{work}/landing", 2)
        final = refresh.incremental_lot_merge(spark, landing, f"{work}/state")
    assert same_table(final, current_lots(lines))


def test_csv_round_trip_is_exact(spark, lines):
    work = new_work_dir(spark, "test-csv")
    fact = refresh.build_star_fact(spark, lines, f"{work}/star")
    back = refresh.fact_csv_export(spark, fact, f"{work}/csv")
    assert back.schema == fact.schema
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_partitioned_fact_reads_back_and_prunes(spark, lines):
    work = new_work_dir(spark, "test-partitioned")
    fact = refresh.build_star_fact(spark, lines, f"{work}/star")
    counts = refresh.fact_partitioned_write(spark, fact, f"{work}/by_month")
    back = refresh.read_partitioned_fact(spark, f"{work}/by_month")
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    assert counts.agg(F.sum("row_count")).collect()[0][0] == fact.count()
    one_month = back.where(F.col("procurement_month") == "2024-08")
    assert "PartitionFilters: [isnotnull(procurement_month" in one_month._jdf.queryExecution().executedPlan().toString()


def test_quarantine_splits_every_distinct_line(spark, lines):
    out = new_work_dir(spark, "test-quarantine")
    quarantined = refresh.lot_quality_quarantine(spark, lines, out)
    clean = refresh.read_clean_lines(spark, out)
    distinct = lines.dropDuplicates(["record_id", "batch_id"])
    assert clean.count() + quarantined.count() == distinct.count()
    assert clean.select("record_id", "batch_id").intersect(quarantined.select("record_id", "batch_id")).count() == 0


def test_quarantine_is_written_without_sorting_lines(spark, lines, monkeypatch):
    """Spark sorts what it writes to partitions unless told otherwise; whole lines would spill to disk."""
    work = new_work_dir(spark, "test-unsorted")
    spark.sql(f"CREATE TABLE sorted_or_not (id BIGINT, reason BIGINT) USING parquet PARTITIONED BY (reason) LOCATION '{work}/table'")
    plans, write = [], DataFrameWriter.parquet

    def explained(writer, path, *args, **options):
        if path == f"{work}/out":
            plans.append(spark.sql("EXPLAIN INSERT INTO sorted_or_not SELECT id, id % 2 FROM range(9)").first()[0])
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    refresh.lot_quality_quarantine(spark, lines, f"{work}/out")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_failed_silver_run_leaves_published_tables(spark, lines):
    wh = refresh.Warehouse(new_work_dir(spark, "test-silver-failure"))
    run = refresh.silver_star_build(spark, lines, wh)
    refresh.gold_kpi_refresh(spark, run, wh)
    before = {t: spark.table(t).count() for t in (f"{wh.silver}.fact_supply_inventory", f"{wh.gold}.kpi_supplier_item")}
    broken = lines.withColumn("hospital_name", F.raise_error(F.lit("landing read failed on purpose")).cast("string"))
    with pytest.raises(Exception):
        refresh.silver_star_build(spark, broken, wh)
    assert {t: spark.table(t).count() for t in before} == before


def test_published_star_answers_sql(spark, lines):
    wh = refresh.Warehouse(new_work_dir(spark, "test-star-sql"))
    refresh.gold_kpi_refresh(spark, refresh.silver_star_build(spark, lines, wh), wh)
    fact = fact_lots(lines)
    per_hospital = spark.sql(
        f"""
        SELECT h.hospital_name, COUNT(f.record_id) AS total_records
        FROM {wh.silver}.fact_supply_inventory f
        LEFT JOIN {wh.silver}.dim_hospital h ON f.hospital_id = h.hospital_id
        GROUP BY h.hospital_name
        """
    )
    expected = fact.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("total_records"))
    assert same_rows(per_hospital.collect(), expected.collect())
    top_location = spark.sql(
        f"SELECT hospital_name FROM {wh.gold}.kpi_waste_by_location "
        f"WHERE total_waste_usd = (SELECT MAX(total_waste_usd) FROM {wh.gold}.kpi_waste_by_location)"
    )
    from lotsight.plans import dashboard

    assert same_rows(top_location.collect(), dashboard.worst_ward_hospitals(fact).collect())
