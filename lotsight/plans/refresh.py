"""Medallion refresh: landed files to Bronze, Bronze to the Silver star, Silver to Gold.

Layout under a warehouse root (shared storage on a cluster):

``bronze/supply_lots/``                 landed lines, appended by a file stream
``bronze/_landing_checkpoint/``         the stream's record of the files it has loaded
``staging/<run>/current_lots``          newest version per lot for one Silver run
``<namespace>/<table>/run=<run>/``      each published table's data for one run

Published names (``silver.fact_supply_inventory``, ``gold.kpi_waste_summary`` ...) are
views over one run's tables and switch only after every table of the run is written, so a
failed layer leaves the previous tables readable and Gold is always built from a single
Silver run. A rerun never rewrites or deletes what an earlier run wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotsight.operators.dedup import current_lots, reject_rows
from lotsight.operators.profile import row_count_audit
from lotsight.operators.star import attach_names, build_fact, dimension_sizes, dimension_tables, split_dimensions
from lotsight.plans.gold import GOLD_TABLES
from lotsight.plans.quality import classify_lines
from lotsight.schemas import DIMENSIONS, FACT_SCHEMA, LOT_SCHEMA
from lotsight.sources.tables import csv_ingest, read_if_written
from lotsight.sources.writers import (
    create_namespaces, csv_export, few_partitions, published_run, run_table_name, switch_views, write_run_table,
)
from lotsight.streaming.lots import append_landed, lot_stream


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Warehouse:
    """Where the medallion tables live and under which namespaces they are published."""

    root: str
    silver: str = "silver"
    gold: str = "gold"
    fmt: str = "parquet"

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/supply_lots"

    @property
    def landing_checkpoint(self) -> str:
        return f"{self.root}/bronze/_landing_checkpoint"

    def staging(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}"


# Bronze -----------------------------------------------------------------------------------


def read_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The Bronze lot table with the declared 18-column schema; empty before the first load."""
    return read_if_written(spark, wh.bronze_path, LOT_SCHEMA)


def bronze_lot_ingest(spark: SparkSession, source: str, batches: DataFrame, wh: Warehouse) -> DataFrame:
    """Append the landed files of ``source`` (a folder or one file) not loaded yet to Bronze and
    report each file's load.

    Returns one row per manifest file: lines loaded (repeats included), the declared count and
    ``ok`` / ``count_mismatch`` / ``undeclared``. A rerun, also after a stop, loads no file twice."""
    append_landed(lot_stream(spark, source), wh.bronze_path, wh.landing_checkpoint)
    return bronze_load_report(read_bronze(spark, wh), batches)


def bronze_load_report(bronze: DataFrame, batches: DataFrame) -> DataFrame:
    """Per manifest file: lines in Bronze against the declared line count."""
    per_batch = bronze.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines_loaded"))
    report = batches.join(per_batch, "batch_id", "left").withColumn(
        "lines_loaded", F.coalesce(F.col("lines_loaded"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("lines_loaded"), "ok")
        .otherwise("count_mismatch")
    )
    return report.select(
        "batch_id", "file_name", "hospital_name", "landed_at", "lines_loaded", "declared_rows", status.alias("status")
    )


# Silver -----------------------------------------------------------------------------------


@dataclass
class SilverRun:
    """The tables of one Silver build: {published name: run table}."""

    run_id: str
    tables: dict[str, str] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.tables[name])


def stage_current_lots(lines: DataFrame, path: str) -> DataFrame:
    """Write the newest version of each lot once and read it back: the dimensions, the fact
    and the rejects all start from this copy instead of re-running the dedup shuffle."""
    current_lots(lines, wide=True).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(LOT_SCHEMA).parquet(path)


def stage_dimensions(current: DataFrame, path: str) -> DataFrame:
    """Number the members of all five dimensions once, write them and read them back."""
    dimension_tables(current).write.mode("errorifexists").parquet(path)
    return current.sparkSession.read.parquet(path)


def silver_star_build(
    spark: SparkSession, lines: DataFrame, wh: Warehouse, run_id: str | None = None, write: Callable[..., str] = write_run_table
) -> SilverRun:
    """Model the current lots as five dimensions and a fact, plus a table of rejected lots.

    Creates the namespaces if missing, writes all tables of the run with ``write``, then publishes
    them together; nothing is published if any write fails."""
    run_id = run_id or new_run_id()
    create_namespaces(spark, [wh.silver, wh.gold], wh.root)
    cur = stage_current_lots(lines, f"{wh.staging(run_id)}/current_lots")
    members = stage_dimensions(cur, f"{wh.staging(run_id)}/dimensions")
    run = SilverRun(run_id)
    dims = {}
    for table, frame in split_dimensions(members).items():
        name = f"{wh.silver}.{table}"
        run.tables[name] = write(frame, name, run_id, wh.root, wh.fmt)
        dims[table] = spark.table(run.tables[name])
    fact_name = f"{wh.silver}.fact_supply_inventory"
    fact = build_fact(cur, dims, sizes=dimension_sizes(members))
    run.tables[fact_name] = write(fact, fact_name, run_id, wh.root, wh.fmt)
    rejects_name = f"{wh.silver}.rejected_lots"
    run.tables[rejects_name] = write(reject_rows(cur), rejects_name, run_id, wh.root, wh.fmt)
    switch_views(spark, run.tables)
    return run


SILVER_TABLES = [t for t, _, _ in DIMENSIONS.values()] + ["fact_supply_inventory", "rejected_lots"]


def published_silver(spark: SparkSession, wh: Warehouse) -> SilverRun:
    """The last published Silver run (for rerunning Gold alone).

    The view switched last names the run and all tables are taken from that run, so Gold never
    mixes two runs, even if a publish stopped half-way."""
    run_id = published_run(spark, f"{wh.silver}.{SILVER_TABLES[-1]}")
    names = [f"{wh.silver}.{table}" for table in SILVER_TABLES]
    return SilverRun(run_id, {name: run_table_name(name, run_id) for name in names})


def named_fact(spark: SparkSession, wh: Warehouse, silver: SilverRun | None = None) -> DataFrame:
    """The fact lots of a Silver run with their five names joined back: the input every
    plan in ``gold``, ``analytics``, ``dashboard`` and ``aging`` takes.

    Reports built on it read the stored star instead of deduplicating the landed lines
    again, so the newest-version shuffle runs once per refresh, not once per report. The
    dimensions are measured and broadcast when small."""
    silver = silver or published_silver(spark, wh)
    dims = {table: silver.table(spark, f"{wh.silver}.{table}") for table, _, _ in DIMENSIONS.values()}
    fact = silver.table(spark, f"{wh.silver}.fact_supply_inventory")
    return attach_names(fact, dims, [table for table, _, _ in DIMENSIONS.values()])


# Gold -------------------------------------------------------------------------------------


# Dimensions each Gold table needs to turn the fact's ids back into names.
GOLD_DIMENSIONS = {
    "kpi_waste_summary": [],
    "kpi_waste_by_location": ["dim_hospital", "dim_ward"],
    "kpi_supplier_item": ["dim_supplier", "dim_item", "dim_category"],
}


def gold_frames(spark: SparkSession, silver: SilverRun, wh: Warehouse) -> dict[str, DataFrame]:
    """The three Gold tables of one Silver run.

    Lots are grouped on the fact's ids, which stand for one name each, so no name is shuffled with
    them; only the finished rows are joined to their dimensions (size-checked broadcasts)."""
    dims = {table: silver.table(spark, f"{wh.silver}.{table}") for table, _, _ in DIMENSIONS.values()}
    fact = silver.table(spark, f"{wh.silver}.fact_supply_inventory")

    def frame(build: Callable[[DataFrame], DataFrame], tables: list[str]) -> DataFrame:
        ids = {name: id_column for table, id_column, name in DIMENSIONS.values() if table in tables}
        grouped = build(fact.withColumnsRenamed({id_column: name for name, id_column in ids.items()}))
        return attach_names(grouped.withColumnsRenamed(ids), dims, tables).select(grouped.columns)

    return {f"{wh.gold}.{name}": frame(build, GOLD_DIMENSIONS[name]) for name, build in GOLD_TABLES.items()}


def gold_kpi_refresh(
    spark: SparkSession, silver: SilverRun, wh: Warehouse, run_id: str | None = None, write: Callable[..., str] = write_run_table
) -> DataFrame:
    """Rebuild the three Gold tables from one Silver run, publish them together and return
    the row-count audit of what was written."""
    run_id = run_id or new_run_id()
    create_namespaces(spark, [wh.gold], wh.root)
    written = {name: write(df, name, run_id, wh.root, wh.fmt) for name, df in gold_frames(spark, silver, wh).items()}
    switch_views(spark, written)
    return row_count_audit({name.split(".")[-1]: spark.table(t) for name, t in written.items()})


def medallion_refresh(
    spark: SparkSession,
    source: str,
    batches: DataFrame,
    wh: Warehouse,
    layers: tuple[str, ...] = ("bronze", "silver", "gold"),
) -> DataFrame:
    """Weekly refresh: Bronze, then Silver from Bronze, then Gold only if Silver succeeded.

    Any layer can be rerun alone (Silver reads the Bronze table, Gold the published Silver
    run). Returns the row counts of the nine published Silver and Gold tables."""
    if "bronze" in layers:
        bronze_lot_ingest(spark, source, batches, wh)
    if "silver" in layers:
        silver_star_build(spark, read_bronze(spark, wh), wh)
    if "gold" in layers:
        gold_kpi_refresh(spark, published_silver(spark, wh), wh)
    names = [f"{wh.silver}.{t}" for t, _, _ in DIMENSIONS.values()] + [f"{wh.silver}.fact_supply_inventory"]
    names += [f"{wh.gold}.{t}" for t in GOLD_TABLES]
    return row_count_audit({n.split(".")[-1]: spark.table(n) for n in names})


# Exports and partitioned fact ---------------------------------------------------------------


def build_star_fact(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """The Silver fact rows (same ids and rows as a Silver build), staged under ``work``."""
    cur = stage_current_lots(lines, f"{work}/current_lots")
    members = stage_dimensions(cur, f"{work}/dimensions")
    return build_fact(cur, split_dimensions(members), sizes=dimension_sizes(members))


def fact_csv_export(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as CSV files with a header and return what reads back with the fact's
    declared schema (dates, booleans, nulls and two-decimal money survive)."""
    csv_export(fact, path)
    return csv_ingest(spark, path, FACT_SCHEMA)


def fact_partitioned_write(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by procurement month (null and odd spellings are their own
    partitions); a rerun replaces only the partitions it writes. Returns rows per partition
    as read back, so a month filter reads one partition."""
    (
        fact.hint("rebalance", "procurement_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("procurement_month")
        .parquet(path)
    )
    return read_partitioned_fact(spark, path).groupBy("procurement_month").agg(F.count(F.lit(1)).alias("row_count"))


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact with its declared schema (month stays text)."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.fieldNames())


# Quarantine ---------------------------------------------------------------------------------


def lot_quality_quarantine(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Route every distinct landed line to ``<out>/status=clean`` or, with the first failed
    rule, to ``<out>/status=quarantine/reason=<rule>``, in one pass and one write; returns
    the quarantine (read with partition pruning)."""
    classified = classify_lines(lines)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with few_partitions(spark):
        classified.withColumn("status", status).write.mode("errorifexists").partitionBy("status", "reason").parquet(out)
    return read_quarantine(spark, out)


CLASSIFIED_SCHEMA = T.StructType(
    LOT_SCHEMA.fields + [T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())]
)


def _read_classified(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(out)


def read_clean_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines that passed every rule."""
    return _read_classified(spark, out).where(F.col("status") == "clean").select(*LOT_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines with their first failed rule."""
    return _read_classified(spark, out).where(F.col("status") == "quarantine").select("record_id", "batch_id", "reason")


# Incremental merge --------------------------------------------------------------------------

def current_snapshot(spark: SparkSession, state: str) -> DataFrame:
    """The merged current-lots table: the newest line per record (empty before the first merge)."""
    return current_lots(read_if_written(spark, f"{state}/lines", LOT_SCHEMA), wide=True)


def incremental_lot_merge(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge newly landed files, in landing order, into a current-lots table keyed by
    record_id; the newest version (latest loaded_at, then highest batch_id) wins, so a late
    or re-delivered file never undoes a newer version.

    A merge appends the new files' lines under ``state`` and costs no more than those lines; the
    newest line of each record is chosen on reading. The stream's checkpoint remembers the merged
    files, so a stopped merge goes on where it left off."""
    append_landed(lot_stream(spark, source, max_files_per_trigger), f"{state}/lines", f"{state}/checkpoint")
    return current_snapshot(spark, state)


__all__ = [
    "Warehouse",
    "bronze_lot_ingest",
    "bronze_load_report",
    "silver_star_build",
    "gold_kpi_refresh",
    "medallion_refresh",
    "named_fact",
    "fact_csv_export",
    "fact_partitioned_write",
    "lot_quality_quarantine",
    "incremental_lot_merge",
    "current_snapshot",
]
