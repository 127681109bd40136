"""Data-quality reports on the landed lines and files.

Landed extracts repeat lots, re-deliver files, land late, misspell names and carry stale
derived fields. These reports find each kind of problem; ``classify_lines`` routes every
distinct line to a clean table or to quarantine with the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions.expiry import (
    derive_days_until_expiry,
    derive_expiry_date,
    derive_procurement_month,
    utc_date,
)
from lotsight.functions.money import exact, ratio, whole_cents
from lotsight.operators.dedup import current_lots, distinct_lines, first_landings
from lotsight.operators.profile import profile_nulls, profile_table
from lotsight.operators.ranking import preview_rows
from lotsight.policy import DEFAULT_POLICY, ExpiryPolicy
from lotsight.schemas import NAME_COLUMNS


def lot_schema_profile(lines: DataFrame) -> DataFrame:
    """Columns of the landed lot table with their types and its line count."""
    return profile_table(lines)


def lot_null_profile(lines: DataFrame) -> DataFrame:
    """Null count of every column over all landed lines, in one pass."""
    return profile_nulls(lines)


def lot_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` landed lines by record_id, then batch_id (a fixed order)."""
    return preview_rows(lines, n, [F.col("record_id").asc(), F.col("batch_id").asc()])


def _fails(ok: Column) -> Column:
    """A rule fails unless its test is true; a null test (a null input) fails."""
    return F.coalesce(~ok, F.lit(True))


# Validation rules in the order they are tried; a line is quarantined under the first it fails.
QUARANTINE_RULES = (
    "missing_name",
    "bad_month",
    "bad_quantity",
    "bad_cost",
    "bad_expiry",
    "stale_derived",
)


def stripped(name: Column) -> Column:
    """``name`` without leading and trailing white space, tabs and line ends included."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def lower_letters(name: Column) -> Column:
    """``name`` in lower case, letter by letter. Two capitals are replaced first, because
    ``lower`` looks at their neighbours or makes two letters of them."""
    return F.lower(F.translate(name, "Σİ", "σi"))


def rule_failures(policy: ExpiryPolicy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """(reason, failing test) for every validation rule, in order."""
    blank = F.lit(False)
    for n in NAME_COLUMNS:
        blank = blank | F.coalesce(stripped(F.col(n)) == "", F.lit(True))
    days = F.col("days_until_expiry")
    waste_ok = F.when(
        days < policy.waste_horizon,
        whole_cents("waste_value_usd") == F.round(exact("unit_cost_usd") * F.col("qty_remaining") * 100, 0).cast("bigint"),
    ).otherwise(whole_cents("waste_value_usd") == 0)
    return [
        ("missing_name", blank),
        ("bad_month", _fails(F.col("procurement_month") == derive_procurement_month("received_date"))),
        (
            "bad_quantity",
            _fails((F.col("qty_remaining") >= 0) & (F.col("qty_received") > 0)),
        ),
        ("bad_cost", _fails(F.col("unit_cost_usd") > 0)),
        ("bad_expiry", _fails(F.col("expiry_date") == derive_expiry_date("received_date", "shelf_life_days"))),
        (
            "stale_derived",
            _fails(days == derive_days_until_expiry("expiry_date", policy.as_of))
            | _fails(F.col("is_expired") == (days < 0))
            | _fails(waste_ok),
        ),
    ]


def first_failed_rule(policy: ExpiryPolicy = DEFAULT_POLICY) -> Column:
    """Reason of the first failing rule, null for a clean line."""
    reason = None
    for name, failed in rule_failures(policy):
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def classify_lines(lines: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct (record_id, batch_id) line with ``reason`` (null when clean)."""
    return distinct_lines(lines).withColumn("reason", first_failed_rule(policy))


def quarantined_lines(lines: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct lines failing a rule, with the first failed rule."""
    return classify_lines(lines, policy).where(F.col("reason").isNotNull()).select("record_id", "batch_id", "reason")


def quarantine_summary(lines: DataFrame, policy: ExpiryPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per hospital (as written, null a group) and failed rule: quarantined distinct lines
    and their percentage of the hospital's distinct landed lines, to route fixes to sites.

    Lines are classified once; the per-hospital total comes from a window over the
    aggregated (hospital, rule) rows, at most one row per rule for each hospital."""
    per_reason = classify_lines(lines, policy).groupBy("hospital_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("hospital_name"))
    return (
        per_reason.withColumn("_total", total)
        .where(F.col("reason").isNotNull())
        .select("hospital_name", "reason", "lines", ratio(F.col("lines"), F.col("_total"), 100.0).alias("share_pct"))
    )


def duplicate_record_report(lines: DataFrame) -> DataFrame:
    """Lot ids landed on more than one line: line and batch counts, first and last landing,
    and whether any two versions differ outside batch_id and loaded_at (null equals null,
    text compared exactly).

    Repeated ids are found from the id column alone; only their lines, a few percent of all,
    are read in full, shuffled and compared. A lot differs when its least and its greatest
    version are not the same."""
    content = F.struct(*[c for c in lines.columns if c not in ("record_id", "batch_id", "loaded_at")])
    repeated = lines.groupBy("record_id").agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > 1)
    return (
        lines.join(repeated, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (~F.min(content).eqNullSafe(F.max(content))).alias("differs"),
        )
    )


def late_arrival_report(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per hospital (as written on the first landing of each lot, null a group): lots, lots
    whose first landing came more than ``late_after_days`` after receipt, and the worst
    delay in days (UTC landing date minus received date)."""
    first = first_landings(lines.select("record_id", "batch_id", "loaded_at", "hospital_name", "received_date"))
    lateness = F.datediff(utc_date("loaded_at"), F.col("received_date"))
    return (
        first.withColumn("_late", lateness)
        .groupBy("hospital_name")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.count_if(F.col("_late") > late_after_days).alias("late_lots"),
            F.max("_late").cast("int").alias("max_lateness_days"),
        )
    )


def catalog_category_mismatch(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current lots whose category differs from the catalog's category for their item.

    The catalog side is one row per item; the planner broadcasts it while its measured size
    is under the broadcast threshold and otherwise shuffles, with skewed item partitions
    split at run time."""
    cur = current_lots(lines.select("record_id", "batch_id", "loaded_at", "item_name", "category"))
    items = catalog.select("item_name", F.col("category").alias("catalog_category"))
    return (
        cur.where(F.col("category").isNotNull() & F.col("item_name").isNotNull())
        .join(items, "item_name")
        .where(F.col("category") != F.col("catalog_category"))
        .select("record_id", "item_name", F.col("category").alias("lot_category"), "catalog_category")
    )


def unknown_item_lots(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item names of current lots that match no catalog item exactly, with lot counts.

    Lots are counted per name first, so only distinct names meet the catalog."""
    cur = current_lots(lines.select("record_id", "batch_id", "loaded_at", "item_name"))
    per_name = cur.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count(F.lit(1)).alias("lots"))
    return per_name.join(catalog.select("item_name"), "item_name", "left_anti")


def name_variant_groups(lines: DataFrame, columns: tuple[str, ...] = ("hospital_name", "supplier_name")) -> DataFrame:
    """Names written several ways that differ only by case or outer white space.

    Lines are first counted per raw spelling (partial aggregation keeps a busy supplier
    cheap), then spellings are grouped by their trimmed, lower-cased form."""
    long = lines.select(*columns).unpivot([], list(columns), "column_name", "raw").where(F.col("raw").isNotNull())
    per_spelling = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_lines"))
    normalized = lower_letters(stripped(F.col("raw")))
    return (
        per_spelling.groupBy("column_name", normalized.alias("normalized_name"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_lines").alias("lines"))
        .where(F.col("spellings") >= 2)
    )


def redelivered_files(batches: DataFrame) -> DataFrame:
    """Landing files delivered more than once, with their deliveries and batch ids."""
    return (
        batches.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.sort_array(F.collect_list("batch_id")).alias("batch_ids"),
        )
        .where(F.col("deliveries") > 1)
    )


def file_landing_delays(batches: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per hospital: extract files, files landing more than ``late_after_days`` after their
    extract date (UTC), the worst delay, and files without a declared line count."""
    delay = F.datediff(utc_date("landed_at"), F.col("extract_date"))
    return (
        batches.withColumn("_delay", delay)
        .groupBy("hospital_name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("_delay") > late_after_days).alias("late_files"),
            F.max("_delay").cast("int").alias("max_delay_days"),
            F.count_if(F.col("declared_rows").isNull()).alias("undeclared_files"),
        )
    )
