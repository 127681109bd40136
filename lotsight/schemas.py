"""Declared schemas of the landed tables and of the Silver and Gold tables.

Reading with a declared schema keeps types fixed (a ``yyyy-MM`` month stays text instead of
being inferred as a timestamp) and lets a scan skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

NAME_COLUMNS = ("hospital_name", "ward", "supplier_name", "category", "item_name")
"""The five free-text names a lot carries; each becomes a Silver dimension."""

# One landed line of a lot record, in file order.
LOT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("shelf_life_days", T.IntegerType()),
        T.StructField("days_until_expiry", T.IntegerType()),
        T.StructField("is_expired", T.BooleanType()),
        T.StructField("qty_received", T.IntegerType()),
        T.StructField("qty_remaining", T.IntegerType()),
        T.StructField("unit_cost_usd", T.DoubleType()),
        T.StructField("waste_value_usd", T.DoubleType()),
        T.StructField("procurement_month", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One landed extract file.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

# Item master.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price_usd", T.DoubleType()),
        T.StructField("pack_size", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Shelf-life policy per category.
RULES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("min_days", T.IntegerType()),
        T.StructField("max_days", T.IntegerType()),
    ]
)

SOURCE_SCHEMAS = {
    "supply_lots": LOT_SCHEMA,
    "load_batches": BATCH_SCHEMA,
    "supply_catalog": CATALOG_SCHEMA,
    "shelf_life_rules": RULES_SCHEMA,
}

# Silver fact: names replaced by surrogate ids.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("hospital_id", T.IntegerType()),
        T.StructField("ward_id", T.IntegerType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("supplier_id", T.IntegerType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("shelf_life_days", T.IntegerType()),
        T.StructField("days_until_expiry", T.IntegerType()),
        T.StructField("is_expired", T.BooleanType()),
        T.StructField("qty_received", T.IntegerType()),
        T.StructField("qty_remaining", T.IntegerType()),
        T.StructField("unit_cost_usd", T.DoubleType()),
        T.StructField("waste_value_usd", T.DoubleType()),
        T.StructField("procurement_month", T.StringType()),
    ]
)

# dimension name -> (table, id column, name column), in the order the star lists them.
DIMENSIONS = {
    "hospital": ("dim_hospital", "hospital_id", "hospital_name"),
    "ward": ("dim_ward", "ward_id", "ward"),
    "category": ("dim_category", "category_id", "category"),
    "item": ("dim_item", "item_id", "item_name"),
    "supplier": ("dim_supplier", "supplier_id", "supplier_name"),
}


KPI_WASTE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("procurement_month", T.StringType()),
        T.StructField("total_waste_value_usd", T.DoubleType()),
        T.StructField("expired_stock_value_usd", T.DoubleType()),
        T.StructField("expired_item_count", T.LongType()),
        T.StructField("critical_zone_count", T.LongType()),
        T.StructField("at_risk_count", T.LongType()),
        T.StructField("total_inventory_value_usd", T.DoubleType()),
    ]
)

KPI_WASTE_BY_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("hospital_name", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("total_waste_usd", T.DoubleType()),
        T.StructField("expired_count", T.LongType()),
        T.StructField("at_risk_count", T.LongType()),
        T.StructField("total_qty_remaining", T.LongType()),
    ]
)

KPI_SUPPLIER_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("supplier_name", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_waste_usd", T.DoubleType()),
        T.StructField("expired_count", T.LongType()),
        T.StructField("total_qty_remaining", T.LongType()),
        T.StructField("total_cost_usd", T.DoubleType()),
        T.StructField("critical_zone_count", T.LongType()),
    ]
)
