"""Helpers to build small lot tables and compare results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.schemas import LOT_SCHEMA

AS_OF = dt.date(2025, 6, 1)


def norm(value):
    """Comparable form of one collected value (floats to 6 places, lists to tuples)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def same_rows(a, b) -> bool:
    return sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


def lot(
    record_id,
    hospital,
    ward,
    supplier,
    category,
    item,
    received,
    shelf_life,
    remaining,
    cost,
    qty_received=100,
    batch_id=1,
    loaded_at=dt.datetime(2025, 6, 1, 3, 0, 0),
    days=None,
    expired=None,
    waste=None,
    month=None,
    expiry=None,
):
    """One landed line; derived fields are computed as the source does unless given."""
    received = dt.date.fromisoformat(received) if isinstance(received, str) else received
    expiry = expiry if expiry is not None else received + dt.timedelta(days=shelf_life)
    days = days if days is not None else (expiry - AS_OF).days
    expired = expired if expired is not None else days < 0
    if waste is None and cost is not None and remaining is not None:
        waste = round(remaining * cost, 2) if days < 30 else 0.0
    month = month if month is not None else received.strftime("%Y-%m")
    return (
        record_id,
        batch_id,
        hospital,
        ward,
        supplier,
        category,
        item,
        received,
        expiry,
        shelf_life,
        days,
        expired,
        qty_received,
        remaining,
        cost,
        waste,
        month,
        loaded_at,
    )


def lots_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOT_SCHEMA)


def boundary_lots(spark: SparkSession) -> DataFrame:
    """Seven hand-worked lots around the day boundaries -1, 0, 10, 11, 29, 30 and 31."""
    rows = [
        lot("r1", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50),
        lot("r2", "h1", "w1", "s1", "c1", "i2", "2025-01-01", 151, 10, 2.50),
        lot("r3", "h1", "w2", "s2", "c1", "i3", "2025-01-01", 161, 10, 5.00),
        lot("r4", "h2", "w1", "s3", "c1", "i4", "2025-03-01", 103, 4, 10.00),
        lot("r5", "h2", "w1", "s4", "c1", "i5", "2025-03-01", 121, 20, 1.01),
        lot("r6", "h2", "w2", "s4", "c2", "i6", "2025-03-01", 122, 7, 3.00),
        lot("r7", "h2", "w2", "s4", "c2", "i6", "2025-03-01", 123, 0, 5.00),
    ]
    return lots_frame(spark, rows)


def collect_sorted(df: DataFrame, *cols) -> list[tuple]:
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).collect()]


def land(lines: DataFrame, folder: str, files: int = 1) -> str:
    """Add landed lines to a landing folder, each file holding whole batches; returns the folder."""
    lines.repartition(files, "batch_id").write.mode("append").parquet(folder)
    return folder


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("supply_lots", "load_batches", "supply_catalog", "shelf_life_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
