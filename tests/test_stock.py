"""Hand-worked values for the stock and purchasing reports."""

from __future__ import annotations

import datetime as dt

import pytest

from lotsight.plans import stock
from tests.helpers import collect_sorted, lot, lots_frame

RECEIVED = "2025-01-01"


def test_price_variance_keeps_unpriced_lots_in_view(spark):
    lines = lots_frame(spark, [
        lot("r1", "h", "w", "A", "c", "i1", RECEIVED, 10, 1, 3.0, qty_received=10),
        lot("r2", "h", "w", "A", "c", "i1", RECEIVED, 10, 1, None, qty_received=50),
        lot("r3", "h", "w", "A", "c", "i2", RECEIVED, 10, 1, 9.0, qty_received=10),
        lot("r4", "h", "w", None, "c", None, RECEIVED, 10, 1, 9.0, qty_received=10),
    ])
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    catalog = spark.createDataFrame(
        [(1, "i1", 9.0, old), (2, "i1", 2.5, new), (3, "i2", None, new), (4, None, 7.0, new)],
        "item_id long, item_name string, list_price_usd double, updated_at timestamp",
    )
    got = collect_sorted(stock.supplier_price_variance(lines, catalog), "supplier_name")
    assert got == [(None, 1, 1, None, None, None), ("A", 3, 2, 30.0, 25.0, pytest.approx(20.0))]


def test_critical_stock_goes_to_the_ward_that_uses_most(spark):
    lines = lots_frame(spark, [
        lot("r1", "h", "w1", "s", "c", "i", RECEIVED, 155, 90, 1.0),
        lot("r2", "h", "w2", "s", "c", "i", RECEIVED, 155, 40, 1.0),
        lot("r3", "h", "w3", "s", "c", "i", RECEIVED, 155, 40, 1.0),
        lot("r4", "h", "w0", "s", "c", "i", RECEIVED, 300, -5, 1.0),
        lot("r5", "other", "w4", "s", "c", "i", RECEIVED, 300, 0, 1.0),
    ])
    got = collect_sorted(stock.critical_stock_redistribution(lines), "record_id")
    assert [(r[0], *r[6:]) for r in got] == [("r1", "w2", 60), ("r2", "w2", 60), ("r3", "w3", 60)]


def test_versions_start_only_where_content_changes(spark):
    day = lambda n: dt.datetime(2025, 2, n)
    landed = lambda batch, n, left: lot("r", "h", None, "s", "c", "i", RECEIVED, 155, left, 1.0, batch_id=batch, loaded_at=day(n))
    lines = lots_frame(spark, [landed(1, 1, 9), landed(1, 1, 9), landed(2, 2, 9), landed(3, 3, 7), landed(4, 3, 5), landed(5, 4, 9)])
    got = collect_sorted(stock.lot_version_history(lines).select("version", "valid_from", "valid_to", "qty_remaining"), "version")
    assert got == [(1, day(1), day(3), 9), (2, day(3), day(4), 5), (3, day(4), None, 9)]


def test_newer_lots_count_until_the_older_one_expires(spark):
    lines = lots_frame(spark, [
        lot("old", "h", "w", "s", "c", "i", "2025-01-01", 31, 5, 1.0),
        lot("same day", "h", "w", "s", "c", "i", "2025-01-01", 500, 10, 1.0),
        lot("newer", "h", "w", "s", "c", "i", "2025-01-02", 500, 60, 1.0),
        lot("last day", "h", "w", "s", "c", "i", "2025-02-01", 500, 99, 1.0),
        lot("too late", "h", "w", "s", "c", "i", "2025-02-02", 500, 0, 1.0),
        lot("not used", "h", "w", "s", "c", "i", "2025-01-03", 500, 100, 1.0),
        lot("miscounted", "h", "w", "s", "c", "i", "2025-01-03", 500, -1, 1.0),
        lot("other ward", "h", "w2", "s", "c", "i", "2025-01-03", 500, 0, 1.0),
        lot("used up", "h", "w", "s", "c", "i", "2025-01-01", 31, 0, 1.0),
    ])
    got = stock.fifo_breaches(lines).select("record_id", "newer_lots_used", "newer_units_used").collect()
    assert [tuple(r) for r in got] == [("old", 2, 41)]


def test_stock_is_used_in_order_of_expiry_at_the_past_rate(spark):
    # First receipt 100 days before the reference date and 200 units used since: two a day.
    lines = lots_frame(spark, [
        lot("gone", "h", "w", "s", "c", "i", "2025-02-21", 10, 0, 1.0, qty_received=150),
        lot("r1", "h", "w", "s", "c", "i", "2025-05-22", 20, 30, 2.0, qty_received=80),
        lot("r2", "h", "w", "s", "c", "i", "2025-05-22", 20, 5, 1.5, qty_received=5),
        lot("r3", "h", "w", "s", "c", "i", "2025-05-22", 25, 50, None, qty_received=50),
        lot("r4", "h", "w", "s", "c", "i", "2025-05-22", 110, 10, 1.0, qty_received=10),
        lot("r5", "h", "unused", "s", "c", "i", "2025-05-22", 30, 7, 1.0, qty_received=7),
    ])
    got = collect_sorted(stock.unused_stock_forecast(lines), "record_id")
    assert got == [
        ("r1", 10, 30, 10, 20.0), ("r2", 10, 5, 5, 7.5), ("r3", 15, 50, 40, None), ("r4", 100, 10, 0, 0.0), ("r5", 20, 7, 7, 7.0),
    ]
