"""Reports over a few lots, compared with values worked out by hand.

The seven lots of ``boundary_lots`` waste 25, 25, 50, 40, 20.20, 0 and 0 dollars."""

from __future__ import annotations

import datetime as dt

import pytest

from lotsight.plans import aging, analytics, dashboard, quality
from tests.helpers import boundary_lots, lot, lots_frame, rows_of, same_rows


@pytest.fixture(scope="module")
def lots(spark):
    return boundary_lots(spark).cache()


@pytest.fixture(scope="module")
def deliveries(spark):
    day = lambda n: dt.datetime(2025, 6, n, 12)
    rows = [
        (1, "a.csv", "h", dt.date(2025, 6, 1), day(3), 5),
        (2, "a.csv", "h", dt.date(2025, 6, 1), day(4), None),
        (3, "b.csv", None, dt.date(2025, 6, 8), day(8), 1),
    ]
    return spark.createDataFrame(
        rows, "batch_id long, file_name string, hospital_name string, extract_date date, landed_at timestamp, declared_rows int"
    )


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("i1", "c1"), ("i2", "other"), ("i6", "c2")], "item_name string, category string")


def test_watchlist_holds_days_0_to_10_soonest_first(lots):
    assert rows_of(dashboard.critical_expiry_watchlist(lots).collect()) == [
        ("r2", "h1", "w1", "s1", "c1", "i2", dt.date(2025, 6, 1), 0, 10, 2.5, 25.0),
        ("r3", "h1", "w2", "s2", "c1", "i3", dt.date(2025, 6, 11), 10, 10, 5.0, 50.0),
    ]


def test_monthly_trend_against_last_and_base_month(lots):
    assert rows_of(dashboard.monthly_waste_trend(lots, base_month="2025-01").collect()) == [
        ("2025-01", 100.0, None, 0.0),
        ("2025-03", 60.2, -39.8, -39.8),
    ]


def test_suppliers_against_the_average_of_40_05(lots):
    waste = {"s1": 50.0, "s2": 50.0, "s3": 40.0, "s4": 20.2}
    expected = [(name, total, total / 40.05) for name, total in waste.items()]
    assert same_rows(dashboard.supplier_waste_index(lots).collect(), expected)
    assert rows_of(analytics.top_suppliers_by_waste(lots, k=3).collect()) == [("s1", 50.0), ("s2", 50.0), ("s3", 40.0)]


def test_waste_against_unit_costs_and_stock_value(lots):
    expected = [("2025-01", 100.0, 10.0, 100.0, 100.0), ("2025-03", 60.2, 19.01, 81.2, 60.2 / 81.2 * 100)]
    assert same_rows(dashboard.waste_vs_inventory(lots).collect(), expected)


def test_waste_per_hospital_and_month(lots):
    expected = [("h1", "2025-01", 3, 1, 100.0), ("h2", "2025-03", 4, 0, 60.2)]
    assert same_rows(dashboard.hospital_month_waste(lots).collect(), expected)


def test_supplier_trend_skips_months_without_lots(spark):
    lines = lots_frame(spark, [
        lot("r1", "h", "w", "s", "c", "i", "2025-01-01", 10, 10, 1.0),
        lot("r2", "h", "w", "s", "c", "i", "2025-03-01", 10, 5, 1.0),
        lot("r3", "h", "w", "t", "c", "i", "2025-03-01", 10, 3, 1.0),
    ])
    expected = [("s", "2025-01", 1, 10.0, None), ("s", "2025-03", 1, 5.0, -50.0), ("t", "2025-03", 1, 3.0, None)]
    assert same_rows(dashboard.supplier_waste_trend(lines).collect(), expected)


def test_locations_two_days_later(lots):
    expected = [("h1", "w1", 50.0, 2, 0, 20), ("h1", "w2", 50.0, 0, 1, 10), ("h2", "w1", 60.2, 0, 2, 24), ("h2", "w2", 21.0, 0, 2, 7)]
    assert same_rows(aging.location_kpis_as_of(lots, as_of="2025-06-03").collect(), expected)


def test_calendar_weeks_start_on_the_given_day(lots):
    expected = [("h1", 1, 1, 25.0), ("h1", 2, 1, 50.0), ("h2", 2, 1, 40.0), ("h2", 5, 3, 41.2)]
    assert same_rows(aging.expiry_calendar(lots, as_of="2025-06-01").collect(), expected)


def test_shelf_life_rule_includes_both_ends(spark, lots):
    rules = spark.createDataFrame([("c1", 103, 150)], "category string, min_days int, max_days int")
    checked = {r.record_id: r.in_policy for r in aging.shelf_life_policy_check(lots, rules).collect()}
    assert checked == {"r1": True, "r2": False, "r3": False, "r4": True, "r5": True, "r6": None, "r7": None}


def test_lateness_counts_from_the_first_landing(spark):
    later = dt.datetime(2025, 6, 20)
    lines = lots_frame(spark, [
        lot("r1", "h", "w", "s", "c", "i", "2025-05-18", 90, 1, 1.0),
        lot("r1", "h", "w", "s", "c", "i", "2025-05-18", 90, 1, 1.0, batch_id=2, loaded_at=later),
        lot("r2", "h", "w", "s", "c", "i", "2025-05-17", 90, 1, 1.0),
    ])
    assert rows_of(quality.late_arrival_report(lines).collect()) == [("h", 2, 1, 15)]


def test_late_and_repeated_files(deliveries):
    assert same_rows(quality.file_landing_delays(deliveries).collect(), [("h", 2, 1, 3, 1), (None, 1, 0, 0, 0)])
    again = quality.redelivered_files(deliveries).collect()
    assert rows_of(again) == [("a.csv", 2, dt.datetime(2025, 6, 3, 12), dt.datetime(2025, 6, 4, 12), (1, 2))]


def test_items_against_the_catalog(lots, catalog):
    assert rows_of(quality.catalog_category_mismatch(lots, catalog).collect()) == [("r2", "i2", "c1", "other")]
    assert same_rows(quality.unknown_item_lots(lots, catalog).collect(), [("i3", 1), ("i4", 1), ("i5", 1)])


def test_preview_and_share_of_quarantined_lines(spark):
    lines = lots_frame(spark, [
        lot("r2", "h", None, "s", "c", "i", "2025-05-01", 90, 1, 1.0),
        lot("r2", "h", None, "s", "c", "i", "2025-05-01", 90, 1, 1.0),
        lot("r1", "h", "w", "s", "c", "i", "2025-05-01", 90, 1, 1.0),
    ])
    assert rows_of(quality.quarantine_summary(lines).collect()) == [("h", "missing_name", 1, 50.0)]
    assert [r.record_id for r in quality.lot_preview(lines, n=2).collect()] == ["r1", "r2"]
