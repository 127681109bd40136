"""Hand-worked values for the cleaned lot table. Names and spellings are made up for the test."""

from __future__ import annotations

from lotsight.plans.cleaning import cleaned_lot_build
from lotsight.session import new_work_dir
from tests.helpers import collect_sorted, lot, lots_frame


def test_spellings_costs_and_expiry_fields(spark):
    lines = lots_frame(spark, [
        lot("r1", "North", "w", "s", "c", "Gauze", "2025-01-01", 150, 10, 1.00),
        lot("r2", " NORTH\t", "w", "s", "c", "gauze", "2025-01-01", 150, 10, 1.01, month="2025/01", days=3, expired=False, waste=9.0),
        lot("r3", "North", "", "s", "c", "Gauze ", "2025-01-01", 181, 10, None),
        lot("r4", "NORTH", "w", "s", "c", None, "2025-01-01", 180, 10, None),
        lot("r5", None, "w", "s", "c", "GAUZE", "2025-01-01", 180, None, 0.0),
    ])
    out = new_work_dir(spark, "cleaning-test")
    got = cleaned_lot_build(lines, out)
    rows = collect_sorted(got.select("record_id", "hospital_name", "ward", "item_name", "days_until_expiry", "is_expired", "unit_cost_usd", "waste_value_usd", "procurement_month"), "record_id")
    assert rows == [
        ("r1", "NORTH", "w", "Gauze", -1, True, 1.0, 10.0, "2025-01"),
        ("r2", "NORTH", "w", "Gauze", -1, True, 1.01, 10.1, "2025-01"),
        ("r3", "NORTH", None, "Gauze", 30, False, 0.67, 0.0, "2025-01"),
        ("r4", "NORTH", "w", None, 29, False, None, None, "2025-01"),
        ("r5", None, "w", "Gauze", 29, False, 0.0, None, "2025-01"),
    ]
    replaced = collect_sorted(spark.read.parquet(f"{out}/spellings"), "column_name", "spelling")
    assert replaced == [
        ("hospital_name", " NORTH\t", "NORTH"), ("hospital_name", "North", "NORTH"),
        ("item_name", "GAUZE", "Gauze"), ("item_name", "Gauze ", "Gauze"), ("item_name", "gauze", "Gauze"),
        ("ward", "", None),
    ]
