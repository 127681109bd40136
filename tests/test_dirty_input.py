"""Dirty input: missing names, missing costs and flags, re-sent lots, repeated lines, odd
spellings, stale fields and empty tables. Each case changes the hand-worked boundary lots
(see test_boundaries) in one way."""

from __future__ import annotations

import datetime as dt

from lotsight.operators.dedup import current_lots, fact_lots, rejected_lots
from lotsight.plans import aging, analytics, dashboard, quality
from tests.helpers import lot, lots_frame

BASE = [
    lot("r1", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50),
    lot("r2", "h1", "w1", "s1", "c1", "i2", "2025-01-01", 151, 10, 2.50),
    lot("r3", "h1", "w2", "s2", "c1", "i3", "2025-01-01", 161, 10, 5.00),
    lot("r4", "h2", "w1", "s3", "c1", "i4", "2025-03-01", 103, 4, 10.00),
    lot("r5", "h2", "w1", "s4", "c1", "i5", "2025-03-01", 121, 20, 1.01),
    lot("r6", "h2", "w2", "s4", "c2", "i6", "2025-03-01", 122, 7, 3.00),
    lot("r7", "h2", "w2", "s4", "c2", "i6", "2025-03-01", 123, 0, 5.00),
]


def replace(record_id, **changes):
    rows = [r for r in BASE if r[0] != record_id]
    original = next(r for r in BASE if r[0] == record_id)
    names = ["record_id", "batch_id", "hospital", "ward", "supplier", "category", "item", "received", "expiry",
             "shelf_life", "days", "expired", "qty_received", "remaining", "cost", "waste", "month", "loaded_at"]
    values = dict(zip(names, original))
    values.update(changes)
    return rows + [tuple(values[n] for n in names)]


def test_missing_cost_is_counted_and_imputed_from_item(spark):
    lines = lots_frame(spark, replace("r7", cost=None, waste=None))
    nulls = quality.lot_null_profile(lines).collect()[0]
    assert nulls.unit_cost_usd == 1 and nulls.waste_value_usd == 1 and nulls.record_id == 0
    got = {r.record_id: (r.unit_cost_usd, r.cost_imputed, r.waste_value_usd) for r in aging.impute_unit_cost(lines).collect()}
    assert got["r7"] == (3.0, True, 0.0)
    assert got["r6"] == (3.0, False, 0.0)


def test_cost_stays_missing_without_other_lots_of_the_item(spark):
    lines = lots_frame(spark, replace("r1", cost=None, waste=None))
    got = {r.record_id: (r.unit_cost_usd, r.cost_imputed, r.waste_value_usd) for r in aging.impute_unit_cost(lines).collect()}
    assert got["r1"] == (None, False, None)


def test_null_flag_is_not_expired(spark):
    lines = lots_frame(spark, replace("r1", expired=None))
    assert [tuple(r) for r in analytics.expiry_status_counts(fact_lots(lines)).collect()] == [("Not Expired", 7)]


def test_newest_version_wins_and_ties_go_to_higher_batch(spark):
    later = dt.datetime(2025, 6, 8, 3, 0, 0)
    rows = BASE + [
        lot("r1", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 4, 2.50, batch_id=2, loaded_at=later),
        lot("r2", "h1", "w1", "s1", "c1", "i2", "2025-01-01", 151, 6, 2.50, batch_id=3, loaded_at=later),
        lot("r2", "h1", "w1", "s1", "c1", "i2", "2025-01-01", 151, 8, 2.50, batch_id=4, loaded_at=later),
    ]
    cur = {r.record_id: (r.batch_id, r.qty_remaining) for r in current_lots(lots_frame(spark, rows)).collect()}
    assert cur["r1"] == (2, 4)
    assert cur["r2"] == (4, 8)
    assert len(cur) == 7


def test_repeated_line_is_one_lot_and_reported(spark):
    lines = lots_frame(spark, BASE + [BASE[0]])
    assert analytics.record_count(fact_lots(lines)).collect()[0].total_records == 7
    report = [tuple(r)[:3] + (r.differs,) for r in quality.duplicate_record_report(lines).collect()]
    assert report == [("r1", 2, 1, False)]


def test_resent_version_differs(spark):
    later = dt.datetime(2025, 6, 8, 3, 0, 0)
    lines = lots_frame(spark, BASE + [lot("r1", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 4, 2.50, batch_id=2, loaded_at=later)])
    row = quality.duplicate_record_report(lines).collect()[0]
    assert (row.record_id, row.line_count, row.batch_count, row.differs) == ("r1", 2, 2, True)
    assert row.first_loaded_at < row.last_loaded_at


def test_missing_hospital_dimension_row_leaves_null_group(spark):
    lines = lots_frame(spark, BASE)
    by_hospital = {r.hospital_name: r.total_records for r in analytics.records_by_hospital(fact_lots(lines)).collect()}
    assert by_hospital == {"h1": 3, "h2": 4}


def test_variant_spellings(spark):
    rows = BASE + [
        lot("r8", " h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 1, 1.0),
        lot("r9", "H1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 1, 1.0),
        lot("r10", "H1", "w1", "S1 ", "c1", "i1", "2025-01-01", 150, 1, 1.0),
    ]
    got = {(r.column_name, r.normalized_name): (r.spellings, r.lines) for r in quality.name_variant_groups(lots_frame(spark, rows)).collect()}
    assert got == {("hospital_name", "h1"): (3, 6), ("supplier_name", "s1"): (2, 5)}
    by_hospital = {r.hospital_name: r.total_records for r in analytics.records_by_hospital(fact_lots(lots_frame(spark, rows))).collect()}
    assert by_hospital[" h1"] == 1 and by_hospital["H1"] == 2


def test_quarantine_takes_first_failed_rule(spark):
    # Each line below breaks one rule on purpose; q1 breaks two and reports the first.
    rows = [
        lot("q0", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50),
        lot("q1", "  ", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, month="2025/01"),
        lot("q2", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, month="2025/01"),
        lot("q3", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, -1, 2.50),
        lot("q4", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 0.0),
        lot("q5", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, expiry=dt.date(2025, 5, 1)),
        lot("q6", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, days=6),
        lot("q7", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, waste=25.01),
        lot("q7", "h1", "w1", "s1", "c1", "i1", "2025-01-01", 150, 10, 2.50, waste=25.01),
    ]
    got = {r.record_id: r.reason for r in quality.quarantined_lines(lots_frame(spark, rows)).collect()}
    assert got == {
        "q1": "missing_name",
        "q2": "bad_month",
        "q3": "bad_quantity",
        "q4": "bad_cost",
        "q5": "bad_expiry",
        "q6": "stale_derived",
        "q7": "stale_derived",
    }


def test_empty_input(spark):
    empty = lots_frame(spark, [])
    fact = fact_lots(empty)
    assert analytics.record_count(fact).collect()[0].total_records == 0
    assert set(quality.lot_null_profile(empty).collect()[0].asDict().values()) == {0}
    assert [tuple(r) for r in dashboard.location_waste_scale(fact).collect()] == [(None, None, None)]
    assert [tuple(r) for r in dashboard.executive_kpis(fact).collect()] == [(None, 0.0, 0, 0)]
    assert [tuple(r) for r in dashboard.location_count(fact).collect()] == [(0, 0)]
    assert dashboard.highest_risk_supplier(fact).count() == 0
    assert dashboard.worst_ward_hospitals(fact).count() == 0
    assert analytics.supplier_waste_rank(fact).count() == 0
    series = aging.waste_as_of_series(empty).collect()
    assert len(series) == 53 and all(r.lots == 0 and r.waste_usd == 0.0 for r in series)
