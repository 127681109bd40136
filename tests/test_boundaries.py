"""Hand-worked lots around the day boundaries, with expected results worked out by hand.

Lots (as of 2025-06-01; received 100 units each):
r1 h1 w1 s1 c1 i1  days -1  remaining 10 at 2.50 -> waste 25.00 (expired)
r2 h1 w1 s1 c1 i2  days  0  remaining 10 at 2.50 -> waste 25.00
r3 h1 w2 s2 c1 i3  days 10  remaining 10 at 5.00 -> waste 50.00
r4 h2 w1 s3 c1 i4  days 11  remaining  4 at 10.00 -> waste 40.00
r5 h2 w1 s4 c1 i5  days 29  remaining 20 at 1.01 -> waste 20.20
r6 h2 w2 s4 c2 i6  days 30  remaining  7 at 3.00 -> waste 0 (day 30 is not waste)
r7 h2 w2 s4 c2 i6  days 31  remaining  0 at 5.00 -> waste 0
"""

from __future__ import annotations

import pytest

from lotsight.operators.dedup import fact_lots
from lotsight.plans import aging, analytics, dashboard
from tests.helpers import boundary_lots


@pytest.fixture(scope="module")
def fact(spark):
    return fact_lots(boundary_lots(spark))


def test_waste_and_days_follow_the_source_rules(spark):
    rows = {r.record_id: (r.days_until_expiry, r.waste_value_usd) for r in boundary_lots(spark).collect()}
    assert rows == {
        "r1": (-1, 25.0),
        "r2": (0, 25.0),
        "r3": (10, 50.0),
        "r4": (11, 40.0),
        "r5": (29, 20.2),
        "r6": (30, 0.0),
        "r7": (31, 0.0),
    }


def test_worst_ward_and_top_hospital_differ(fact):
    assert [r.hospital_name for r in dashboard.worst_ward_hospitals(fact).collect()] == ["h2"]
    assert [tuple(r) for r in dashboard.top_waste_hospital(fact).collect()] == [("h1", 100.0)]


def test_location_count_counts_pairs_and_hospitals(fact):
    assert [tuple(r) for r in dashboard.location_count(fact).collect()] == [(4, 2)]


def test_location_scale_interpolates_median(fact, spark):
    assert [tuple(r) for r in dashboard.location_waste_scale(fact).collect()] == [(0.0, 50.0, 60.2)]
    without_r1 = fact.where("record_id <> 'r1'")
    assert [tuple(r) for r in dashboard.location_waste_scale(without_r1).collect()] == [(0.0, 37.5, 60.2)]


def test_expiry_status_day_zero_not_expired(fact):
    assert sorted(tuple(r) for r in analytics.expiry_status_counts(fact).collect()) == [("Expired", 1), ("Not Expired", 6)]


def test_most_critical_hospital_both_ends(fact):
    assert [tuple(r) for r in analytics.most_critical_hospital(fact).collect()] == [("h1", 2)]


def test_locations_with_waste_strictly_positive(fact):
    got = [tuple(r) for r in analytics.locations_with_waste(fact).collect()]
    assert got == [("h2", "w1", 60.2, 0), ("h1", "w1", 50.0, 1), ("h1", "w2", 50.0, 0)]


def test_top_items_keep_ties_and_zero(fact):
    got = [(r.category, r.item_name) for r in analytics.top_items_per_category(fact).collect()]
    assert got == [("c1", "i3"), ("c1", "i4"), ("c1", "i1"), ("c1", "i2"), ("c2", "i6")]


def test_supplier_rank_gap_after_tie(fact):
    got = {r.supplier_name: r.supplier_rank for r in analytics.supplier_waste_rank(fact).collect()}
    assert got == {"s1": 1, "s2": 1, "s3": 3, "s4": 4}


def test_running_total_skips_missing_month(fact):
    got = [tuple(r) for r in analytics.cumulative_monthly_waste(fact).collect()]
    assert got == [("2025-01", 100.0, 100.0), ("2025-03", 60.2, 160.2)]


def test_executive_kpis(fact):
    assert [tuple(r) for r in dashboard.executive_kpis(fact).collect()] == [(160.2, 25.0, 2, 5)]


def test_risk_bands_use_days(fact):
    got = {r.band: r.lots for r in dashboard.risk_distribution(fact).collect()}
    assert got == {"expired": 1, "critical": 2, "at_risk": 3, "safe": 1}


def test_reaging_one_day_later_moves_boundaries(spark):
    lines = boundary_lots(spark)
    got = {r.record_id: (r.days_until_expiry, r.is_expired, r.waste_value_usd) for r in aging.recompute_expiry_fields(lines, "2025-06-02").collect()}
    assert got["r2"] == (-1, True, 25.0)
    assert got["r6"] == (29, False, 21.0)
    assert got["r7"] == (30, False, 0.0)


def test_reconciliation_all_sources_agree(fact):
    got = {r.source: (r.total_waste_usd, r.matches) for r in dashboard.waste_total_reconciliation(fact).collect()}
    assert set(got) == {"kpi_waste_summary", "kpi_waste_by_location", "kpi_supplier_item", "waste_by_category", "cumulative_monthly_waste"}
    assert all(v == (160.2, True) for v in got.values())
