"""Wide dashboard tables agree cell by cell with the long KPI rows they pivot."""

from __future__ import annotations

from lotsight import jobs
from lotsight.operators.dedup import fact_lots
from lotsight.plans import dashboard
from lotsight.sources.tables import read_lots


def test_location_matrix_cells_are_location_totals(spark, odd_root):
    matrix = jobs.location_waste_matrix(spark, odd_root).collect()
    long = {(r.hospital_name, r.ward): r.total_waste_usd for r in jobs.kpi_waste_by_location(spark, odd_root).collect()}
    wards = {w for _, w in long}
    for row in matrix:
        cells = row.asDict()
        hospital = cells.pop("hospital_name")
        assert set(cells) == wards
        for ward, value in cells.items():
            assert value == long.get((hospital, ward)), (hospital, ward)
    assert {r.hospital_name for r in matrix} == {h for h, _ in long}


def test_supplier_category_matrix_sums_supplier_items(spark, small_root):
    matrix = {r.supplier_name: r.asDict() for r in jobs.supplier_category_matrix(spark, small_root).collect()}
    items = jobs.kpi_supplier_item(spark, small_root).collect()
    sums = {}
    for r in items:
        key = (r.supplier_name, r.category)
        sums[key] = round(sums.get(key, 0.0) + (r.total_waste_usd or 0.0), 2)
    for (supplier, category), total in sums.items():
        assert round(matrix[supplier][category], 2) == total


def test_highest_risk_ward_other_measures(spark, small_root):
    fact = fact_lots(read_lots(spark, small_root))
    expired = dashboard.highest_risk_ward(fact, "expired").collect()[0]
    per_ward = {r.ward: r.expired_count for r in jobs.kpi_waste_by_location(spark, small_root).groupBy("ward").sum("expired_count").withColumnRenamed("sum(expired_count)", "expired_count").collect()}
    top = max(per_ward.values())
    assert expired.expired_count == top and expired.ward == min(w for w, v in per_ward.items() if v == top)
    assert dashboard.highest_risk_ward(fact, "at_risk").columns == ["ward", "at_risk_count"]
