"""Hand-worked values for the supplier scorecard, the expiry forecast and the ward ranking, and
loading jobs that keep their state between calls."""

from __future__ import annotations

import datetime as dt

import pytest

from lotsight import jobs
from lotsight.__main__ import main
from lotsight.operators import dedup
from lotsight.operators.dedup import fact_lots
from lotsight.plans import aging, dashboard
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_lots
from tests.helpers import boundary_lots, collect_sorted, lot, lots_frame


def test_supplier_scorecard(spark):
    on_time, late = dt.datetime(2025, 1, 15, 23, 0), dt.datetime(2025, 1, 16, 1, 0)
    lines = lots_frame(spark, [
        lot("r1", "h", "w", "A", "c1", "i1", "2025-01-01", 10, 10, 2.0, loaded_at=on_time),
        lot("r2", "h", "w", "A", "c1", "i2", "2025-01-01", 365, 5, 1.0, loaded_at=late),
        # Landed in time, then sent again much later: not late.
        lot("r3", "h", "w", "A", "c2", "i1", "2025-01-01", 155, 10, 4.0, batch_id=1, loaded_at=on_time),
        lot("r3", "h", "w", "A", "c2", "i1", "2025-01-01", 155, 5, 4.0, batch_id=2, loaded_at=dt.datetime(2025, 3, 1)),
        lot("r4", "h", "w", "B", "c1", "unlisted", "2025-01-01", 155, 2, 10.0, loaded_at=on_time),
        lot("r5", "h", None, "B", "c1", "i1", "2025-01-01", 10, 99, 9.0, loaded_at=late),
    ])
    catalog = spark.createDataFrame([("i1", "c1"), ("i1", "c1"), ("i2", None), (None, "c1")], "item_name string, category string")
    got = collect_sorted(dashboard.supplier_scorecard(lines, catalog), "supplier_name")
    assert [r[:3] + r[5:] for r in got] == [("A", 3, 40.0, 1, 2), ("B", 1, 20.0, 0, 0)]
    assert [r[3:5] for r in got] == [pytest.approx((40 / 30, 100 / 3)), pytest.approx((20 / 30, 0.0))]


@pytest.mark.parametrize("most_repeated", [dedup.MOST_REPEATED_KEYS, 0])
def test_late_lots_of_lines_sent_again_or_without_an_id(spark, monkeypatch, most_repeated):
    monkeypatch.setattr(dedup, "MOST_REPEATED_KEYS", most_repeated)
    on_time, late, later = dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 20), dt.datetime(2025, 2, 1)
    line = lambda record_id, supplier, landed: lot(record_id, "h", "w", supplier, "c", "i", "2025-01-01", 10, 1, 1.0, loaded_at=landed)
    lines = lots_frame(spark, [
        line("r1", "A", late),
        line("r2", "A", late), line("r2", "A", late),
        line("r3", "A", on_time), line("r3", "B", late),
        line("r4", "A", late), line("r4", "B", later),
        line(None, "C", late),
        line("r5", None, late),
    ])
    catalog = spark.createDataFrame([("i", "c")], "item_name string, category string")
    got = collect_sorted(dashboard.supplier_scorecard(lines, catalog).select("supplier_name", "lots", "late_lots"), "supplier_name")
    assert got == [("A", 2, 2), ("B", 2, 1), ("C", 1, 0)]


def test_expiry_forecast_counts_every_unexpired_lot(spark):
    fact = fact_lots(boundary_lots(spark))
    got = collect_sorted(aging.expiry_value_forecast(fact), "category", "week_start")
    assert got == [
        ("c1", dt.date(2025, 6, 1), 1, 25.0),
        ("c1", dt.date(2025, 6, 8), 2, 90.0),
        ("c1", dt.date(2025, 6, 29), 1, 20.2),
        ("c2", dt.date(2025, 6, 29), 2, 21.0),
    ]


def test_ward_types_share_a_rank(spark):
    lines = lots_frame(spark, [
        lot("r1", "h1", "w1", "s", "c", "i", "2025-01-01", 10, 10, 1.0),
        lot("r2", "h2", "w2", "s", "c", "i", "2025-01-01", 10, 10, 1.0),
        lot("r3", "h2", "w3", "s", "c", "i", "2025-01-01", 160, 5, 1.0),
    ])
    got = collect_sorted(dashboard.ward_type_risk(lines), "ward")
    assert got == [("w1", 1, 10.0, 1, 0, 1), ("w2", 1, 10.0, 1, 0, 1), ("w3", 1, 5.0, 0, 1, 3)]


def test_loading_job_keeps_its_state_between_calls(spark, small_root):
    state = new_work_dir(spark, "test-state")
    first = jobs.bronze_lot_ingest(spark, small_root, state=state).select("batch_id", "lines_loaded")
    again = jobs.bronze_lot_ingest(spark, small_root, state=state).select("batch_id", "lines_loaded")
    assert collect_sorted(again, "batch_id") == collect_sorted(first, "batch_id")
    assert spark.read.parquet(f"{state}/bronze/supply_lots").count() == read_lots(spark, small_root).count()


def test_command_line_refuses_state_for_a_report(small_root):
    with pytest.raises(SystemExit):
        main(["record_count", small_root, "--state", "unused"])
