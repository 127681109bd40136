"""Gold tables updated from changed lots equal a full rebuild after every run."""

from __future__ import annotations

import datetime as dt

import pytest
from lotsight.plans import gold_changes
from lotsight.plans.refresh import Warehouse
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_lots
from tests.helpers import collect_sorted, land, lot, lots_frame


def test_lots_that_landed_again_are_found_in_one_read_of_the_earlier_lines(spark, small_root, monkeypatch):
    lines, plans, keep = read_lots(spark, small_root), [], gold_changes.stage

    def watched(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, purpose)

    monkeypatch.setattr(gold_changes, "stage", watched)
    work = new_work_dir(spark, "gold-changes-test")
    wh = Warehouse(f"{work}/warehouse", gold="gold_read_once")
    early = "loaded_at < timestamp '2025-05-01 00:00:00'"
    scans = lambda refresh: sum("FileScan" in line and refresh in line for plan in plans for line in plan.splitlines())
    gold_changes.refresh_gold(spark, land(lines.where(early), f"{work}/landing"), wh)
    assert scans("> 0)") == 0
    plans.clear()
    gold_changes.refresh_gold(spark, land(lines.where(f"not ({early})"), f"{work}/landing"), wh)
    assert (scans("<= 1)"), scans("> 1)")) == (1, 1)


def test_a_group_left_by_its_last_lot_is_gone(spark):
    day = lambda n: dt.datetime(2025, 6, n)
    first = [lot("r1", "h1", "w", "s", "c", "i", "2025-01-01", 10, 5, 2.0, loaded_at=day(1)),
             lot("r2", "h3", "w", "s", "c", "i", "2025-01-01", 10, 5, None, loaded_at=day(1))]
    moved = [lot("r1", "h2", "w", "s", "c", "i", "2025-01-01", 10, 4, 2.0, batch_id=2, loaded_at=day(2)),
             lot("r2", "h3", None, "s", "c", "i", "2025-01-01", 10, 5, 1.0, batch_id=2, loaded_at=day(2))]
    work = new_work_dir(spark, "gold-changes-test")
    wh = Warehouse(f"{work}/warehouse", gold="gold_moved")
    gold_changes.refresh_gold(spark, land(lots_frame(spark, first), f"{work}/landing"), wh)
    landing = land(lots_frame(spark, moved), f"{work}/landing")
    for _ in range(2):
        tables = gold_changes.refresh_gold(spark, landing, wh)
        assert collect_sorted(tables["kpi_waste_by_location"], "hospital_name") == [("h2", "w", 8.0, 1, 0, 4)]
