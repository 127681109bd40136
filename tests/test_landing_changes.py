"""Changes of a landing against the stored lots, and profiles taken while tables are written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.plans import landing_changes
from lotsight.plans.refresh import Warehouse
from lotsight.plans.write_profiles import observed_refresh
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_lots
from tests.helpers import boundary_lots, collect_sorted, lot, lots_frame


def _lines(spark):
    at = lambda n, day, left, batch=1: lot(
        n, "h", "w", "s", "c", "i", "2025-05-01", 30, left, 2.0, batch_id=batch, loaded_at=dt.datetime(2025, 6, day, 23 if day == 1 else 0)
    )
    return lots_frame(spark, [at("a", 1, 5), at("a", 2, 4, 2), at("a", 2, 3, 3), at("b", 1, 7), at("b", 2, 7, 2), at("c", 2, None, 2), at("d", 1, 1)])


def test_a_landing_is_compared_with_the_lots_known_before(spark):
    earlier, landed = landing_changes.split_last_day(_lines(spark))
    stored = landing_changes.store_by_lot(earlier, "landing_test.known", new_work_dir(spark, "test-landing"))
    got = collect_sorted(landing_changes.landing_changes(landed, stored), "record_id")
    assert got == [("a", 3, False, 5, 3, 10.0, 6.0), ("c", 2, True, None, None, None, None)]


def test_no_landing_changes_nothing(spark):
    earlier, landed = landing_changes.split_last_day(_lines(spark).limit(0))
    stored = landing_changes.store_by_lot(earlier, "landing_test.none", new_work_dir(spark, "test-landing"))
    assert landing_changes.landing_changes(landed, stored).collect() == []


def test_stored_lots_stay_where_they_are(spark, small_root):
    earlier, landed = landing_changes.split_last_day(read_lots(spark, small_root))
    stored = landing_changes.store_by_lot(earlier, "landing_test.large", new_work_dir(spark, "test-landing"))
    assert len(stored.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = landing_changes.landing_changes(landed, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_profiles_equal_those_of_the_written_tables(spark):
    wh = Warehouse(new_work_dir(spark, "test-observed"), silver="observed_silver", gold="observed_gold")
    found = {}
    for r in observed_refresh(spark, boundary_lots(spark), wh).collect():
        found.setdefault(r.table_name, []).append(tuple(r)[1:])
    assert len(found) == 10
    for table, profile in found.items():
        written = spark.table(f"{wh.gold if table.startswith('kpi_') else wh.silver}.{table}")
        assert [p[0] for p in profile] == written.columns
        for column, *figures in profile:
            value = F.col(column)
            read = written.agg(F.count(F.lit(1)), F.count_if(value.isNull()), F.min(value).cast("string"), F.max(value).cast("string"))
            assert figures == list(read.first())
    assert found["rejected_lots"][0] == ("record_id", 0, 0, None, None)
    assert ("days_until_expiry", 7, 0, "-1", "31") in found["fact_supply_inventory"]


def test_refresh_counts_every_current_lot(spark, odd_root):
    rows = {r.table_name: r.row_count for r in jobs.observed_refresh(spark, odd_root).collect()}
    lots = spark.read.parquet(f"{odd_root}/supply_lots.parquet").select("record_id").distinct().count()
    assert rows["fact_supply_inventory"] + rows["rejected_lots"] == lots
