"""Every job runs on empty source tables: no failure, and aggregates over nothing give
their documented empty results."""

from __future__ import annotations

import pytest

from lotsight import jobs
from lotsight.__main__ import available_queries
from lotsight.schemas import SOURCE_SCHEMAS
from lotsight.session import new_work_dir


@pytest.fixture(scope="module")
def empty_root(spark):
    root = new_work_dir(spark, "test-empty-tables")
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


ONE_ROW = {"record_count", "executive_kpis", "location_count", "location_waste_scale", "approx_location_waste_scale", "lot_null_profile"}


@pytest.mark.parametrize("name", available_queries())
def test_job_runs_on_empty_tables(spark, empty_root, name):
    rows = getattr(jobs, name)(spark, empty_root).collect()
    if name in ONE_ROW:
        assert len(rows) == 1
    elif name == "waste_as_of_series":
        assert len(rows) == 53
    elif name in ("gold_kpi_refresh", "medallion_refresh", "observed_refresh"):
        assert all(r.row_count == 0 for r in rows)
    elif name == "lot_schema_profile":
        assert len(rows) == 18 and all(r.row_count == 0 for r in rows)
    elif name == "waste_total_reconciliation":
        assert len(rows) == 5
    else:
        assert rows == []
