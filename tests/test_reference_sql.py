"""Every query with reference SQL returns the same rows, columns and types as the SQL run
in DuckDB, on the smallest tables and on the dirty copy (nulls, repeats, odd spellings)."""

from __future__ import annotations

import pytest

from lotsight import jobs
from lotsight.plans.reference_sql import available, reference_sql
from tests.helpers import duckdb_over, rows_of, same_rows

# Queries whose rows come in a defined order; the order is checked too.
ORDERED = {
    "records_by_hospital",
    "waste_by_category",
    "top_suppliers_by_waste",
    "locations_with_waste",
    "top_items_per_category",
    "cumulative_monthly_waste",
    "critical_expiry_watchlist",
    "monthly_waste_trend",
    "lot_preview",
    "waste_as_of_series",
}

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BIGINT[]": "array<bigint>",
}


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    result = getattr(jobs, name)(spark, root)
    got = result.collect()
    con = duckdb_over(root)
    cursor = con.execute(reference_sql(name))
    expected = cursor.fetchall()
    names = [d[0] for d in cursor.description]
    types = [DUCK_TO_SPARK[str(d[1])] for d in cursor.description]
    assert result.columns == names
    assert [f.dataType.simpleString() for f in result.schema.fields] == types
    assert len(got) == len(expected)
    assert same_rows(got, expected)
    if name in ORDERED:
        assert rows_of(got) == rows_of(expected)
