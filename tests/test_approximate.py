"""Approximate quantiles hold their rank guarantee, checked against the exact ranks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lotsight import jobs
from lotsight.operators.dedup import fact_lots
from lotsight.sources.tables import read_lots


def rank_ok(values, candidate, q, n):
    """True when ``candidate`` is a value whose 1-based rank r has |r - q*n| <= 0.01*n + 1."""
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == candidate]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_waste_quantiles_within_rank_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    fact = fact_lots(read_lots(spark, root))
    per_category = defaultdict(list)
    for r in fact.where("waste_value_usd > 0").select("category", "waste_value_usd").collect():
        per_category[r.category].append(r.waste_value_usd)
    got = jobs.approx_waste_quantiles(spark, root).collect()
    assert {r.category for r in got} == set(per_category)
    for r in got:
        values = per_category[r.category]
        n = len(values)
        assert r.lots == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, v, q, n), (r.category, q, v)


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_location_scale_median_within_rank_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    exact = jobs.kpi_waste_by_location(spark, root).collect()
    values = [r.total_waste_usd for r in exact if r.total_waste_usd is not None]
    n = len(values)
    row = jobs.approx_location_waste_scale(spark, root).collect()[0]
    assert row.min_val == min(values) and row.max_val == max(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == row.mid_val]
    assert any(abs(r - (n + 1) / 2) <= 0.01 * n + 1 for r in ranks)
