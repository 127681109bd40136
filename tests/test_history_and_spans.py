"""Hand-worked values for level changes, use over time, cohorts, weekly steps, order sizes and spans of
months, and refreshes of a lasting star that fail."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lotsight.plans import history, spans
from lotsight.schemas import BATCH_SCHEMA
from lotsight.session import new_work_dir
from tests.helpers import collect_sorted, lot, lots_frame


def _wasted(n: int, supplier: str, month: str, usd: float | None, **more) -> tuple:
    return lot(f"r{n}", "h", "w", supplier, "c", "i", f"{month}-05", 10, 1, usd, waste=usd, **more)


def test_waste_changes_level_where_the_means_differ_most(spark):
    # A: 10 10 (no lots) 40 50; B: equal months; C: 1 0 1 splits equally well on both sides.
    rows = [("A", "2024-11", 10.0), ("A", "2024-12", 10.0), ("A", "2025-02", 40.0), ("A", "2025-03", 50.0)]
    rows += [("B", "2025-01", 5.0), ("B", "2025-02", 5.0), ("C", "2025-01", 1.0), ("C", "2025-02", None), ("C", "2025-03", 1.0)]
    got = collect_sorted(history.supplier_change_points(lots_frame(spark, [_wasted(i, *r) for i, r in enumerate(rows)])), "supplier_name")
    # A: mean 22, squared distance 1880; around 20/3 and 45 it is 350/3.
    expected = ("A", "2025-02", pytest.approx(20 / 3), 45.0, pytest.approx(1 - 350 / 3 / 1880))
    assert got == [expected, ("C", "2025-02", 1.0, 0.5, pytest.approx(0.25))]


def test_lots_not_used_up_count_until_last_seen(spark):
    batches = spark.createDataFrame([(b, None, None, dt.date(2025, 1, 1 + b), None, None) for b in range(1, 21)], BATCH_SCHEMA)
    seen = lambda n, left, *batch_ids: [lot(f"r{n}", "h", "w", "s", "c", "i", "2025-01-01", 90, left, 1.0, batch_id=b) for b in batch_ids]
    rows = [*seen(1, 5, 2), *seen(1, 0, 5, 9), *seen(2, 3, 5), *seen(3, 0, 10), *seen(4, 7, 10, 10), *seen(5, 1, 3), *seen(6, -1, 4), *seen(7, 0, 99)]
    got = collect_sorted(history.item_use_survival(lots_frame(spark, rows), batches), "age_days")
    # At 5 days one of four is used up; at 10 days one of the two that are left.
    assert got == [("c", 5, 4, 1, 0.75), ("c", 10, 2, 1, 0.375)]


def test_months_are_compared_at_equal_age(spark):
    on = lambda n, day, life, left, cost: lot(f"r{n}", "h", "w", "s", "c", "i", day, life, left, cost, qty_received=10)
    rows = [on(1, "2025-02-01", 29, 5, 2.0), on(2, "2025-02-28", 30, 4, 1.0), on(3, "2025-02-03", 10, -2, 1.0), on(4, "2025-02-03", 10, 9, None)]
    rows += [on(5, "2025-05-05", 1, 1, 1.0), on(6, "2025-04-01", 500, 1, 0.0)]
    got = collect_sorted(history.receipt_cohort_waste(lots_frame(spark, rows)), "received_month", "age_days")
    assert got == [
        ("2025-02", 30, 4, 40.0, 10.0, 25.0),
        ("2025-02", 60, 4, 40.0, 14.0, 35.0),
        ("2025-02", 90, 4, 40.0, 14.0, 35.0),
        ("2025-04", 30, 1, 0.0, 0.0, None),
    ]


def test_each_refresh_opens_where_the_last_one_closed(spark):
    at = lambda day, hour=0, minute=0: dt.datetime(2025, 3, day, hour, minute)
    landed = lambda n, waste, when, batch=1: _wasted(n, "s", "2025-01", waste, loaded_at=when, batch_id=batch)
    # 2 and 9 March are Sundays; a line at 04:30 is known to that day's refresh.
    rows = [landed(1, 10.0, at(2, 4, 30)), landed(2, 5.0, at(2, 4, 31)), landed(1, 7.0, at(3)), landed(1, 8.0, at(4)), landed(2, None, at(20))]
    got = collect_sorted(history.weekly_waste_bridge(lots_frame(spark, rows)), "refresh_date")
    day = lambda n: dt.date(2025, 3, n)
    assert got == [
        (day(2), 0.0, 1, 10.0, 0, 0.0, 10.0),
        (day(9), 10.0, 1, 5.0, 1, -2.0, 13.0),
        (day(16), 13.0, 0, 0.0, 0, 0.0, 13.0),
        (day(23), 13.0, 0, 0.0, 1, -5.0, 8.0),
    ]


def test_order_size_serves_nine_in_ten(spark):
    rows = [lot(f"r{n}", "h", "w", "s", "c", "i", "2025-01-01", 30, 100 - used, 0.5) for n, used in enumerate([10] * 8 + [40, 90])]
    rows.append(lot("fresh", "h", "w", "s", "c", "i", "2025-01-01", 900, 1, 0.5))
    got = history.order_quantity_review(lots_frame(spark, rows)).collect()
    # Orders of 40 save 60 units of each lot but the last, which has 10 left and is 50 short.
    assert [tuple(r) for r in got] == [("h", "i", 10, 40, 9 * 60 + 10, 275.0, 50)]


def test_quantiles_of_any_span_stay_within_their_rank(spark):
    rng = random.Random(2)
    months = ["2024-12", "2025-01", "2025-03"]
    wasted = {m: [round(rng.lognormvariate(3, 2) + 0.01, 2) for _ in range(n)] for m, n in zip(months, (9_000, 1, 3_000))}
    rows = [(m, w) for m, values in wasted.items() for w in [*values, 0.0, None]]
    lots = spark.createDataFrame(rows, "month string, waste_value_usd double").select(
        F.lit("h").alias("hospital_name"), F.to_date(F.concat("month", F.lit("-07"))).alias("received_date"), "waste_value_usd"
    )
    work = new_work_dir(spark, "test-quantiles")
    got = spans.period_waste_quantiles(spans.store_waste_months(lots, "span_test.waste", work)).collect()
    assert len(got) == 6
    for r in got:
        values = sorted(w for m in months if r.from_month <= m <= r.to_month for w in wasted[m])
        assert r.lots == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, w in enumerate(values, 1) if w == value]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1
