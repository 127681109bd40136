"""Planned and booked transfers between wards, against a greedy plan made unit by unit."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from lotsight.operators.dedup import fact_lots
from lotsight.plans import transfers
from lotsight.session import new_work_dir
from tests.helpers import AS_OF, lot, lots_frame


def _greedy(rows: list[tuple]) -> Counter:
    """Units moved per (lot, ward), one unit at a time."""
    moved: Counter = Counter()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[2], r[6]), {}).setdefault(r[3], []).append(r)
    for wards in groups.values():
        need, spare = {}, []
        for ward, lots in wards.items():
            used = sum(r[12] - r[13] for r in lots if r[13] is not None and 0 <= r[13] <= r[12])
            days = max(1, (AS_OF - min(r[7] for r in lots)).days)
            need[ward] = 10 * used // days
            for r in sorted((r for r in lots if 0 <= r[10] <= 10 and (r[13] or 0) > 0), key=lambda r: (r[10], r[0])):
                kept = min(need[ward], r[13])
                need[ward] -= kept
                spare += [(r[10], r[0])] * (r[13] - kept)
        wanted = [w for w in sorted(need, key=lambda w: (-need[w], w)) for _ in range(need[w])]
        moved.update((record_id, ward) for (_, record_id), ward in zip(sorted(spare), wanted))
    return moved


def _random_lots(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for n in range(1, 121):
        received = AS_OF - dt.timedelta(days=rng.randrange(1, 60))
        left = rng.choice([-3, 5, 10, 30, 30, 55, 70, None])
        life = (AS_OF - received).days + rng.choice([-5, 0, 3, 3, 10, 11, 40])
        place = rng.choice(["h1", "h2"]), rng.choice("abcd"), "s", "c", rng.choice(["i1", "i2"])
        rows.append(lot(f"REC{n:05d}", *place, received.isoformat(), life, left, rng.choice([1.25, None]), qty_received=60))
    return rows


def test_plan_equals_greedy_transfers(spark):
    found = 0
    for seed in range(4):
        rows = _random_lots(seed)
        plan = transfers.ward_transfer_plan(lots_frame(spark, rows).repartition(5)).collect()
        assert {(r.record_id, r.to_ward): r.units for r in plan} == dict(_greedy(rows))
        assert all(r.from_ward != r.to_ward for r in plan)
        found += len(plan)
    assert found > 10


def test_booking_moves_units_into_new_lots_once(spark):
    rows = _random_lots(7)
    rows.append(lot("REC123456", "h1", None, "s", "c", "i1", "2025-05-01", 35, 5, 2.0))
    lines = lots_frame(spark, rows)
    work = new_work_dir(spark, "test-booking")
    first = transfers.transfer_booking(lines, "booking_test.stock", work).collect()
    again = transfers.transfer_booking(lines, "booking_test.stock", work).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)

    by_id = {r.record_id: r for r in first}
    moved = _greedy(rows[:-1])
    new = sorted((r for r in first if r.source_record_id), key=lambda r: int(r.record_id[3:]))
    assert moved and [(r.source_record_id, r.ward, r.qty_remaining) for r in new] == [(*k, n) for k, n in sorted(moved.items())]
    assert [r.record_id for r in new] == [f"REC{123457 + i}" for i in range(len(new))]
    for r in new:
        source = by_id[r.source_record_id]
        assert (r.hospital_name, r.item_name, r.expiry_date) == (source.hospital_name, source.item_name, source.expiry_date)
        assert r.waste_value_usd == (None if r.unit_cost_usd is None else round(r.qty_remaining * r.unit_cost_usd, 2))
    units = lambda lots: sum(r.qty_remaining or 0 for r in lots)
    assert units(first) == units(fact for fact in lines.collect())
    assert len(first) == len(rows) + len(new) and fact_lots(lines).count() == len(rows) - 1


def test_booking_keeps_lots_without_an_id_or_quantities(spark):
    """A lot without an id can't be named as a source, so it stays as it is."""
    used = lot("REC00001", "h", "b", "s", "c", "i", "2025-05-01", 60, 0, 2.0)
    rows = [
        used,
        lot("REC00002", "h", "a", "s", "c", "i", "2025-05-31", 3, 4, 2.0, qty_received=4),
        lot(None, "h", "a", "s", "c", "i", "2025-05-31", 3, 5, 2.0, qty_received=5),
        lot("X9", "h", "c", "s", "c", "i", "2025-05-31", 3, None, None, qty_received=None),
    ]
    stock = transfers.transfer_booking(lots_frame(spark, [*rows, used]), "booking_odd.stock", new_work_dir(spark, "test-booking"))
    got = [(r.record_id, r.source_record_id, r.ward, r.qty_received, r.qty_remaining, r.waste_value_usd) for r in stock.collect()]
    assert sorted(got, key=repr) == sorted([
        ("REC00001", None, "b", 100, 0, 0.0),
        ("REC00002", None, "a", 0, 0, 0.0),
        (None, None, "a", 5, 5, 10.0),
        ("X9", None, "c", None, None, None),
        ("REC00004", "REC00002", "b", 4, 4, 8.0),
    ], key=repr)
