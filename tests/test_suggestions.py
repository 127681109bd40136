"""Catalog suggestions for misspelt names, against the edit distance of every pair."""

from __future__ import annotations

import random

from lotsight.plans.suggestions import catalog_name_suggestions


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_finds_every_item_within_two_edits(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 8, 12])))
    items = [(i, word()) for i in range(150)] + [(900, None), (901, " Σας Gauze µ "), (902, "x" * 460)]
    typed = {word() for _ in range(150)} | {"σασ gauz µ", "SURGICAL", "x" * 458, "x" * 457}
    found = catalog_name_suggestions(
        spark.createDataFrame([(t, 3) for t in typed] + [(None, 1)], "typed_name string, lots long"),
        spark.createDataFrame(items, "item_id long, item_name string"),
    ).collect()
    lower = lambda name: "".join(c.lower() for c in name.strip())
    expected = {
        (t, i, name, d, 3) for t in typed for i, name in items if name is not None and (d := _distance(lower(t), lower(name))) <= 2
    }
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {902, 901} <= {r.item_id for r in found}
