"""The first row per key, chosen without shuffling wide rows whose key stands alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotsight.operators import dedup
from tests.helpers import same_rows


def rows_with_few_repeats(spark):
    """1,000 single keys, five keys in two versions each, one of them copied, and two null keys."""
    single = [(f"k{i}", 1, "one") for i in range(1000)]
    repeated = [(f"r{i}", version, f"v{version}") for i in range(5) for version in (1, 2)]
    return spark.createDataFrame([*single, *repeated, ("r0", 2, "v2"), (None, 1, "v1"), (None, 2, "v2")], "key string, version int, text string")


def test_only_rows_with_a_repeated_key_are_shuffled(spark):
    rows = rows_with_few_repeats(spark)
    newest = dedup.first_per_key(rows, ["key"], [F.col("version").desc()], wide=True)
    assert newest.count() == 1006
    assert "Union" in newest._jdf.queryExecution().optimizedPlan().toString()
    single, rest = dedup.split_repeated(rows, ["key"])
    assert single.count() == 1000 and rest.count() == 13


def test_wide_rows_give_the_same_result_as_others(spark, monkeypatch):
    rows, order = rows_with_few_repeats(spark), [F.col("version").desc()]
    expected = dedup.first_per_key(rows, ["key"], order).collect()
    assert same_rows(dedup.first_per_key(rows, ["key"], order, wide=True).collect(), expected)
    monkeypatch.setattr(dedup, "MOST_REPEATED_KEYS", 3)
    assert dedup.split_repeated(rows, ["key"])[0] is None
    assert same_rows(dedup.first_per_key(rows, ["key"], order, wide=True).collect(), expected)
