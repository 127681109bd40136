"""Column functions and catalog/sink helpers on small frames the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotsight.functions.expiry import derive_days_until_expiry, derive_expiry_date, derive_procurement_month, derive_waste_value
from lotsight.functions.ids import format_record_id, record_number
from lotsight.functions.money import round_money, stock_value_cents
from lotsight.functions.predicates import conditional_sum, null_indicator
from lotsight.operators import relational


def test_record_ids_round_trip(spark):
    df = spark.createDataFrame([(1,), (42,), (99_999,), (123_456,)], "n long")
    got = [tuple(r) for r in df.select(format_record_id("n").alias("id")).select("id", record_number("id")).collect()]
    assert got == [("REC00001", 1), ("REC00042", 42), ("REC99999", 99_999), ("REC123456", 123_456)]
    bad = spark.createDataFrame([("REC12",), ("rec00001",), (None,)], "id string")
    assert [r[0] for r in bad.select(record_number("id")).collect()] == [None, None, None]


def test_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1.005, 3), (2.675, 1), (0.125, 1), (None, 2)], "v double, q int")
    assert [r[0] for r in df.select(round_money("v")).collect()] == [1.01, 2.68, 0.13, None]
    assert [r[0] for r in df.select(stock_value_cents("v", "q")).collect()] == [3.02, 2.68, 0.13, None]


def test_expiry_columns(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 151, 10, 2.5), (dt.date(2024, 12, 31), 400, None, 1.0)], "r date, s int, q int, c double")
    e = derive_expiry_date("r", "s")
    days = derive_days_until_expiry(e, dt.date(2025, 6, 1))
    got = [tuple(x) for x in df.select(e, days, derive_waste_value(days, "q", "c"), derive_procurement_month("r")).collect()]
    assert got == [(dt.date(2025, 6, 1), 0, 25.0, "2025-01"), (dt.date(2026, 2, 4), 248, 0.0, "2024-12")]


def test_indicators_and_conditional_sum(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "v int, s string")
    assert [r[0] for r in df.select(null_indicator("s")).collect()] == [0, 1, 0]
    assert df.agg(conditional_sum(F.col("s").isNotNull(), F.col("v"))).first()[0] == 4


def test_relational_helpers(spark):
    df = spark.createDataFrame([("x", 1), ("x", 5), ("y", 7), (None, 9)], "k string, v int")
    assert relational.filter_between(df, "v", 2, 7).count() == 2
    assert [(r.k, r.v) for r in relational.filter_equals_max(df, "v").collect()] == [(None, 9)]
    having = relational.filter_having(df, ["k"], [F.sum("v").alias("t")], F.col("t") > 6)
    assert sorted((r.k, r.t) for r in having.collect() if r.k) == [("y", 7)]
    assert relational.distinct_values(df, ["k"]).count() == 3
    assert relational.project_columns(df, {"key": "k", "one": F.lit(1)}).columns == ["key", "one"]


def test_utc_date_ignores_session_time_zone(spark):
    from lotsight.functions.expiry import utc_date

    df = spark.createDataFrame([(dt.datetime(2025, 6, 1, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = df.select(utc_date("ts")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_date("ts")).first()[0] == expected == dt.date(2025, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_command_line_runs_a_query(small_root, capsys, spark):
    from lotsight.__main__ import available_queries, main

    assert "kpi_waste_summary" in available_queries() and "main" not in available_queries()
    main(["record_count", small_root, "--show", "1"])
    assert "total_records" in capsys.readouterr().out
