"""Distributed global numbering and ranking against brute force, over many partitions,
with ties and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotsight.operators.ranking import dense_index, rank_by


def brute_rank(values, dense):
    present = sorted({v for v in values if v is not None}, reverse=True)
    out = {}
    for v in set(values):
        if v is None:
            greater = len(present) if dense else sum(1 for x in values if x is not None)
        else:
            greater = sum(1 for x in present if x > v) if dense else sum(1 for x in values if x is not None and x > v)
        out[v] = greater + 1
    return out


def make_values(seed, n=500):
    rng = random.Random(seed)
    values = [rng.choice([None, 0, 0, 0, rng.randint(-50, 50)]) for _ in range(n)]
    return [(f"k{i}", v) for i, v in enumerate(values)]


def test_rank_matches_sql_rank_with_ties_and_nulls(spark):
    rows = make_values(1)
    df = spark.createDataFrame(rows, "key string, v int").repartition(7)
    got = {r.key: r.rank for r in rank_by(df, "v", out="rank").collect()}
    expected = brute_rank([v for _, v in rows], dense=False)
    assert got == {k: expected[v] for k, v in rows}


def test_dense_rank_matches_sql_dense_rank(spark):
    rows = make_values(2)
    df = spark.createDataFrame(rows, "key string, v int").repartition(5)
    got = {r.key: r.rank for r in rank_by(df, "v", out="rank", dense=True).collect()}
    expected = brute_rank([v for _, v in rows], dense=True)
    assert got == {k: expected[v] for k, v in rows}


def test_dense_index_numbers_names_with_null_first(spark):
    rng = random.Random(3)
    names = list({f"n{rng.randint(0, 10_000):05d}" for _ in range(800)}) + [None, " n1", "N1", "é"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(6)
    got = {r.name: r.id for r in dense_index(df, [F.col("name").asc_nulls_first()], out="id").collect()}
    ordered = [None] + sorted(n for n in names if n is not None)
    assert got == {n: i + 1 for i, n in enumerate(ordered)}


def test_rank_on_empty_input(spark):
    df = spark.createDataFrame([], "key string, v int")
    assert rank_by(df, "v").count() == 0
