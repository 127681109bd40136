"""Projection, filtering, grouping and joining operators shared by the plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Mapping[str, Column | str] | Sequence[str]) -> DataFrame:
    """Pick, order and rename columns; values may be expressions or literals."""
    if isinstance(columns, Mapping):
        exprs = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
        return df.select(*exprs)
    return df.select(*columns)


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; null is dropped. Pushed into the parquet scan when
    ``col`` is a stored column."""
    return df.where(F.col(col).between(lo, hi))


def filter_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], cond: Column) -> DataFrame:
    """Group, aggregate and keep the groups meeting ``cond`` (SQL ``HAVING``)."""
    return df.groupBy(*keys).agg(*aggs).where(cond)


def filter_equals_max(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its maximum over ``df``; ties are all kept.

    The maximum is an uncorrelated scalar subquery: computed once and compared as a value."""
    top = df.agg(F.max(measure)).scalar()
    return df.where(F.col(measure) == top)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unique combinations of ``cols``; null counts as a value."""
    return df.select(*cols).distinct()


def group_count(df: DataFrame, keys: Sequence[str] = (), col: str | None = None, out: str = "count") -> DataFrame:
    """Rows (or non-null values of ``col``) overall or per group."""
    counted = F.count(F.lit(1)) if col is None else F.count(col)
    return df.groupBy(*keys).agg(counted.alias(out))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Sums (or any aggregates) per group; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in measures.items()])


def group_by_expression(df: DataFrame, key: Column, name: str, measures: Mapping[str, Column]) -> DataFrame:
    """Group on a computed key."""
    return df.groupBy(key.alias(name)).agg(*[c.alias(n) for n, c in measures.items()])


def join_dimension(fact: DataFrame, dim: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
    """Attach a dimension's name to fact rows by surrogate id.

    ``inner`` drops facts with no dimension row; ``left`` keeps them under a null name.
    Dimensions are small next to the fact; the planner broadcasts them when their measured
    size is under the broadcast threshold and falls back to a shuffle join otherwise."""
    return fact.join(dim, id_col, how)


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], how: str = "inner") -> DataFrame:
    """Attach names from several dimensions; each entry is (dimension, id column)."""
    out = fact
    for dim, id_col in dims:
        out = join_dimension(out, dim, id_col, how)
    return out


def cte_composition(df: DataFrame, *steps) -> DataFrame:
    """Chain named intermediate steps (the DataFrame form of a non-recursive CTE)."""
    for step in steps:
        df = df.transform(step)
    return df
