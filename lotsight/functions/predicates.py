"""Small column builders for labels, indicators and conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_label(cond: Column, yes: str, no: str) -> Column:
    """``yes`` where ``cond`` holds, else ``no``; a null test takes the else branch."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def null_indicator(col: Column | str) -> Column:
    """1 for null, otherwise 0."""
    return _col(col).isNull().cast("int")


def conditional_count(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 when there are none (never null)."""
    return F.count_if(cond)


def conditional_sum(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; other rows add 0."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def is_true(col: Column | str) -> Column:
    """True only for a true boolean; null and false are both not true."""
    return F.coalesce(_col(col), F.lit(False))
