"""Money as exact decimals.

Landed money columns are doubles with two decimals. Summing doubles makes totals depend on
partition order, so every sum here runs on decimals (exact, order-independent) and is
rounded half up to cents only at the end, then handed out as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(22, 6)
"""Exact working type for one money value: cents plus headroom for stray extra decimals."""

CENTS = T.DecimalType(22, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(value: Column | str) -> Column:
    """A money value as an exact decimal (a double's shortest decimal form)."""
    return _col(value).cast(EXACT)


def to_double(value: Column) -> Column:
    return value.cast(T.DoubleType())


def round_money(value: Column | str) -> Column:
    """Round one money value half up to cents, as a double. The double is made exact first,
    so 1.005 becomes 1.01."""
    return round_exact(exact(value))


def round_exact(exact_value: Column) -> Column:
    """Round an exact decimal (for example a decimal sum) half up to cents, as a double."""
    return to_double(F.round(exact_value, 2))


def sum_money(value: Column | str) -> Column:
    """Exact sum of a money column, rounded half up to cents; null when every value is null."""
    return round_exact(F.sum(exact(value)))


def stock_value(cost: Column | str, qty: Column | str) -> Column:
    """Unit cost times quantity as an exact decimal (null if either is null)."""
    return exact(cost) * _col(qty)


def stock_value_cents(cost: Column | str, qty: Column | str) -> Column:
    """Stock value of one lot rounded half up to cents, as a double."""
    return round_exact(stock_value(cost, qty))


def whole_cents(value: Column | str) -> Column:
    """A money value in whole cents (half up), for exact comparisons."""
    return F.round(exact(value) * 100, 0).cast(T.LongType())


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` in doubles; null when the denominator is 0 or null.

    Both sides are cast to double and divided once, so the result is independent of how the
    exact sums were formed.
    """
    num = numerator.cast(T.DoubleType())
    den = denominator.cast(T.DoubleType())
    if scale != 1.0:
        num = F.lit(float(scale)) * num
    return F.when(den != 0, num / den)
