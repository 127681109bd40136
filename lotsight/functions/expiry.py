"""Expiry fields of a lot and the risk bands built on them.

The landed extract carries derived fields frozen at the source's as-of date. These column
operators recompute them for any as-of date, so a weekly rerun ages the stock instead of
reporting last week's figures. None of them reads the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotsight.functions.money import exact, round_exact
from lotsight.policy import DEFAULT_POLICY, ExpiryPolicy


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_expiry_date(received: Column | str, shelf_life_days: Column | str) -> Column:
    """Received date shifted by the shelf life in whole days."""
    return F.date_add(_col(received), _col(shelf_life_days))


def derive_days_until_expiry(expiry: Column | str, as_of: dt.date) -> Column:
    """Days from ``as_of`` to expiry; negative once expired, null if expiry is null."""
    return F.datediff(_col(expiry), F.lit(as_of))


def derive_is_expired(days: Column | str) -> Column:
    """A lot is expired once fewer than zero days are left; one expiring today is not."""
    return _col(days) < 0


def derive_waste_value(
    days: Column | str, qty: Column | str, cost: Column | str, horizon: int = DEFAULT_POLICY.waste_horizon
) -> Column:
    """Stock value rounded to cents when fewer than ``horizon`` days are left (expired lots
    included), otherwise 0. Null days count as 0; a null quantity or cost inside the horizon
    gives null."""
    value = round_exact(exact(cost) * _col(qty))
    return F.when(_col(days) < horizon, value).otherwise(F.lit(0.0))


def derive_procurement_month(received: Column | str) -> Column:
    """``yyyy-MM`` of the received date, as text."""
    return F.date_format(_col(received), "yyyy-MM")


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def days_between(days: Column | str, lo: int, hi: int) -> Column:
    """True when ``lo <= days <= hi``; null days are in no range."""
    return _col(days).between(lo, hi)


def is_critical(days: Column | str, policy: ExpiryPolicy = DEFAULT_POLICY) -> Column:
    """0..critical_days days left."""
    return days_between(days, 0, policy.critical_days)


def is_at_risk_band(days: Column | str, policy: ExpiryPolicy = DEFAULT_POLICY) -> Column:
    """critical_days+1..risk_days days left: the at-risk band of the monthly summary."""
    return days_between(days, policy.critical_days + 1, policy.risk_days)


def is_within_risk(days: Column | str, policy: ExpiryPolicy = DEFAULT_POLICY) -> Column:
    """0..risk_days days left: the wider at-risk count of the location view."""
    return days_between(days, 0, policy.risk_days)


# Band labels of the risk distribution, in severity order.
RISK_BANDS = ("expired", "critical", "at_risk", "safe", "unknown")


def risk_band(days: Column | str, policy: ExpiryPolicy = DEFAULT_POLICY) -> Column:
    """Band of a lot by days left: expired (<0), critical, at_risk, safe, unknown (null)."""
    d = _col(days)
    return (
        F.when(d.isNull(), "unknown")
        .when(d < 0, "expired")
        .when(d <= policy.critical_days, "critical")
        .when(d <= policy.risk_days, "at_risk")
        .otherwise("safe")
    )
