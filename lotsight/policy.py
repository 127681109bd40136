"""Expiry policy: the as-of date and the day thresholds every KPI shares."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ExpiryPolicy:
    """Day thresholds for expiry bands, relative to an as-of date.

    ``as_of``          the date the data set describes; derived fields are measured from it.
    ``critical_days``  a lot 0..critical_days days from expiry is in the critical zone.
    ``risk_days``      a lot up to risk_days days from expiry is at risk.
    ``waste_horizon``  a lot counts as waste when fewer than this many days are left,
                       expired lots included.
    """

    as_of: dt.date = dt.date(2025, 6, 1)
    critical_days: int = 10
    risk_days: int = 30
    waste_horizon: int = 30

    def with_as_of(self, as_of: dt.date | str) -> "ExpiryPolicy":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return ExpiryPolicy(as_of, self.critical_days, self.risk_days, self.waste_horizon)


DEFAULT_POLICY = ExpiryPolicy()
