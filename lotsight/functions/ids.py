"""Lot identifiers: ``REC`` followed by a 1-based number padded to at least five digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_PREFIX = "REC"
RECORD_ID_PATTERN = r"^REC[0-9]{5,}$"


def format_record_id(n: Column | str) -> Column:
    """``REC`` + ``n`` zero-padded to five digits; longer numbers keep all their digits
    (unlike ``lpad``, which would cut them)."""
    col = F.col(n) if isinstance(n, str) else n
    return F.format_string(f"{RECORD_PREFIX}%05d", col.cast("long"))


def record_number(record_id: Column | str) -> Column:
    """The number inside a well-formed record id; null for any other text."""
    col = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.when(col.rlike(RECORD_ID_PATTERN), F.substring(col, len(RECORD_PREFIX) + 1, 1 << 20).cast("long"))
