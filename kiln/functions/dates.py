"""Calendar dates of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in a day.
MICROS_PER_DAY = 86_400_000_000


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant (a ``TIMESTAMP``), whatever the
    session time zone: whole days since the epoch from its microseconds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
