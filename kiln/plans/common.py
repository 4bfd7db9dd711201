"""Shared helpers of the jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.dates import utc_date

_EPOCH = datetime(1970, 1, 1)


def latest_instant(df: DataFrame, col: str) -> datetime:
    """The latest timestamp in ``col`` as a naive UTC datetime; 1970 for an empty table."""
    micros = df.agg(F.unix_micros(F.max(col))).first()[0]
    return _EPOCH + timedelta(microseconds=micros or 0)


def latest_date(df: DataFrame, col: str) -> date:
    """The UTC date of the latest timestamp in ``col``; 1970-01-01 for an empty table."""
    return df.agg(utc_date(F.max(col))).first()[0] or _EPOCH.date()


def day_after_latest(df: DataFrame, col: str) -> date:
    """The UTC date after the latest timestamp in ``col``: a default 'today'."""
    return latest_date(df, col) + timedelta(days=1)
