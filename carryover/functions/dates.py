"""Date predicates and helpers. All timestamps are ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def is_effective_at(
    timestamp: Column, start_col: str = "start_date", end_col: str = "end_date"
) -> Column:
    """Check that ``start_col <= timestamp <= end_col``, treating a null bound as unbounded."""
    return timestamp.between(
        F.coalesce(start_col, timestamp), F.coalesce(end_col, timestamp)
    )


def is_before_end(timestamp: Column, end_col: str = "end_date") -> Column:
    """Check that a row is still active at ``timestamp``, for master data with an exclusive end date."""
    return F.isnull(end_col) | (F.col(end_col) > timestamp)


def is_on_or_before_end(timestamp: Column, end_col: str = "end_date") -> Column:
    """Check that a row is still active at ``timestamp``, for master data with an inclusive end date."""
    return F.isnull(end_col) | (F.col(end_col) >= timestamp)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds between two timestamp columns, including fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")


def year_month(timestamp_col: str) -> Column:
    """Format a timestamp column as yyyy-MM."""
    return F.date_format(F.col(timestamp_col).cast("date"), "yyyy-MM")
