"""Elapsed-time expressions.

Times are Spark ``timestamp`` values; elapsed times are fractional numbers in
a requested unit, computed from microsecond differences so they stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = {
    "seconds": 1_000_000.0,
    "minutes": 60_000_000.0,
    "hours": 3_600_000_000.0,
    "days": 86_400_000_000.0,
    "weeks": 604_800_000_000.0,
}

DAY_MICROS = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(c))


def elapsed(start: str | Column, end: str | Column, units: str = "hours") -> Column:
    """``end - start`` as a fractional number of ``units``; NULL if either is NULL."""
    if units not in MICROS_PER_UNIT:
        raise ValueError(f"unknown unit {units!r}; use one of {sorted(MICROS_PER_UNIT)}")
    return (micros(end) - micros(start)) / F.lit(MICROS_PER_UNIT[units])


def as_timestamp(c: str | Column) -> Column:
    """Cast a ``timestamp_ntz`` (or string) column to a session-zone ``timestamp``."""
    return _col(c).cast("timestamp")
