"""Small builders for test inputs."""

from datetime import datetime, timedelta

ORIGIN = datetime(2017, 1, 1)


def at(hours: float) -> datetime:
    """A time ``hours`` after a fixed origin."""
    return ORIGIN + timedelta(hours=hours)


def hours_of(ts: datetime) -> float:
    return (ts - ORIGIN).total_seconds() / 3600
