"""Lengths of time between two columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

def micros_between(start: str, end: str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (zone-free for NTZ)."""
    span = F.col(end) - F.col(start)
    seconds = (
        F.extract(F.lit("DAY"), span).cast("bigint") * 86_400 + F.extract(F.lit("HOUR"), span) * 3_600
        + F.extract(F.lit("MINUTE"), span) * 60
    )
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("bigint")


def hours_between(start: str, end: str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR
