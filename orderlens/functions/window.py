"""The report's rolling status window.

"Two weeks" covers 15 calendar dates: from midnight 14 days before the run
date up to, not including, the midnight after it.  A status later on the run
date is kept; one at or after the next midnight (a future or junk time) is
dropped.  Bounds are ``TIMESTAMP_NTZ`` literals, fixed once per run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StatusWindow:
    """Bounds of the window as columns: ``start <= t < end``.

    ``start_day`` and ``end_day`` are the same bounds as dates, for
    predicates on a ``status_day`` partition column.
    """

    start: Column
    end: Column
    start_day: Column
    end_day: Column

    def contains(self, col: str | Column = "status_at") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= self.start) & (c < self.end)

    def contains_day(self, col: str | Column = "status_day") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= self.start_day) & (c < self.end_day)


def status_window(as_of: date | None = None, weeks: int = 2) -> StatusWindow:
    """Window of ``weeks`` weeks ending on ``as_of``.

    With ``as_of=None`` the window ends on the current date in the session
    time zone, taken once for the whole query.  Negative ``weeks`` raise
    ``ValueError``; ``weeks=0`` keeps the run date only.
    """
    if weeks < 0:
        raise ValueError(f"weeks must be >= 0, got {weeks}")
    days_back = 7 * weeks
    if as_of is None:
        today = F.current_date()
        start_day = F.date_sub(today, days_back)
        end_day = F.date_add(today, 1)
    else:
        start_day = F.lit(as_of - timedelta(days=days_back))
        end_day = F.lit(as_of + timedelta(days=1))
    return StatusWindow(
        start=start_day.cast("timestamp_ntz"),
        end=end_day.cast("timestamp_ntz"),
        start_day=start_day,
        end_day=end_day,
    )
