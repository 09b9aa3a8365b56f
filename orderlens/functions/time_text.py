"""Typing of exported time text.

Valid text has the form ``YYYY-MM-DD HH:MM:SS``, optionally followed by
``.`` and 1 to 6 fraction digits, and names a real calendar time.  Anything
else becomes NULL instead of failing the job: the zero date
``0000-00-00 00:00:00``, impossible dates such as ``2025-02-30`` or month
13, ``''`` and NULL.  Everything runs as JVM expressions (a regular
expression plus ``try_cast``), so typing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_ZERO_DATE = r"^0000-00-00 00:00:00(\.[0-9]{1,6})?\z"

# Kinds of time text, in the order they are tested.
TIME_KINDS = ("null", "empty", "zero_date", "valid", "impossible", "other")


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time_text(col: str | Column) -> Column:
    """The time named by valid text, else NULL; never raises.

    The form is checked first because ``CAST`` alone is lenient (it accepts
    single-digit fields and a ``T`` separator).  Year 0 is not a real year.
    """
    c = _col(col)
    typed = c.try_cast("timestamp_ntz")
    return F.when(c.rlike(_FORM) & ~c.startswith("0000-"), typed)


def time_text_kind(col: str | Column) -> Column:
    """Kind of a time text, one of ``TIME_KINDS``."""
    c = _col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike(_ZERO_DATE), F.lit("zero_date"))
        .when(parse_time_text(c).isNotNull(), F.lit("valid"))
        .when(c.rlike(_FORM), F.lit("impossible"))
        .otherwise(F.lit("other"))
    )
