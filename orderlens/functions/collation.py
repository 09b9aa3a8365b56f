"""Company-code comparisons under the report's collation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.settings import CODE_COLLATION


def code_sort_key(col: str | Column = "company_code") -> Column:
    """Sort key of a code: case and accents ignored, NULL stays NULL.

    Only the key is collated; the output column keeps the plain string.
    """
    return F.collate(F.col(col) if isinstance(col, str) else col, CODE_COLLATION)


def code_contains(fragment: str, col: str | Column = "company_code") -> Column:
    """True when the code holds ``fragment`` as a contiguous substring,
    ignoring case and accents.  ``%`` and ``_`` are plain characters, white
    space counts, a NULL code never matches and ``''`` matches every
    non-null code."""
    key = code_sort_key(col)
    return F.coalesce(key.contains(F.lit(fragment)), F.lit(False))


def code_like(fragment: str, col: str | Column = "company_code") -> Column:
    """True when the lower-cased code matches ``%fragment%`` lower-cased,
    where ``_`` stands for one character and ``%`` for any run.  Case is
    ignored, accents are not.  A backslash is a plain character."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "%" + fragment.lower().replace("\\", "\\\\") + "%"
    return F.coalesce(F.lower(c).like(pattern), F.lit(False))
