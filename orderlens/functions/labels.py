"""The report's output columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output columns of every form of the report, in order.
REPORT_COLUMNS = (
    "order_label",
    "created_date",
    "company_code",
    "order_id",
    "reference_no",
    "status_id",
    "status_date",
)


def order_label(code: str = "company_code", reference: str = "reference_no") -> Column:
    """Company code and reference joined by ``_``, skipping NULL parts.

    Two NULLs give ``''``; an empty reference is kept (``CODE_``).  The label
    is not unique and is never used as a key.
    """
    return F.concat_ws("_", F.col(code), F.col(reference))


def report_columns() -> list[Column]:
    """Project order rows joined to companies onto the report's columns."""
    return [
        order_label().alias("order_label"),
        F.to_date(F.col("created_at")).alias("created_date"),
        F.col("company_code"),
        F.col("order_id"),
        F.col("reference_no"),
        F.col("status_id"),
        F.to_date(F.col("status_at")).alias("status_date"),
    ]
