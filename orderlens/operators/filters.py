"""Row filters of the report.  Each is a plain predicate, so Catalyst pushes
it into the Parquet scan (and copies the company list to the company side
of a join on company_id)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_type(df: DataFrame, operation_type: int) -> DataFrame:
    """Rows of one operation type; NULL types are dropped."""
    return df.filter(F.col("operation_type") == F.lit(operation_type))


def company_ids_list(company_ids: Iterable[int]) -> list[int]:
    ids = sorted({int(i) for i in company_ids})
    return ids


def of_companies(df: DataFrame, company_ids: Iterable[int]) -> DataFrame:
    """Rows whose company_id is listed; NULL ids are dropped and an empty
    list keeps no row."""
    ids = company_ids_list(company_ids)
    if not ids:
        return df.filter(F.lit(False))
    return df.filter(F.col("company_id").isin(ids))


def with_status_day(df: DataFrame) -> DataFrame:
    """Add ``status_day``, the date of ``status_at`` (NULL stays NULL)."""
    return df.withColumn("status_day", F.to_date(F.col("status_at")))
