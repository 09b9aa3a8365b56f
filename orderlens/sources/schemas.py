"""Explicit schemas of the input tables.

No constraint is assumed: every column is nullable and no key is unique.
Times carry no zone (``TIMESTAMP_NTZ``), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_COLUMNS = (
    "order_id",
    "company_id",
    "operation_type",
    "reference_no",
    "status_id",
    "created_at",
    "status_at",
)

ORDER_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("operation_type", T.IntegerType()),
        T.StructField("reference_no", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status_at", T.TimestampNTZType()),
    ]
)

# The text export: same columns, times as exported text.
ORDER_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("operation_type", T.IntegerType()),
        T.StructField("reference_no", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("status_at", T.StringType()),
    ]
)

# The log of status changes: which status an order took on, and when.
ORDER_STATUS_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_at", T.TimestampNTZType()),
    ]
)

COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_code", T.StringType()),
    ]
)

# Layout folder rows: the order columns plus the partition column.
ORDER_LAYOUT_SCHEMA = T.StructType(
    list(ORDER_FACTS_SCHEMA.fields) + [T.StructField("status_day", T.DateType())]
)
