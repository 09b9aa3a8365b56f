"""Report extracts written to folders: the all-clients daily extract and the
backfill of a month of daily runs.

An extract keeps ``status_at`` next to the report columns: the report order
sorts by the full status time, which ``status_date`` cannot reproduce, so a
reader of the folder needs it to restore the order.  Files are written in
report order (a range shuffle on the sort keys, then a local sort).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.labels import REPORT_COLUMNS, report_columns
from orderlens.plans.report import CompanyIds, report_backfill_rows, report_order, report_rows
from orderlens.session import fresh_folder
from orderlens.settings import (
    DEFAULT_CLIENT_IDS,
    DEFAULT_OPERATION_TYPE,
    DEFAULT_WEEKS,
    EXAMPLE_AS_OF,
)
from orderlens.sources.tables import read_companies, read_order_facts

EXTRACT_SCHEMA = T.StructType([
    T.StructField("order_label", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("reference_no", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("status_date", T.DateType()),
    T.StructField("status_at", T.TimestampNTZType()),
])

BACKFILL_SCHEMA = T.StructType(EXTRACT_SCHEMA.fields + [T.StructField("run_date", T.DateType())])


def write_report_extract(order_facts: DataFrame, companies: DataFrame, path: str,
                         company_ids: CompanyIds = None,
                         operation_type: int = DEFAULT_OPERATION_TYPE,
                         weeks: int = DEFAULT_WEEKS, as_of: date | None = None) -> None:
    """Write the report (default: every company) to ``path`` in report
    order, replacing what was there."""
    rows = report_rows(order_facts, companies, company_ids, operation_type, weeks, as_of)
    (rows.orderBy(*report_order()).select(*report_columns(), "status_at")
     .write.mode("overwrite").parquet(path))


def read_report_extract(spark: SparkSession, path: str) -> DataFrame:
    """An extract folder in report order, report columns only."""
    return (spark.read.schema(EXTRACT_SCHEMA).parquet(path)
            .orderBy(*report_order()).select(*REPORT_COLUMNS))


def write_backfill(order_facts: DataFrame, companies: DataFrame, path: str,
                   first: date, last: date,
                   company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                   operation_type: int = DEFAULT_OPERATION_TYPE,
                   weeks: int = DEFAULT_WEEKS) -> None:
    """Write the report of every run date from ``first`` to ``last`` into
    ``path``, one ``run_date=`` partition per day.  Only the partitions of
    those days are replaced (dynamic partition overwrite), so rerunning one
    day leaves the other days as they are.  A day without rows gets an empty
    partition, which replaces what an earlier run wrote."""
    rows = report_backfill_rows(order_facts, companies, first, last,
                                company_ids, operation_type, weeks)
    ordered = rows.orderBy(F.col("run_date"), *report_order())
    (ordered.select(*report_columns(), "status_at", "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    filled = {r["run_date"] for r in rows.select("run_date").distinct().collect()}
    columns = [f for f in BACKFILL_SCHEMA.fields if f.name != "run_date"]
    nothing = rows.sparkSession.createDataFrame([], T.StructType(columns))
    for k in range((last - first).days + 1):
        day = first + timedelta(days=k)
        if day not in filled:
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run_date={day}")


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The backfill folder, each run date in report order."""
    return (spark.read.schema(BACKFILL_SCHEMA).parquet(path)
            .orderBy(F.col("run_date"), *report_order())
            .select(*REPORT_COLUMNS, "run_date"))


# ---------------------------------------------------------------- entry points


def run_recent_orders_all_clients(spark: SparkSession, tables_dir: str,
                                  as_of: date = EXAMPLE_AS_OF,
                                  out_dir: str | None = None) -> DataFrame:
    """The report for every company, written to ``out_dir`` and read back."""
    out = out_dir or fresh_folder(spark, "recent-orders-all-clients")
    write_report_extract(read_order_facts(spark, tables_dir), read_companies(spark, tables_dir),
                         out, company_ids=None, as_of=as_of)
    return read_report_extract(spark, out)


def run_recent_orders_backfill(spark: SparkSession, tables_dir: str,
                               first: date = date(2026, 9, 1),
                               last: date = date(2026, 9, 30),
                               out_dir: str | None = None) -> DataFrame:
    """The report for each day from ``first`` to ``last``, tagged with
    ``run_date``, written to ``out_dir`` and read back."""
    out = out_dir or fresh_folder(spark, "recent-orders-backfill")
    write_backfill(read_order_facts(spark, tables_dir), read_companies(spark, tables_dir),
                   out, first, last, company_ids=DEFAULT_CLIENT_IDS)
    return read_backfill(spark, out)
