"""Data-quality checks of the order and company tables.

All checks are single aggregations or anti/semi joins; counts use partial
(map-side) aggregation, so a client holding a large share of the rows does
not overload one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.durations import hours_between
from orderlens.functions.window import status_window
from orderlens.operators.filters import company_ids_list, of_companies, with_status_day
from orderlens.operators.joins import fits_broadcast
from orderlens.settings import DEFAULT_CLIENT_IDS, DEFAULT_OPERATION_TYPE, EXAMPLE_AS_OF
from orderlens.sources.schemas import ORDER_COLUMNS
from orderlens.sources.tables import read_companies, read_order_facts


def company_ids_of(companies: DataFrame) -> DataFrame:
    """Distinct non-null company ids, broadcast when proven small."""
    ids = companies.select("company_id").filter(F.col("company_id").isNotNull()).distinct()
    return F.broadcast(ids) if fits_broadcast(ids) else ids


def orphan_orders(order_facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Orders whose non-null company id has no company row: the rows the
    report's join drops silently."""
    orders = order_facts.select(*ORDER_COLUMNS).filter(F.col("company_id").isNotNull())
    return orders.join(company_ids_of(companies), "company_id", "left_anti").select(*ORDER_COLUMNS)


def company_duplicates(companies: DataFrame) -> DataFrame:
    """Company ids with two or more rows, how many rows and distinct codes
    they have, and whether all their rows are exact copies."""
    per_row = companies.groupBy("company_id", "company_code").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.sum("n").alias("company_rows"),
            F.count("company_code").alias("code_count"),
            F.count(F.lit(1)).alias("variants"),
        )
        .filter(F.col("company_rows") >= 2)
        .select(
            "company_id",
            F.col("company_rows").cast("bigint").alias("company_rows"),
            F.col("code_count").cast("bigint").alias("code_count"),
            (F.col("variants") == 1).alias("exact_copies"),
        )
    )


def repeated_rows(df: DataFrame, columns: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """Distinct full rows occurring two or more times, with ``copies``.
    NULL equals NULL; strings compare exactly."""
    cols = list(columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def shared_reference_numbers(order_facts: DataFrame) -> DataFrame:
    """Pairs of company and reference number (compared exactly) held by two
    or more distinct orders.  NULL and empty references are skipped."""
    pairs = (
        order_facts.select("company_id", "reference_no", "order_id")
        .filter(F.col("company_id").isNotNull() & F.col("order_id").isNotNull()
                & F.col("reference_no").isNotNull() & (F.col("reference_no") != ""))
        .distinct()
    )
    return (
        pairs.groupBy("company_id", "reference_no")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .filter(F.col("order_count") >= 2)
    )


def client_verification(order_facts: DataFrame, companies: DataFrame,
                        company_ids: Iterable[int] = DEFAULT_CLIENT_IDS,
                        operation_type: int = DEFAULT_OPERATION_TYPE) -> DataFrame:
    """One row per candidate id: company rows, distinct exact codes, orders
    of the report's type, and whether the id is a single company."""
    ids = company_ids_list(company_ids)
    spark = order_facts.sparkSession
    candidates = spark.createDataFrame([(i,) for i in ids], "company_id bigint")
    comp = (
        of_companies(companies, ids).groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("company_rows"),
             F.countDistinct("company_code").alias("code_count"))
    )
    typed = (
        of_companies(order_facts, ids)
        .filter(F.col("operation_type") == F.lit(operation_type))
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("type_orders"))
    )
    out = candidates.join(comp, "company_id", "left").join(typed, "company_id", "left")
    return out.select(
        "company_id",
        F.coalesce("company_rows", F.lit(0)).cast("bigint").alias("company_rows"),
        F.coalesce("code_count", F.lit(0)).cast("bigint").alias("code_count"),
        F.coalesce("type_orders", F.lit(0)).cast("bigint").alias("type_orders"),
        (F.coalesce("company_rows", F.lit(0)) == 1).alias("single_company"),
    )


def company_latest_activity(order_facts: DataFrame, companies: DataFrame,
                            as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Per company: order rows, type-1 order rows, and the latest status time
    before the midnight after ``as_of`` (later and junk times ignored).
    Orders are aggregated first, then joined to the distinct company ids, so
    repeated company rows do not multiply counts."""
    end = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    per_company = (
        order_facts.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count(F.when(F.col("operation_type") == 1, F.lit(1))).alias("type1_orders"),
            F.max(F.when(F.col("status_at") < end, F.col("status_at"))).alias("last_status_at"),
        )
    )
    ids = companies.select("company_id").filter(F.col("company_id").isNotNull()).distinct()
    return ids.join(per_company, "company_id", "left").select(
        "company_id",
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("type1_orders", F.lit(0)).cast("bigint").alias("type1_orders"),
        "last_status_at",
    )


def partition_sizes(order_facts: DataFrame) -> DataFrame:
    """Rows and distinct companies per (operation_type, status_day): the
    partitions the layout job would write, to see their skew first."""
    return (
        with_status_day(order_facts)
        .groupBy("operation_type", "status_day")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.countDistinct("company_id").alias("distinct_companies"))
    )


def approx_client_counts(order_facts: DataFrame, as_of: date = EXAMPLE_AS_OF,
                         weeks: int = 2, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct orders per company with a status in the report
    window, every type, orphans included.  Sketches are built per task and
    merged, so no task sees all rows of a large client; they stay exact and
    small for companies with few orders."""
    window = status_window(as_of, weeks)
    return (
        order_facts.filter(window.contains("status_at") & F.col("company_id").isNotNull()
                           & F.col("order_id").isNotNull())
        .groupBy("company_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log2_buckets)).cast("double").alias("distinct_orders"))
    )


def status_delay_quantiles(order_facts: DataFrame, before: date = date(2027, 1, 1),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from creation to the
    current status, per operation type.  Rows with a status before their
    creation or at or after ``before`` (junk future times) are left out.
    ``percentile_approx`` returns values that occur in the data; with this
    accuracy the rank error stays far below 1% of the rows."""
    end = F.lit(before).cast("timestamp_ntz")
    rows = order_facts.filter(
        F.col("operation_type").isNotNull() & F.col("created_at").isNotNull()
        & F.col("status_at").isNotNull() & (F.col("status_at") >= F.col("created_at"))
        & (F.col("status_at") < end)
    ).withColumn("delay_hours", hours_between("created_at", "status_at"))
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("operation_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("operation_type", "rows",
                F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


# ---------------------------------------------------------------- entry points


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_orders(read_order_facts(spark, tables_dir), read_companies(spark, tables_dir))


def run_company_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_duplicates(read_companies(spark, tables_dir))


def run_repeated_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rows(read_order_facts(spark, tables_dir))


def run_shared_reference_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_reference_numbers(read_order_facts(spark, tables_dir))


def run_client_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_verification(read_order_facts(spark, tables_dir),
                               read_companies(spark, tables_dir))


def run_company_latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_latest_activity(read_order_facts(spark, tables_dir),
                                   read_companies(spark, tables_dir))


def run_layout_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_sizes(read_order_facts(spark, tables_dir))


def run_recent_orders_approx_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_client_counts(read_order_facts(spark, tables_dir))


def run_status_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_delay_quantiles(read_order_facts(spark, tables_dir))


def run_orders_of_type(spark: SparkSession, tables_dir: str,
                       operation_type: int = DEFAULT_OPERATION_TYPE) -> DataFrame:
    """The report's equality filter alone over the whole order table."""
    return read_order_facts(spark, tables_dir).filter(F.col("operation_type") == operation_type)


def run_orders_of_companies(spark: SparkSession, tables_dir: str,
                            company_ids: Iterable[int] = DEFAULT_CLIENT_IDS) -> DataFrame:
    """The report's list filter alone, no join, whatever type or time."""
    return of_companies(read_order_facts(spark, tables_dir), company_ids)


def run_orders_in_window(spark: SparkSession, tables_dir: str,
                         as_of: date = EXAMPLE_AS_OF, weeks: int = 2) -> DataFrame:
    """The report's window alone, for every company and type."""
    window = status_window(as_of, weeks)
    return read_order_facts(spark, tables_dir).filter(window.contains("status_at"))


def run_labelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order joined to its company with the report's label and date
    columns; no filter, no sort."""
    from orderlens.functions.labels import report_columns
    from orderlens.operators.joins import join_dimension

    orders = read_order_facts(spark, tables_dir).filter(F.col("company_id").isNotNull())
    comps = read_companies(spark, tables_dir).filter(F.col("company_id").isNotNull())
    return join_dimension(orders, comps, "company_id").select(*report_columns())
