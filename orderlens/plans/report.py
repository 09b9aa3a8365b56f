"""The recent orders report and its variants.

For a list of client companies, every order of one operation type whose
status time lies in the rolling window (the 15 calendar days ending on the
run date) is joined to its company, labelled, and sorted by client and
recency.  Nothing is aggregated and repeated rows are kept: a repeated
company row multiplies its orders, an order without a company vanishes.

Plan shape: the type, company-list and window predicates are applied to the
order scan (type and company id reach Parquet as pushed filters); the
company side is cut to the listed ids and broadcast after a size check; the
final sort is a range-partitioned global sort, so a client holding a large
share of the rows is spread over many tasks by its status times.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.collation import code_sort_key
from orderlens.functions.labels import REPORT_COLUMNS, report_columns
from orderlens.functions.window import status_window
from orderlens.operators.filters import of_companies, of_type
from orderlens.operators.joins import fits_broadcast, join_dimension
from orderlens.operators.latest import latest_per_key
from orderlens.operators.numbering import with_positions
from orderlens.settings import (
    DEFAULT_CLIENT_IDS,
    DEFAULT_OPERATION_TYPE,
    DEFAULT_WEEKS,
    EXAMPLE_AS_OF,
)
from orderlens.sources.schemas import ORDER_COLUMNS
from orderlens.sources.tables import read_companies, read_order_facts

CompanyIds = Iterable[int] | DataFrame | None


def report_order() -> list[Column]:
    """Report order: client code (case and accents ignored, NULL first), then
    the full status time, newest first, then order id for repeatable output."""
    return [
        code_sort_key("company_code").asc_nulls_first(),
        F.col("status_at").desc_nulls_last(),
        F.col("order_id").asc_nulls_first(),
    ]


def _restrict(df: DataFrame, company_ids: CompanyIds) -> DataFrame:
    """Keep rows of the listed companies.  ``None`` keeps all; a DataFrame
    of ``company_id`` values is applied as a semi-join."""
    if company_ids is None:
        return df.filter(F.col("company_id").isNotNull())
    if isinstance(company_ids, DataFrame):
        ids = company_ids.select("company_id").filter(F.col("company_id").isNotNull())
        if fits_broadcast(ids):
            ids = F.broadcast(ids)
        return df.join(ids.distinct(), "company_id", "left_semi")
    return of_companies(df, company_ids)


def report_rows(order_facts: DataFrame, companies: DataFrame,
                company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                operation_type: int | None = DEFAULT_OPERATION_TYPE,
                weeks: int = DEFAULT_WEEKS,
                as_of: date | None = None) -> DataFrame:
    """Filtered order rows joined to their companies, unsorted and not yet
    projected: the order columns plus ``company_code``."""
    window = status_window(as_of, weeks)
    orders = order_facts.select(*ORDER_COLUMNS)
    if operation_type is not None:
        orders = of_type(orders, operation_type)
    orders = _restrict(orders, company_ids).filter(window.contains("status_at"))
    comps = _restrict(companies.select("company_id", "company_code"), company_ids)
    return join_dimension(orders, comps, "company_id")


def recent_orders(order_facts: DataFrame, companies: DataFrame,
                  company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                  operation_type: int = DEFAULT_OPERATION_TYPE,
                  weeks: int = DEFAULT_WEEKS,
                  as_of: date | None = None) -> DataFrame:
    """The recent orders report, sorted.  ``as_of=None`` uses today's date in
    the session time zone, taken once for the query."""
    rows = report_rows(order_facts, companies, company_ids, operation_type, weeks, as_of)
    return rows.orderBy(*report_order()).select(*report_columns())


def recent_orders_with_positions(order_facts: DataFrame, companies: DataFrame,
                                 company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                                 operation_type: int = DEFAULT_OPERATION_TYPE,
                                 weeks: int = DEFAULT_WEEKS,
                                 as_of: date | None = None) -> DataFrame:
    """The report with ``position``, each row's 1-based place in the report
    order, so the order can be checked without an ordered comparison."""
    rows = report_rows(order_facts, companies, company_ids, operation_type, weeks, as_of)
    projected = rows.select(*report_columns(), "status_at")
    numbered = with_positions(projected, report_order())
    return numbered.select(*REPORT_COLUMNS, "position")


def client_counts(report: DataFrame) -> DataFrame:
    """Per client code (compared exactly) and status date: report rows and
    distinct orders."""
    return report.groupBy("company_code", "status_date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
    )


def current_orders(order_facts: DataFrame) -> DataFrame:
    """Latest row per order by status time (see ``order_current_status``)."""
    return latest_per_key(order_facts.select(*ORDER_COLUMNS), "order_id", "status_at")


def orders_as_of(order_facts: DataFrame, as_of: date) -> DataFrame:
    """Each order's status as it stood at the end of ``as_of``: its latest
    row with a status time before the next midnight.  Orders with no status
    by then are absent."""
    end = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    known = order_facts.select(*ORDER_COLUMNS).filter(F.col("status_at") < end)
    return latest_per_key(known, "order_id", "status_at")


def candidate_orders(order_facts: DataFrame,
                     company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                     operation_type: int | None = DEFAULT_OPERATION_TYPE,
                     weeks: int = DEFAULT_WEEKS,
                     as_of: date | None = None) -> DataFrame:
    """Distinct ids of orders with at least one row that passes the report's
    type, company and window filters.  An order's latest row is one of its
    rows, so every order of a report over latest rows is among them."""
    window = status_window(as_of, weeks)
    rows = order_facts.select("order_id", "company_id", "operation_type", "status_at")
    if operation_type is not None:
        rows = of_type(rows, operation_type)
    rows = _restrict(rows, company_ids).filter(window.contains("status_at"))
    return rows.select("order_id").filter(F.col("order_id").isNotNull()).distinct()


def recent_latest_orders(order_facts: DataFrame, companies: DataFrame,
                         company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                         operation_type: int = DEFAULT_OPERATION_TYPE,
                         weeks: int = DEFAULT_WEEKS,
                         as_of: date | None = None,
                         status_as_of: date | None = None) -> DataFrame:
    """The report over each order's latest row (as of the end of
    ``status_as_of`` when given, else over all rows).

    The latest row is resolved only for candidate orders (see
    ``candidate_orders``), so the aggregation shuffles the rows of a few
    orders instead of the whole table.  The candidate ids come from the
    report's pushed-down filters and are broadcast to the scan after a size
    check; beyond it the restriction is a shuffle semi-join on order id,
    which the aggregation on order id then reuses.
    """
    ids = candidate_orders(order_facts, company_ids, operation_type, weeks, as_of)
    if fits_broadcast(ids):
        ids = F.broadcast(ids)
    rows = order_facts.select(*ORDER_COLUMNS).join(ids, "order_id", "left_semi")
    latest = current_orders(rows) if status_as_of is None else orders_as_of(rows, status_as_of)
    return recent_orders(latest, companies, company_ids, operation_type, weeks, as_of)


def report_delta(order_facts: DataFrame, companies: DataFrame,
                 previous: date, current: date,
                 company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                 operation_type: int = DEFAULT_OPERATION_TYPE,
                 weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Rows that enter (``change='entered'``) or leave (``'left'``) the report
    between the run of ``previous`` and the run of ``current``.  Statuses are
    the current ones, so a row is in a run exactly when its status time lies
    in that run's window; one pass over the union of both windows suffices.
    """
    old, new = status_window(previous, weeks), status_window(current, weeks)
    wide = order_facts.select(*ORDER_COLUMNS)
    wide = of_type(wide, operation_type)
    wide = _restrict(wide, company_ids).filter(
        old.contains("status_at") | new.contains("status_at"))
    comps = _restrict(companies.select("company_id", "company_code"), company_ids)
    joined = join_dimension(wide, comps, "company_id")
    in_old, in_new = old.contains("status_at"), new.contains("status_at")
    change = F.when(in_new & ~in_old, F.lit("entered")).when(in_old & ~in_new, F.lit("left"))
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(*report_columns(), "change")
    )


def report_backfill_rows(order_facts: DataFrame, companies: DataFrame,
                         first: date, last: date,
                         company_ids: CompanyIds = DEFAULT_CLIENT_IDS,
                         operation_type: int = DEFAULT_OPERATION_TYPE,
                         weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """The report for every run date from ``first`` to ``last``, as if it had
    run each day, tagged with ``run_date``; the order columns stay available
    (``status_at`` included) for sorting.

    One pass: a status on day ``d`` lies in the window of run ``r`` exactly
    when ``d <= r <= d + 7 * weeks``, so each row is expanded to those run
    dates within the range, at most ``7 * weeks + 1`` copies.
    """
    if last < first:
        raise ValueError("last must not be before first")
    span = status_window(first, weeks)
    end = status_window(last, weeks)
    orders = of_type(order_facts.select(*ORDER_COLUMNS), operation_type)
    orders = _restrict(orders, company_ids).filter(
        (F.col("status_at") >= span.start) & (F.col("status_at") < end.end))
    day = F.to_date(F.col("status_at"))
    runs = F.sequence(
        F.greatest(day, F.lit(first)),
        F.least(F.date_add(day, 7 * weeks), F.lit(last)),
    )
    comps = _restrict(companies.select("company_id", "company_code"), company_ids)
    return join_dimension(orders, comps, "company_id").withColumn("run_date", F.explode(runs))


# ---------------------------------------------------------------- entry points


def run_recent_orders_report(spark: SparkSession, tables_dir: str,
                             as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Report for the default clients, type 1, two weeks, ending on ``as_of``."""
    return recent_orders(read_order_facts(spark, tables_dir),
                         read_companies(spark, tables_dir), as_of=as_of)


def run_recent_orders_default_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report with the window ending on the current date (session time zone),
    taken once, so that a result used past midnight keeps its window."""
    today = spark.range(1).select(F.current_date()).first()[0]
    return recent_orders(read_order_facts(spark, tables_dir),
                         read_companies(spark, tables_dir), as_of=today)


def run_recent_orders_positions(spark: SparkSession, tables_dir: str,
                                as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    return recent_orders_with_positions(read_order_facts(spark, tables_dir),
                                        read_companies(spark, tables_dir), as_of=as_of)


def run_recent_orders_client_counts(spark: SparkSession, tables_dir: str,
                                    as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    rows = report_rows(read_order_facts(spark, tables_dir),
                       read_companies(spark, tables_dir), as_of=as_of)
    return client_counts(rows.select(*report_columns()))


def run_recent_orders_current(spark: SparkSession, tables_dir: str,
                              as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Report over each order's latest status only."""
    return recent_latest_orders(read_order_facts(spark, tables_dir),
                                read_companies(spark, tables_dir), as_of=as_of)


def run_recent_orders_delta(spark: SparkSession, tables_dir: str,
                            as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Rows entering or leaving the report from the day before ``as_of``."""
    return report_delta(read_order_facts(spark, tables_dir),
                        read_companies(spark, tables_dir),
                        previous=as_of - timedelta(days=1), current=as_of)


def run_client_order_history(spark: SparkSession, tables_dir: str,
                             company_id: int = 212) -> DataFrame:
    """Every order of one client, whatever its type or time, newest status
    first (NULL status times last), then by order id."""
    orders = of_companies(read_order_facts(spark, tables_dir).select(*ORDER_COLUMNS),
                          [company_id])
    comps = of_companies(read_companies(spark, tables_dir), [company_id])
    joined = join_dimension(orders, comps, "company_id")
    return (
        joined.orderBy(F.col("status_at").desc_nulls_last(), F.col("order_id").asc_nulls_first())
        .select(*report_columns())
    )
