"""Order statuses over time, from the log of status changes.

The order table only knows each order's current status.  The log says which
status an order took on and when, with repeated rows, late records and changes
that change nothing.  Here it becomes a table of periods without gaps or
overlaps, from which the statuses of any past date, durations and backlogs follow.

Rows of the log are reduced to one per order and time before they are
shuffled by order, so copies cost nothing and a period needs only the row
before and after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.durations import MICROS_PER_HOUR, hours_between, micros_between
from orderlens.functions.window import status_window
from orderlens.operators.filters import of_companies, of_type
from orderlens.operators.joins import fits_broadcast
from orderlens.operators.latest import latest_per_key
from orderlens.plans.report import current_orders, recent_orders
from orderlens.session import fresh_folder
from orderlens.settings import DEFAULT_CLIENT_IDS, DEFAULT_OPERATION_TYPE, DEFAULT_WEEKS
from orderlens.sources.schemas import ORDER_COLUMNS
from orderlens.sources.snapshots import write_snapshot
from orderlens.sources.tables import read_companies, read_order_facts, read_order_status_history

#: Last day of the log that the job entry points use; later times are junk.
HISTORY_END = date(2026, 12, 31)
STATUS_COLUMNS = ("order_id", "status_id", "status_at")


def status_changes(history: DataFrame, as_of: date) -> DataFrame:
    """One row per order and time up to the end of ``as_of``.  Of several
    statuses at one time the greatest counts, NULL ranking lowest."""
    end = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    known = history.filter(F.col("order_id").isNotNull() & (F.col("status_at") < end))
    return known.groupBy("order_id", "status_at").agg(F.max("status_id").alias("status_id"))


def status_periods(history: DataFrame, as_of: date) -> DataFrame:
    """From when until when each order held each status: ``valid_from`` is
    included, ``valid_to`` is not, and is NULL for the status that an order
    holds at the end of ``as_of``.  Neighbouring periods of an order differ in
    status (NULL is a status, too)."""
    in_time = Window.partitionBy("order_id").orderBy("status_at")
    first = F.lag("status_at").over(in_time).isNull()
    same = F.col("status_id").eqNullSafe(F.lag("status_id").over(in_time))
    starts = status_changes(history, as_of).withColumn("starts", first | ~same).filter("starts")
    return starts.select(
        "order_id", "status_id", F.col("status_at").alias("valid_from"),
        F.lead("status_at").over(in_time).alias("valid_to"))


def periods_at(periods: DataFrame, day: date) -> DataFrame:
    """The period that each order is in at the end of ``day``."""
    end = F.lit(day + timedelta(days=1)).cast("timestamp_ntz")
    return periods.filter((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))


def report_at(order_facts: DataFrame, history: DataFrame, companies: DataFrame, as_of: date,
              company_ids=DEFAULT_CLIENT_IDS, operation_type: int = DEFAULT_OPERATION_TYPE,
              weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """The recent orders report as it would have read at the end of ``as_of``.

    Each order appears once, with the status that it held then and the time
    that this status was last recorded; company, type and reference come from
    its latest row.  Statuses that the log lacks are taken from the order
    table.  An order's last change by then lies in the window exactly when any
    of its changes by then does, so only the log rows of the window are read.
    """
    window = status_window(as_of, weeks)
    # Type and clients are checked again on the latest rows, by the report.
    of_clients = of_companies(of_type(order_facts, operation_type), company_ids).select("order_id").distinct()
    if fits_broadcast(of_clients):
        of_clients = F.broadcast(of_clients)
    known = history.select(*STATUS_COLUMNS).unionByName(order_facts.select(*STATUS_COLUMNS))
    in_window = known.filter(window.contains("status_at")).join(of_clients, "order_id", "left_semi")
    statuses = latest_per_key(in_window, "order_id", "status_at", columns=STATUS_COLUMNS)
    ids = statuses.select("order_id")
    if fits_broadcast(ids):
        ids = F.broadcast(ids)
    orders = current_orders(order_facts.select(*ORDER_COLUMNS).join(ids, "order_id", "left_semi"))
    past = orders.drop("status_id", "status_at").join(statuses, "order_id").select(*ORDER_COLUMNS)
    return recent_orders(past, companies, company_ids, operation_type, weeks, as_of)


def _per_company(periods: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Periods with a known status, once for each company that the order's rows
    name; orders without a company drop out."""
    owners = order_facts.select("order_id", "company_id").dropna().distinct()
    return periods.filter(F.col("status_id").isNotNull()).join(owners, "order_id")


def client_status_times(periods: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Per company and status: how many periods ended, how many orders hold
    the status now, and the mean hours of the ended ones."""
    ended = F.col("valid_to").isNotNull()
    return _per_company(periods, order_facts).groupBy("company_id", "status_id").agg(
        F.count(F.when(ended, 1)).alias("ended_periods"), F.count(F.when(~ended, 1)).alias("open_periods"),
        (F.avg(micros_between("valid_from", "valid_to")) / MICROS_PER_HOUR).alias("mean_hours"))


def month_end_statuses(periods: DataFrame, order_facts: DataFrame, last: date) -> DataFrame:
    """Per company, month and status: the orders that held the status when the
    month ended, up to the month of ``last``.

    A period adds one in the month it begins and takes one away in the month it
    ends, so running sums over months give the orders, and no period is
    repeated for every month that it lasts.
    """
    held = _per_company(periods, order_facts)
    steps = F.array(
        F.struct(F.trunc("valid_from", "month").alias("month"), F.lit(1).alias("step")),
        F.struct(F.trunc("valid_to", "month").alias("month"), F.lit(-1).alias("step")))
    group = ["company_id", "status_id"]
    changes = held.select(*group, F.inline(steps)).filter(F.col("month").isNotNull()).groupBy(*group, "month").agg(
        F.sum("step").alias("step"))
    in_time = Window.partitionBy(*group).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.trunc(F.lit(last), "month"))
    counted = changes.select(
        *group, "month", F.sum("step").over(in_time).alias("orders"), until.alias("until")).filter("orders > 0")
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return counted.select(*group, "orders", months).select(
        "company_id", F.last_day("month").alias("month_end"), "status_id", "orders")


def status_paths(periods: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Per operation type and path (the statuses that an order ran through, as
    in ``1>5>?>6``): how many orders took it, and the mean hours from the
    first status to the last."""
    steps = F.array_sort(F.collect_list(F.struct("valid_from", "status_id")))
    orders = periods.groupBy("order_id").agg(
        steps.alias("steps"), F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
    path = F.array_join(F.transform("steps", lambda s: s["status_id"].cast("string")), ">", "?")
    types = order_facts.select("order_id", "operation_type").dropna().distinct()
    return orders.select("order_id", path.alias("path"), hours_between("first", "last").alias("hours")).join(
        types, "order_id").groupBy("operation_type", "path").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"))


def reconcile_statuses(order_facts: DataFrame, history: DataFrame) -> DataFrame:
    """Orders whose current status in the order table and in the log disagree,
    with the first ``issue`` that applies and the latest time on both sides.

    ``not_in_log``, ``not_in_orders``, ``log_newer``, ``log_older`` (a NULL
    time is the oldest), and ``status_differs``: the latest times are equal,
    but no status at that time is on both sides.
    """
    both = order_facts.select(*STATUS_COLUMNS, F.lit(True).alias("ordered"), F.lit(False).alias("logged")).unionByName(
        history.select(*STATUS_COLUMNS, F.lit(False).alias("ordered"), F.lit(True).alias("logged")))
    statuses = both.filter(F.col("order_id").isNotNull()).groupBy(*STATUS_COLUMNS).agg(
        F.bool_or("ordered").alias("ordered"), F.bool_or("logged").alias("logged"))
    shared = F.col("ordered") & F.col("logged")
    orders = statuses.groupBy("order_id").agg(
        F.bool_or("ordered").alias("ordered"), F.bool_or("logged").alias("logged"), F.bool_or(shared).alias("shared"),
        F.max(F.when(F.col("ordered"), F.col("status_at"))).alias("table_status_at"),
        F.max(F.when(F.col("logged"), F.col("status_at"))).alias("log_status_at"),
        F.max(F.when(shared, F.col("status_at"))).alias("shared_at"))
    table, log = F.col("table_status_at"), F.col("log_status_at")
    issue = (
        F.when(~F.col("logged"), "not_in_log").when(~F.col("ordered"), "not_in_orders")
        .when((log > table) | (log.isNotNull() & table.isNull()), "log_newer")
        .when((log < table) | (log.isNull() & table.isNotNull()), "log_older")
        # Both sides share a status at their latest time, or some status if no time is known.
        .when(~(F.col("shared") & F.col("shared_at").eqNullSafe(table)), "status_differs"))
    return orders.select("order_id", issue.alias("issue"), "table_status_at", "log_status_at").filter("issue IS NOT NULL")


# ---------------------------------------------------------------- entry points


def run_order_status_periods(spark: SparkSession, tables_dir: str, as_of: date = HISTORY_END,
                             table_dir: str | None = None) -> DataFrame:
    """Write the periods as a new snapshot of ``table_dir`` and return it."""
    periods = status_periods(read_order_status_history(spark, tables_dir), as_of)
    path = write_snapshot(periods, table_dir or fresh_folder(spark, "order-status-periods"))
    return spark.read.schema(periods.schema).parquet(path)


def run_recent_orders_point_in_time(spark: SparkSession, tables_dir: str,
                                    as_of: date = date(2026, 6, 30)) -> DataFrame:
    return report_at(read_order_facts(spark, tables_dir), read_order_status_history(spark, tables_dir),
                     read_companies(spark, tables_dir), as_of)


def run_client_status_times(spark: SparkSession, tables_dir: str, as_of: date = HISTORY_END) -> DataFrame:
    periods = status_periods(read_order_status_history(spark, tables_dir), as_of)
    return client_status_times(periods, read_order_facts(spark, tables_dir))


def run_client_month_end_statuses(spark: SparkSession, tables_dir: str, as_of: date = HISTORY_END) -> DataFrame:
    periods = status_periods(read_order_status_history(spark, tables_dir), as_of)
    return month_end_statuses(periods, read_order_facts(spark, tables_dir), as_of)


def run_order_status_paths(spark: SparkSession, tables_dir: str, as_of: date = HISTORY_END) -> DataFrame:
    periods = status_periods(read_order_status_history(spark, tables_dir), as_of)
    return status_paths(periods, read_order_facts(spark, tables_dir))


def run_order_status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_statuses(read_order_facts(spark, tables_dir), read_order_status_history(spark, tables_dir))
