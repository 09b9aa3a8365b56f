"""Status periods and what follows from them, on rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderlens.plans import history
from orderlens.sources.schemas import COMPANIES_SCHEMA, ORDER_FACTS_SCHEMA, ORDER_STATUS_HISTORY_SCHEMA


def at(day, hour=9, month=3):
    return datetime(2024, month, day, hour)


LOG = [
    (1, 10, at(1)), (1, 10, at(1)), (1, 10, at(3)), (1, 20, at(5)), (1, 10, at(9)),  # repeats, then returns
    (2, 10, at(2)), (2, 30, at(2)), (2, None, at(2)), (2, None, at(4)), (2, None, at(6)),  # equal times, unknown status
    (3, 10, None), (None, 10, at(1)), (4, 10, datetime(2099, 12, 31)), (5, 40, at(8)),
]
ORDERS = [
    (1, 45, 1, "A", 10, at(1), at(9)), (2, 45, 1, "B", 50, at(1), at(6)), (5, 45, 1, "C", 40, at(1), at(7)),
    (6, 45, 1, "D", 10, at(1), at(8)), (3, 45, 1, "E", 20, at(1), None), (4, 45, 1, "F", 10, at(1), at(1)),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, ORDER_STATUS_HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_FACTS_SCHEMA)


def test_periods_neither_overlap_nor_leave_gaps(log):
    periods = history.status_periods(log, date(2024, 3, 31))
    found = sorted((tuple(r) for r in periods.collect()), key=lambda r: (r[0], r[2]))
    assert found == [
        (1, 10, at(1), at(5)), (1, 20, at(5), at(9)), (1, 10, at(9), None),
        (2, 30, at(2), at(4)), (2, None, at(4), None), (5, 40, at(8), None),
    ]
    held = {r.order_id: r.status_id for r in history.periods_at(periods, date(2024, 3, 4)).collect()}
    assert held == {1: 10, 2: None}


def test_report_of_a_past_date_shows_the_status_of_that_day(spark, log, orders):
    companies = spark.createDataFrame([(45, "ZETA")], COMPANIES_SCHEMA)
    report = history.report_at(orders, log, companies, date(2024, 3, 6)).collect()
    # Order 1 had moved on from 10 by then and returned to it later; order 4 is known from its own row only.
    assert [(r.order_id, r.status_id, r.status_date.day) for r in report] == [(2, 50, 6), (1, 20, 5), (4, 10, 1)]


def test_each_kind_of_disagreement(log, orders):
    issues = {r.order_id: r.issue for r in history.reconcile_statuses(orders, log).collect()}
    assert issues == {2: "status_differs", 3: "status_differs", 4: "log_newer", 5: "log_newer", 6: "not_in_log"}
    flipped = {r.order_id: r.issue for r in history.reconcile_statuses(
        orders.filter("order_id IN (4, 5)"), orders.withColumn("status_at", orders.created_at)).collect()}
    assert flipped == {1: "not_in_orders", 2: "not_in_orders", 3: "not_in_orders", 5: "log_older", 6: "not_in_orders"}
