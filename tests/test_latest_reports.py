"""Reports over each order's latest row, against the brute-force plan that
resolves the latest row of every order before the report's filters.

The rows built here are made up for the test.  The report window for
``AS_OF = 2024-03-10`` is [2024-02-25 00:00, 2024-03-11 00:00).
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderlens.plans.report import current_orders, orders_as_of, recent_latest_orders, recent_orders
from orderlens.sources.schemas import COMPANIES_SCHEMA, ORDER_FACTS_SCHEMA

AS_OF = date(2024, 3, 10)
IDS = [45, 212]


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


ROWS = [
    # order 1: in the window, re-exported later still in the window
    (1, 45, 1, "A1", 10, ts("2024-02-20 08:00:00"), ts("2024-03-01 09:00:00")),
    (1, 45, 1, "A1", 20, ts("2024-02-20 08:00:00"), ts("2024-03-05 10:00:00")),
    # order 2: was in the window, latest row is after the window
    (2, 45, 1, "A2", 10, ts("2024-02-21 08:00:00"), ts("2024-03-02 09:00:00")),
    (2, 45, 1, "A2", 30, ts("2024-02-21 08:00:00"), ts("2024-03-12 09:00:00")),
    # order 3: latest row moved to another company and type
    (3, 212, 1, None, 10, ts("2024-02-22 08:00:00"), ts("2024-03-03 09:00:00")),
    (3, 99, 2, None, 20, ts("2024-02-22 08:00:00"), ts("2024-03-04 09:00:00")),
    # order 4: two rows with the same status time; the greater row wins
    (4, 212, 1, "B4", 10, ts("2024-02-23 08:00:00"), ts("2024-03-06 09:00:00")),
    (4, 212, 1, "B4", 40, ts("2024-02-23 08:00:00"), ts("2024-03-06 09:00:00")),
    # order 5: an exact repeated row
    (5, 45, 1, "A5", 10, None, ts("2024-03-07 00:00:00")),
    (5, 45, 1, "A5", 10, None, ts("2024-03-07 00:00:00")),
    # order 6: a later row without status time does not replace the dated one
    (6, 45, 1, "A6", 10, ts("2024-02-24 08:00:00"), ts("2024-03-08 09:00:00")),
    (6, 45, 1, "A6", 50, ts("2024-02-24 08:00:00"), None),
    # a row without order id
    (None, 45, 1, "A0", 10, ts("2024-02-25 08:00:00"), ts("2024-03-09 09:00:00")),
    # order 7: only outside the window
    (7, 45, 1, "A7", 10, ts("2024-01-01 08:00:00"), ts("2024-01-02 09:00:00")),
]

COMPANIES = [(45, "Acme"), (212, "Beta"), (99, "Other")]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ROWS, ORDER_FACTS_SCHEMA)


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame(COMPANIES, COMPANIES_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_current_report_matches_brute_force(orders, companies):
    got = recent_latest_orders(orders, companies, IDS, as_of=AS_OF)
    want = recent_orders(current_orders(orders), companies, IDS, as_of=AS_OF)
    assert rows_of(got) == rows_of(want)
    assert sorted(r["order_id"] for r in got.collect()) == [1, 4, 5, 6]
    status = {r["order_id"]: r["status_id"] for r in got.collect()}
    assert status[1] == 20 and status[4] == 40


def test_point_in_time_report_matches_brute_force(orders, companies):
    past = date(2024, 3, 3)
    got = recent_latest_orders(orders, companies, IDS, as_of=past, status_as_of=past)
    want = recent_orders(orders_as_of(orders, past), companies, IDS, as_of=past)
    assert rows_of(got) == rows_of(want)
    # At the end of 2024-03-03 order 3 still belonged to company 212 with type 1,
    # order 2 was in its first status, and order 1 had its first status.
    status = {r["order_id"]: r["status_id"] for r in got.collect()}
    assert status == {1: 10, 2: 10, 3: 10}
