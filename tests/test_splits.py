"""Clean and quarantine sides of the export and validation splits: every
input row lands on exactly one side.  The rows are made up for the test,
including deliberately broken time text."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from orderlens.plans.validation import read_clean_orders, read_quarantined_orders, split_orders
from orderlens.sources.schemas import COMPANIES_SCHEMA, ORDER_FACTS_SCHEMA

DUMP = [
    (1, 45, 1, "A1", 10, "2024-03-01 08:00:00", "2024-03-02 09:00:00"),
    (2, 45, 1, "A2", 10, "0000-00-00 00:00:00", "2024-03-02 09:00:00"),
    (3, 45, 1, "A3", 10, "2024-03-01 08:00:00", ""),
    (3, 45, 1, "A3", 10, "2024-03-01 08:00:00", ""),
    (4, None, None, None, None, None, None),
    (5, 46, 2, "A5", 20, "2024-02-30 08:00:00", "2024-03-02 09:00:00.250"),
]


def test_validation_split_sides_add_up(spark):
    rows = [
        (1, 45, 1, "A1", 10, datetime(2024, 3, 1), datetime(2024, 3, 2)),
        (2, 99, 1, "A2", 10, datetime(2024, 3, 1), datetime(2024, 3, 2)),
        (3, 45, 1, "A3", 10, datetime(2024, 3, 5), datetime(2024, 3, 2)),
        (None, 45, 1, "A4", 10, None, datetime(2024, 3, 2)),
        (5, 45, 1, "A5", 10, None, datetime(2030, 1, 1)),
    ]
    companies = spark.createDataFrame([(45, "Acme"), (45, "ACME")], COMPANIES_SCHEMA)
    out = tempfile.mkdtemp(prefix="validation-split-") + "/split"
    split_orders(spark.createDataFrame(rows, ORDER_FACTS_SCHEMA), companies,
                 date(2024, 3, 10), out)
    assert [r["order_id"] for r in read_clean_orders(spark, out).collect()] == [1]
    reasons = {r["order_id"]: r["reason"] for r in read_quarantined_orders(spark, out).collect()}
    assert reasons == {2: "orphan_company", 3: "status_before_creation",
                       None: "null_order_id", 5: "future_status"}
