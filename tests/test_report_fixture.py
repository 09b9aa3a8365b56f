"""The recent orders report on hand-built rows covering its edge cases.

All rows are made up for the test.  With ``as_of = 2024-03-10`` the window is
``[2024-02-25 00:00, 2024-03-11 00:00)``.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens.plans.lookup import find_companies
from orderlens.plans.report import recent_orders, recent_orders_with_positions
from orderlens.sources.schemas import COMPANIES_SCHEMA, ORDER_DUMP_SCHEMA, ORDER_FACTS_SCHEMA
from orderlens.functions.time_text import parse_time_text

AS_OF = date(2024, 3, 10)
IDS = (45, 46, 47, 48, 212)


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


COMPANIES = [(45, "ZETA"), (46, "beta"), (47, "Ácme"), (48, None), (99, "DAX"), (212, "D_X")]

ORDERS = [
    (1, 45, 1, "R1", 10, "2023-01-15 08:00:00", "2024-02-25 00:00:00"),
    (2, 45, 1, "R2", 10, "2024-02-01 08:00:00", "2024-02-24 23:59:59.999999"),
    (3, 45, 1, "R3", 20, "2024-02-01 23:59:59", "2024-03-10 23:59:59.999999"),
    (4, 45, 1, "R4", 20, "2024-02-01 08:00:00", "2024-03-11 00:00:00"),
    (5, 46, 1, None, 10, "2024-02-01 08:00:00", "2024-03-05 09:00:00"),
    (6, 46, 1, "", 10, "2024-02-01 08:00:00", "2024-03-05 17:00:00"),
    (7, 47, 1, "R7", None, None, "2024-02-29 12:00:00"),
    (8, 48, 1, "R8", 30, "2024-02-01 08:00:00", "2024-03-02 10:00:00"),
    (9, 48, 1, None, 30, "2024-02-01 08:00:00", "2024-03-01 10:00:00"),
    (10, 212, 1, "R10", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (11, 212, 1, "R10", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (12, 45, 2, "R12", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (13, 99, 1, "R13", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (14, 45, 1, "R14", 10, "2024-03-03 08:00:00", None),
    (15, None, 1, "R15", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (16, 45, None, "R16", 10, "2024-02-01 08:00:00", "2024-03-03 10:00:00"),
    (17, 45, 1, "R17", 10, "2024-02-01 08:00:00", "2099-12-31 00:00:00"),
]

D = date.fromisoformat
EXPECTED = [
    ("R8", D("2024-02-01"), None, 8, "R8", 30, D("2024-03-02")),
    ("", D("2024-02-01"), None, 9, None, 30, D("2024-03-01")),
    ("Ácme_R7", None, "Ácme", 7, "R7", None, D("2024-02-29")),
    ("beta_", D("2024-02-01"), "beta", 6, "", 10, D("2024-03-05")),
    ("beta", D("2024-02-01"), "beta", 5, None, 10, D("2024-03-05")),
    ("D_X_R10", D("2024-02-01"), "D_X", 10, "R10", 10, D("2024-03-03")),
    ("D_X_R10", D("2024-02-01"), "D_X", 11, "R10", 10, D("2024-03-03")),
    ("ZETA_R3", D("2024-02-01"), "ZETA", 3, "R3", 20, D("2024-03-10")),
    ("ZETA_R1", D("2023-01-15"), "ZETA", 1, "R1", 10, D("2024-02-25")),
]


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame(COMPANIES, COMPANIES_SCHEMA)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(*r[:5], ts(r[5]), ts(r[6])) for r in ORDERS]
    return spark.createDataFrame(rows, ORDER_FACTS_SCHEMA)


def as_tuples(df):
    return [tuple(r) for r in df.collect()]


def test_report_rows_in_order(orders, companies):
    report = recent_orders(orders, companies, IDS, as_of=AS_OF)
    assert report.columns == ["order_label", "created_date", "company_code", "order_id",
                              "reference_no", "status_id", "status_date"]
    assert as_tuples(report) == EXPECTED


def test_positions_follow_report_order(orders, companies):
    numbered = recent_orders_with_positions(orders, companies, IDS, as_of=AS_OF)
    by_position = [r[:-1] for r in sorted(as_tuples(numbered), key=lambda r: r[-1])]
    assert by_position == EXPECTED
    assert sorted(r[-1] for r in as_tuples(numbered)) == list(range(1, len(EXPECTED) + 1))


def test_missing_company_drops_its_orders(orders, companies):
    report = recent_orders(orders, companies.filter("company_id <> 212"), IDS, as_of=AS_OF)
    assert [r[3] for r in as_tuples(report)] == [8, 9, 7, 6, 5, 3, 1]


def test_repeated_company_repeats_its_orders(orders, companies):
    doubled = companies.unionByName(companies.filter("company_id = 46"))
    ids = [r[3] for r in as_tuples(recent_orders(orders, doubled, IDS, as_of=AS_OF))]
    assert len(ids) == 11
    assert ids.count(5) == 2 and ids.count(6) == 2


def test_text_times_with_zero_date(spark, companies):
    # Order 1 carries a zero date, as text exports of some databases do.
    rows = [(*r[:5], r[5], "0000-00-00 00:00:00" if r[0] == 1 else r[6]) for r in ORDERS]
    text = spark.createDataFrame(rows, ORDER_DUMP_SCHEMA)
    typed = text.select(*[parse_time_text(c).alias(c) if c in ("created_at", "status_at")
                          else F.col(c) for c in text.columns])
    report = recent_orders(typed, companies, IDS, as_of=AS_OF)
    assert [r[3] for r in as_tuples(report)] == [8, 9, 7, 6, 5, 10, 11, 3]


def test_session_time_zone_does_not_matter(spark, orders, companies):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert as_tuples(recent_orders(orders, companies, IDS, as_of=AS_OF)) == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_id_list(orders, companies):
    report = recent_orders(orders, companies, [], as_of=AS_OF)
    assert report.count() == 0
    assert len(report.columns) == 7


def test_zero_weeks_keeps_run_date_only(orders, companies):
    report = recent_orders(orders, companies, IDS, weeks=0, as_of=AS_OF)
    assert [r[3] for r in as_tuples(report)] == [3]


def test_negative_weeks_rejected(orders, companies):
    with pytest.raises(ValueError):
        recent_orders(orders, companies, IDS, weeks=-1, as_of=AS_OF)


def test_more_weeks_never_remove_rows(orders, companies):
    previous = set()
    for weeks in range(0, 5):
        ids = {r[3] for r in as_tuples(recent_orders(orders, companies, IDS, weeks=weeks,
                                                     as_of=AS_OF))}
        assert previous <= ids
        previous = ids


def test_default_clock_uses_current_date(spark, companies):
    # Rows stamped relative to the current date in the same query, so the
    # test cannot fail around midnight.
    today = spark.range(1).select(F.current_date().alias("d")).first()["d"]
    base = spark.createDataFrame([(1,)], "k int").select(
        F.current_date().cast("timestamp_ntz").alias("today"))
    rows = base.select(
        F.lit(1).cast("bigint").alias("order_id"), F.lit(45).cast("bigint").alias("company_id"),
        F.lit(1).alias("operation_type"), F.lit("R").alias("reference_no"),
        F.lit(10).alias("status_id"), F.col("today").alias("created_at"),
        (F.col("today") + F.expr("INTERVAL 1 HOUR")).alias("status_at"),
    ).unionByName(base.select(
        F.lit(2).cast("bigint").alias("order_id"), F.lit(45).cast("bigint").alias("company_id"),
        F.lit(1).alias("operation_type"), F.lit("S").alias("reference_no"),
        F.lit(10).alias("status_id"), F.col("today").alias("created_at"),
        (F.col("today") + F.expr("INTERVAL 1 DAY")).alias("status_at"),
    ))
    report = recent_orders(rows, companies, IDS)
    got = as_tuples(report)
    assert [r[3] for r in got] == [1]
    assert got[0][6] == today


LOOKUPS = [
    ("eta", False, {45, 46}),
    ("ACM", False, {47}),
    ("ACM", True, set()),
    ("d_x", False, {212}),
    ("d_x", True, {99, 212}),
    ("", False, {45, 46, 47, 99, 212}),
]


@pytest.mark.parametrize("fragment, wildcards, expected", LOOKUPS)
def test_company_lookup(companies, fragment, wildcards, expected):
    found = find_companies(companies, fragment, wildcards=wildcards)
    assert found.columns == ["company_id", "company_code"]
    assert {r[0] for r in found.collect()} == expected
