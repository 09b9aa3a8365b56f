"""Jobs that run again: a failed layout write, a backfilled day without rows,
and a second merge.  The rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens.functions.collation import code_like
from orderlens.operators.components import connected_components
from orderlens.plans import extracts, layout, quality
from orderlens.sources.schemas import COMPANIES_SCHEMA, ORDER_FACTS_SCHEMA


def order(order_id, day, company=45):
    return (order_id, company, 1, f"R{order_id}", 10, datetime(2024, 3, 1), datetime(2024, 3, day, 9))


def test_failed_layout_write_keeps_the_old_layout(spark, tmp_path):
    path = str(tmp_path / "layout")
    orders = spark.createDataFrame([order(k, 1 + k % 5) for k in range(20)], ORDER_FACTS_SCHEMA)
    layout.write_order_layout(orders, path)
    broken = orders.withColumn("status_id", F.udf(lambda k: 1 // (k - 10), "int")("status_id"))
    with pytest.raises(Exception):
        layout.write_order_layout(broken, path)
    assert layout.read_order_layout(spark, path).count() == 20


def test_backfilled_day_without_rows_becomes_empty(spark, tmp_path):
    path = str(tmp_path / "backfill")
    companies = spark.createDataFrame([(45, "ZETA")], COMPANIES_SCHEMA)
    first, last = date(2024, 3, 20), date(2024, 3, 22)
    old = spark.createDataFrame([order(1, 19)], ORDER_FACTS_SCHEMA)
    extracts.write_backfill(old, companies, path, first, last)
    extracts.write_backfill(old.limit(0), companies, path, date(2024, 3, 21), date(2024, 3, 21))
    days = [r.run_date for r in extracts.read_backfill(spark, path).collect()]
    assert days == [first, last]


def test_distinct_order_estimates_of_small_companies(spark):
    at = F.lit(datetime(2026, 9, 15)).cast("timestamp_ntz")
    orders = spark.range(60_000).select(
        F.col("id").alias("order_id"), (F.col("id") % 4000).alias("company_id"), at.alias("status_at"))
    counts = quality.approx_client_counts(orders, as_of=date(2026, 9, 16))
    assert counts.filter(F.abs(F.col("distinct_orders") - 15) > 0.75).count() == 0
    assert counts.count() == 4000


def test_backslash_in_a_code_pattern_is_a_plain_character(spark):
    codes = spark.createDataFrame([("A\\SB",), ("A_SB",), ("ASB",)], "company_code string")
    assert [r[0] for r in codes.filter(code_like("a\\s")).collect()] == ["A\\SB"]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(40).selectExpr("id + 1 AS a", "id AS b").union(spark.sql("SELECT 99L, 99L"))
    found = {(r.node, r.component) for r in connected_components(links).collect()}
    assert found == {(k, 0) for k in range(41)} | {(99, 99)}
