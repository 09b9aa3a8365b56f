"""The report's plan keeps its filters in the Parquet scan and broadcasts
the cut company side, so a run reads only what it needs."""

from __future__ import annotations

import os

from orderlens.plans.report import run_recent_orders_report


def test_filters_reach_the_scan(spark, data_dir):
    df = run_recent_orders_report(spark, os.path.join(data_dir, "sf0.001"))
    # The text that df.explain("formatted") prints; it lists pushed filters whole.
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    assert "EqualTo(operation_type,1)" in plan
    assert "In(company_id, [212,45,46,47,48])" in plan
    assert "GreaterThanOrEqual(status_at," in plan and "LessThan(status_at," in plan
    assert "BroadcastHashJoin" in plan
    assert "rangepartitioning" in plan
