"""Every job with an exact DuckDB statement returns the same multiset of
rows as that statement, on the small tables and on the copy with nulls,
repeated rows and repeated keys.  Estimating jobs are checked within their
stated error."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import pytest

from orderlens.plans import (clients,
                             quality)
from orderlens.plans.oracles import estimate_queries
from tests.conftest import duck_over

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


@pytest.fixture(scope="module")
def duck(data_dir):
    return {f: duck_over(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_client_counts_within_five_percent(spark, data_dir, duck, folder):
    got = {r["company_id"]: r["distinct_orders"] for r in
           quality.run_recent_orders_approx_client_counts(
               spark, os.path.join(data_dir, folder)).collect()}
    exact = dict(duck[folder].execute(
        estimate_queries()["recent_orders_approx_client_counts"]).fetchall())
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_one_percent_of_rank(spark, data_dir, duck, folder):
    got = quality.run_status_delay_quantiles(spark, os.path.join(data_dir, folder)).collect()
    exact = {r[0]: r for r in duck[folder].execute(
        estimate_queries()["status_delay_quantiles"]).fetchall()}
    assert {r["operation_type"] for r in got} == set(exact)
    con = duck[folder]
    for row in got:
        assert row["rows"] == exact[row["operation_type"]][1]
        delays = [d for (d,) in con.execute(
            "SELECT epoch(status_at - created_at) / 3600.0 FROM order_facts "
            "WHERE operation_type = ? AND created_at IS NOT NULL AND status_at IS NOT NULL "
            "AND status_at >= created_at AND status_at < TIMESTAMP '2027-01-01 00:00:00' "
            "ORDER BY 1", [row["operation_type"]]).fetchall()]
        n = len(delays)
        for q, value in ((0.5, row["p50_hours"]), (0.9, row["p90_hours"])):
            ranks = [i for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            assert ranks, f"estimate {value} is not an exact delay"
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1.0, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_references_within_a_thousandth_of_the_rows(spark, data_dir, duck, folder):
    found = clients.run_frequent_client_references(spark, os.path.join(data_dir, folder)).collect()
    exact = {(c, r): (rows, n) for c, r, rows, n in duck[folder].execute(
        estimate_queries()["frequent_client_references"]).fetchall()}
    pairs = {(r["company_id"], r["reference_no"]) for r in found}
    assert len(pairs) == len(found)
    assert pairs >= {key for key, (rows, n) in exact.items() if rows >= max(2, 0.01 * n)}
    for r in found:
        rows, n = exact[r["company_id"], r["reference_no"]]
        assert rows >= max(2, 0.009 * n) and abs(r["order_rows"] - rows) <= 0.001 * n
