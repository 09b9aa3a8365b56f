"""A layout merge looks up only the stored orders that have a rival row.  The
rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderlens.plans import layout
from orderlens.sources.schemas import ORDER_FACTS_SCHEMA


def order(order_id, day, status=10):
    return (order_id, 45, 1, f"R{order_id}", status, datetime(2024, 3, 1), datetime(2024, 3, day, 9))


@pytest.mark.parametrize("most", [100, 0])
def test_new_orders_are_not_looked_up_in_the_folder(spark, tmp_path, monkeypatch, most):
    path = str(tmp_path / "layout")
    stored = [order(1, 5), order(2, 5), order(2, 5), order(3, 5), order(4, 6)]
    layout.write_order_layout(spark.createDataFrame(stored, ORDER_FACTS_SCHEMA), path)
    changes = [order(3, 7, 20), order(3, 6, 30), *[order(k, 5) for k in range(50, 60)], order(50, 6, 20)]
    looked_up = []
    fits = layout.fits_broadcast

    def noted(ids, *limits):
        looked_up.append(sorted(r[0] for r in ids.collect()))
        return fits(ids, *limits)

    monkeypatch.setattr(layout, "fits_broadcast", noted)
    layout.merge_into_layout(spark, path, spark.createDataFrame(changes, ORDER_FACTS_SCHEMA), most)
    assert looked_up == [[2, 3]]
    found = sorted((r.order_id, r.status_day, r.status_id) for r in layout.read_order_layout(spark, path).collect())
    assert found == [
        (1, date(2024, 3, 5), 10), (2, date(2024, 3, 5), 10), (3, date(2024, 3, 7), 20), (4, date(2024, 3, 6), 10),
        (50, date(2024, 3, 6), 20), *[(k, date(2024, 3, 5), 10) for k in range(51, 60)],
    ]
