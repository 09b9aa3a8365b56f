"""A layout merge that stops after staging its changes is completed by the
next merge.  The rows are made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from orderlens.plans import layout
from orderlens.sources.schemas import ORDER_FACTS_SCHEMA


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


BASE = [
    (1, 45, 1, "A1", 10, ts("2024-03-01 08:00:00"), ts("2024-03-01 09:00:00")),
    (2, 45, 1, "A2", 10, ts("2024-03-01 08:00:00"), ts("2024-03-01 10:00:00")),
    (3, 46, None, "A3", 10, ts("2024-03-02 08:00:00"), None),
    (4, 46, 2, "A4", 10, ts("2024-03-02 08:00:00"), ts("2024-03-02 11:00:00")),
]
CHANGES = [
    # order 1 moves to another day; order 2 changes within its day;
    # order 3 (no type, no status time) gets a status, emptying its partition
    (1, 45, 1, "A1", 20, ts("2024-03-01 08:00:00"), ts("2024-03-03 09:00:00")),
    (2, 45, 1, "A2", 30, ts("2024-03-01 08:00:00"), ts("2024-03-01 12:00:00")),
    (3, 46, 2, "A3", 20, ts("2024-03-02 08:00:00"), ts("2024-03-04 08:00:00")),
]


def folder_rows(spark, path):
    return sorted(tuple(r) for r in layout.read_order_layout(spark, path).collect())


def expected(spark):
    latest = {}
    for row in BASE + CHANGES:
        old = latest.get(row[0])
        if old is None or (row[6] or datetime.min) > (old[6] or datetime.min):
            latest[row[0]] = row
    return sorted(r + ((r[6].date() if r[6] else None),) for r in latest.values())


def test_stopped_merge_is_completed_by_the_next_one(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="layout-resume-") + "/layout"
    layout.write_order_layout(spark.createDataFrame(BASE, ORDER_FACTS_SCHEMA), path)
    before = folder_rows(spark, path)
    changes = spark.createDataFrame(CHANGES, ORDER_FACTS_SCHEMA)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after staging")

    with monkeypatch.context() as patch:
        patch.setattr(layout, "_apply_staged_merge", stop)
        with pytest.raises(RuntimeError):
            layout.merge_into_layout(spark, path, changes)
    assert folder_rows(spark, path) == before

    layout.merge_into_layout(spark, path, changes.limit(0))
    assert folder_rows(spark, path) == expected(spark)

    layout.merge_into_layout(spark, path, changes)
    assert folder_rows(spark, path) == expected(spark)
