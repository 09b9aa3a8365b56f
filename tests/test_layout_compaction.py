"""Compaction and whole rewrites of the layout folder.  The rows are made up
for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens.plans import layout
from orderlens.sources.schemas import ORDER_FACTS_SCHEMA

WINDOW_START = date(2024, 3, 10)


def order(order_id, day, kind=1):
    at = datetime(2024, 3, day, 9) if day else None
    return (order_id, 45, kind, f"R{order_id}", 10, datetime(2024, 3, 1), at)


def files_of(spark, path):
    """File names by partition day."""
    stored = spark.read.parquet(path).select("status_day", "_metadata.file_path").distinct()
    found = {}
    for r in stored.collect():
        found.setdefault(r["status_day"], set()).add(r["file_path"])
    return found


def rows_of(spark, path):
    return sorted((tuple(r) for r in layout.read_order_layout(spark, path).collect()), key=str)


@pytest.fixture
def crowded(spark, tmp_path):
    """A layout with four files for an old day, a recent day and no day."""
    path = str(tmp_path / "layout")
    for k in range(4):
        rows = [order(10 * k + n, day) for n, day in enumerate((5, 5, 12, None))] + [order(100, 6)] * (k == 0)
        part = layout.layout_rows(spark.createDataFrame(rows, ORDER_FACTS_SCHEMA)).coalesce(1)
        part.write.mode("append").partitionBy("operation_type", "status_day").parquet(path)
    return path


def test_small_files_of_old_days_become_few(spark, crowded):
    rows, before = rows_of(spark, crowded), files_of(spark, crowded)
    assert [len(before[d]) for d in (date(2024, 3, 5), date(2024, 3, 12), None)] == [4, 4, 4]
    layout.compact_layout(spark, crowded, WINDOW_START)
    after = files_of(spark, crowded)
    assert len(after[date(2024, 3, 5)]) == 1
    for day in (date(2024, 3, 6), date(2024, 3, 12), None):
        assert after[day] == before[day]
    assert rows_of(spark, crowded) == rows and len(rows) == 17
    layout.compact_layout(spark, crowded, WINDOW_START)
    assert files_of(spark, crowded) == after


@pytest.mark.parametrize("step", ["_write_files", "drop_own_snapshot"])
def test_stopped_compaction_keeps_every_row_and_is_completed(spark, crowded, monkeypatch, step):
    rows, done = rows_of(spark, crowded), getattr(layout, step)

    def stop(content, *args):
        if step == "_write_files":
            # The partition's old files are gone, its new ones are not there yet.
            layout._clear_partitions(spark, crowded, ["1|2024-03-05"])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(layout, step, stop)
        with pytest.raises(RuntimeError):
            layout.compact_layout(spark, crowded, WINDOW_START)
    assert getattr(layout, step) is done
    assert rows_of(spark, crowded) == rows
    layout.compact_layout(spark, crowded, WINDOW_START)
    assert rows_of(spark, crowded) == rows
    assert len(files_of(spark, crowded)[date(2024, 3, 5)]) == 1


def test_large_partitions_keep_several_files(spark, crowded):
    layout.compact_layout(spark, crowded, WINDOW_START, rows_per_file=3)
    assert 1 <= len(files_of(spark, crowded)[date(2024, 3, 5)]) <= 3


def test_a_second_write_replaces_the_whole_folder(spark, tmp_path):
    path = str(tmp_path / "layout")
    layout.write_order_layout(spark.createDataFrame([order(1, 5), order(2, 6), order(3, None)], ORDER_FACTS_SCHEMA), path)
    layout.write_order_layout(spark.createDataFrame([order(4, 6), order(5, 7, 2)], ORDER_FACTS_SCHEMA), path)
    plain = spark.read.parquet(path)
    assert sorted(r["order_id"] for r in plain.collect()) == [4, 5]
    assert plain.filter(F.col("status_day") == date(2024, 3, 6)).count() == 1


def test_rows_are_shuffled_with_their_file_number_only(spark):
    rows = layout.layout_rows(spark.createDataFrame([order(k, 5) for k in range(50)], ORDER_FACTS_SCHEMA))
    keys = spark.createDataFrame([("1|2024-03-05", 3)], "partition_key string, files bigint")
    numbered = layout._with_file_number(rows, keys)
    assert numbered.columns == [*layout.LAYOUT_COLUMNS, "file"]
    assert {r["file"] for r in numbered.select("file").collect()} == {0, 1, 2}
