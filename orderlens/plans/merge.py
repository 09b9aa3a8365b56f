"""Current status of every order, and merging new status rows into it.

An order can occur several times: exact copies, and re-exports after a
status change carrying a later status time.  Its current row is the one with
the greatest status time (a NULL time ranks below every other), chosen as a
whole row; file position never matters.  See ``operators.latest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.latest import latest_per_key
from orderlens.plans.dump import type_order_dump
from orderlens.session import fresh_folder
from orderlens.sources.schemas import ORDER_COLUMNS, ORDER_FACTS_SCHEMA
from orderlens.sources.snapshots import read_snapshot, write_snapshot
from orderlens.sources.tables import read_order_dump, read_order_facts


def current_status(orders: DataFrame) -> DataFrame:
    """One row per non-null order id: its latest row."""
    return latest_per_key(orders.select(*ORDER_COLUMNS), "order_id", "status_at")


def merge_status(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``current``: both taken as one set of rows,
    each order keeps its latest row.  Merging the same changes again changes
    nothing, because the latest row of a set is the latest of any split."""
    both = current.select(*ORDER_COLUMNS).unionByName(changes.select(*ORDER_COLUMNS))
    return current_status(both)


def run_order_current_status(spark: SparkSession, tables_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Write the current-state table of ``order_facts`` as a new snapshot of
    ``table_dir`` and return it."""
    table = table_dir or fresh_folder(spark, "order-current")
    path = write_snapshot(current_status(read_order_facts(spark, tables_dir)), table)
    return spark.read.schema(ORDER_FACTS_SCHEMA).parquet(path)


def run_order_status_merge(spark: SparkSession, tables_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Merge the typed text export into the current order table.

    The current table is the newest committed snapshot of ``table_dir``, if
    there is one, and ``order_facts``.  The merged table is written as
    the next snapshot, so the old one stays readable until the new one has
    committed, and a rerun with the same inputs gives the same table.
    """
    table = table_dir or fresh_folder(spark, "order-merged")
    current = read_order_facts(spark, tables_dir)
    merged = read_snapshot(spark, table, ORDER_FACTS_SCHEMA)
    if merged is not None:
        current = merged.unionByName(current)
    changes = type_order_dump(read_order_dump(spark, tables_dir))
    path = write_snapshot(merge_status(current, changes), table)
    return spark.read.schema(ORDER_FACTS_SCHEMA).parquet(path)
