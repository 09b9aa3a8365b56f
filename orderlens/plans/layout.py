"""The order table laid out for the report: a folder partitioned by
operation type and status day.

This takes the place of an index on (operation type, company, status time):
the report's type and window predicates become partition filters, so a run
reads one type's 15 day folders instead of the whole table.  Inside a
partition, rows are range-partitioned and sorted by company and status
time, so Parquet row-group statistics also skip other companies.

A status change moves an order to another day, so the layout is a snapshot,
not a self-maintaining index: ``write_order_layout`` rewrites it whole,
``merge_into_layout`` rewrites only the partitions a change set touches, and
``compact_layout`` those of past days that have more files than they need.

Merges and compactions replace partitions of a folder in use, which no file
system does in one step.  The new content is therefore staged first.  While
partitions are being replaced, ``read_order_layout`` takes their rows from the
staged copy, and a run that stops is completed by the next one.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.window import status_window
from orderlens.operators.filters import with_status_day
from orderlens.operators.joins import fits_broadcast
from orderlens.operators.latest import latest_per_key
from orderlens.plans.dump import type_order_dump
from orderlens.plans.report import recent_orders
from orderlens.session import fresh_folder
from orderlens.settings import DEFAULT_WEEKS, EXAMPLE_AS_OF
from orderlens.sources.schemas import ORDER_COLUMNS, ORDER_LAYOUT_SCHEMA
from orderlens.sources.snapshots import (drop_own_snapshot, file_system, last_number,
                                         snapshot_path, write_snapshot)
from orderlens.sources.tables import read_companies, read_order_dump, read_order_facts

PARTITION_COLUMNS = ("operation_type", "status_day")
_CLUSTER_COLUMNS = ("operation_type", "status_day", "company_id", "status_at", "order_id")
LAYOUT_COLUMNS = (*ORDER_COLUMNS, "status_day")


def layout_rows(orders: DataFrame) -> DataFrame:
    return with_status_day(orders.select(*ORDER_COLUMNS))


def _write_tasks(spark: SparkSession, num_partitions: int | None) -> int:
    """Tasks of a layout write: given, else the session's shuffle partitions
    (at least four per core, as file creation waits on storage).  The number
    is fixed, so adaptive execution does not merge the write into a few
    tasks that would each open thousands of partition files in turn."""
    if num_partitions:
        return num_partitions
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def _write(rows: DataFrame, path: str, mode: str, num_partitions: int | None,
           dynamic: bool) -> None:
    keys = [F.col(c) for c in _CLUSTER_COLUMNS]
    ranged = rows.repartitionByRange(_write_tasks(rows.sparkSession, num_partitions), *keys)
    writer = ranged.sortWithinPartitions(*keys).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITION_COLUMNS).parquet(path)


def write_order_layout(orders: DataFrame, path: str,
                       num_partitions: int | None = None) -> None:
    """Replace the layout in ``path`` by that of ``orders``.

    Every row is kept, NULL type or status time included (they land in the
    default partition).  The range shuffle splits a large (type, day) group
    over several tasks, and each task writes few partitions, so neither skew
    nor a flood of small files arises.  Spark moves the new files in only once
    all are written: when a write fails, the layout before it is still there.
    Partitions that the new layout lacks are emptied.
    """
    spark, rows = orders.sparkSession, layout_rows(orders)
    before = _partition_keys_in(spark, path)
    if before:
        _finish_staged_change(spark, path)
    _write(rows, path, "overwrite", num_partitions, dynamic=bool(before))
    if before:
        # One row per partition of the layout: a bounded list.
        now = {r[0] for r in rows.select(_partition_key()).distinct().collect()}
        stale = [key for key in before if key not in now]
        if stale:
            _clear_partitions(spark, path, stale)


def _partition_keys_in(spark: SparkSession, path: str) -> list[str]:
    """Keys of the partition folders in ``path``; none when it doesn't exist."""
    fs, root, jvm = file_system(spark, path)
    folders = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "*=*/*=*")) if fs.exists(root) else []
    keys = []
    for folder in folders or []:
        values = [part.split("=", 1)[1] for part in folder.getPath().toString().rsplit("/", 2)[1:]]
        keys.append("|".join("-" if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values))
    return keys


def _folder_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_LAYOUT_SCHEMA).parquet(path).select(*LAYOUT_COLUMNS)


def read_order_layout(spark: SparkSession, path: str) -> DataFrame:
    """The layout with its partition columns, in layout column order.  Rows of
    partitions whose replacement was stopped come from the staged copy."""
    rows, root = _folder_rows(spark, path), path.rstrip("/")
    started = last_number(spark, f"{root}/{_STARTED}", committed=True)
    if started <= last_number(spark, f"{root}/{_APPLIED}", committed=True):
        return rows
    keys = [r["partition_key"] for r in _staged(spark, path, _KEYS, started).collect()]
    return rows.filter(~_partition_key().isin(keys)).unionByName(_staged_rows(spark, path, started))


def recent_orders_from_layout(layout: DataFrame, companies: DataFrame,
                              as_of: date | None = None, weeks: int = DEFAULT_WEEKS,
                              **report_args) -> DataFrame:
    """The report over the layout.  Catalyst cannot know that status_day is
    the date of status_at, so the window is stated on status_day too; with
    the type predicate it prunes the scan to the window's day folders of one
    type."""
    window = status_window(as_of, weeks)
    days = layout.filter(window.contains_day("status_day"))
    return recent_orders(days, companies, as_of=as_of, weeks=weeks, **report_args)


def _partition_key() -> Column:
    """Text key of a row's partition; NULL parts get a marker."""
    return F.concat_ws(
        "|",
        F.coalesce(F.col("operation_type").cast("string"), F.lit("-")),
        F.coalesce(F.col("status_day").cast("string"), F.lit("-")),
    )


#: Ids that are broadcast at most: with their hash table, about 250 MB.
MOST_BROADCAST_IDS = 4_000_000


def merge_into_layout(spark: SparkSession, path: str, changes: DataFrame,
                      max_broadcast_ids: int = MOST_BROADCAST_IDS) -> None:
    """Bring the layout at ``path`` up to date with ``changes``.

    Afterwards the folder holds one row per order id, its latest row over the
    folder and the change set (NULL order ids are dropped), each in the
    partition of its status day.  The stored rows of an order are resolved
    only if it has several, or one and a change.  Such orders are found by
    their ids alone, and are few beside the table, so that all other stored
    rows are copied without a shuffle.

    The new content of the changed partitions is first staged as a numbered
    snapshot under ``_merge_staged`` (with the partition keys under
    ``_merge_keys``); Spark skips ``_`` folders when it reads the layout.
    Only then are the partitions rewritten (see ``replace_partitions``).  A run that stops
    before the staged snapshot commits changed nothing; a run that stops
    after it is completed from the staged copy by the next merge, before
    that merge reads the folder.  Merging the same change set twice changes
    nothing (on ties the folder's row is kept).
    """
    _finish_staged_change(spark, path)
    folder = read_order_layout(spark, path)
    incoming = layout_rows(changes).filter(F.col("order_id").isNotNull())

    # Both tables are read several times below, so they are written once.
    work = fresh_folder(spark, "layout-merge")
    own = [write_snapshot(_contested_ids(folder, incoming), f"{work}/contested")]
    contested = spark.read.schema("order_id bigint").parquet(own[0])
    if fits_broadcast(contested, max_broadcast_ids):
        contested = F.broadcast(contested)
    candidates = (
        folder.join(contested, "order_id", "left_semi").withColumn("_src", F.lit(0))
        .unionByName(incoming.withColumn("_src", F.lit(1)))
        .withColumn("_keep", -F.col("_src"))
    )
    latest = latest_per_key(candidates, "order_id", "status_at",
                            columns=[*LAYOUT_COLUMNS, "_src"], tie_breaker="_keep")
    own.append(write_snapshot(latest, f"{work}/winners"))
    winners = spark.read.schema(latest.schema).parquet(own[1])

    # A partition changes when some resolved row of it is not a winner, or a
    # winner from the change set lands in it.
    resolved = F.col("order_id").isNull() | F.col("_contested").isNotNull()
    before = (folder.join(contested.withColumn("_contested", F.lit(True)), "order_id", "left")
              .groupBy(_partition_key().alias("_p"))
              .agg(F.count(F.lit(1)).alias("_total"), F.count(F.when(resolved, F.lit(1))).alias("_before")))
    after = winners.groupBy(_partition_key().alias("_p")).agg(
        F.count(F.when(F.col("_src") == 0, F.lit(1))).alias("_kept"),
        F.count(F.when(F.col("_src") == 1, F.lit(1))).alias("_added"))
    stats = before.join(after, "_p", "full").na.fill(0, ["_before", "_kept", "_added", "_total"])
    touched = stats.filter((F.col("_before") != F.col("_kept")) | (F.col("_added") > 0))
    remaining = F.col("_total") - F.col("_before") + F.col("_kept") + F.col("_added")
    # One row per partition of the layout: a bounded list, read on the driver.
    touched_rows = touched.select("_p", remaining.alias("_n")).collect()
    if touched_rows:
        in_touched = _partition_key().isin([r["_p"] for r in touched_rows])
        others = folder.filter(in_touched).filter(F.col("order_id").isNotNull()) \
            .join(contested, "order_id", "left_anti")
        new_content = others.select(*LAYOUT_COLUMNS).unionByName(
            winners.filter(in_touched).select(*LAYOUT_COLUMNS))
        replace_partitions(spark, path, new_content, {r["_p"]: r["_n"] for r in touched_rows})
    for snapshot in own:
        drop_own_snapshot(spark, snapshot)


def _contested_ids(folder: DataFrame, incoming: DataFrame) -> DataFrame:
    """Ids of the orders in the folder that have another row there or in the
    change set.  Only ids are shuffled."""
    ids = folder.select("order_id", F.lit(1).alias("stored")).filter(F.col("order_id").isNotNull()) \
        .unionByName(incoming.select("order_id", F.lit(0).alias("stored")))
    counted = ids.groupBy("order_id").agg(F.max("stored").alias("stored"), F.count(F.lit(1)).alias("rows"))
    return counted.filter("stored = 1 AND rows > 1").select("order_id")


def compact_layout(spark: SparkSession, path: str, before: date, rows_per_file: int | None = None) -> None:
    """Rewrite the partitions of days before ``before`` that have more files
    than their rows need into that many files.

    All other partitions, those without a day included, keep their files.  No
    row changes or moves, so a second run finds nothing to do.  Files are
    counted from their metadata; only partitions to be rewritten are read.
    """
    rows_per_file = rows_per_file or ROWS_PER_FILE
    _finish_staged_change(spark, path)
    stored = spark.read.schema(ORDER_LAYOUT_SCHEMA).parquet(path).filter(F.col("status_day") < F.lit(before))
    files = stored.groupBy(_partition_key().alias("key"), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"))
    partitions = files.groupBy("key").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
    crowded = partitions.filter(F.col("files") > F.ceil(F.col("rows") / rows_per_file))
    # One row per partition of the layout at most: a bounded list.
    rows = {r["key"]: r["rows"] for r in crowded.collect()}
    if rows:
        content = stored.filter(_partition_key().isin(list(rows))).select(*LAYOUT_COLUMNS)
        replace_partitions(spark, path, content, rows, rows_per_file)


# Folders of a change in progress, inside the layout folder.  Their names
# start with "_", so Spark skips them when it reads the layout.
_STAGED = "_merge_staged"
_KEYS = "_merge_keys"
_STARTED = "_merge_started"
_APPLIED = "_merge_applied"
#: Rows of one file, so that large partitions are read by several tasks.
ROWS_PER_FILE = 5_000_000


def replace_partitions(spark: SparkSession, path: str, content: DataFrame, rows: dict[str, int],
                       rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the partitions named by the keys of ``rows`` by ``content``,
    which holds so many rows for each; those with none become empty.

    A run that stops before the staged copy commits changed nothing; one that
    stops after it is completed from the copy by the next change.
    """
    root = path.rstrip("/")
    number = 1 + max(last_number(spark, f"{root}/{name}") for name in (_KEYS, _STAGED, _APPLIED))
    keys = spark.createDataFrame(
        [(key, -(-n // rows_per_file)) for key, n in rows.items()], "partition_key string, files bigint")
    own = [write_snapshot(keys.coalesce(1), f"{root}/{_KEYS}", number),
           write_snapshot(content, f"{root}/{_STAGED}", number)]
    _apply_staged_merge(spark, path, number)
    for snapshot in own:
        drop_own_snapshot(spark, snapshot)


def _staged(spark: SparkSession, path: str, name: str, number: int) -> DataFrame:
    return spark.read.parquet(snapshot_path(spark, f"{path.rstrip('/')}/{name}", number))


def _staged_rows(spark: SparkSession, path: str, number: int) -> DataFrame:
    folder = snapshot_path(spark, f"{path.rstrip('/')}/{_STAGED}", number)
    return spark.read.schema(ORDER_LAYOUT_SCHEMA).parquet(folder).select(*LAYOUT_COLUMNS)


def _finish_staged_change(spark: SparkSession, path: str) -> None:
    """Apply a staged change that a stopped run did not finish."""
    root = path.rstrip("/")
    staged = last_number(spark, f"{root}/{_STAGED}", committed=True)
    if staged > last_number(spark, f"{root}/{_APPLIED}", committed=True):
        _apply_staged_merge(spark, path, staged)


def _apply_staged_merge(spark: SparkSession, path: str, number: int) -> None:
    """Rewrite the partitions of staged change ``number`` from the staged copy.
    Repeating this after a stop gives the same folder."""
    root = path.rstrip("/")
    record = spark.createDataFrame([(number,)], "merge_number bigint").coalesce(1)
    keys = _staged(spark, path, _KEYS, number)
    write_snapshot(record, f"{root}/{_STARTED}", number)
    emptied = [r["partition_key"] for r in keys.filter("files = 0").collect()]
    _write_files(_staged_rows(spark, path, number), keys, path)
    if emptied:
        _clear_partitions(spark, path, emptied)
    write_snapshot(record, f"{root}/{_APPLIED}", number)


def _with_file_number(content: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows, each with the number of the file in its partition that it goes
    to.  All rows are shuffled with these columns, so there are no others."""
    keyed = content.withColumn("partition_key", _partition_key()).join(F.broadcast(keys), "partition_key")
    number = F.pmod(F.xxhash64("order_id", "reference_no", "status_at"), F.col("files"))
    return keyed.select(*LAYOUT_COLUMNS, number.cast("int").alias("file"))


def _write_files(content: DataFrame, keys: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``content`` has rows of, each with about as
    many files as ``keys`` says: rows are dealt to that many tasks."""
    tasks = _write_tasks(content.sparkSession, None)
    (_with_file_number(content, keys).repartition(tasks, *PARTITION_COLUMNS, "file").select(*LAYOUT_COLUMNS)
     .sortWithinPartitions(*_CLUSTER_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(path))


def _clear_partitions(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Replace the given partitions by empty ones.  A static partition
    overwrite through a temporary external table lets Spark remove the old
    files; dropping the table afterwards keeps the data."""
    name = f"orderlens_layout_{uuid.uuid4().hex}"
    empty = f"{name}_empty"
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_LAYOUT_SCHEMA.fields)
    data_cols = ", ".join(c for c in ORDER_COLUMNS if c not in PARTITION_COLUMNS)
    spark.createDataFrame([], ORDER_LAYOUT_SCHEMA).createOrReplaceTempView(empty)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for key in keys:
            op_type, day = key.split("|")
            spec = ", ".join([
                f"operation_type = {op_type}" if op_type != "-" else "operation_type = NULL",
                f"status_day = DATE'{day}'" if day != "-" else "status_day = NULL",
            ])
            statement = (f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                         f"SELECT {data_cols} FROM {empty}")
            if op_type != "-":
                spark.sql(statement)
                continue
            # With a NULL operation type, Spark removes the partition's files
            # and then fails to register the emptied partition in the catalog
            # (it parses the NULL as a number).  The table is dropped below,
            # so that step does not matter; the partition is checked instead.
            try:
                spark.sql(statement)
            except Exception:
                left = _folder_rows(spark, path).filter(
                    F.col("operation_type").isNull()
                    & (F.col("status_day").isNull() if day == "-"
                       else F.col("status_day") == F.lit(day).cast("date")))
                if not left.isEmpty():
                    raise
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


# ---------------------------------------------------------------- entry points


def run_order_layout_write(spark: SparkSession, tables_dir: str,
                           layout_dir: str | None = None) -> DataFrame:
    """Write the layout of ``order_facts`` and return it read back."""
    path = layout_dir or fresh_folder(spark, "order-layout")
    write_order_layout(read_order_facts(spark, tables_dir), path)
    return read_order_layout(spark, path)


def run_recent_orders_from_layout(spark: SparkSession, tables_dir: str,
                                  layout_dir: str | None = None,
                                  as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Report read from the layout folder, written first when not given."""
    path = layout_dir
    if path is None:
        path = fresh_folder(spark, "order-layout")
        write_order_layout(read_order_facts(spark, tables_dir), path)
    return recent_orders_from_layout(read_order_layout(spark, path),
                                     read_companies(spark, tables_dir), as_of=as_of)


def run_order_facts_compaction(spark: SparkSession, tables_dir: str,
                               layout_dir: str | None = None,
                               as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Compact the days before the report's window of ``as_of`` and return the
    folder read back.  Without a folder, one is written and merged first."""
    path = layout_dir
    if path is None:
        path = fresh_folder(spark, "order-layout")
        write_order_layout(read_order_facts(spark, tables_dir), path)
        merge_into_layout(spark, path, type_order_dump(read_order_dump(spark, tables_dir)))
    compact_layout(spark, path, before=as_of - timedelta(weeks=DEFAULT_WEEKS))
    return read_order_layout(spark, path)


def run_order_layout_merge(spark: SparkSession, tables_dir: str,
                           layout_dir: str | None = None) -> DataFrame:
    """Write the layout of ``order_facts`` (when no folder is given), merge the
    typed text export into it, and return the folder read back."""
    path = layout_dir
    if path is None:
        path = fresh_folder(spark, "order-layout")
        write_order_layout(read_order_facts(spark, tables_dir), path)
    merge_into_layout(spark, path, type_order_dump(read_order_dump(spark, tables_dir)))
    return read_order_layout(spark, path)
