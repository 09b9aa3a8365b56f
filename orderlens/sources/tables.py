"""Readers of the input tables, always with an explicit schema.

A table lives in ``<tables_dir>/<name>.parquet`` (a file or a folder of
files).  Readers return lazy DataFrames, so filters and column selections
of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.schemas import (
    COMPANIES_SCHEMA,
    ORDER_DUMP_SCHEMA,
    ORDER_FACTS_SCHEMA,
    ORDER_STATUS_HISTORY_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their current status."""
    return _read(spark, table_path(tables_dir, "order_facts"), ORDER_FACTS_SCHEMA)


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client companies: id and code."""
    return _read(spark, table_path(tables_dir, "companies"), COMPANIES_SCHEMA)


def read_order_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text export of orders, times still as text."""
    return _read(spark, table_path(tables_dir, "order_dump"), ORDER_DUMP_SCHEMA)


def read_order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of status changes."""
    return _read(spark, table_path(tables_dir, "order_status_history"), ORDER_STATUS_HISTORY_SCHEMA)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream(spark: SparkSession, path: str, schema: StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    """A stream of the Parquet files under ``path``; a single file is read
    as a stream of one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # The file source takes a folder or a glob; a one-name glob selects
        # exactly this file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def stream_order_facts(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Order status rows as a stream of Parquet files, in file order."""
    return _stream(spark, path, ORDER_FACTS_SCHEMA, max_files_per_trigger)


def stream_companies(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Company rows as a stream of Parquet files, in file order."""
    return _stream(spark, path, COMPANIES_SCHEMA, max_files_per_trigger)
