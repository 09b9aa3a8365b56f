"""Small table helpers that the operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from orderlens.session import fresh_folder
from orderlens.sources.snapshots import drop_own_snapshot

#: White space that separates words, for Java's regular expressions.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Makes Spark delete a query's shuffle files when the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows of numbers that one task handles at least, where there are so many.
ROWS_PER_PART = 50_000

#: Folders that ``staged`` wrote in this process, by their table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared work folder and read back.

    Later steps then read finished files, which outlive a lost executor,
    instead of repeating the work before them.  So the shuffle files behind
    the table are not needed again, and free their disk at once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``staged`` returned, after their last use.  Nothing
    that is still to be computed may read them."""
    for table in tables:
        drop_own_snapshot(table.sparkSession, _folders.pop(table))


def in_few_parts(df: DataFrame, rows: int) -> DataFrame:
    """The table in no more partitions than ``rows`` rows need to keep all
    cores busy, so that short tables do not cost as many tasks and files as
    long ones."""
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_PART))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
