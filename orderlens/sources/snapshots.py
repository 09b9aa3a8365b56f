"""Replace-on-write tables kept as numbered snapshot folders.

A job that must replace a table it also reads (a merge) cannot overwrite the
folder in place without a window in which readers see nothing.  Instead each
run writes the whole new table to a new folder ``v<n>-<token>`` under the
table folder; Spark's committer writes ``_SUCCESS`` there only when the job
has committed.  Readers take the committed snapshot with the highest number,
so a run that stops midway leaves no partial table behind: its folder has no
``_SUCCESS`` and is ignored, and the rerun writes a fresh folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SNAPSHOT = re.compile(r"^v(\d+)(?:-[0-9a-f]+)?$")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path itself, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _snapshots(spark: SparkSession, table_dir: str) -> list[tuple[int, bool, str]]:
    """(number, committed, folder name) of every snapshot folder, sorted."""
    fs, root, jvm = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), bool(done), name))
    return sorted(found)


def latest_snapshot(spark: SparkSession, table_dir: str,
                    at_most: int | None = None) -> str | None:
    """Path of the committed snapshot with the highest number (not above
    ``at_most`` when given), or None."""
    done = [(n, name) for n, ok, name in _snapshots(spark, table_dir)
            if ok and (at_most is None or n <= at_most)]
    return f"{table_dir.rstrip('/')}/{done[-1][1]}" if done else None


def committed_number(spark: SparkSession, table_dir: str, number: int) -> bool:
    """True when a snapshot with this number has committed."""
    return any(n == number and ok for n, ok, _ in _snapshots(spark, table_dir))


def read_snapshot(spark: SparkSession, table_dir: str, schema: StructType,
                  at_most: int | None = None) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir, at_most)
    return spark.read.schema(schema).parquet(path) if path else None


def new_snapshot_path(spark: SparkSession, table_dir: str, number: int | None = None) -> str:
    """An unused snapshot folder; without ``number`` it takes the next number
    after every existing folder."""
    number = number or last_number(spark, table_dir) + 1
    return f"{table_dir.rstrip('/')}/v{number}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, table_dir: str, number: int | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir`` and return its path.

    Without ``number`` it takes the next number after every existing folder.
    """
    path = new_snapshot_path(df.sparkSession, table_dir, number)
    df.write.mode("errorifexists").parquet(path)
    return path


def last_number(spark: SparkSession, table_dir: str, committed: bool = False) -> int:
    """Highest snapshot number in the folder (only committed ones when
    ``committed``), 0 when there is none."""
    taken = [n for n, ok, _ in _snapshots(spark, table_dir) if ok or not committed]
    return taken[-1] if taken else 0


def snapshot_path(spark: SparkSession, table_dir: str, number: int) -> str | None:
    """Path of the committed snapshot with exactly this number, or None."""
    done = [name for n, ok, name in _snapshots(spark, table_dir) if ok and n == number]
    return f"{table_dir.rstrip('/')}/{done[-1]}" if done else None


def drop_own_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a snapshot folder that the calling job wrote in this run."""
    fs, hpath, _ = file_system(spark, path)
    fs.delete(hpath, True)
