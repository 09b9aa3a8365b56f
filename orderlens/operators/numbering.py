"""Gap-free 1-based positions in a global sort order, computed in parallel.

A window ``row_number()`` without ``partitionBy`` would move every row into
one task.  Instead the rows are range-partitioned and sorted once, the
sorted result is checkpointed (so both passes below see the same
partitions), each partition counts its rows, and a running sum over those
few counts gives each partition its offset.  The offsets table has one row
per partition, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import work_root

# monotonically_increasing_id() puts the partition index above bit 33 and
# the record number within the partition below it.
_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order_by: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order_by`` order.

    Rows tied on every key take consecutive positions in any order.  The
    result keeps the sorted partition order.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = (
        ordered.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_part", "_idx", "_offset")
    )
