"""Joining order facts to a dimension such as the company table.

A side is broadcast only after a bounded count proves its size: the check
reads at most ``max_rows + 1`` rows, so it stays cheap even when the side is
large.  Beyond the bound the join is left to Spark's shuffle join, where
adaptive execution splits skewed keys (one client may hold a large share of
all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.settings import BROADCAST_MAX_ROWS

# Upper bound, in bytes, of the data a broadcast side may carry.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` provably holds at most ``max_rows`` rows and
    ``max_bytes`` bytes of column data."""
    probe = (
        df.limit(max_rows + 1)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b"))
        .first()
    )
    return probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str],
                   how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``facts`` to ``dim``, broadcasting ``dim`` when its size is proven
    small, else a shuffle join."""
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)
