"""Latest row per key.

The winner of a key is the row with the greatest ordering value, a NULL
value ranking below every other.  It is found with one aggregation of the
whole row as a struct: ``max(struct(order, other columns...))`` compares the
ordering value first and breaks ties by the remaining columns, so the choice
is deterministic and a whole input row is always kept (never mixed from
several rows).  Because ``max`` is associative, merging rows a second time
changes nothing.  Partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str,
                   columns: Sequence[str] | None = None,
                   tie_breaker: str | None = None) -> DataFrame:
    """One row per non-null ``key``: its row with the greatest ``order_col``.

    ``columns`` are the output columns (default: all, in input order).  When
    ``tie_breaker`` is given it is compared right after ``order_col`` (the
    greater value wins) and is not output.
    """
    cols = list(columns or df.columns)
    rest = [c for c in cols if c not in (key, order_col)]
    ranked = [F.col(order_col)]
    if tie_breaker:
        ranked.append(F.col(tie_breaker))
    ranked += [F.col(c) for c in rest]
    winner = F.max(F.struct(*ranked)).alias("_latest")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner)
        .select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c)
                  for c in cols])
    )
