"""Ranks in a global order, by a radix sort that is spread over the cluster.

Each row has whole-number keys of at most 64 bits.  The keys are cut into
digits, and the rows are put in order once for each digit, the least
significant first.  Such a pass is a stable counting sort: the rows of a block
of consecutive places are counted by digit, running totals over digits and
blocks say where each block's rows of a digit go, and every row takes its
place there.  After the last pass a row's place is its rank.

No pass needs more than one block in memory, however uneven the keys are:
blocks are cut by place, not by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import staged

DIGIT_BITS = 12
_BLOCK_BITS = 15
_PLACES = "row bigint, digits array<int>, place bigint"


def digits_of(key: Column) -> Column:
    """Digits of a signed 64-bit key, the least significant first, that sort as
    the key does; null comes first."""
    # With the sign bit turned over, signed numbers sort as unsigned ones.
    lowest = F.lit(-(1 << 63))
    bits = F.coalesce(key.cast("bigint"), lowest).bitwiseXOR(lowest)
    mask = F.lit((1 << DIGIT_BITS) - 1)
    return F.array(*[
        F.shiftrightunsigned(bits, k).bitwiseAND(mask).cast("int") for k in range(0, 64, DIGIT_BITS)
    ])


def _ordered_by(rows: DataFrame, digit: int, starts: np.ndarray) -> DataFrame:
    """The rows with the places that they take when sorted by one digit, those
    with equal digits in their order so far; ``starts`` has the first place of
    each digit."""
    blocks = rows.withColumn("block", F.shiftright("place", _BLOCK_BITS))
    counts = blocks.groupBy("block", F.get("digits", F.lit(digit)).alias("digit")).count()
    before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("block", "digit", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    def place(block: pa.Table, offsets: pa.Table) -> pa.Table:
        block = block.sort_by("place").combine_chunks()
        values = pc.list_element(block["digits"], digit).to_numpy()
        next_place = starts.copy()
        next_place[offsets["digit"].to_numpy()] += offsets["before"].to_numpy()
        order = np.argsort(values.astype(np.uint16), kind="stable")
        ordered = values[order]
        first = np.searchsorted(ordered, ordered)
        places = np.empty(len(values), dtype=np.int64)
        places[order] = next_place[ordered] + np.arange(len(values)) - first
        return pa.table({"row": block["row"], "digits": block["digits"], "place": places})

    return blocks.groupBy("block").cogroup(offsets.groupBy("block")).applyInArrow(place, _PLACES)


def with_ranks(rows: DataFrame, row: str, keys: list[Column]) -> DataFrame:
    """``row`` (a whole number that names the row) and ``rank``, from 1, in the
    order of ``keys``: columns of digits from ``digits_of``, the most important
    first.  Rows with equal keys get consecutive ranks in any order."""
    places = staged(rows.select(
        F.col(row).cast("bigint").alias("row"), F.concat(*reversed(keys)).alias("digits"),
        F.monotonically_increasing_id().alias("place"),
    ), "radix-places")
    counted = places.select(F.posexplode("digits").alias("digit", "value")).groupBy("digit", "value").count()
    # At most 2 ** DIGIT_BITS rows for each digit.
    totals: dict[int, np.ndarray] = {}
    for r in counted.collect():
        totals.setdefault(r["digit"], np.zeros(1 << DIGIT_BITS, dtype=np.int64))[r["value"]] = r["count"]
    passes = [digit for digit in sorted(totals) if np.count_nonzero(totals[digit]) > 1]
    # One pass at least turns the first places, which have gaps, into ranks.
    for digit in passes or sorted(totals)[:1]:
        starts = np.cumsum(totals[digit]) - totals[digit]
        places = staged(_ordered_by(places, digit, starts), "radix-places")
    return places.select(F.col("row").alias(row), (F.col("place") + 1).alias("rank"))
