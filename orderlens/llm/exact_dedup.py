"""Exact duplicates by sorting content.

Texts are equal when they are the same after every run of white space is
replaced by one space.  The table is range-partitioned by the beginning of
the normalised text, at splitters that Spark samples, and sorted within the
partitions, which spill to disk where they must.  Equal texts then lie next to
each other, neighbours are compared in full, and of each group the row with
the smallest id stays.

The text behind a thousandth of all rows or more would fill a partition by
itself.  There are at most a thousand such texts.  Their rows are spread over
several partitions, and the partial groups are merged by the text's digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import SPACE, free_name, staged

#: Characters of a text that order the partitions; a hash orders the rest.
_HEAD = 48
HOT_SHARE = 0.001
_HOT_LEAST = 1000
_SPREAD = 64


def normal_text(text: str) -> str:
    """SQL of the text with one space for each run of white space; null is
    the empty text."""
    return rf"regexp_replace(coalesce({text}, ''), r'{SPACE}{{2,}}|[\x09-\x0D]', ' ')"


def _hot_hashes(docs: DataFrame, text: str, hot_least: int) -> list[int]:
    """Hashes of the texts that hold so many rows that they need spreading:
    at most one over ``HOT_SHARE``."""
    least = max(hot_least, HOT_SHARE * docs.count())
    counts = docs.groupBy(F.expr(f"xxhash64({normal_text(text)})").alias("h")).count()
    return [row.h for row in counts.filter(F.col("count") >= least).collect()]


def group_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    keep_text: bool = True, hot_least: int = _HOT_LEAST,
) -> DataFrame:
    """Every row with a struct column ``copies``: ``keep_id`` (id of the row
    of its group that stays), ``group_size``, ``kept`` and ``text_sha256``
    (hex digest of the normalised text).

    Null texts count as empty.  Null ids come last.  Of repeated rows with
    the same id and text one stays.  If the table has a column ``copies``
    already, the new one has an underscore in front.
    """
    head, digest, salt, whole, rank = (
        free_name(docs, n) for n in ("head", "digest", "salt", "whole", "rank")
    )
    into, text, doc = free_name(docs, "copies"), f"`{text_column}`", f"`{id_column}`"
    hot = _hot_hashes(docs, text, hot_least)
    spread = F.when(F.col(digest).isin(hot), F.expr(f"pmod(xxhash64({doc}), {_SPREAD})")) if hot else F.lit(None)
    keyed = (
        docs.withColumn(whole, F.expr(normal_text(text)))
        .select(*docs.columns, F.substring(whole, 1, _HEAD).alias(head), F.xxhash64(whole).alias(digest))
        .withColumn(salt, F.coalesce(spread.cast("int"), F.lit(-1)))
        .repartitionByRange(head, digest, salt)
        .withColumn(whole, F.expr(normal_text(text)))
    )
    # The range partitioning already brings these keys together, so the
    # window only sorts and compares neighbours.
    group = Window.partitionBy(head, digest, salt, whole).orderBy(F.col(doc).asc_nulls_last())
    everything = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text_column]
    grouped = keyed.withColumn(rank, F.row_number().over(group)).withColumn(into, F.struct(
        F.first(doc).over(everything).alias("keep_id"),
        F.count(F.lit(1)).over(everything).alias("group_size"),
    )).select(
        *columns, salt,
        F.struct(
            f"{into}.keep_id", f"{into}.group_size", (F.col(rank) == 1).alias("kept"),
            F.sha2(whole, 256).alias("text_sha256"),
        ).alias(into),
    )
    if not hot:
        return grouped.drop(salt)
    grouped = staged(grouped, "copies")
    merged = (
        grouped.filter(F.col(salt) >= 0)
        .groupBy(F.col(f"{into}.text_sha256").alias(digest))
        .agg(F.min(doc).alias(head), F.count(F.lit(1)).alias(whole))
    )
    # One row for each spread text: at most one over HOT_SHARE.
    joined = grouped.join(F.broadcast(merged), F.col(f"{into}.text_sha256") == F.col(digest), "left")
    return joined.withColumn(into, F.when(F.col(digest).isNull(), F.col(into)).otherwise(F.struct(
        F.col(head).alias("keep_id"),
        F.col(whole).alias("group_size"),
        (F.col(f"{into}.kept") & F.col(doc).eqNullSafe(F.col(head))).alias("kept"),
        F.col(f"{into}.text_sha256").alias("text_sha256"),
    ))).select(*columns, into)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The row with the smallest id of each group of equal texts."""
    grouped = group_copies(docs, id_column, text_column)
    into = grouped.columns[-1]
    return grouped.filter(F.col(f"{into}.kept")).drop(into)
