"""The tree of conversation beginnings.

Conversations that start with the same turns share a path from the root; every
different beginning is a node.  The tree shows where conversations branch and
how much text a training run saves by computing shared beginnings once.

Texts are read once and stand as digests and lengths from then on.  A beginning
is known by its depth and the sum of random numbers that depend on each turn and
its place.  Such sums can be taken piece by piece, so a very long conversation is
spread over many tasks.  Totals over subtrees come from contracting the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import in_few_parts, staged
from orderlens.llm.tree_totals import subtree_totals

#: Turns of one conversation that are summed up in one piece.
PIECE_TURNS = 1000
#: Conversation ids whose list is joined in one piece.
PIECE_IDS = 1000
_EMPTY_LIST = hashlib.sha256().hexdigest()


def outline_turns(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """The turns without their texts: ``conv_id``, ``place`` (from 1, in the
    order of turns), ``digest``, ``digest2`` and ``chars``.

    Turns without a number come first.  Turns with the same number are ordered
    by role, then by text (by its beginning, then its digest).  A null role or text counts as
    empty; rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_column, text_column))
    turns = conversations.filter(F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").cast("bigint").alias("conv_id"), F.col(f"`{turn_column}`").alias("turn"),
        role.alias("role"), F.substring(text, 1, 16).alias("opening"), F.xxhash64(role, text).alias("digest"),
        F.xxhash64(F.lit("second"), role, text).alias("digest2"), F.char_length(text).cast("bigint").alias("chars"),
    )
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("opening"), F.asc("digest")]
    ordered = turns.orderBy(*order).select("conv_id", "digest", "digest2", "chars", F.monotonically_increasing_id().alias("row"))
    # Rows of a sorted partition have consecutive numbers; the next partition may go on with the same conversation.
    ordered = staged(ordered, "turns").withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "conv_id", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0)) - 1).alias("before"))
    placed = ordered.join(in_few_parts(parts, ordered.count()), ["conv_id", "part"])
    return placed.select("conv_id", (F.col("row") - F.col("before")).alias("place"), "digest", "digest2", "chars")


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with ``beginning``, a number for all turns up to it, and
    ``parent``, that of the turns before it."""
    number = F.xxhash64("place", "digest", "digest2").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)")
    more = F.xxhash64("digest2", "place", "digest").bitwiseAND(F.lit((1 << 32) - 1)).cast("decimal(10,0)")
    pieces = turns.select(
        "conv_id", "place", "chars", (number + more).alias("number"), F.expr(f"place div {PIECE_TURNS}").alias("piece"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("conv_id", "piece").agg(F.sum("number").alias("sum")).select(
        "conv_id", "piece", F.sum("sum").over(earlier).alias("offset")).filter("offset IS NOT NULL")
    inside = Window.partitionBy("conv_id", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = pieces.withColumn("sum", F.sum("number").over(inside)).join(offsets, ["conv_id", "piece"], "left")
    beginning = (F.col("sum") + F.coalesce("offset", F.lit(0))).cast("decimal(38,0)")
    return summed.select(
        "conv_id", F.col("place").alias("depth"), "chars", beginning.alias("beginning"),
        (beginning - F.col("number")).cast("decimal(38,0)").alias("parent"))


def _lists_of_ends(ends: DataFrame, conversations: int) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node.
    Ids are joined in pieces first, which are then hashed one after another."""
    node = ["depth", "beginning"]
    pieces = ends.groupBy(*node, F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for depth, beginning, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (depth, beginning) == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (depth, beginning), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if current:
            yield _digests([(*current, state.hexdigest())])

    in_order = pieces.repartition(*node).sortWithinPartitions(*node, "piece").select(*node, "ids")
    return in_few_parts(in_order, conversations).mapInArrow(digest, "depth bigint, beginning decimal(38,0), ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.decimal128(38, 0), pa.string())
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["depth", "beginning", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``
    (as ``outline_turns`` returns them), the empty one included.

    ``conv_id`` (the smallest one that begins so) and ``depth`` (its turns)
    name a node.  ``parent_conv_id`` names its parent, one turn shorter.
    ``n_convs`` conversations begin so, ``n_children`` nodes are one turn
    longer, and ``n_leaves`` nodes of the subtree have no longer ones.
    ``saved_tokens`` adds up, over the subtree, the characters of each node's
    last text for every conversation but one.  ``ends_sha256`` is the digest of the
    ids of those that end here.  ``conversations`` names all ids, where some
    have no turn at all.  Without any conversation there is no node.
    """
    ids = (conversations or turns).select("conv_id").filter("conv_id IS NOT NULL").distinct()
    smallest, count = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    length = turns.count()
    rows = staged(in_few_parts(_beginnings(turns), length), "beginnings")

    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "beginning")).alias("last"))
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.depth", F.lit(0)).cast("bigint").alias("depth"),
        F.coalesce("last.beginning", F.lit(0)).cast("decimal(38,0)").alias("beginning"))

    # The path of a node is that of one of its conversations, chosen at random
    # but alike for all nodes, so that paths branch off evenly.
    path = F.min(F.xxhash64("conv_id")).alias("path")
    nodes = rows.groupBy("depth", "beginning").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.min("parent").alias("parent"), path)
    root = ids.agg(path).filter("path IS NOT NULL").select(
        F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("beginning"),
        F.lit(smallest).cast("bigint").alias("conv_id"), F.lit(count).alias("n_convs"),
        F.lit(0).cast("bigint").alias("chars"), F.lit(None).cast("decimal(38,0)").alias("parent"), "path")
    nodes = staged(in_few_parts(nodes.unionByName(root), length), "trie-nodes")

    key = ["depth", "beginning"]
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("beginning")).agg(
        F.count(F.lit(1)).alias("n_children"))
    # Nodes of depth 1 have the root as parent, which needs no join.
    parents = nodes.filter("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("beginning").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent_id = F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent_conv_id")).cast("bigint")
    deep = nodes.filter("depth > 1").join(parents, ["depth", "parent"])
    shallow = nodes.filter("depth <= 1").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    named = deep.unionByName(shallow).join(in_few_parts(children, length), key, "left").join(
        _lists_of_ends(ends, count), key, "left")
    named = staged(in_few_parts(named, length).select(
        "conv_id", "depth", parent_id.alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "chars", "path",
        F.coalesce("ends_sha256", F.lit(_EMPTY_LIST)).alias("ends_sha256")), "named-nodes")

    totals = subtree_totals(named.select(
        F.col("conv_id").alias("node"), "depth", F.col("parent_conv_id").alias("parent"),
        F.when(F.col("depth") > 0, F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("children"), "path",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    ), ["n_leaves", "saved_tokens"])
    return named.join(totals.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
