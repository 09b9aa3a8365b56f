"""Totals over every subtree of a very large forest, by parallel contraction.

The tree shrinks in rounds.  A round first compresses chains: where nodes have
one child left, a stretch of them is taken out and the node below it is tied to
the parent above, with what the stretch held noted on the new edge.  Then it
rakes the leaves: their totals are known, and are added to their parents.
When nothing is left, the nodes taken out are put back in reverse order, and
each gets its total from the node that was left below it.

Chains are found without walking them.  Each node belongs to a path: a line of
nodes, each the parent of the next, with different depths.  Nodes of a path that
lie next to each other in depth are sorted side by side.  Stretches are bounded,
so a path of any length is spread over many tasks, and their bound grows from
round to round.  With paths that follow randomly chosen leaves a tree is gone
after a number of rounds in proportion to the logarithm of its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import in_few_parts, staged

#: Longest stretch of depths that the first round compresses at once.
STRETCH = 1000


def _raked(tree: DataFrame, values: list[str], nodes: int) -> DataFrame:
    """The nodes that have children, with their leaves added to them."""
    leaves = tree.filter("children = 0").groupBy("parent", "parent_depth").agg(
        F.count(F.lit(1)).alias("raked"), *[F.sum(F.col(v) + F.col(f"{v}_edge")).alias(f"{v}_raked") for v in values]
    ).select(F.col("parent").alias("node"), F.col("parent_depth").alias("depth"), "raked", *[f"{v}_raked" for v in values])
    inner = tree.filter("children > 0").join(in_few_parts(leaves, nodes), ["node", "depth"], "left")
    added = {v: F.col(v) + F.coalesce(F.col(f"{v}_raked"), F.lit(0)) for v in values}
    added["children"] = F.col("children") - F.coalesce("raked", F.lit(0))
    return inner.withColumns(added).select(*tree.columns)


def _compressed(tree: DataFrame, values: list[str], stretch: int) -> DataFrame:
    """The nodes with ``below`` and ``below_depth``: null for those that stay,
    else the node that a removed one hangs its total on, with the difference
    between both totals in its ``_edge`` columns."""
    tree = tree.withColumn("stretch", F.expr(f"depth div {stretch}"))
    path = ["path", "stretch"]
    above = F.lag("children").over(Window.partitionBy(*path).orderBy("depth"))
    starts = F.when(above == 1, 0).otherwise(1)
    so_far = Window.partitionBy(*path).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    chains = tree.withColumn("starts", starts).withColumn("chain", F.sum("starts").over(so_far))

    whole = Window.partitionBy(*path, "chain").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    upper = whole.rowsBetween(Window.unboundedPreceding, -1)
    stays = F.col("depth") == F.last("depth").over(whole)
    columns = {
        "below": F.when(~stays, F.last("node").over(whole)), "below_depth": F.when(~stays, F.last("depth").over(whole)),
        "parent": F.first("parent").over(whole), "parent_depth": F.first("parent_depth").over(whole),
    }
    for v in values:
        held = F.col(v) + F.col(f"{v}_edge")
        before = F.coalesce(F.sum(held).over(upper), F.lit(0))
        # What the chain holds from this node down to the last one, without it.
        rest = F.sum(held).over(whole) - F.last(held).over(whole) - before
        columns[f"{v}_edge"] = F.when(stays, F.col(f"{v}_edge") + before).otherwise(
            rest - F.col(f"{v}_edge") + F.last(f"{v}_edge").over(whole))
    return chains.select(*[
        columns.get(c, F.col(c)).alias(c) for c in [*tree.columns, "below", "below_depth"] if c != "stretch"])


def subtree_totals(tree: DataFrame, values: list[str], stretch: int = STRETCH) -> DataFrame:
    """``node``, ``depth`` and the sums of ``values`` over the node's subtree,
    itself included, for every node.

    ``tree`` has one row for each node: ``node`` and ``depth``, which name it
    together, ``parent`` and ``parent_depth`` (null for a root), ``children``
    (their number), ``path`` and the whole numbers to add up.
    """
    columns = ["node", "depth", "parent", "parent_depth", "children", "path", *values]
    edges = {f"{v}_edge": F.lit(0).cast("bigint") for v in values}
    tree, nodes = tree.select(*columns).withColumns(edges), tree.count()
    known, removed = [], []
    while True:
        after = staged(in_few_parts(_compressed(tree, values, stretch), nodes), "tree")
        left = after.filter("below IS NULL").drop("below", "below_depth")
        nodes = left.count()
        if not nodes:
            break
        known.append(left.filter("children = 0").select("node", "depth", *values))
        removed.append(after.filter("below IS NOT NULL"))
        tree = _raked(left, values, nodes)
        stretch = min(stretch * STRETCH, 1 << 62)
    for chains in reversed(removed):
        nodes = chains.count()
        if not nodes:
            continue
        totals = reduce(DataFrame.unionByName, known).select(
            F.col("node").alias("below"), F.col("depth").alias("below_depth"), *[F.col(v).alias(f"{v}_below") for v in values])
        found = chains.join(totals, ["below", "below_depth"]).select(
            "node", "depth", *[(F.col(f"{v}_edge") + F.col(f"{v}_below")).alias(v) for v in values])
        known.append(staged(in_few_parts(found, nodes), "tree-totals"))
    return reduce(DataFrame.unionByName, known) if known else left.select("node", "depth", *values)
