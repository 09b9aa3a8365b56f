"""Connected groups of a graph given by its links.

Every pass replaces links by shorter ones that lead to smaller nodes: first
each node's larger neighbours are linked to the smallest node around it, then
its smaller ones.  Groups keep together, and end as stars around their smallest
node.  The passes grow with the logarithm of the longest chain, and a node with
very many neighbours is only aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import work_root


def _content(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for
    every node of ``links``, a table of pairs in its first two columns.

    Links with a null end are ignored.  A node linked only to itself is its
    own component.
    """
    work_root(links.sparkSession)
    a, b = links.columns[:2]
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    alone = pairs.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = pairs.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = None
    while before != (now := _content(links)):
        before = now
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = around.join(smallest, "a").filter("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(roots, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(roots.withColumnRenamed("m", "b")).distinct().checkpoint()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
