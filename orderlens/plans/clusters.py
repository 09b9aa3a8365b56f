"""Company ids linked through shared codes.

Two ids belong together when rows of both carry codes equal under the
report's collation (case and accents ignored).  The ids and their links form
a graph.  Each code group (grouped by the collated code) is replaced by its
smallest id, which turns the id-code graph into id-id links, and the connected
components of these links are the clusters.

A code held by many ids is aggregated with partial aggregation before the
shuffle, so no task collects a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.collation import code_sort_key
from orderlens.operators.components import connected_components
from orderlens.sources.tables import read_companies


def code_links(companies: DataFrame) -> DataFrame:
    """Edges ``(company_id, neighbour)``: each id to the smallest id of each
    of its code groups.  Null and empty codes link nothing."""
    coded = (
        companies.filter(F.col("company_id").isNotNull() & F.col("company_code").isNotNull()
                         & (F.col("company_code") != ""))
        .select("company_id", code_sort_key("company_code").alias("code"))
    )
    firsts = coded.groupBy("code").agg(F.min("company_id").alias("neighbour"))
    return (coded.join(firsts, "code").select("company_id", "neighbour")
            .filter(F.col("company_id") != F.col("neighbour")).distinct())


def code_clusters(companies: DataFrame) -> DataFrame:
    """One row per distinct non-null company id: ``cluster_id``, the smallest
    id of its connected group, and ``cluster_size``, the ids in the group."""
    ids = companies.select("company_id").filter(F.col("company_id").isNotNull()).distinct()
    groups = connected_components(code_links(companies))
    labels = ids.join(groups, ids["company_id"] == groups["node"], "left").select(
        "company_id", F.coalesce("component", "company_id").alias("label"))

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "company_id", F.col("label").alias("cluster_id"), "cluster_size")


def run_company_code_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_clusters(read_companies(spark, tables_dir))
