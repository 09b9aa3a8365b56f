"""Finding client companies by part of their code.

The company table is scanned once with a filter and a projection; no
shuffle.  The lookup feeds the report's id list.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.collation import code_contains, code_like
from orderlens.plans.report import recent_orders
from orderlens.settings import EXAMPLE_AS_OF
from orderlens.sources.tables import read_companies, read_order_facts


def find_companies(companies: DataFrame, fragment: str,
                   wildcards: bool = False) -> DataFrame:
    """Id and code of every company row whose code contains ``fragment``.

    By default the match ignores case and accents and ``%``/``_`` are plain
    characters.  With ``wildcards=True`` the fragment is a pattern (``_`` one
    character, ``%`` any run) matched ignoring case but not accents.
    Repeated company rows are all returned.
    """
    match = code_like(fragment) if wildcards else code_contains(fragment)
    return companies.filter(match).select("company_id", "company_code")


def run_company_lookup(spark: SparkSession, tables_dir: str,
                       fragment: str = "sur") -> DataFrame:
    return find_companies(read_companies(spark, tables_dir), fragment)


def run_company_lookup_pattern(spark: SparkSession, tables_dir: str,
                               fragment: str = "a_s") -> DataFrame:
    return find_companies(read_companies(spark, tables_dir), fragment, wildcards=True)


def run_recent_orders_for_code_fragment(spark: SparkSession, tables_dir: str,
                                        fragment: str = "tel",
                                        as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Report for every company whose code contains ``fragment``: the lookup's
    distinct ids become the report's id list (applied as a semi-join, so the
    ids never pass through the driver).  A listed id joins all its company
    rows, including ones whose code does not match."""
    companies = read_companies(spark, tables_dir)
    ids = find_companies(companies, fragment).select("company_id").distinct()
    return recent_orders(read_order_facts(spark, tables_dir), companies,
                         company_ids=ids, as_of=as_of)
