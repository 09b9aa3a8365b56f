"""Questions about the client companies behind the report: how far back to
look, which references are placeholders, and which clients were entered twice."""

from __future__ import annotations

import unicodedata
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.window import status_window
from orderlens.operators.joins import join_dimension
from orderlens.settings import EXAMPLE_AS_OF
from orderlens.sources.tables import read_companies, read_order_facts

WINDOW_WEEKS = (1, 2, 4)
FREQUENT_SHARE = 0.01
#: Reference numbers that a client's sketch tracks.  Its error is below 3.5 / _TRACKED of the client's rows.
_TRACKED = 8192


def window_sizes(order_facts: DataFrame, companies: DataFrame, as_of: date,
                 weeks: tuple[int, ...] = WINDOW_WEEKS) -> DataFrame:
    """Rows and distinct orders that the report would hold per company and
    operation type for each look-back in ``weeks``, from one scan.

    The windows all end on the same day, so a row is in every window at least
    as long as the shortest that holds it.  Orders are reduced to one row per
    company and type first, with that shortest window, and then counted.
    """
    weeks = tuple(sorted(weeks))
    longest = status_window(as_of, weeks[-1])
    rows = order_facts.select("order_id", "company_id", "operation_type", "status_at").filter(
        longest.contains("status_at") & F.col("company_id").isNotNull() & F.col("operation_type").isNotNull())
    copies = companies.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("copies"))
    inside = {w: status_window(as_of, w).contains("status_at") for w in weeks}
    orders = rows.groupBy("company_id", "operation_type", "order_id").agg(
        *[F.count(F.when(inside[w], 1)).alias(f"rows_{w}") for w in weeks])
    counts = orders.groupBy("company_id", "operation_type").agg(
        *[F.sum(f"rows_{w}").alias(f"rows_{w}") for w in weeks],
        *[F.count(F.when(F.col(f"rows_{w}") > 0, F.col("order_id"))).alias(f"orders_{w}") for w in weeks])
    sizes = F.inline(F.array(*[
        F.struct(F.lit(w).alias("weeks"), (F.col(f"rows_{w}") * F.col("copies")).alias("report_rows"),
                 F.col(f"orders_{w}").alias("distinct_orders")) for w in weeks]))
    joined = join_dimension(counts, copies, "company_id")
    return joined.select("company_id", "operation_type", sizes).filter("report_rows > 0")


def frequent_references(order_facts: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Reference numbers on at least ``share`` of a client's order rows, and on
    two rows at least, with an estimate of their rows.

    Each client has a sketch of bounded size.  Sketches are built in every task
    and merged, so a large client is never counted in one place.  The estimate
    is never too low, and too high by less than a thousandth of the client's
    rows; it is exact for clients with up to a few thousand references.
    """
    rows = order_facts.filter(F.col("company_id").isNotNull() & F.col("reference_no").isNotNull())
    most = int(1 / share) + 20
    top = F.expr(f"approx_top_k(reference_no, {most}, {_TRACKED})")
    clients = rows.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return clients.select("company_id", "n", F.inline("top")).filter(
        (F.col("count") >= share * F.col("n")) & (F.col("count") >= 2)
    ).select("company_id", F.col("item").alias("reference_no"), F.col("count").alias("order_rows"))


def plain_code(code: Column) -> Column:
    """A code without accents, upper case and spaces at its ends."""

    @F.arrow_udf("string")
    def plain(codes: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            letters = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
            return "".join(letters).lower().strip(" ")

        return pa.array([one(c) for c in codes.to_pylist()], pa.string())

    return plain(code)


def _one_error(a: str, b: str) -> str:
    """SQL condition: two texts differ by one character added, removed or
    replaced, or by two neighbours swapped."""
    return (
        f"(levenshtein({a}, {b}, 2) = 1 OR (levenshtein({a}, {b}, 2) = 2 AND length({a}) = length({b}) AND exists("
        f"sequence(1, length({a}) - 1), k -> concat(substr({a}, 1, k - 1), substr({a}, k + 1, 1), substr({a}, k, 1), "
        f"substr({a}, k + 2)) = {b})))")


def similar_codes(companies: DataFrame) -> DataFrame:
    """Pairs of companies whose codes become equal by mending one typing error,
    case and accents ignored.

    Two such codes have a form in common once a character is left out of one or
    both, so only codes that share such a form are compared.
    """
    coded = companies.select("company_id", "company_code").dropna().distinct().withColumn(
        "plain", plain_code(F.col("company_code"))).filter("plain <> ''")
    shorter = F.expr(
        "array_distinct(transform(sequence(0, length(plain)), "
        "k -> xxhash64(if(k = 0, plain, concat(substr(plain, 1, k - 1), substr(plain, k + 1))))))")
    forms = coded.select("plain").distinct().select("plain", F.explode(shorter).alias("form"))
    others = forms.withColumnRenamed("plain", "other")
    pairs = forms.join(others, "form").filter("plain <> other").select("plain", "other").distinct().filter(
        _one_error("plain", "other"))
    second = coded.select(
        F.col("company_id").alias("similar_company_id"), F.col("company_code").alias("similar_company_code"),
        F.col("plain").alias("other"))
    return coded.join(pairs, "plain").join(second, "other").filter("company_id < similar_company_id").select(
        "company_id", "company_code", "similar_company_id", "similar_company_code")


# ---------------------------------------------------------------- entry points


def run_recent_orders_window_sizes(spark: SparkSession, tables_dir: str, as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    return window_sizes(read_order_facts(spark, tables_dir), read_companies(spark, tables_dir), as_of)


def run_frequent_client_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_references(read_order_facts(spark, tables_dir))


def run_similar_company_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_codes(read_companies(spark, tables_dir))
