"""Validation of order rows against the company table and time rules."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.quality import company_ids_of
from orderlens.session import fresh_folder
from orderlens.sources.schemas import ORDER_COLUMNS, ORDER_FACTS_SCHEMA
from orderlens.sources.tables import read_companies, read_order_facts


def validation_rules(as_of: date) -> list[tuple[str, Column]]:
    """Rules in the order they are checked: (reason, failing condition).
    ``_known`` marks rows whose company id exists in the company table."""
    end = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    return [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_company", F.col("company_id").isNull()),
        ("orphan_company", ~F.col("_known")),
        ("null_type", F.col("operation_type").isNull()),
        ("null_status_time", F.col("status_at").isNull()),
        ("future_status", F.col("status_at") >= end),
        ("status_before_creation",
         F.col("created_at").isNotNull() & (F.col("status_at") < F.col("created_at"))),
    ]


def classify_orders(order_facts: DataFrame, companies: DataFrame,
                    as_of: date) -> DataFrame:
    """Order rows with ``reason``, the first rule they fail (NULL if none).

    Company existence comes from a left join to the distinct company ids
    (broadcast after a size check), so repeated company rows change nothing.
    """
    ids = company_ids_of(companies).withColumn("_known", F.lit(True))
    flagged = order_facts.select(*ORDER_COLUMNS).join(ids, "company_id", "left")
    flagged = flagged.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
    reason = None
    for name, failing in validation_rules(as_of):
        reason = (F.when(failing, F.lit(name)) if reason is None
                  else reason.when(failing, F.lit(name)))
    return flagged.select(*ORDER_COLUMNS, reason.alias("reason"))


# Columns of the split folder: the order columns, the reason (NULL for
# passing rows) and the partition column naming the side.
SPLIT_SCHEMA = T.StructType(ORDER_FACTS_SCHEMA.fields + [
    T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def split_orders(order_facts: DataFrame, companies: DataFrame, as_of: date,
                 out_path: str) -> None:
    """Write every row once into ``out_path``, partitioned by ``outcome``:
    passing rows under ``outcome=clean``, failing rows with their reason
    under ``outcome=quarantine``.  The split is the partitioning of a single
    write, so the table is scanned and joined once, nothing is cached, and
    each row lands in exactly one side."""
    classified = classify_orders(order_facts, companies, as_of)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (classified.withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(out_path))


def _side(spark: SparkSession, out_path: str, outcome: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(out_path).filter(F.col("outcome") == outcome)


def read_clean_orders(spark: SparkSession, out_path: str) -> DataFrame:
    return _side(spark, out_path, "clean").select(*ORDER_COLUMNS)


def read_quarantined_orders(spark: SparkSession, out_path: str) -> DataFrame:
    return _side(spark, out_path, "quarantine").select(*ORDER_COLUMNS, "reason")


def run_order_validation_quarantine(spark: SparkSession, tables_dir: str,
                                    as_of: date = date(2026, 12, 31),
                                    out_dir: str | None = None) -> DataFrame:
    """Validate all order rows; returns the quarantine side of the split."""
    out = out_dir or fresh_folder(spark, "order-validation")
    split_orders(read_order_facts(spark, tables_dir), read_companies(spark, tables_dir),
                 as_of, out)
    return read_quarantined_orders(spark, out)
