"""Company lookup over a stream of company rows.

The match is a stateless filter, so every micro-batch appends its matching
rows to a Parquet folder.  The file sink records committed batches in its
metadata log next to the data, and the checkpoint records consumed files, so
a restarted query resumes where it stopped and a replayed batch is never
written twice.  Readers of the folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.collation import code_contains
from orderlens.sources.schemas import COMPANIES_SCHEMA
from orderlens.session import fresh_folder
from orderlens.sources.tables import stream_companies, table_path


def matching_companies(companies: DataFrame, fragment: str) -> DataFrame:
    """Streaming rows whose code contains ``fragment`` (case and accents
    ignored, ``%`` and ``_`` literal); every matching row, repeats included."""
    return companies.filter(code_contains(fragment)).select("company_id", "company_code")


def start_company_lookup_stream(spark: SparkSession, source: str, fragment: str,
                                output: str, checkpoint: str,
                                available_now: bool = False,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the lookup stream from the company files under ``source``,
    appending matches to ``output``.  With ``available_now`` the query
    consumes what is there and stops."""
    rows = matching_companies(stream_companies(spark, source, max_files_per_trigger), fragment)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_lookup_output(spark: SparkSession, output: str) -> DataFrame:
    """Committed matches of a lookup stream."""
    return spark.read.schema(COMPANIES_SCHEMA).parquet(output)


def run_company_lookup_stream(spark: SparkSession, tables_dir: str,
                              fragment: str = "sur") -> DataFrame:
    """Consume all of ``companies`` as a stream and return the matches."""
    output = fresh_folder(spark, "company-lookup-stream")
    query = start_company_lookup_stream(
        spark, table_path(tables_dir, "companies"), fragment, output,
        f"{output}-checkpoint", available_now=True)
    query.awaitTermination()
    return read_lookup_output(spark, output)
