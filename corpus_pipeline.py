"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written and read back as the next stage's documents, so a stage can be run
again by itself and a lost executor never repeats the stages before.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup, packing, quality_rules, secret_scan, similar_documents
from orderlens.llm.tables import staged
from orderlens.llm.tokenizer_files import BYTE_VOCABULARY, tokenizer_file
from orderlens.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the voting quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return similar_documents.keep_one_of_similar(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind, and counts characters
    anew."""
    cleaned = secret_scan.redact_secrets(docs, tokenizer_file(BYTE_VOCABULARY))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, tables_dir)
