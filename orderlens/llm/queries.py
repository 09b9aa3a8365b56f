"""Jobs that apply the text operators to the whole ``documents`` table.

Each takes the folder of the tables and returns one row per document (or per
packed piece), with digests in place of long texts and id lists, so that two
runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    main_text,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    similar_documents,
    target_sampling,
)
from orderlens.llm.spans import spans_as_text
from orderlens.llm.tokenizer_files import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from orderlens.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and texts of all documents."""
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def run_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether rule votes keep it."""
    judged = quality_rules.judge_documents(read_documents(spark, tables_dir), keep_text=False)
    return judged.select(
        "doc_id",
        *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "probability",
        )],
    )


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which row stays."""
    grouped = exact_dedup.group_copies(read_documents(spark, tables_dir), keep_text=False)
    return grouped.select("doc_id", "copies.*")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    return packing.pack_documents(read_documents(spark, tables_dir), vocabulary, with_ids=False)


def run_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many are common boilerplate, and the
    digest of the text without them."""
    cleaned = line_dedup.drop_common_lines(read_documents(spark, tables_dir))
    return cleaned.select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def _span_counts(spans: str, kinds: tuple[str, ...]) -> list:
    return [
        F.expr(f"size(filter({spans}, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: credentials by form, with their counts and
    digest, and all spans with random strings added."""
    found = read_documents(spark, tables_dir).select(
        "doc_id", secret_scan.find_secrets("text", tokenizer_file(BYTE_VOCABULARY)).alias("found")
    )
    by_form = spans_as_text("filter(found, s -> s.kind != 'random')")
    return found.select(
        "doc_id", *_span_counts("found", ("assign", "access", "hex")),
        F.sha2(F.expr(by_form), 256).alias("base_sha256"), F.expr(spans_as_text("found")).alias("spans"),
    )


def run_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    decoded from them."""
    tokens = bpe.round_trip("text", tokenizer_file(WORD_VOCABULARY))
    return read_documents(spark, tables_dir).select("doc_id", tokens.alias("tokens")).select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat passages of earlier ones, and
    the digest of those that stay."""
    cleaned = repeated_passages.remove_repeated_passages(read_documents(spark, tables_dir), window_words=13)
    return cleaned.select(
        "doc_id", F.col("passages.words").alias("n_words"), F.col("passages.removed").alias("n_removed"),
        F.sha2("passages.text", 256).alias("kept_sha256"),
    )


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from weak labels and from the trained
    scorer."""
    scored = quality_classifier.score_documents(read_documents(spark, tables_dir))
    return scored.select("doc_id", "quality.label", "quality.score", "quality.kept")


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    linked = similar_documents.link_similar(read_documents(spark, tables_dir), shingle_words=4, percent=85)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict matches with their counts and
    digest, and all spans with likely ones added."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))
    return found.select(
        "doc_id", *_span_counts("personal.strict", personal_data.STRICT_KINDS),
        F.sha2(F.expr(spans_as_text("personal.strict")), 256).alias("base_sha256"),
        F.expr(spans_as_text("personal.spans")).alias("spans"),
    )


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    extracted = main_text.with_main_text(pages, keep_html=False)
    return extracted.select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"),
    )


def run_target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like the benchmark texts, and the ranks of
    a tenth drawn accordingly."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    sampled = target_sampling.sample_like(read_documents(spark, tables_dir), benchmark, keep_text=False)
    return sampled.select("doc_id", "sampling.*")
