"""Extra columns, whatever their names, pass through the text operators, and
ids may be text.  All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.llm import line_dedup, personal_data, repeated_passages, similar_documents

PASSAGE = " ".join(f"word{k}" for k in range(30))
LINE = "a made up line that many documents hold"
TEXTS = [f"{PASSAGE} and {name} at {name}@example.org\n{LINE}" for name in ("ann", "bob", "cho", "dee")] + [None, ""]
NAMES = [
    "id", "h", "alone", "_alone", "_alone_id", "_first", "_first_id", "_id", "text_hash", "_text_hash",
    "line_doc", "dropped", "_dropped", "row", "_row", "more", "_more", "more_row", "gone", "_gone",
]


@pytest.mark.parametrize("operator", [
    repeated_passages.remove_repeated_passages, line_dedup.drop_common_lines,
    personal_data.find_personal_data, similar_documents.keep_one_of_similar,
])
def test_extra_columns_pass_through(spark, operator):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    extra = docs.select("*", *[F.lit(7).alias(name) for name in NAMES])
    want, got = operator(docs), operator(extra)
    assert set(NAMES) <= set(got.columns)
    rows = got.collect()
    assert all(row[name] == 7 for row in rows for name in NAMES)
    assert sorted(map(str, got.drop(*NAMES).collect())) == sorted(map(str, want.collect()))


def test_common_lines_with_text_ids(spark):
    docs = spark.createDataFrame([(f"doc-{k}", text) for k, text in enumerate(TEXTS)], "doc_id string, text string")
    dropped = {r.doc_id: r.lines.dropped for r in line_dedup.drop_common_lines(docs).collect()}
    assert dropped == {"doc-0": 1, "doc-1": 1, "doc-2": 1, "doc-3": 0, "doc-4": 0, "doc-5": 0}
