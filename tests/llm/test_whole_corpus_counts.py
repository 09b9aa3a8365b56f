"""What the operators learn from a corpus comes from all of it.  The rows are
made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import personal_data, similar_documents


def test_trees_learn_from_every_labelled_proposal(spark):
    rows = spark.range(30_000, numPartitions=2)
    proposed = rows.unionByName(rows).select(
        F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(1.0).alias("label"),
        F.array_repeat(F.col("id") + 1000.0, 13).alias("format"))
    examples = personal_data._examples(proposed).filter("format[12] >= 1000")
    assert examples.agg(F.count("*"), F.min("weight"), F.max("weight")).first()[:] == (30_000, 2.0, 2.0)


def test_frequent_word_runs_are_counted_in_all_documents(spark):
    text = F.when(F.col("id") % 1000 == 0, "shared words").otherwise(F.concat(F.lit("number "), "id"))
    docs = spark.range(30_000, numPartitions=1).select(text.alias("text"))
    hashes, counts = similar_documents._frequent(docs, 2)
    assert hashes.tolist() == similar_documents.shingles("Shared words", 2).tolist()
    assert np.array_equal(counts, [30])
