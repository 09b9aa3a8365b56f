"""A sample of documents that reads like a target corpus.

Words and runs of words are hashed into buckets, and both corpora are counted
by bucket.  A bucket's gain is the logarithm of how much more frequent it is in
the target.  The gains are one small array, with which every document is scored
where it lies: its weight is the sum over its words.  Noise that depends only on
the document's id is added to the weight, so that the documents with the highest
scores are a sample without replacement in which likeness to the target sets the
odds.  A distributed radix sort finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.radix_sort import digits_of, with_ranks
from orderlens.llm.tables import free_name, staged

BUCKETS = 10_000
#: Unit of weights and scores: a thousandth of a natural logarithm.
_SCALE = 1000

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_PLAIN = bytes(k if k > 0x7F or chr(k).isalnum() else 0x20 for k in bytes(range(256)).lower())


def features(text: bytes | None, run_words: int) -> list[bytes]:
    """All runs of 1 to ``run_words`` consecutive words of a UTF-8 text."""
    words = (text or b"").translate(_PLAIN).split()
    found = list(words)
    for size in range(2, run_words + 1):
        found += [b" ".join(words[k:k + size]) for k in range(len(words) - size + 1)]
    return found


def _buckets(text: bytes | None, run_words: int) -> np.ndarray:
    found = features(text, run_words)
    return np.fromiter(map(crc32, found), dtype=np.int64, count=len(found)) % BUCKETS


def bucket_counts(texts: DataFrame, text_column: str = "text", run_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                total += np.bincount(_buckets(text, run_words), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = texts.select(F.col(f"`{text_column}`").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down, with one feature added
    to every bucket of both corpora."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(_SCALE * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def _weighed(text: Column, gains: np.ndarray, run_words: int) -> Column:
    @F.arrow_udf("struct<n_features: bigint, n_words: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        sizes, words, weights = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            found = _buckets(text, run_words)
            sizes.append(len(found))
            words.append(len(found) if run_words == 1 else len(features(text, 1)))
            weights.append(int(gains[found].sum()))
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in (sizes, words, weights)], names=["n_features", "n_words", "weight"]
        )

    return weigh(text)


def _noise(name: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-float(_SCALE)) * F.log(-F.log(drawn))).cast("bigint")


def sample_like(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    target_text_column: str = "text", percent: int = 10, least_words: int = 20, run_words: int = 1, seed: int = 2024,
    keep_text: bool = True,
) -> DataFrame:
    """Every row with a struct column ``sampling``: ``n_features``, ``weight``,
    ``score`` and ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down; they are ranked from 1 by score, the smaller id first where
    scores are equal, and ``rank`` is null for all others.  A null text has no
    words.  Ids are whole numbers; repeated rows are documents of their own, a
    null id sorts first.  Other columns stay as they are; the text is left out
    if ``keep_text`` is false.
    """
    docs_text = F.col(f"`{text_column}`").cast("string")
    gains = bucket_gains(
        bucket_counts(docs, text_column, run_words), bucket_counts(target, target_text_column, run_words)
    )
    name, row = free_name(docs, "sampling"), free_name(docs, "row")
    kept = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text_column]
    scored = docs.select(*kept, _weighed(docs_text, gains, run_words).alias(name)).withColumn(
        name, F.col(name).withField("score", F.col(f"{name}.weight") + _noise(F.col(f"`{id_column}`"), seed))
    )
    scored = staged(scored.withColumn(row, F.monotonically_increasing_id()), "scored-documents")
    score = F.col(f"{name}.score")
    eligible = scored.filter(F.col(f"{name}.n_words") >= least_words)
    count, best = eligible.agg(F.count(F.lit(1)), F.max(score)).first()
    order = [digits_of(F.lit(best) - score), digits_of(F.col(f"`{id_column}`"))]
    drawn = with_ranks(eligible, row, order).filter(F.col("rank") <= count * percent // 100)
    rank = free_name(scored, "rank")
    ranked = scored.join(drawn.select(row, F.col("rank").alias(rank)), row, "left")
    sampling = F.struct(f"{name}.n_features", f"{name}.weight", f"{name}.score", F.col(rank).alias("rank"))
    return ranked.select(*kept, sampling.alias(name))
