"""A quality score learned without labels.

Overlapping heuristic labellers vote on every document or abstain.
Expectation-maximisation over all votes estimates how far each can be trusted
and gives every document a probability of good quality.  These probabilities
train a linear scorer over hashed byte trigrams, which then also judges texts
on which the labellers are silent.

Votes are counted over all documents.  Only the scorer is fitted on a sample,
of at most ``SAMPLE_DOCUMENTS`` documents; it is applied to all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.label_model import fit_label_model
from orderlens.llm.tables import free_name
from orderlens.llm.word_windows import window_hashes, word_hashes

SAMPLE_DOCUMENTS = 6_000
HASH_BITS = 11
#: Documents are kept only if they score well clear of even odds, as the
#: labellers miss bad texts more often than they blame good ones.
KEEP_FROM = 0.8
_SLICE = 1 << 20
_STEPS, _RATE, _DECAY = 400, 4.0, 1e-6

#: labeller: (bad below, good from, good to, bad above); between, it abstains.
LABELLERS: dict[str, tuple[float, float, float, float]] = {
    "letters_per_character": (0.70, 0.78, 1.0, 1.01),
    "capitals_per_letter": (-1.0, 0.0, 0.10, 0.40),
    "marks_per_word": (-1.0, 0.0, 0.06, 0.30),
    "characters_per_word": (2.5, 3.5, 9.5, 13.0),
    "repeated_phrases": (-1.0, 0.0, 0.15, 0.40),
    "repeated_lines": (-1.0, 0.0, 0.15, 0.45),
    "words": (20.0, 50.0, 1e18, 2e18),
}

_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[[ord(c) for c in "#*$%&|<>!?"]] = 3


def measures(text: str) -> tuple[float, ...]:
    """One number per labeller; a text without words has zeros."""
    data = text.encode()
    words = word_hashes(data)
    if not len(words):
        return (0.0,) * len(LABELLERS)
    _, lower, upper, marks = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=4)[:4].tolist()
    phrases = window_hashes(words, 3)
    lines = [line for line in text.split("\n") if line.strip()]
    return (
        (lower + upper) / len(data), upper / max(1, lower + upper), marks / len(words),
        len(data) / len(words) - 1, 1 - len(np.unique(phrases)) / max(1, len(phrases)),
        1 - len(set(lines)) / max(1, len(lines)), float(len(words)),
    )


def _vote(value: float, bounds: tuple[float, float, float, float]) -> int:
    bad_below, good_from, good_to, bad_above = bounds
    return -1 if value < bad_below or value > bad_above else int(good_from <= value <= good_to)


def _votes(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([
            [_vote(v, bounds) for v, bounds in zip(measures(t or ""), LABELLERS.values())]
            for t in texts.to_pylist()
        ], pa.list_(pa.int32()))

    return vote(text)


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a whole text, as shares with length one."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    counts = np.zeros(1 << HASH_BITS)
    for start in range(0, max(1, len(data) - 2), _SLICE):
        part = data[start:start + _SLICE + 2].astype(np.uint32)
        key = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        slots = (key * np.uint32(2_654_435_761)) >> np.uint32(32 - HASH_BITS)
        counts += np.bincount(slots, minlength=len(counts))
    return (counts / max(1.0, np.sqrt((counts ** 2).sum()))).astype(np.float32)


def _fit_scorer(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the constant last, for soft labels.  Both
    kinds count alike, however rare one is."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = min(0.99, max(0.01, float(good.mean()))) if len(good) else 0.5
    importance = good / (2 * share) + (1 - good) / (2 * (1 - share))
    weights, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for step in range(_STEPS if len(x) else 0):
        error = importance * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - good)
        moved = ahead - _RATE * ((x.T @ error.astype(np.float32)) / len(x) + _DECAY * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def _scores(text: Column, weights: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([
            1 / (1 + float(np.exp(-np.clip(trigrams(t or "") @ weights[:-1] + weights[-1], -30, 30))))
            for t in texts.to_pylist()
        ], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row with a struct column ``quality``: ``label`` (probability from
    the labellers' votes), ``score`` (of the trained scorer) and ``kept``.

    A null text counts as empty: every labeller finds fault with it or
    abstains, and it is not kept.  An existing column ``quality`` keeps its
    name, and the new one has an underscore in front.
    """
    into, text = free_name(docs, "quality"), F.col(f"`{text_column}`")
    # One row per combination of votes, however large the table is.
    votes = docs.select(_votes(text).alias("votes")).groupBy("votes").count()
    patterns = sorted((r["votes"], r["count"]) for r in votes.collect())
    model = fit_label_model(patterns, len(LABELLERS))

    total = sum(n for _, n in patterns)
    chosen = docs.select(text.alias("text")).sample(min(1.0, SAMPLE_DOCUMENTS / max(1, total)), seed=11)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([trigrams(t or "").tobytes() for t in texts.to_pylist()], pa.binary())

    rows = chosen.select(features("text").alias("x"), _votes(F.col("text")).alias("v")).limit(SAMPLE_DOCUMENTS).collect()
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), 1 << HASH_BITS)
    weights = _fit_scorer(x, np.array([model.probability(r.v) for r in rows]))

    judged = docs.withColumn(into, F.struct(_votes(text).alias("votes"), _scores(text, weights).alias("score")))
    columns = [F.col(f"{into}.votes")[k] for k in range(len(LABELLERS))]
    has_words = text.rlike(r"[^\x20\x09-\x0D]")
    return judged.withColumn(into, F.struct(
        model.probability_column(columns).alias("label"), F.col(f"{into}.score"),
        (F.coalesce(has_words, F.lit(False)) & (F.col(f"{into}.score") >= KEEP_FROM)).alias("kept"),
    ))
