"""Passages that an earlier document holds already, removed word by word.

Repeated windows are found level by level.  Short windows of half the wanted
length come first, and only where a short window occurs in two documents is
it extended to full length and compared again; if none is repeated, nothing is
left to compare.  At the first level each full window is represented by the
one of its short windows with the smallest hash.  Equal full windows choose
equal short ones, so nothing is missed, and only about two in nine short
windows are shuffled.

No join brings back the answers.  At the first level the short windows that
only one document holds return to it, and the others are candidates.  At the
second each full window returns to the first document that holds it, which
keeps its words; a candidate that does not return is a repeat.  A passage that
a third of all documents share is thus reduced to one row per map task before
each shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import free_name
from orderlens.llm.word_windows import (
    among,
    list_array,
    lists,
    window_hashes,
    window_minima,
    word_hashes,
)

WINDOW_WORDS = 13
#: Bits of the first level's hashes; a chance match only costs a comparison.
_SHORT_BITS = np.uint64((1 << 48) - 1)


def _levels(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, full windows, and the short window chosen for each."""
    words = word_hashes((text or "").encode())
    if len(words) < size:
        return words, words[:0], words[:0]
    half = max(1, size // 2)
    short = window_hashes(words, half) & _SHORT_BITS
    chosen = window_minima(short, size - half + 1)
    return words, window_hashes(words, size), chosen


def _short_windows(text: Column, size: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        return list_array([np.unique(_levels(t, size)[2]) for t in texts.to_pylist()])

    return find(text)


def _candidates(known: Column, text: Column, alone: Column, size: int) -> Column:
    """Full windows whose short window other documents hold too; none for
    rows without an id."""
    @F.arrow_udf("array<bigint>")
    def find(known: pa.Array, texts: pa.Array, alone: pa.Array) -> pa.Array:
        found = []
        for has_id, text, own in zip(known.to_pylist(), texts.to_pylist(), lists(alone)):
            _, full, chosen = _levels(text if has_id else None, size)
            found.append(np.unique(full[~among(chosen, own)]))
        return list_array(found)

    return find(known, text, alone)


def _kept_words(known: Column, text: Column, alone: Column, first: Column, size: int) -> Column:
    """The text's words without repeated windows, joined by one space."""
    @F.arrow_udf("struct<words: bigint, removed: bigint, text: string>")
    def keep(known: pa.Array, texts: pa.Array, alone: pa.Array, first: pa.Array) -> pa.Array:
        counts, removals, kept = [], [], []
        for has_id, text, own, returned in zip(known.to_pylist(), texts.to_pylist(), lists(alone), lists(first)):
            data = (text or "").encode()
            words, full, chosen = _levels(text, size)
            gone = np.zeros(len(words), dtype=bool)
            if has_id and len(full):
                repeated = np.flatnonzero(~among(chosen, own) & ~among(full, returned))
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(steps, repeated, 1)
                np.add.at(steps, repeated + size, -1)
                gone = np.cumsum(steps[:-1]) > 0
            counts.append(len(words))
            removals.append(int(gone.sum()))
            stay = data.split() if not removals[-1] else [w for w, g in zip(data.split(), gone.tolist()) if not g]
            kept.append(b" ".join(stay).decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removals, pa.int64()), pa.array(kept, pa.string())],
            names=["words", "removed", "text"],
        )

    return keep(known, text, alone, first)


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """Lists of window hashes by document: as many as it has windows."""
    return rows.repartition("id").groupBy("id").agg(F.collect_list("h").alias(name))


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Every row with a struct column ``passages``: ``words`` and ``removed``
    (counts), and ``text`` (the words that stay, joined by one space).

    A word goes if it lies in a window of ``window_words`` words that also
    occurs in a document with a smaller id.  Windows are judged on the input.
    A null text has no words.  Rows that share an id are one document, and
    rows without an id lose nothing and count for nothing.  An existing column
    ``passages`` keeps its name, and the new one has an underscore in front.
    """
    into = free_name(docs, "passages")
    own, own_id, returned, returned_id = (free_name(docs, n) for n in ("alone", "alone_id", "first", "first_id"))
    doc, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")

    short = docs.filter(doc.isNotNull()).select(
        doc.alias("id"), F.explode(_short_windows(text, window_words)).alias("h")
    )
    alone = _by_document(
        short.groupBy("h").agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last").select("id", "h"),
        own,
    ).withColumnRenamed("id", own_id)
    # Both uses of this join read one shuffle of the texts.  A filter on the
    # id would be pushed below one of them and shuffle the texts again.
    texts = docs.join(alone, doc == F.col(own_id), "left")
    candidates = texts.select(
        doc.alias("id"), F.explode(_candidates(doc.isNotNull(), text, F.col(own), window_words)).alias("h")
    )
    first = _by_document(candidates.groupBy("h").agg(F.min("id").alias("id")), returned)
    joined = texts.join(first.withColumnRenamed("id", returned_id), doc == F.col(returned_id), "left")
    kept = _kept_words(doc.isNotNull(), text, F.col(own), F.col(returned), window_words)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], kept.alias(into))
