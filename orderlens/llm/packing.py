"""Packing of tokenized documents into training sequences of several lengths.

Context sizes are tiers: the longest, and its halves down to the shortest.
A document's full windows of the longest size are sequences of their own.
What is left is routed to the smallest tier that holds it, and each tier is
packed for itself: a piece goes into the open window of its tier that it fills
best.  A window that is nearly full is completed from the waiting pieces of
shorter tiers, cut where the gap ends.  At the end of a partition the open
windows are poured together, so at most one window a partition is padded.
Finished sequences form steps of equal token count, each from a single tier.

Every partition packs its own rows in one pass over bounded buffers: no text
or token crosses the network, and a hot source or a very long document only
adds windows to its partition.  Sequence ids are unique over all partitions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.llm.byte_ranks import load_encoding

SEQUENCE_TOKENS = 1024
SHORTEST_TIER = 128
STEP_TOKENS = 65_536
_END_OF_DOCUMENT = 0
#: Open windows of one tier before the fullest is completed.
_OPEN_WINDOWS = 64

#: White space from this length on is one piece of its own, cut out before the
#: library splits the text: its pattern search fails on a million characters.
_LONG = 100_000
_LONG_SPACE = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{_LONG},}}")

_COLUMNS = (
    "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
    "sequence_tokens", "step_id",
)


@dataclass
class Piece:
    """A stretch of the ids of the document called ``doc``."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc, self.start + length, self.ids[length:], self.doc_tokens),
        )


@dataclass
class Window:
    """An open sequence."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


class TierPacker:
    """Packs the pieces of one partition; ``finished`` holds complete windows
    with their size until they are taken."""

    def __init__(self, longest: int = SEQUENCE_TOKENS, shortest: int = SHORTEST_TIER):
        if longest & (longest - 1) or shortest & (shortest - 1) or not 0 < shortest <= longest:
            raise ValueError("tier sizes must be powers of two, the shortest first")
        self._longest, self._shortest = longest, shortest
        self._open: dict[int, list[Window]] = {}
        size = shortest
        while size <= longest:
            self._open[size] = []
            size *= 2
        self.finished: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self._longest:
            window, piece = piece.cut(self._longest)
            self.finished.append((self._longest, [window]))
        if not len(piece.ids):
            return
        tier = max(self._shortest, 1 << (len(piece.ids) - 1).bit_length())
        windows = self._open[tier]
        fitting = [w for w in windows if w.room >= len(piece.ids)]
        if fitting:
            window = min(fitting, key=lambda w: w.room)
            window.add(piece)
        else:
            window = Window(tier)
            window.add(piece)
            windows.append(window)
        if not window.room:
            self._finish(tier, window)
        elif len(windows) > _OPEN_WINDOWS:
            self._fill(tier, min(windows, key=lambda w: w.room))

    def _finish(self, tier: int, window: Window) -> None:
        self._open[tier] = [w for w in self._open[tier] if w is not window]
        self.finished.append((tier, window.pieces))

    def _fill(self, tier: int, window: Window) -> None:
        """Completes a window from the emptiest one of a shorter tier, or of
        its own where shorter tiers are empty."""
        while window.room:
            for size in sorted(self._open):
                others = [w for w in self._open[size] if w is not window]
                if others:
                    break
            giver = max(others, key=lambda w: w.room)
            piece = giver.pieces.pop()
            giver.room += len(piece.ids)
            if len(piece.ids) > window.room:
                piece, rest = piece.cut(window.room)
                giver.add(rest)
            window.add(piece)
            if not giver.pieces:
                self._open[size] = [w for w in self._open[size] if w is not giver]
        self._finish(tier, window)

    def close(self) -> None:
        """Pours what is still open into windows of the longest size, and the
        remainder into one window."""
        rest = [p for size in sorted(self._open, reverse=True) for w in self._open[size] for p in w.pieces]
        self._open = {size: [] for size in self._open}
        window = Window(self._longest)
        for piece in rest:
            while len(piece.ids) > window.room:
                head, piece = piece.cut(window.room)
                if len(head.ids):
                    window.add(head)
                self.finished.append((self._longest, window.pieces))
                window = Window(self._longest)
            window.add(piece)
        if window.pieces:
            used = self._longest - window.room
            self.finished.append((1 << (used - 1).bit_length(), window.pieces))


def _ordinary_ids(text: str, encoding) -> list[int]:
    """Ids of a text without special tokens."""
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) >= _LONG else ():
        # The last character goes with the word that follows.
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at:space.start()])
        ids += encoding._encode_single_piece(text[space.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def _ids(text: str, encoding) -> np.ndarray:
    """Ids of a text, where the strings of special tokens are these tokens,
    then the end of the document."""
    special = [s for s in encoding.special_tokens_set if s in text]
    ids: list[int] = []
    for part in re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]:
        ids += [encoding.encode_single_token(part)] if part in special else _ordinary_ids(part, encoding)
    return np.append(np.asarray(ids, dtype="<u4"), np.uint32(_END_OF_DOCUMENT))


def pack_documents(
    docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
    longest: int = SEQUENCE_TOKENS, shortest: int = SHORTEST_TIER, step_tokens: int = STEP_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: the document id, ``start`` (ids before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens`` (the end token included), ``sequence_id``,
    ``offset`` in the sequence, ``sequence_tokens`` (its padded size),
    ``step_id``, and ``ids`` (packed little-endian unsigned 32-bit integers)
    if asked for.  A null text counts as empty: its only id is the end token.
    Repeated rows are documents of their own; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType
    schema = StructType([StructField(id_column, id_type)] + [StructField(c, LongType()) for c in _COLUMNS])
    if with_ids:
        schema = schema.add("ids", "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary_path)
        packer = TierPacker(longest, shortest)
        first = TaskContext.get().partitionId() << 33
        made = 0
        per_tier: dict[int, int] = {}
        arrow: pa.Schema | None = None

        def rows() -> pa.RecordBatch:
            nonlocal made
            out: list[tuple] = []
            for tier, pieces in packer.finished:
                k = per_tier.get(tier, 0)
                per_tier[tier] = k + 1
                step = first + ((k * tier // step_tokens) << 11) + tier.bit_length()
                offset = 0
                for p in pieces:
                    data = p.ids.tobytes()
                    out.append((
                        p.doc, p.start, len(p.ids), zlib.crc32(data), p.doc_tokens,
                        first + made, offset, tier, step, data,
                    )[: len(schema)])
                    offset += len(p.ids)
                made += 1
            packer.finished.clear()
            columns = list(zip(*out)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

        for batch in batches:
            if arrow is None:
                kinds = [batch.schema.field(0).type] + [pa.int64()] * len(_COLUMNS)
                arrow = pa.schema(list(zip(schema.names, kinds + [pa.binary()] * with_ids)))
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = _ids(text.as_py() or "", encoding)
                packer.add(Piece(name.as_py(), 0, ids, len(ids)))
                if len(packer.finished) >= 4096:
                    yield rows()
        if arrow is not None:
            packer.close()
            yield rows()

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, schema)
