"""Spans of text found by scanners: ``kind:start:end`` in code points, with
an exclusive end."""

from __future__ import annotations

import pyarrow as pa

#: Arrow type of a list of spans, and the same as a Spark type.
SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPAN_LIST_DDL = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]


def span_array(spans_of_texts: list[list[Span]]) -> pa.Array:
    return pa.array(
        [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in spans_of_texts],
        SPAN_LIST,
    )


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Sorted by start, then by the order of the kinds."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def spans_as_text(spans: str) -> str:
    """SQL that joins a column of spans as ``kind:start:end`` with commas."""
    return (
        f"array_join(transform({spans}, "
        "s -> concat_ws(':', s.kind, cast(s.start as string), cast(s.end as string))), ',')"
    )


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every covered stretch replaced by the kind that begins
    it, in brackets; overlapping spans are replaced together."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
