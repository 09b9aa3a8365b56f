"""Secrets in texts: credentials by their form, and random strings by how
badly a tokenizer compresses them.

Three patterns find what looks like a credential.  Beyond them, a string of
letters and digits that needs many tokens for its length under a vocabulary
of ordinary text is random, and so a likely key; so is one of letters alone in
mixed case.  Where a longer string, such as a path, passes as a whole, its
stretches are tested too.  Known digests (hex strings of the usual digest
lengths) and identifiers (UUIDs, plain numbers) are left out of that test.  A
null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.byte_ranks import load_encoding
from orderlens.llm.spans import SPAN_LIST_DDL, Span, in_order, redacted, span_array

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SHORTEST_RANDOM = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_MOST_TOKENIZED = 4096

#: Lengths of hex digests: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)

#: Ordinary text has three to five characters a token, random strings under two.
CHARACTERS_PER_TOKEN = 2.0

#: Keys in URL-safe or plain Base64 have few of these characters.
_SEPARATORS = frozenset("+/_-")
_MOST_SEPARATORS = 3
_KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9])(?:{_UUID.pattern}|[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|[0-9]+)(?![A-Za-z0-9])", re.IGNORECASE)
_PART = re.compile(r"[A-Za-z0-9]+")

#: Bytes as character classes, so that long runs are found by a plain search:
#: h hex digit, d other string character, space anything else.
_CLASSES = bytes(
    ord("h") if chr(b) in "0123456789abcdef"
    else ord("d") if b < 128 and re.match(r"[A-Za-z0-9+/_-]", chr(b))
    else ord(" ")
    for b in range(256)
)
_STRINGS = bytes(ord(" ") if c == ord(" ") else ord("s") for c in _CLASSES)


def _is_known(string: str) -> bool:
    """Digests and identifiers, which are random but not secret."""
    if string.isdigit() or _UUID.fullmatch(string):
        return True
    return len(string) in _DIGEST_LENGTHS and bool(_HEX_ONLY.fullmatch(string))


def _is_mixed(string: str) -> bool:
    """Letters with digits, or letters in both cases."""
    if any(c.isdigit() for c in string):
        return any(c.isalpha() for c in string)
    return not string.islower() and not string.isupper()


def _token_ends(string: str, encoding) -> list[int]:
    """Where each token of an ASCII string ends."""
    ends, at = [], 0
    for k in range(0, len(string), _MOST_TOKENIZED):
        for token in encoding.encode_ordinary(string[k:k + _MOST_TOKENIZED]):
            at += len(encoding.decode_single_token_bytes(token))
            ends.append(at)
    return ends


def _random_stretches(string: str, ends: list[int], characters_per_token: float) -> list[tuple[int, int]]:
    """Stretches with many tokens for their length, outside known parts."""
    starts = [0, *ends[:-1]]
    # Separators are tokens of their own and say nothing about the words.
    plain = [string[a] not in _SEPARATORS for a in starts]
    known = bytearray(len(string))
    for m in _KNOWN_PART.finditer(string):
        if _is_known(m[0]):
            known[m.start():m.end()] = b"x" * len(m[0])
    found: list[tuple[int, int]] = []
    first = characters = tokens = separators = 0
    for last, end in enumerate(ends):
        size = end - starts[last]
        characters, tokens = characters + size * plain[last], tokens + plain[last]
        separators += size * (not plain[last])
        while first < last and end - starts[first + 1] >= _SHORTEST_RANDOM:
            size = ends[first] - starts[first]
            characters, tokens = characters - size * plain[first], tokens - plain[first]
            separators -= size * (not plain[first])
            first += 1
        a = starts[first]
        if (
            end - a >= _SHORTEST_RANDOM and separators <= _MOST_SEPARATORS
            and characters < characters_per_token * tokens and _is_mixed(string[a:end])
            and known.find(b"x", a, end) < 0
        ):
            if found and a <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((a, end))
    return found


def _random_spans(string: str, encoding, characters_per_token: float) -> list[tuple[int, int]]:
    """Random stretches of a string: all of it, or parts between separators."""
    if _is_known(string) or not _is_mixed(string):
        return []
    ends = _token_ends(string, encoding)
    if any(c.isdigit() for c in string) and len(string) < characters_per_token * len(ends):
        return [(0, len(string))]
    spans: list[tuple[int, int]] = []
    for a, b in _random_stretches(string, ends, characters_per_token):
        if spans and b <= spans[-1][1]:
            continue
        while a and string[a - 1] not in _SEPARATORS:
            a -= 1
        while b < len(string) and string[b] not in _SEPARATORS:
            b += 1
        touched = [m.span() for m in _PART.finditer(string, a, b)]
        # A word at an end is there because the stretch began or ended in it.
        while len(touched) > 1 and _is_word(string[slice(*touched[0])], encoding, characters_per_token):
            touched.pop(0)
        while len(touched) > 1 and _is_word(string[slice(*touched[-1])], encoding, characters_per_token):
            touched.pop()
        a, b = touched[0][0], touched[-1][1]
        if b - a < _SHORTEST_RANDOM:
            continue
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans


def _is_word(part: str, encoding, characters_per_token: float) -> bool:
    return len(part) < _SHORTEST_RANDOM and len(part) >= characters_per_token * len(encoding.encode_ordinary(part))


def find_in(text: str, encoding, characters_per_token: float = CHARACTERS_PER_TOKEN) -> list[Span]:
    """Spans of one text, by start and kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    data = text.encode()
    if b"h" * 16 in data.translate(_CLASSES):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if b"s" * 20 in data.translate(_STRINGS):
        found += [
            ("random", m.start() + a, m.start() + b) for m in _CANDIDATE.finditer(text)
            for a, b in _random_spans(m[0], encoding, characters_per_token)
        ]
    return in_order(found, KINDS) if found else found


def find_secrets(
    text: Column | str, vocabulary_path: str, characters_per_token: float = CHARACTERS_PER_TOKEN
) -> Column:
    """Spans of secrets in a text column, of the kinds in ``KINDS``."""

    @F.arrow_udf(SPAN_LIST_DDL)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(vocabulary_path)
        for texts in batches:
            yield span_array([
                find_in(t.as_py() or "", encoding, characters_per_token) for t in texts
            ])

    return find(text)


def redact_secrets(
    docs: DataFrame, vocabulary_path: str, text_column: str = "text",
    characters_per_token: float = CHARACTERS_PER_TOKEN,
) -> DataFrame:
    """The rows with every secret in the text column replaced by its kind in
    brackets.  Rows, columns and null texts stay as they are."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(vocabulary_path)
        for texts in batches:
            yield pa.array([
                None if text is None
                else redacted(text, find_in(text, encoding, characters_per_token))
                for text in texts.to_pylist()
            ], pa.string())

    return docs.withColumn(text_column, redact(F.col(text_column)))
