"""Byte-pair encoding and decoding of whole texts.

The encoder never replays merges.  Tokens are laid over a word from left to
right.  An Aho-Corasick automaton over the vocabulary gives the longest match
at each border, and it is shortened until its neighbour and it could stand
side by side after ordinary merging; where no token fits, the last one is
taken back and shortened.  The one sequence whose
neighbours are all compatible is the result of merging, and the time is
linear in the word.  Decoding copies token strings out of one byte table by
their offsets.

Supported are vocabularies of the word-end kind: text is normalised to NFC
and lower case, white space only separates words, and the last symbol of a
word carries an end mark.  A decoded text is the token strings joined by one
space, as the vocabulary defines no other decoder.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.tokenizer_files import byte_symbols

#: Stands for the end mark inside the encoder, so that it is one character.
_END = "\ue000"
#: White space beyond ASCII.
_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_NEVER = 1 << 62
#: Chunks whose ids are remembered per Python worker, and half as many words
#: (about 150 MB together).
_REMEMBERED = 250_000
#: Texts are encoded in groups of about so many characters, which bounds memory.
_GROUP_CHARACTERS = 1 << 22
_DECODED_AT_ONCE = 1 << 18


class Remembered:
    """Packed ids of strings, computed on demand.  Of the strings seen, the
    last ``most`` to twice as many are kept."""

    def __init__(self, encode, most: int):
        self._encode, self._most = encode, most
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        ids = self._young.get(text)
        if ids is None:
            ids = self._old.get(text)
            if ids is None:
                ids = self._encode(text)
            if len(text) <= 64:
                if len(self._young) >= self._most:
                    self._old, self._young = self._young, {}
                self._young[text] = ids
        return ids


class WordBpe:
    """Encoder and decoder of one word-end vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        inner = {
            token: token[: -len(mark)] + _END if token.endswith(mark) else token
            for token in model["vocab"]
        }
        self._ids = {inner[token]: k for token, k in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
        ) if self._special else None
        self._word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._to_symbol = {byte: symbol for symbol, byte in byte_symbols().items()}
        self._load_merges(model["merges"], inner)
        self._automaton = ahocorasick.Automaton()
        for token in self._ids:
            self._automaton.add_word(token, (token, len(token)))
        self._longest = max(map(len, self._ids))
        self._automaton.make_automaton()
        #: The next shorter token that a token begins with; empty if none.
        self._shorter = {
            token: next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in self._ids), "")
            for token in self._ids
        }
        self._load_offsets(model["vocab"] | self._special)
        self._words = Remembered(self._encode_word, _REMEMBERED // 2)
        self._chunks = Remembered(self._encode_chunk, _REMEMBERED)

    def _load_merges(self, merges: list, inner: dict[str, str]) -> None:
        """Rank of each mergeable pair, and for each token its outer symbols
        with the rank at which each is swallowed by a longer one."""
        self._merge_rank: dict[tuple[str, str], int] = {}
        parts: dict[str, tuple[int, str, str]] = {}
        for rank, pair in enumerate(merges):
            left, right = (inner[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self._merge_rank[left, right] = rank
            parts.setdefault(left + right, (rank, left, right))

        def edge(token: str, side: int) -> list[tuple[str, int]]:
            chain, until = [], _NEVER
            while True:
                chain.append((token, until))
                if token not in parts:
                    return chain[::-1]
                until, token = parts[token][0], parts[token][side]

        self._left_edge = lru_cache(1 << 16)(lambda token: edge(token, 1))
        self._right_edge = lru_cache(1 << 16)(lambda token: edge(token, 2))
        self._compatible = lru_cache(1 << 18)(self._stand_side_by_side)

    def _stand_side_by_side(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two tokens alone.

        While merges run by rank, the border is touched by ever longer
        symbols.  It falls if a merge across it comes before either of the
        two symbols is swallowed on its own side.  At equal rank the leftmost
        merge comes first.
        """
        lefts, rights = self._right_edge(left), self._left_edge(right)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            across = self._merge_rank.get((a, b), _NEVER)
            if across < a_until and across <= b_until and across != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of one word."""
        # Visible ASCII characters are their own symbols.
        plain = word.isascii() and word.isprintable()
        text = (word if plain else "".join([self._to_symbol[byte] for byte in word.encode()])) + _END
        ids, shorter, compatible = self._ids, self._shorter, self._compatible
        size = len(text)

        # Many words are done by the automaton's own sequence of matches.
        laid, covered = [], 0
        for _, (token, length) in self._automaton.iter_long(text):
            if laid and not compatible(laid[-1], token):
                break
            laid.append(token)
            covered += length
        if covered == size:
            return struct.pack(f"<{len(laid)}I", *[ids[token] for token in laid])

        # For the others every token at a border is tried, the longest first.
        # The end mark belongs to the last symbol: no border before it.
        laid, borders, dead = [], [0], {size - 1}
        token = self._longest_at(text, 0)
        while True:
            start = borders[-1]
            while token and (start + len(token) in dead or laid and not compatible(laid[-1], token)):
                token = shorter[token]
            if not token:
                dead.add(start)
                borders.pop()
                token = shorter[laid.pop()]
                continue
            laid.append(token)
            borders.append(start + len(token))
            if borders[-1] == size:
                return struct.pack(f"<{len(laid)}I", *[ids[token] for token in laid])
            token = self._longest_at(text, borders[-1])

    def _longest_at(self, text: str, start: int) -> str:
        """The longest token that starts at a border; empty if none does."""
        token = text[start:start + self._longest]
        token = token[:self._automaton.longest_prefix(token)]
        while token and token not in self._ids:
            token = token[:-1]
        return token

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of text without white space."""
        return b"".join(map(self._words, self._word_pattern.findall(chunk)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found: list[bytes] = []
        group, room = [], _GROUP_CHARACTERS
        for text in texts:
            group.append(text)
            room -= len(text)
            if room <= 0:
                found += self._encode_group(group)
                group, room = [], _GROUP_CHARACTERS
        return found + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        """Each different chunk of the texts is looked up once."""
        marked = {
            k: self._encode_marked(text)
            for k, text in enumerate(texts)
            if "<|" in text and self._special_pattern and self._special_pattern.search(text)
        }
        plain = pa.array(["" if k in marked else _normal(t) for k, t in enumerate(texts)], pa.string())
        chunks = pc.ascii_split_whitespace(plain)
        coded = chunks.flatten().dictionary_encode()
        packed = [self._chunks(chunk) for chunk in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        order = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[order]
        ids = _gather(
            np.frombuffer(b"".join(packed), dtype="<u4"), (np.cumsum(sizes) - sizes)[order], lengths
        )
        ends = np.concatenate([[0], np.cumsum(lengths)])[chunks.offsets.to_numpy()]
        return [
            marked[k] if k in marked else ids[a:b].tobytes()
            for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))
        ]

    def _encode_marked(self, text: str) -> bytes:
        """Ids of a text that holds the strings of special tokens."""
        return b"".join(
            struct.pack("<I", self._special[part]) if part in self._special
            else self.encode([part])[0]
            for part in self._special_pattern.split(text)
        )

    def _load_offsets(self, vocab: dict[str, int]) -> None:
        tokens = [b""] * (max(vocab.values()) + 1)
        for token, k in vocab.items():
            tokens[k] = token.encode() + b" "
        self._table = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, packed: bytes) -> bytes:
        """UTF-8 text of packed ids."""
        ids = np.frombuffer(packed, dtype="<u4").astype(np.int64)
        found = []
        for k in range(0, len(ids), _DECODED_AT_ONCE):
            part = ids[k:k + _DECODED_AT_ONCE]
            starts = self._offsets[part]
            found.append(_gather(self._table, starts, self._offsets[part + 1] - starts).tobytes())
        return b"".join(found)[:-1]


def _normal(text: str) -> str:
    """NFC and lower case; white space is left to ASCII characters."""
    # Characters are lowered one by one: no final sigma.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return text if text.isascii() else _SPACES.sub(" ", text)


def _gather(table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of a table that begin at ``starts``, one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    shift += np.arange(len(shift))
    return table[shift]


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, built once per Python worker."""
    return WordBpe(path)


def encode_text(text: Column | str, vocabulary_path: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit
    integers (``BINARY``).  A null text counts as empty and has no ids."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_word_bpe(vocabulary_path)
        for texts in batches:
            yield pa.array(bpe.encode([t or "" for t in texts.to_pylist()]), pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, vocabulary_path: str) -> Column:
    """Text of a column of packed ids.  Null ids count as none."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_word_bpe(vocabulary_path)
        for packed in batches:
            yield pa.array([bpe.decode(p.as_py() or b"") for p in packed], pa.binary()).cast(pa.string())

    return decode(ids)


def round_trip(text: Column | str, vocabulary_path: str) -> Column:
    """``ids`` and the text ``decoded`` from them, with one encoder in memory."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_word_bpe(vocabulary_path)
        for texts in batches:
            ids = bpe.encode([t or "" for t in texts.to_pylist()])
            decoded = pa.array(map(bpe.decode, ids), pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "decoded"])

    return both(text)
