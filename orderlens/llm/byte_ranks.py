"""A byte-level vocabulary file as a ``tiktoken`` encoding."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

from orderlens.llm.tokenizer_files import byte_symbols

#: How byte-level vocabularies of this family cut text before merging.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary whose ids are merge ranks, with its
    special tokens; built once per Python worker."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(symbols[c] for c in token): k
        for token, k in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(
        "bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
