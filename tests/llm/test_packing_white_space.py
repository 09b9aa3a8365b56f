"""Token ids of texts with very long white space, which equal the library's."""

from __future__ import annotations

from tokenizers import Tokenizer

from orderlens.llm.byte_ranks import load_encoding
from orderlens.llm.packing import _ids
from orderlens.llm.tokenizer_files import BYTE_VOCABULARY, tokenizer_file


def test_long_white_space_has_the_ids_of_the_library():
    path = tokenizer_file(BYTE_VOCABULARY)
    library, encoding = Tokenizer.from_file(path), load_encoding(path)
    for space in (" " * 2_000_000, "\n" * 2_000_000, "\t \u00a0" * 40_000):
        for text in (space, f"one{space}two", f"{space}.", f"a {space}<|endoftext|>{space}\nb", "no space <|endoftext|>"):
            want = library.encode(text, add_special_tokens=False).ids
            assert _ids(text, encoding).tolist() == [*want, 0]
