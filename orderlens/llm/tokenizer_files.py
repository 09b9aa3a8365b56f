"""Where the vocabulary files of public tokenizers lie.

The folder is an argument everywhere.  It defaults to the environment
variable ``TOKENIZER_DIR`` and must be readable under the same path on the
driver and on every executor.
"""

from __future__ import annotations

import os

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies, mapped back to the byte: printable Latin-1 characters stand
    for themselves, the other bytes for code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    symbols = {chr(byte): byte for byte in printable}
    return symbols | {chr(256 + k): byte for k, byte in enumerate(hidden)}
