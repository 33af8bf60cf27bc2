"""Vocabulary file loading and the byte-to-Unicode mapping for byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

# Printable bytes map to themselves. All other bytes map to consecutive code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]

_BYTE_TO_CHAR = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def bytes_to_token_string(token: bytes) -> str:
    """Convert token bytes to the tokenizers library's string format: one printable character per byte."""
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def token_string_to_bytes(token: str) -> bytes:
    """Convert a token string back to bytes. Inverse of `bytes_to_token_string`."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file with one base64-encoded token and its rank per line. The rank is also the token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot encode every text"
        )
    return ranks
