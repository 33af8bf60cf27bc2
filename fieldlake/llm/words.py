"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from fieldlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    mix64,
    iter_slices,
)

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and replace word delimiters with spaces.
WHITE_SPACE_FOLDING = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
ALPHANUMERIC_FOLDING = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def find_word_spans(
    normalized: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes. Spans never cross text boundaries."""
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_words(normalized: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the hash of each word found by `find_word_spans`. Each distinct word is hashed only once."""
    words = binary_array(
        normalized.translate(None, b" "), lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[words.indices.to_numpy()]


def tokenize_and_hash(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and the offsets that delimit each text in it."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for chunk in iter_slices(texts):
        data, bounds = flatten_bytes(chunk)
        normalized = data.tobytes().translate(translation_table)
        starts, ends = find_word_spans(normalized, bounds)
        hashes.append(hash_words(normalized, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), lengths_to_bounds(np.concatenate(counts))


def iter_ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_n`, yield the rolling hashes of the n-grams ending at each word.

    The hashes at the first n - 1 positions of each text are invalid, and callers must exclude them.
    """
    ngram_hashes = word_hashes
    yield ngram_hashes
    for _ in range(max_n - 1):
        ngram_hashes = mix64(
            np.roll(ngram_hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + word_hashes
        )
        yield ngram_hashes
