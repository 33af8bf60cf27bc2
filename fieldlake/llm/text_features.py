"""Text composition and repetition features that apply to any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from fieldlake.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    row_maxima,
    row_sums,
    row_value_counts,
)
from fieldlake.llm.words import (
    WHITE_SPACE_FOLDING,
    hash_words,
    iter_ngram_hashes,
    find_word_spans,
)

_PUNCTUATION = b".,;:!?'\"()-"

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION,
    "symbol_share": string.punctuation.encode().translate(None, _PUNCTUATION),
    "space_share": string.whitespace.encode(),
    "letter_share": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_words_per_line",
    "mean_word_bytes",
    "word_bytes_spread",
    "log_longest_word",
    "short_word_share",
    "full_stop_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_phrase_share",
)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 5


def _row_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return row_sums(values, bounds) / np.maximum(np.diff(bounds), 1)


def _byte_class_mask(text: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in byte_class for byte in range(256))), np.uint8
    )


def _repetition_features(
    word_hashes: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.diff(bounds)
    positions = concat_ranges(0, np.diff(bounds))
    _, bigrams, *_, phrases = iter_ngram_hashes(word_hashes, _PHRASE_WORDS)
    _, counts, distinct_bounds = row_value_counts(word_hashes, bounds)

    def count_distinct(ngrams: np.ndarray, n: int) -> np.ndarray:
        # No complete n-gram ends at a text's first n - 1 words, so use their positions as distinct placeholders.
        return np.diff(
            row_value_counts(
                np.where(positions >= n - 1, ngrams, positions.astype(np.uint64)),
                bounds,
            )[2]
        )

    feature_counts = {
        "distinct_word_share": np.diff(distinct_bounds),
        "top_word_share": row_maxima(counts, distinct_bounds),
        "distinct_pair_share": count_distinct(bigrams, 2),
        "distinct_phrase_share": count_distinct(phrases, _PHRASE_WORDS),
    }
    return {
        name: count / np.maximum(n_words, 1) for name, count in feature_counts.items()
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. All features are 0 for an empty text."""
    data, bounds = flatten_bytes(texts)
    raw = data.tobytes()
    normalized = raw.translate(WHITE_SPACE_FOLDING)
    starts, ends = find_word_spans(normalized, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    lengths = ends - starts
    n_words = np.diff(word_bounds)
    mean_length = _row_means(lengths, word_bounds)
    features = {
        **{
            name: _row_means(_byte_class_mask(raw, byte_class), bounds)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(
            n_words / (row_sums(data == ord("\n"), bounds) + 1)
        ),
        "mean_word_bytes": mean_length,
        "word_bytes_spread": np.sqrt(
            np.maximum(_row_means(lengths**2, word_bounds) - mean_length**2, 0)
        ),
        "log_longest_word": np.log1p(row_maxima(lengths, word_bounds)),
        "short_word_share": _row_means(lengths <= _SHORT_WORD_BYTES, word_bounds),
        "full_stop_share": _row_means(data[ends - 1] == ord("."), word_bounds),
        **_repetition_features(hash_words(normalized, starts, ends), word_bounds),
    }
    return np.column_stack([features[name] for name in FEATURES])
