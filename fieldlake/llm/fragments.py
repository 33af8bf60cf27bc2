"""Splits texts into word-sized fragments that a byte-level BPE tokenizer encodes independently.

Words repeat often, so tokenizing each distinct fragment once saves most of the work. Texts are split
only at match boundaries of `SPLIT_PATTERN`, so splitting never changes the tokenization.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from fieldlake.llm.arrays import binary_array, lengths_to_bounds, flatten_bytes

Result = TypeVar("Result")

# A tokenizer-specific function with the same contract as `safe_cuts`.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]

# The pre-tokenization regex of GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache size limit. The newest half of the entries is evicted when it is exceeded.
MEMO_BYTES = 2**23

# Maximum fragments per tokenizer library call. Larger batches are slower and use more memory.
_FRAGMENTS_PER_CALL = 256

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _NOT_ASCII, _WHITE_SPACE = range(5)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _NOT_ASCII
    if 0x20 < byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
    return _WHITE_SPACE if byte in b" \t\n\r" else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets where splitting preserves tokenization; offset `i` precedes byte `i`.

    Splits are safe at the start of whitespace, and where ASCII punctuation follows an ASCII letter or digit.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (after == _WHITE_SPACE) & (before != _WHITE_SPACE) & (before != _OTHER)
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (before == _NOT_ASCII)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[1:-1] |= (after == _PUNCTUATION) & (before == _ALPHANUMERIC)
    return is_boundary


def split_fragments(
    texts: pa.Array, find_boundaries: BoundaryFinder = safe_cuts
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 fragments of all texts in order, and each text's offsets into that array."""
    data, bounds = flatten_bytes(texts)
    is_boundary = find_boundaries(data)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets), np.searchsorted(offsets, bounds)


class FragmentCache(Generic[Result]):
    """Applies `compute` to text fragments and caches the results, up to `MEMO_BYTES`."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[Result]],
        result_type: pa.DataType,
        find_boundaries: BoundaryFinder = safe_cuts,
    ) -> None:
        self._compute = compute
        self._cuts = find_boundaries
        self._known = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every fragment in order, and each text's offsets into that array."""
        # Evict the newest entries, since the most frequent fragments tend to be seen first.
        while (
            len(self._known) and self._known.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            self._known, self._results = (
                values[: len(values) // 2] for values in (self._known, self._results)
            )
        (fragments, bounds), n_cached = split_fragments(texts, self._cuts), len(
            self._known
        )
        encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        cache_misses = (
            encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.array(list(self._compute(cache_misses)), self._results.type)
        self._known, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, results]
        )
        return self._results.take(encoded.indices[n_cached:]), bounds


class FragmentEncoder:
    """Tokenizes Arrow arrays with a library's `encode_text`, caching the result for each distinct fragment."""

    def __init__(
        self, encode_text: Callable[[str], Iterable[int]], token_lengths: np.ndarray
    ) -> None:
        self._encode_text = encode_text
        self._token_lengths = token_lengths
        self._memo = FragmentCache(self._encode_fragments, pa.binary())

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Return each fragment's token ids as bytes, batching fragments where concatenation preserves tokenization."""
        joined = b"".join(fragments)
        bounds = lengths_to_bounds([*map(len, fragments)])
        forced_splits = bounds[~safe_cuts(np.frombuffer(joined, np.uint8))[bounds]]
        batch_ranges = pairwise(
            np.union1d(forced_splits, bounds[::_FRAGMENTS_PER_CALL]).tolist()
        )
        encodings = (
            self._encode_text(joined[start:end].decode()) for start, end in batch_ranges
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        packed = ids.tobytes()
        offsets = (
            np.searchsorted(lengths_to_bounds(self._token_lengths[ids]), bounds)
            * ids.itemsize
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into that array."""
        encoded, fragment_bounds = self._memo(texts)
        packed, byte_bounds = flatten_bytes(encoded)
        ids = packed.view(np.int32)
        return ids, byte_bounds[fragment_bounds] // ids.itemsize
