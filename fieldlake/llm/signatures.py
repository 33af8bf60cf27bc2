"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys for near-duplicate detection.

See Li and König, "b-Bit Minwise Hashing", 2010, and Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012. Signatures are compared by Hamming distance, the number of positions that differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from fieldlake.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    mix64,
    row_value_counts,
)
from fieldlake.llm.words import (
    WHITE_SPACE_FOLDING,
    tokenize_and_hash,
    iter_ngram_hashes,
)

# Sized so that the shingles-by-hashes matrix for one batch fits in the CPU cache.
_SHINGLES_PER_STEP = 512


def _seeded_random(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and runs."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        + np.uint64(seed)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. A signature keeps `bits` bits of each of `hashes` MinHash values. A pair exactly at the
    threshold exceeds `max_distance` with probability `miss_rate`; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 8
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1"
            )
        if (
            not 1 <= self.bits <= 8
            or self.hashes % 8
            or not 0 <= self.chunk_errors < self.hashes // self.chunks
        ):
            raise ValueError(
                "Keep 1 to 8 bits of a multiple of 8 hashes, with more places than errors in each chunk"
            )

    @property
    def max_distance(self) -> int:
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        n = self.hashes
        pmf = (
            comb(n, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (n - distance)
            for distance in range(n + 1)
        )
        return sum(1 - cdf > self.miss_rate for cdf in accumulate(pmf))

    @property
    def chunks(self) -> int:
        """The number of chunks per signature.

        By the pigeonhole principle, `max_distance` mismatches leave at least one chunk with at most `chunk_errors`.
        """
        return self.max_distance // (self.chunk_errors + 1) + 1

    def error_patterns(self) -> list[tuple[int, ...]]:
        """Return the positions that must match for each chunk and each choice of `chunk_errors` ignored positions."""
        chunks = np.array_split(np.arange(self.hashes), self.chunks)
        return [
            positions
            for chunk in chunks
            for positions in combinations(
                chunk.tolist(), len(chunk) - self.chunk_errors
            )
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the bounds of each set.

        A text with fewer than `shingle_words` words is treated as a single shingle.
        """
        word_hashes, bounds = tokenize_and_hash(texts, WHITE_SPACE_FOLDING)
        n_words = np.diff(bounds)
        widths = np.clip(n_words, 1, self.shingle_words)
        width_per_word = np.repeat(widths, n_words)
        shingles = np.empty_like(word_hashes)
        for n, ngrams in enumerate(
            iter_ngram_hashes(word_hashes, self.shingle_words), 1
        ):
            np.copyto(shingles, ngrams, where=width_per_word == n)
        distinct, _, set_bounds = row_value_counts(
            shingles[concat_ranges(1, n_words) >= width_per_word],
            lengths_to_bounds(n_words - widths + 1),
        )
        return distinct, set_bounds

    def sign(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the b-bit MinHash signature of each shingle set as a row of `hashes` bytes."""
        multipliers = _seeded_random(self.hashes, seed=1).astype(np.uint32) | 1
        values = shingles.astype(np.uint32)[:, None] | 1
        minhashes = np.full((len(bounds) - 1, self.hashes), 2**32 - 1, np.uint32)
        products = np.empty((_SHINGLES_PER_STEP, self.hashes), np.uint32)
        for signature, (start, end) in zip(minhashes, pairwise(bounds.tolist())):
            for batch_start in range(start, end, _SHINGLES_PER_STEP):
                batch = values[batch_start : min(batch_start + _SHINGLES_PER_STEP, end)]
                np.minimum(
                    signature,
                    np.multiply(batch, multipliers, out=products[: len(batch)]).min(
                        axis=0
                    ),
                    out=signature,
                )
        return (mix64(minhashes.astype(np.uint64)) >> (64 - self.bits)).astype(np.uint8)

    def signature_matrix(self, column: pa.ChunkedArray) -> np.ndarray:
        """Convert a binary column of signatures back to the matrix format returned by `sign`."""
        return flatten_bytes(column)[0].reshape(-1, self.hashes)

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one key per signature and error pattern. Signatures within `max_distance` always share a key."""
        lookup_table = _seeded_random(256 * self.hashes, seed=2).reshape(
            self.hashes, 256
        )
        position_hashes = np.take_along_axis(lookup_table, signatures.T, axis=1)
        return np.column_stack(
            [
                position_hashes[list(positions)].sum(axis=0)
                for positions in self.error_patterns()
            ]
        )

    def reaches(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity is at least the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def signature_distances(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between each pair of signatures indexed by `left` and `right`."""
    return np.bitwise_count(
        (signatures[left] != signatures[right]).view(np.uint64)
    ).sum(axis=1)
