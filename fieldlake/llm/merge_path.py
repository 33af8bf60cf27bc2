"""Aligns two tokenizations of the same bytes by merging their token end offsets.

See Odeh et al., "Merge Path: Parallel Merging Made Simple", 2012. A merge of two sorted lists is a path
through the grid of their elements, and a binary search finds where it crosses any diagonal of that grid. Evenly
spaced diagonals therefore partition it into independent segments of equal work, regardless of text length or skew.
All segments are then processed in lockstep with vectorized operations, one array element per segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldlake.llm.arrays import lengths_to_bounds

# Number of token end offsets merged per segment.
PIECE_STEPS = 16


class TokenOverlaps(NamedTuple):
    """All pairs of tokens with overlapping byte ranges, in order: the index of each token, and their group id.

    A group ends at each token boundary common to both tokenizations.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal `d`, count how many of the first `d` merged end offsets come from A. Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (is_active := low < high).any():
        middle = (low + high) >> 1
        search_right = a_ends.take(middle, mode="clip") <= b_ends.take(
            diagonals - middle - 1, mode="clip"
        )
        low = np.where(is_active & search_right, middle + 1, low)
        high = np.where(search_right, high, middle)
    return low


def find_overlaps(
    a_bounds: np.ndarray, b_bounds: np.ndarray, segment_steps: int = PIECE_STEPS
) -> TokenOverlaps:
    """Align two ascending arrays of token bounds, which both start at 0 and end at the same byte offset."""
    n_steps = len(a_bounds) + len(b_bounds) - 2
    diagonals = np.arange(0, n_steps, segment_steps)
    a = find_diagonal_crossings(a_bounds[1:], b_bounds[1:], diagonals)
    b = diagonals - a
    prev_end = np.maximum(a_bounds[a], b_bounds[b])
    a_indices = np.empty((segment_steps, len(diagonals)), np.int64)
    is_overlap = np.empty(a_indices.shape, bool)
    is_group_end = np.empty(a_indices.shape, bool)
    for step in range(segment_steps):
        # The last segment may run past the end of the input, where it produces no overlaps.
        a_end = a_bounds.take(a + 1, mode="clip")
        b_end = b_bounds.take(b + 1, mode="clip")
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        a_indices[step], is_overlap[step], is_group_end[step] = (
            a,
            end > prev_end,
            a_end == b_end,
        )
        a = a + advance_a
        b = b + ~advance_a
        prev_end = end
    # Group ids start at 0 in each segment. Offset them by the groups ended earlier, so a group spanning segments has one id.
    group_ids = (
        np.cumsum(is_group_end, axis=0)
        - is_group_end
        + lengths_to_bounds(is_group_end.sum(axis=0))[:-1]
    )
    overlap_steps = np.flatnonzero(is_overlap.T)
    overlap_a_indices = a_indices.T.ravel()[overlap_steps]
    return TokenOverlaps(
        overlap_a_indices,
        overlap_steps - overlap_a_indices,
        group_ids.T.ravel()[overlap_steps],
    )
