"""An array-backed Aho-Corasick automaton over word ids that matches every sliding window of many word sequences.

See Aho and Corasick, "Efficient String Matching", 1975. The states are the n-grams of up to `window` words in the
sequences. A plain trie would store ten states per word. Here states are implicit, each identified by its depth and
the end position of its n-gram's first occurrence. Nearly every edge then leads to the next position, and nearly every
failure link to the same position at depth - 1. Only the exceptions are stored, at about 35 bytes per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fieldlake.llm.arrays import concat_ranges

# Sentinel id for sequence separators and out-of-vocabulary words.
NO_WORD = -1

_INT64_MAX = np.iinfo(np.int64).max
MAX_WINDOW = 254


def add_separators(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Insert `NO_WORD` at every row boundary of a flat array of word ids, including both ends."""
    return np.insert(words, bounds, NO_WORD)


class Matches(NamedTuple):
    """Matches in a word stream: the position of the last word, the length in words, and the pattern id."""

    end: np.ndarray
    length: np.ndarray
    pattern: np.ndarray


class Automaton(NamedTuple):
    """A matcher whose patterns are each sequence's n-grams of `window` words, or the whole sequence if shorter.

    Attributes:
        words: the concatenated sequences, as returned by `add_separators`.
        first_places: the target position of the root edge for each word id.
        edges, targets: the remaining edges that do not lead to the next position, as sorted (state, word) keys.
        least_depth, fallback: per position, the minimum state depth and that state's failure link position.
        least_output: per position, the length of the shortest pattern that ends there.
        patterns, owners: the sorted state ids of the patterns, with one entry per sequence containing the pattern.
    """

    window: int
    words: np.ndarray
    first_places: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    least_depth: np.ndarray
    fallback: np.ndarray
    least_output: np.ndarray
    patterns: np.ndarray
    owners: np.ndarray

    def find(self, stream: np.ndarray) -> Matches:
        """Find all pattern matches in `stream`, including overlapping ones."""
        pos, depth = self._states(stream)
        end = np.arange(len(stream))
        matches = [np.zeros((3, 0), np.int64)]
        while (has_output := depth >= self.least_output[pos]).any():
            end = end[has_output]
            pos = pos[has_output]
            depth = depth[has_output]
            state = pos * (self.window + 1) + depth
            matches.append(
                np.stack([end, depth, state])[
                    :, self.patterns[self.patterns.searchsorted(state)] == state
                ]
            )
            pos, depth = self._fail(pos, depth)
        return Matches(*np.concatenate(matches, axis=1))

    def owners_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the sequences containing each pattern, and the count per pattern."""
        start, end = (
            self.patterns.searchsorted(patterns, side) for side in ("left", "right")
        )
        return self.owners[concat_ranges(start, end - start)], end - start

    def _fail(
        self, pos: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.where(depth == self.least_depth[pos], self.fallback[pos], pos),
            depth - 1,
        )

    def _step(
        self, pos: np.ndarray, depth: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane's state by one word, following failure links until an edge matches."""
        in_vocab = word != NO_WORD
        next_pos = self.first_places[word]
        next_depth = in_vocab.astype(np.int64)
        lanes = np.flatnonzero(in_vocab & (depth > 0))
        pos, depth = pos[lanes], depth[lanes]
        while len(lanes):
            edge_key = (pos * (self.window + 1) + depth) * len(
                self.first_places
            ) + word[lanes]
            edge_idx = self.edges.searchsorted(edge_key)
            has_implicit_edge = (self.words[pos + 1] == word[lanes]) & (
                depth < self.window
            )
            target = np.where(
                self.edges[edge_idx] == edge_key,
                self.targets[edge_idx],
                (pos + 1) * has_implicit_edge,
            )
            matched = target > 0
            failed = (target == 0) & (depth > 1)
            next_pos[lanes[matched]], next_depth[lanes[matched]] = (
                target[matched],
                depth[matched] + 1,
            )
            lanes, (pos, depth) = lanes[failed], self._fail(pos[failed], depth[failed])
        return next_pos, next_depth

    def _states(self, stream: np.ndarray) -> np.ndarray:
        """Return the state (position and depth) after each word.

        A state depends only on the last `window` words, so the stream is split into lanes that are processed
        in lockstep. Each lane overlaps the previous one by `window` words.
        """
        lane_length = 8 * self.window
        padded = np.pad(
            stream,
            (self.window, lane_length - len(stream) % lane_length),
            constant_values=NO_WORD,
        )
        columns = np.ascontiguousarray(
            sliding_window_view(padded, self.window + lane_length)[::lane_length].T
        )
        states = np.zeros((2, *columns.shape), np.int64)
        for i in range(1, len(columns)):
            states[:, i] = self._step(*states[:, i - 1], columns[i])
        return states[:, self.window :].swapaxes(1, 2).reshape(2, -1)[:, : len(stream)]


def build_automaton(ids: np.ndarray, bounds: np.ndarray, window: int) -> Automaton:
    """Build the automaton breadth-first from sequences of word ids. The ids must be contiguous and start at 0."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words")
    words = add_separators(ids.astype(np.int32), bounds)
    prefix_lengths = add_separators(concat_ranges(1, np.diff(bounds)), bounds)
    prefix_lengths = np.minimum(prefix_lengths, window).astype(np.int16)
    is_last = np.roll(words, -1) == NO_WORD
    separator_pos = bounds + np.arange(len(bounds))
    root_targets = np.zeros(ids.max(initial=-1) + 2, np.int64)
    min_depth, min_output_length = np.full((2, len(words)), window + 1, np.uint8)
    failure_links, first_end = np.zeros((2, len(words)), np.int32)
    edges, patterns = [np.array([[_INT64_MAX], [0]])], [np.array([[_INT64_MAX], [0]])]
    for depth in range(1, window + 1):
        ends = np.flatnonzero(prefix_lengths >= depth)
        parents = first_end[ends - 1].astype(np.int64) * (window + 1) + depth - 1
        edge_keys, first_idx, state_idx, _ = np.unique_all(
            parents * len(root_targets) + words[ends]
        )
        positions = ends[first_idx]
        if depth == 1:
            root_targets[words[positions]] = positions
        else:
            edges.append(
                np.stack([edge_keys, positions])[
                    :, first_end[positions - 1] != positions - 1
                ]
            )
        new_positions = positions[min_depth[positions] > depth]
        min_depth[new_positions], failure_links[new_positions] = (
            depth,
            first_end[new_positions],
        )
        first_end[ends] = positions[state_idx]
        pattern_ends = ends[
            (prefix_lengths[ends] == depth) & (is_last[ends] | (depth == window))
        ]
        patterns.append(
            np.stack(
                [
                    first_end[pattern_ends] * np.int64(window + 1) + depth,
                    separator_pos.searchsorted(pattern_ends) - 1,
                ]
            )
        )
        output_positions = ends[
            np.isin(first_end[ends], first_end[pattern_ends], kind="table")
        ]
        min_output_length[output_positions] = np.minimum(
            min_output_length[output_positions], depth
        )
    edges, patterns = (
        _sort_pairs(np.concatenate(pairs, axis=1)) for pairs in (edges, patterns)
    )
    return Automaton(
        window,
        words,
        root_targets,
        *edges,
        min_depth,
        failure_links,
        min_output_length,
        *patterns,
    )


def _sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = pairs[0].argsort()
    return pairs[0, order], pairs[1, order].astype(np.int32)
