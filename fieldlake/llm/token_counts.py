"""Counts byte-level BPE tokens without materializing them: a piece's token count is its bytes minus its merges."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from fieldlake.llm.arrays import lengths_to_bounds, row_sums
from fieldlake.llm.corpus import make_batch_udf, document_id, whole_text
from fieldlake.llm.fragments import FragmentCache


@dataclass(frozen=True)
class MergeRules:
    """A tokenizer's BPE merges in ascending rank order, and its special tokens, which count as one token each."""

    merges: list[tuple[str, str]]
    special_strings: list[str]

    @classmethod
    def from_json(cls, path: str | Path) -> MergeRules:
        """Load a Hugging Face `tokenizers` JSON file. Raises `ValueError` unless it is plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_text("utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain_bpe = (
            (
                model.get("type"),
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            == ("BPE", "ByteLevel", True)
            and not (
                tokenizer["normalizer"]
                or pre_tokenizer["add_prefix_space"]
                or any(map(model.get, unsupported_options))
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        )
        if not is_plain_bpe:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        return cls(merges, [token["content"] for token in added_tokens])


class TokenCounter:
    """Counts the tokens in Arrow string arrays within a single task."""

    def __init__(self, rules: MergeRules) -> None:
        # Symbol ids are assigned in order of first use. Id 0 is a sentinel that never merges.
        symbol_ids: dict[str, int] = defaultdict(lambda: len(symbol_ids), {"": 0})
        self._of_character = {
            character: symbol_ids[character] for character in ByteLevel.alphabet()
        }
        self._merges = [
            (symbol_ids[left], symbol_ids[right], symbol_ids[left + right])
            for left, right in rules.merges
        ]
        self._ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank
        longest_first = sorted(rules.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memo = FragmentCache(partial(map, self._count_fragment), pa.int64())

    def count_piece(self, piece: str) -> int:
        """Count the symbols left after all merges, in O(n log n) for a piece of n byte-level characters.

        Symbols are stored in a doubly linked list. A min-heap holds `rank * n + pos` for each mergeable adjacent
        pair, so the lowest rank merges first, with ties broken left to right. Stale heap entries are skipped.
        """
        size = len(piece)
        ranks = self._ranks
        merges = self._merges
        symbols = [*map(self._of_character.__getitem__, piece), 0]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        heap = [
            rank * size + pos
            for pos in range(size)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            n_merges += 1
            symbols[pos], symbols[right_pos] = merged, 0
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + pos)
        return size - n_merges

    def _count_fragment(self, fragment: bytes) -> int:
        return sum(
            [
                self.count_piece(piece)
                for piece, _ in self._splitter.pre_tokenize_str(fragment.decode())
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        n_segments = np.array([*map(len, split_texts)])
        counts, bounds = self._memo(
            pa.array(
                [segment for segments in split_texts for segment in segments],
                pa.string(),
            )
        )
        return pa.array(
            row_sums(counts.to_numpy(), bounds[lengths_to_bounds(n_segments)])
            + n_segments
            - 1
        )


def count_tokens(docs: DataFrame, rules: MergeRules) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, in one scan without a shuffle.

    Counts match the tokenizer's output without inserted tokens, truncation or padding. A special token within
    the text counts as one token. Null or empty text has zero tokens. Null ids and duplicate rows are counted
    normally, other columns are ignored, and empty input returns no rows.
    """
    n_tokens = make_batch_udf(partial(TokenCounter, rules), pa.int64())(whole_text())
    n_bytes = octet_length(whole_text()).cast("long")
    return docs.select(
        document_id(), n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
